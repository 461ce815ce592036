"""Nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised on their own, so a pair of centroids
names a cell. A query visits the cells in the order of the two summed
distances, taken from a heap, until they hold a set share of all vectors.
The vectors found there are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

IN_BLOCK = 5_000  # vectors, or queries, that one task compares at once


def centroids(rows: np.ndarray, count: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means; a centroid that loses all its rows stays where it was."""
    centres = rows[random.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = squares(rows, centres).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = rows[nearest == k].mean(axis=0)
    return centres


def squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances between all rows and centres."""
    return (rows ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * rows @ centres.T


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cells_of(rows: np.ndarray, halves: list[np.ndarray]) -> np.ndarray:
    middle = halves[0].shape[1]
    return squares(rows[:, :middle], halves[0]).argmin(axis=1) * len(halves[1]) \
        + squares(rows[:, middle:], halves[1]).argmin(axis=1)


def visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells in the order of their summed distances, until they hold ``enough`` vectors."""
    a, b = np.argsort(first), np.argsort(second)
    heap, visited, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if counts[cell]:
            visited.append(cell)
            held += int(counts[cell])
        if j + 1 < len(b):
            heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return visited


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, v) without vectors that are null, empty or zero or have a null or non-finite component."""
    v = F.col(vector).cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("id"), v.alias("v")) \
        .where(F.col("id").isNotNull() & ~odd & F.exists(v, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: str, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
            centres: int = 32, sample: int = 8_000, share: float = 0.65, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for every row that ``queries`` selects.

    ``queries`` is an SQL condition on the id column. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id. A row is no
    neighbour of its own id. Vectors that can't be compared take no part: null,
    zero, with null or non-finite components, or of another length than most.

    The centroids are learned from about ``sample`` rows; all rows are in the
    index. ``share`` of them are compared with each query, more than a text
    collection needs, because neighbours among nearly random vectors lie far apart.
    """
    valid = usable(vectors, vec_id, vector)
    none = "query_id long, rank int, vec_id long, score double"
    sizes = valid.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], none)
    valid = valid.where(F.size("v") == sizes["n"])
    part = min(1.0, sample / sizes["count"])
    chosen = valid.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= part * 1_000_003).limit(2 * sample)
    rows = np.array([r["v"] for r in chosen.select("v").collect()] or [valid.first()["v"]])
    random, middle = np.random.default_rng(seed), (rows.shape[1] + 1) // 2
    halves = [centroids(rows[:, :middle], centres, random), centroids(rows[:, middle:], centres, random)] \
        if rows.shape[1] > 1 else [centroids(rows, centres, random), np.zeros((1, 0))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells_of(matrix(batch.column(1)), halves).astype(np.int32))],
                                                 names=["id", "v", "cell"])

    indexed = valid.mapInArrow(assign, "id long, v array<double>, cell int")
    counts = np.zeros(len(halves[0]) * len(halves[1]), np.int64)
    for r in indexed.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]
    # Neighbouring cells share a block; a cell with more vectors than a block holds is dealt over several.
    pieces = np.ceil(counts / IN_BLOCK).astype(int)
    first_block, block, held = np.zeros(len(counts), int), 0, 0
    for cell in np.flatnonzero(counts):
        if held and held + counts[cell] > IN_BLOCK:
            block, held = block + 1, 0
        first_block[cell] = block
        held += counts[cell]
        if pieces[cell] > 1:
            block, held = block + pieces[cell], 0
    enough = max(int(share * counts.sum()), min(int(counts.sum()), 50 * k))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v, out = matrix(batch.column(1)), []
            distances = squares(v[:, :middle], halves[0]), squares(v[:, middle:], halves[1])
            for i, (a, b) in enumerate(zip(*distances)):
                blocks: dict[int, list[int]] = {}
                for cell in visit(a, b, counts, enough):
                    for piece in range(pieces[cell]):
                        blocks.setdefault(int(first_block[cell]) + piece, []).append(cell)
                out += [(i, number, cells) for number, cells in blocks.items()]
            which = pa.array([i for i, _, _ in out])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(which), batch.column(1).take(which), pa.array([n for _, n, _ in out], pa.int32()),
                 pa.array([c for _, _, c in out], pa.list_(pa.int32()))], names=["id", "v", "block", "cells"])

    def compare(data: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if data.num_rows and asked.num_rows:
            ids, cell, rows = data["id"].to_numpy(), data["cell"].to_numpy(), matrix(data["v"])
            for query, v, cells in zip(asked["id"].to_pylist(), matrix(asked["v"]), asked["cells"].to_pylist()):
                seen = np.zeros(len(counts), bool)
                seen[cells] = True
                at = np.flatnonzero(seen[cell] & (ids != query))
                far = np.sqrt(((rows[at] - v) ** 2).sum(axis=1))
                got: dict[int, float] = {}
                for i in np.lexsort((ids[at], far)):
                    got.setdefault(int(ids[at[i]]), float(far[i]))
                    if len(got) == k:
                        break
                found += [(query, i, d) for i, d in got.items()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    one_of = F.element_at(F.lit(first_block.tolist()), F.col("cell") + 1) + F.pmod(
        F.xxhash64("id"), F.element_at(F.lit(np.maximum(pieces, 1).tolist()), F.col("cell") + 1))
    asked = valid.where(F.expr(queries.replace(vec_id, "id"))).mapInArrow(
        ask, "id long, v array<double>, block int, cells array<int>")
    groups = ceil(sizes["count"] / 50 / IN_BLOCK)  # queries are dealt too, and meet a copy of every block
    data = indexed.withColumn("block", one_of.cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
