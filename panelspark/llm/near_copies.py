"""Documents whose sets of word shingles have a Jaccard similarity of a threshold or more.

The join is exact. Two sets that are similar enough share a token among the
first ones of both, in whatever order the tokens of all documents are put.

1. A document becomes its set of shingle hashes. Equal sets are one node.
2. The tokens go to buckets by their hash. A bucket counts in how many nodes
   each of its tokens is, and sends a node its tokens that others have too.
3. In the order from rare to frequent, most nodes begin with tokens that only
   they have, and drop out. The others meet at the first tokens they share.
4. What is connected that way is compared in groups of bounded size. A pair has
   to share a first token in two more orders before its sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import settle
from .components import components
from .texts import Work, map_texts, slices

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
WIDTH = 5  # bytes of a token inside its bucket
IN_BUCKET = 2_000_000  # tokens that are counted in one task
LEAST_BUCKETS = 64  # so that a set is cut into about as many pieces in a small table as in a larger one
IN_GROUP = 4_000  # nodes of one connected part that are compared in one task
_random = np.random.default_rng(20)
BYTES = _random.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def place_factors(count: int) -> np.ndarray:
    """Odd factors for the places in a word; unlike powers of one number, they tell very long regular words apart."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * STEP) | np.uint64(1)


PLACES = place_factors(64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, or of all words if there are fewer."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    inside = ~SPACES[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    if not len(edges):
        return np.zeros(0, np.uint64)
    sizes = edges[1::2] - edges[::2]
    first = np.cumsum(sizes) - sizes
    places = PLACES if sizes.max() <= len(PLACES) else place_factors(sizes.max())
    offsets = np.arange(sizes.sum()) - np.repeat(first, sizes)
    hashes = mix(np.add.reduceat(BYTES[data[inside]] * places[offsets], first) + sizes.astype(np.uint64))
    run = min(words, len(hashes))
    total = np.full(len(hashes) - run + 1, run, np.uint64)
    for i in range(run):
        total = total * STEP + hashes[i:len(hashes) - run + 1 + i]
    return np.unique(mix(total))


def node_of(tokens: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets have the same."""
    return int(mix(np.array([mix(tokens + STEP).sum(dtype=np.uint64)], np.uint64))[0].astype(np.int64))


def nodes_of(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """(doc_id, n_shingles, node); node is null for an empty set."""
    def start() -> Work:
        def work(texts: list[str | None]) -> list[list]:
            sets = [shingles(t, words) for t in texts]
            return [[len(s) for s in sets], [node_of(s) if len(s) else None for s in sets]]

        return work

    return map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")), "__text",
                     "n_shingles long, node long", start).drop("__text")


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column that cuts ``data`` into pieces of so many bytes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(
        np.ascontiguousarray(data).view(np.uint8))])


def pack(tokens: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WIDTH])


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // WIDTH, 8), np.uint8)
    wide[:, :WIDTH] = np.frombuffer(data, np.uint8).reshape(-1, WIDTH)
    return wide.view("<u8").ravel()


def into_buckets(docs: DataFrame, text: str, words: int, buckets: int) -> DataFrame:
    """A row for every few documents and bucket: their nodes, set sizes, numbers of tokens there, and the tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(0)):
                sets = {}
                for t in batch.column(0).slice(low, high - low).to_pylist():
                    own = shingles(t, words)
                    if len(own):
                        sets.setdefault(node_of(own), own)
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()], np.int32)
                tokens = np.concatenate(list(sets.values()))
                bucket = (tokens % np.uint64(buckets)).astype(np.int32)
                of = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                names, packed = np.array(list(sets), np.int64), pack(tokens[order] >> np.uint64(64 - 8 * WIDTH))
                rows = []
                for b in range(buckets):
                    here, counts = np.unique(of[order[ends[b]:ends[b + 1]]], return_counts=True)
                    if len(here):
                        rows.append((b, names[here].tobytes(), sizes[here].tobytes(),
                                     counts.astype(np.int32).tobytes(), packed[ends[b]:ends[b + 1]].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
                    names=["bucket", "nodes", "sizes", "counts", "tokens"])

    return docs.select(text).mapInArrow(
        run, "bucket int, nodes binary, sizes binary, counts binary, tokens binary")


def shared_tokens(bucket: pa.Table) -> pa.Table:
    """For each node of a bucket, its tokens that other nodes have too, and how many have them."""
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(bucket.column(name).to_pylist()), kind)

    number = bucket.column("bucket")[0].as_py()
    names, sizes, counts = joined("nodes", np.int64), joined("sizes", np.int32), joined("counts", np.int32)
    nodes, first = np.unique(names, return_index=True)  # equal sets from different tasks
    keep = np.zeros(len(names), bool)
    keep[first] = True
    tokens = unpack(joined("tokens", np.uint8).tobytes())[np.repeat(keep, counts)]
    names, sizes, counts = names[keep], sizes[keep], counts[keep]
    _, which, having = np.unique(tokens, return_inverse=True, return_counts=True)
    having = having[which]
    shared = having > 1
    left = np.add.reduceat(shared, np.cumsum(counts) - counts, dtype=np.int64)
    some = left > 0
    return pa.table({
        "node": names[some], "size": sizes[some], "bucket": np.full(some.sum(), number, np.int32),
        "tokens": binaries(pack(tokens[shared]), left[some] * WIDTH),
        "having": binaries(np.minimum(having[shared], 2**31 - 1).astype(np.int32), left[some] * 4)})


def fewest(size: int, percent: int) -> int:
    """How many tokens of a set of ``size`` another set needs at least to be similar enough."""
    return -(-size * percent // 100)


def first_tokens(nodes: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Nodes that others may resemble: their shared tokens, and the first of them from rare to frequent."""
    at = nodes.columns.index("parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, size, parts in zip(*(batch.column(i).to_pylist() for i in (0, 1, at))):
                count = sum(len(p["having"]) for p in parts) // 4
                first = size - fewest(size, percent) + 1 - (size - count)
                if first <= 0:
                    continue
                parts.sort(key=lambda p: p["bucket"])
                number = np.repeat([p["bucket"] for p in parts], [len(p["having"]) // 4 for p in parts])
                tokens = unpack(b"".join(p["tokens"] for p in parts)) * np.uint64(buckets) + number.astype(np.uint64)
                having = np.frombuffer(b"".join(p["having"] for p in parts), np.int32)
                order = np.lexsort((tokens, having))
                rows.append((node, size, tokens[order].tobytes(), tokens[order[:first]].astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, [
                    pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64())])],
                names=["node", "size", "tokens", "first"])

    return nodes.mapInArrow(run, "node long, size int, tokens binary, first array<long>")


class Index:
    """Which sets have a token, for the first so many tokens of every set."""

    def __init__(self, sets: list[np.ndarray], lengths: list[int]):
        self.sizes = np.array(lengths)
        tokens = np.concatenate([s[:n] for s, n in zip(sets, lengths)])
        self.which = np.unique(tokens, return_inverse=True)[1]
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.owners = owner[np.argsort(self.which, kind="stable")]
        self.counts = np.bincount(self.which)
        self.begins = np.cumsum(self.counts) - self.counts

    def common(self, i: int) -> np.ndarray:
        """How many of these tokens set ``i`` shares with every set."""
        own = self.which[self.starts[i]:self.starts[i] + self.sizes[i]]
        n = self.counts[own]
        at = np.arange(n.sum()) + np.repeat(self.begins[own] - (np.cumsum(n) - n), n)
        return np.bincount(self.owners[at], minlength=len(self.sizes))


def similar(sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets of a group that are similar enough, directly or through others.

    ``sets`` hold the shared tokens from rare to frequent; ``sizes`` count all tokens.
    """
    # In every order, the tokens that no other set has come first.
    first = [len(s) - fewest(n, percent) + 1 for n, s in zip(sizes.tolist(), sets)]
    filters = [Index([s[np.argsort(mix(s + np.uint64(salt)))] for s in sets], first) for salt in (1, 2)]
    whole = Index(sets, [len(s) for s in sets])
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        open_ = root[:i] != root[i]
        for index in filters:
            open_ &= index.common(i)[:i] > 0
        if not open_.any():
            continue
        both = whole.common(i)[:i]
        for j in np.flatnonzero(open_ & (100 * both >= percent * (sizes[:i] + sizes[i] - both))).tolist():
            if root[j] != root[i]:
                yield i, j
                root[root == root[i]] = root[j]


def compare_groups(percent: int):
    """Worker for a group of nodes with their parts' roots: links between the similar ones of each part."""
    def compare(group: pa.Table) -> pa.Table:
        roots = group.column("root").to_numpy()
        nodes, sizes = group.column("node").to_numpy(), group.column("size").to_numpy().astype(np.int64)
        tokens, links = group.column("tokens"), []
        order = np.argsort(roots, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            if len(part) > 1:
                sets = [np.frombuffer(tokens[i].as_py(), np.uint64) for i in part.tolist()]
                links += [(nodes[part[i]], nodes[part[j]]) for i, j in similar(sizes[part], sets, percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return compare


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    Two documents link if ``100 * common >= percent * all`` of their distinct
    shingles. ``component_id`` is the smallest id that a document reaches over
    links, its own included. Words are what ASCII white space separates, and
    A-Z count as a-z. A text of fewer words than a shingle is one shingle; a
    null text or one without words has none and links with nothing.

    Shingles are compared by 64-bit hashes, of which the bucket and 40 bits
    take part in the comparison of two sets.
    """
    named = settle(nodes_of(docs, doc_id, text, words), "nodes")
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, ceil(total / IN_BUCKET))
    counted = into_buckets(docs, text, words, buckets).groupBy("bucket").applyInArrow(
        shared_tokens, "node long, size int, bucket int, tokens binary, having binary")
    whole = counted.groupBy("node").agg(
        F.first("size").alias("size"), F.collect_list(F.struct("bucket", "tokens", "having")).alias("parts"))
    nodes = settle(first_tokens(whole, buckets, percent), "first_tokens")

    meet = nodes.select("node", F.explode("first").alias("token"))
    least = meet.groupBy("token").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b != most")
    parts = components(meet.join(least, "token").where("node != b").select(F.col("node").alias("a"), "b").distinct())

    # A part that is too large for a task is dealt into blocks, and every two blocks are compared.
    blocks = parts.groupBy("root").agg(F.ceil(F.count("*") / IN_GROUP).cast("int").alias("blocks"))
    slots = max(8, ceil((nodes.agg(F.sum(F.length("tokens"))).first()[0] or 0) / 8 / IN_BUCKET))
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: o != F.col("block")))
    dealt = nodes.drop("first").join(parts, "node").join(blocks, "root") \
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(other)) \
        .withColumn("slot", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(slots)))
                    .otherwise(F.col("root"))) \
        .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other"))
    links = dealt.select("slot", "x", "y", "root", "node", "size", "tokens").groupBy("slot", "x", "y") \
        .applyInArrow(compare_groups(percent), "a long, b long")
    roots = components(links)

    rooted = named.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the smallest id stays.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    copies = near_copies(docs, doc_id, **options).where("doc_id != component_id")
    return docs.join(copies.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti").select(docs.columns)
