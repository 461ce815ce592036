"""How the words of each source differ from those of the other sources of its language.

Each task sorts pointers to the beginnings of words over the bytes of its
texts, without copying the words. The sort is a multikey quicksort: a slice of
pointers is dealt into smaller, equal and larger ones by the next eight bytes,
and only the equal ones look further into their words. Runs of equal words
give the counts for each language and source and the numbers of documents.
Spark adds them up and compares the shares of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import settle
from .repeats import words_at
from .texts import slices

# Words are runs of letters and of everything above ASCII; A-Z count as a-z.
TO_WORDS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
MASKS = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * n) - 1) for n in range(9)], np.uint64)
SMALL = 20_000  # pointers that are sorted at once, not dealt further
CELLS = 500_000  # shares of words that are compared in one task
WHOLE = 1_000_000_000  # shares are parts of so many


class Words:
    """Pointers to the words of a slice of texts."""

    def __init__(self, data: np.ndarray):
        """``data`` has a byte outside of words at its end and 7 more."""
        inside = np.concatenate([[False], data[:-7] != 0])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data, self.starts, self.lengths = data, edges[::2], edges[1::2] - edges[::2]
        self.eight = words_at(data)

    def digit(self, some: np.ndarray, depth: int) -> np.ndarray:
        """The eight bytes of these words from ``depth`` on, with zeros behind their ends."""
        left = np.clip(self.lengths[some] - depth, 0, 8)
        return self.eight[self.starts[some] + np.where(left > 0, depth, 0)] & MASKS[left]

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(pointers, where each run of equal words begins); equal words stay in the order of the texts."""
        slices_ = [(np.arange(len(self.starts)), 0)]
        while slices_:
            some, depth = slices_.pop()
            if len(some) <= SMALL:
                if len(some):
                    yield self.sort(some, depth)
                continue
            keys = self.digit(some, depth)
            pivot = np.sort(keys[::len(keys) // 101])[50]
            same = some[keys == pivot]
            slices_ += [(some[keys < pivot], depth), (some[keys > pivot], depth)]
            if (self.lengths[same] > depth + 8).any():
                slices_.append((same, depth + 8))
            else:
                yield same, np.zeros(1, np.int64)

    def sort(self, some: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The rest of the sort for a small slice: all its runs go deeper side by side."""
        group, open_ = np.zeros(len(some), np.int64), np.arange(len(some))
        while len(open_):
            keys = self.digit(some[open_], depth)
            order = np.lexsort((keys, group[open_]))
            some[open_], keys, own = some[open_][order], keys[order], group[open_]
            new = np.concatenate([[False], (keys[1:] != keys[:-1]) & (own[1:] == own[:-1])])
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]) | new)
            # A run is named after its first place, so names stay in order.
            group[open_] = np.repeat(open_[first], np.diff(np.append(first, len(open_))))
            deeper = np.add.reduceat(self.lengths[some[open_]] > depth + 8, first)
            sizes = np.diff(np.append(first, len(open_)))
            open_ = open_[np.repeat((deeper > 0) & (sizes > 1), sizes)]
            depth += 8
        return some, np.flatnonzero(np.diff(group, prepend=-1))


def word_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): how often a word occurs there, and in how many documents.

    Null values count as empty; every row is a document of its own.
    """
    def count(langs: list[str], sources: list[str], texts: pa.Array) -> pa.RecordBatch | None:
        names = sorted(set(zip(langs, sources)))
        number = {k: i for i, k in enumerate(names)}
        whole = b"\0".join(t or b"" for t in texts.to_pylist()) + bytes(8)
        words = Words(TO_WORDS[np.frombuffer(whole, np.uint8)])
        if not len(words.starts):
            return None
        lengths = np.array([len(t.as_py() or b"") for t in texts]) + 1
        of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(words.starts, np.append(0, np.cumsum(lengths)))))
        group = np.array([number[k] for k in zip(langs, sources)])
        pointers, heads, total = [], [], 0
        for some, first in words.runs():
            pointers.append(some)
            heads.append(first + total)
            total += len(some)
        order, first = np.concatenate(pointers), np.concatenate(heads)
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, total)))
        document = of[order]
        new = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (document[1:] != document[:-1])]))
        n = np.diff(np.append(new, total))
        key = run[new] * len(names) + group[document[new]]
        by = np.argsort(key, kind="stable")
        heads_ = np.flatnonzero(np.diff(key[by], prepend=-1))
        where = order[first[key[by][heads_] // len(names)]]
        # The terms are cut out of the buffer only here, once for each count.
        sizes = words.lengths[where]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(words.starts[where] - offsets[:-1], sizes)
        terms = pa.Array.from_buffers(pa.string(), len(where), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[places])])
        which = (key[by][heads_] % len(names)).tolist()
        return pa.RecordBatch.from_arrays(
            [pa.array([names[i][0] for i in which], pa.string()), pa.array([names[i][1] for i in which], pa.string()), terms,
             pa.array(np.add.reduceat(n[by], heads_), pa.int64()), pa.array(np.diff(np.append(heads_, len(by))), pa.int64())],
            names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                found = count(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2))
                if found is not None:
                    yield found

    return docs.select(named(lang), named(source), F.col(text).cast("binary")) \
        .mapInArrow(run, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def named(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def share(n: str, total: str) -> Column:
    """The smoothed share of a word in ``WHOLE`` parts, exact at any count; null where there are no words at all."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * {WHOLE}) div nullif({total} + 2 * v, 0)")


def apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def compare_sources(block: pa.Table) -> pa.Table:
    """Worker for some terms of a language: how far the shares of every two sources are apart.

    Rows without a term hold the share of words that a source lacks.
    """
    lang, terms = block.column("lang")[0].as_py(), block.column("term")
    lacking = block.filter(terms.is_null()).sort_by("source")
    names, least = lacking.column("source").to_pylist(), lacking.column("p").fill_null(0).to_numpy()
    given = block.filter(terms.is_valid())
    which = given.column("term").combine_chunks().dictionary_encode()
    shares = np.repeat(least[:, None], len(which.dictionary), axis=1)
    number = {s: i for i, s in enumerate(names)}
    shares[[number[s] for s in given.column("source").to_pylist()], which.indices.to_numpy()] = given.column("p").to_numpy()
    one, other, value = [], [], []
    for i in range(len(names) - 1):
        rest = shares[i + 1:]
        value.append(((shares[i] - rest) ** 2 // np.maximum(shares[i] + rest, 1)).sum(axis=1))
        one += [names[i]] * len(rest)
        other += names[i + 1:]
    return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array(one, pa.string()),
                     "item": pa.array(other, pa.string()),
                     "value": pa.array(np.concatenate(value) if value else [], pa.int64())})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets a source apart within its language.

    Part ``pair`` has every other source of the language and how far the word
    shares of both are apart; part ``term`` has the ``top`` words that the
    source uses more than its language does. Only words in at least
    ``least_docs`` documents of the language count. All values are integers and
    exact, so they don't depend on how the table is partitioned.

    Null texts, languages and sources count as empty ones. A source without
    words is compared like any other; in a language without words all values are 0.
    """
    groups = docs.select(named(lang).alias("lang"), named(source).alias("source")).distinct()
    counts = settle(word_counts(docs, lang, source, text), "word_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs")) \
        .where(F.col("docs") >= least_docs).drop("docs")
    used = settle(counts.drop("docs").join(kept, ["lang", "term"]), "kept_words")
    # A word's total is the same on each of its rows, so a language adds it up from one of them.
    sizes = used.groupBy("lang", "term").agg(F.first("all_n").alias("n")) \
        .groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("all_total"))
    totals = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .join(sizes, "lang", "left").fillna(0, ["total", "v", "all_total"])
    blocks = totals.groupBy("lang").agg(F.ceil(F.count("*") * F.max("v") / CELLS).alias("blocks")) \
        .withColumn("blocks", F.greatest("blocks", F.lit(1)))
    totals = settle(totals.join(blocks, "lang"), "word_totals")
    shares = used.join(totals, ["lang", "source"]).withColumn("p", share("n", "total"))

    lacking = totals.select("lang", "source", F.lit(None).cast("string").alias("term"), F.expr("0L").alias("n"), "total", "v", "blocks") \
        .withColumn("p", share("n", "total")).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    one_way = lacking.select("lang", "source", "term", "p", "block") \
        .unionByName(shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), "blocks").alias("block"))) \
        .groupBy("lang", "block").applyInArrow(compare_sources, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = one_way.select("lang", "value", both.alias("x")).select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    terms = shares.withColumn("q", share("all_n", "all_total")).where("p > q") \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart("p", "q").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))
