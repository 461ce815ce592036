"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds suffix arrays over the words of its documents (a shard per
few million characters) and looks up every suffix of the benchmark items by
binary search. Training words that no item has can't be part of a match, so
only runs of item words that are long enough enter the suffix array.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .texts import Work, map_texts, set_aside

# Words: lower-cased runs of ASCII digits, letters and everything above ASCII.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))
MATCHES = "array<struct<item_id:string,item_start:int,start:int,n_words:int>>"
# Pairs of an item's suffix and a training position that are held at once.
PAIRS_AT_ONCE = 2_000_000


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TO_WORDS).split() if text else []


class Items:
    """The words of one block of benchmark items as numbers, and their searchable suffixes."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.ids: list[str] = []
        words, starts, lengths = [], [], []
        for item, text in items:
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if own:
                self.ids.append(item)
                starts.append(len(words))
                lengths.append(len(own))
                words += [*own, 0]
        self.words = np.array(words + [0] * window, np.int32)
        self.starts, self.lengths = np.array(starts, np.int64), np.array(lengths, np.int64)
        # The suffixes to look up start a window: all words of a shorter item, else ``window``.
        need = np.minimum(self.lengths, window)
        counts = self.lengths - need + 1
        self.item = np.repeat(np.arange(len(starts)), counts)
        self.offset = np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.need = need[self.item]
        self.shortest = int(need.min()) if len(need) else 0


def suffix_array(words: np.ndarray, longest: int) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by their first ``longest`` words."""
    rank, reach = words.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if reach >= longest:
            return order
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        rank = np.unique(rank * (after.max() + 1) + after, return_inverse=True)[1]
        reach *= 2
        if rank.max() == len(rank) - 1:
            longest = 0


def search(items: Items, words: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
    """For every item suffix, where its window stands in the suffix array, before or after equal ones."""
    low, high = np.zeros(len(items.item), np.int64), np.full(len(items.item), len(order))
    begin, steps = items.starts[items.item] + items.offset, np.arange(items.window)
    asked = np.where(steps < items.need[:, None], items.words[begin[:, None] + steps], -1)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        differs = words[order[middle][:, None] + steps] - asked[open_]
        differs[asked[open_] < 0] = 0
        first = differs[np.arange(len(open_)), (differs != 0).argmax(axis=1)]
        right = first <= 0 if after else first < 0
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def find_matches(items: Items, documents: list[list[bytes]]) -> list[list[tuple[str, int, int, int]]]:
    """The longest verbatim matches of each document: (item, start in it, start here, words)."""
    found: list[list[tuple[str, int, int, int]]] = [[] for _ in documents]
    known, look = [], items.vocabulary.get
    for own in documents:
        known += map(look, own)
        known.append(None)
    ids = np.array([x or 0 for x in known], np.int32)
    inside = np.concatenate([[0], ids != 0, [0]]).astype(np.int8)
    begin, end = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    long = end - begin >= items.shortest
    begin, end = begin[long], end[long]
    if not len(begin):
        return found
    # Keep these runs, each followed by a 0, and remember where every word came from.
    sizes = end - begin + 1
    places = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
    train = np.append(ids, 0)[places]
    train[np.cumsum(sizes) - 1] = 0
    order = suffix_array(train, int(items.lengths.max()))
    train = np.append(train, np.zeros(items.window, np.int32))
    low, high = search(items, train, order, False), search(items, train, order, True)
    firsts = np.cumsum([0] + [len(d) + 1 for d in documents])
    hit, counts = np.flatnonzero(high > low), (high - low)[high > low]
    for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1):
        n = counts[some]
        suffix = np.repeat(hit[some], n)
        here = order[np.repeat(low[hit[some]] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        there = items.starts[items.item[suffix]] + items.offset[suffix]
        # A match that the word before would prolong is part of a longer one.
        before = np.where(here > 0, train[here - 1], 0)
        start = (items.offset[suffix] == 0) | (before == 0) | (before != items.words[there - 1])
        suffix, here, there = suffix[start], here[start], there[start]
        length = items.need[suffix].copy()
        growing = np.arange(len(here))
        while growing.size:
            a, b = train[here[growing] + length[growing]], items.words[there[growing] + length[growing]]
            growing = growing[(a == b) & (a != 0)]
            length[growing] += 1
        at = places[here]
        document = np.searchsorted(firsts, at, side="right") - 1
        for d, i, o, p, n in zip(document.tolist(), items.item[suffix].tolist(), items.offset[suffix].tolist(),
                                 (at - firsts[document]).tolist(), length.tolist()):
            found[d].append((items.ids[i], o, p, n))
    return found


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``matched_items`` and ``matches`` added.

    A match is a run of at least ``window`` words that an item also has, or the
    whole of a shorter item. ``matches`` holds the maximal runs and where they
    are, ``n_hit`` counts the document's words inside any of them, and
    ``matched_items`` are the ids, sorted as text. Null and empty texts have no
    words; items without words match nothing; items without an id are skipped.
    A column that has the name of a new one is replaced.

    The items are a query set: they go to the tasks in blocks of about
    ``block_chars`` characters, each of which adds one map over the documents
    and no shuffle.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")) \
        .where("item is not null")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = ceil(size / block_chars) or 1
    result = map_texts(docs, text, f"n_words long, matches {MATCHES}",
                       lambda: lambda texts: [[len(words_of(t)) for t in texts], [[] for _ in texts]]) \
        if blocks > 1 else docs
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])
        if blocks == 1:
            return _summary(map_texts(docs, text, f"n_words long, matches {MATCHES}", _matcher(sent, window)))
        result = map_texts(result, text, f"__more {MATCHES}, __words_again long",
                           _matcher(sent, window, True)) \
            .withColumn("matches", F.concat("matches", "__more")).drop("__more", "__words_again")
    return _summary(result)


def _matcher(sent, window: int, turned: bool = False) -> Callable[[], Work]:
    def start() -> Work:
        items = Items(sent.value, window)

        def work(texts: list[str | None]) -> list[list]:
            documents = [words_of(t) for t in texts]
            found = find_matches(items, documents) if items.ids else [[] for _ in texts]
            columns = [[len(d) for d in documents],
                       [[dict(zip(("item_id", "item_start", "start", "n_words"), m)) for m in f] for f in found]]
            return columns[::-1] if turned else columns

        return work

    return start


def _summary(df: DataFrame) -> DataFrame:
    """Count the words under the matches, which may overlap, and list the items."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(
        m.start.cast("long").alias("a"), (m.start + m.n_words).cast("long").alias("b"))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    hit = F.aggregate(spans, none, lambda s, x: F.struct(
        (s.n + F.greatest(F.lit(0).cast("long"), x.b - F.greatest(x.a, s.end))).alias("n"),
        F.greatest(s.end, x.b).alias("end")), lambda s: s.n)
    return df.withColumn("n_hit", hit) \
        .withColumn("matched_items", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id))))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark match, with their own columns only."""
    return set_aside(docs, {"n_words", "n_hit", "matched_items", "matches"},
                     lambda own: benchmark_matches(own, items, **options).where("n_hit = 0"))
