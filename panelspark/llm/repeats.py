"""Remove passages that an earlier document has too, by a suffix sort that stops at the passage length.

A passage is a string of ``depth`` bytes. Passages are suffixes cut off at
that depth, so sorting all suffixes that deep puts equal passages side by side.

1. Where a suffix goes is decided by its anchor, the 8 bytes in its passage
   with the smallest hash. Equal passages have equal anchors, and neighbouring
   suffixes mostly have the same one, so they travel as one piece of text.
   Pieces that one document of a task shares with a smaller one are settled on
   the spot: however many copies a piece has, a task sends it once.
2. A radix sort orders the suffixes of a bucket, most significant bytes first.
   Each pass takes the next bytes of the suffixes that still have equals, and
   what is left after the last pass is repeated.
3. The places come back to their documents as spans, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from ..session import settle
from .texts import Work, map_texts, slices, without

ANCHOR = 8  # bytes
IN_BUCKET = 3_000_000  # suffixes that are sorted in one task at once
NO_ID = 2**63 - 1  # rows without an id come last
ODD = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: np.ndarray, width: int = 8) -> np.ndarray:
    """The 8 bytes from each position as a number that sorts as they do; ``data`` has 7 bytes to spare."""
    out = np.empty(len(data) - 7, np.uint64)
    for i in range(8):
        part = data[i:i + (len(data) - i) // 8 * 8].view(">u8")
        out[i::8] = part[:len(out[i::8])]
    return out


def anchors(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For the passage at each position, where its anchor is and the anchor's hash."""
    low = words_at(data)
    low *= ODD
    low ^= low >> np.uint64(32)
    low *= ODD
    # The leftmost of equal hashes counts, so that equal passages agree.
    low &= np.uint64(0xFFFFFFFF00000000)
    low |= np.arange(len(low), dtype=np.uint64)
    width, reach = depth - ANCHOR + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    return low.astype(np.uint32), (low >> np.uint64(32)).astype(np.uint32)


def merge(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each row with overlapping and touching ones joined."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    number = np.cumsum(np.concatenate([[0], rows[1:] != rows[:-1]])).astype(np.int64)
    shift = number * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    first = np.concatenate([[True], (starts + shift)[1:] > reach[:-1]]) | np.concatenate([[True], number[1:] != number[:-1]])
    begin = np.flatnonzero(first)
    return rows[begin], starts[begin], (reach - shift)[np.append(begin[1:], len(rows)) - 1]


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=5).compress(np.ascontiguousarray(values).view(np.uint8))


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    undo = zstandard.ZstdDecompressor()
    return np.frombuffer(b"".join(undo.decompress(x) for x in column.to_pylist()), kind)


PIECES = ("bucket int, ids binary, marks binary, starts binary, ends binary, copies binary, sizes binary, anchors binary, "
          "text binary")
KINDS = (np.int64, np.int64, np.int64, np.int64, np.int32, np.int32, np.int32, np.uint8)


def cut_into_pieces(docs: DataFrame, depth: int, buckets: int) -> DataFrame:
    """For a few documents at a time, their pieces for each bucket, and the spans that are known to be repeated.

    ``ids``, ``marks`` and ``starts`` tell where a piece is; ``copies`` counts those places for each piece of ``text``,
    ``sizes`` bytes long, with its anchor at ``anchors``. Rows without text
    hold repeated spans from ``starts`` to ``ends``.
    """
    fields = [f.split()[0] for f in PIECES.split(",")]

    def rows_of(texts: list[bytes], ids: np.ndarray, marks: np.ndarray, known: dict[bytes, int]) -> tuple[list, dict]:
        lengths = np.array([len(t) for t in texts], np.int64)
        whole = b"".join(texts)
        n = len(whole) - depth + 1
        long = lengths >= depth
        if not long.any():
            return [], known
        ends = np.cumsum(lengths)
        place, hashes = anchors(np.frombuffer(whole + bytes(ANCHOR - 1), np.uint8), depth)
        inside = np.zeros(n + 1, np.int8)
        inside[(ends - lengths)[long]] = 1
        inside[(ends - depth + 1)[long]] -= 1
        new = np.cumsum(inside[:n], dtype=np.int8) > 0
        new[1:] &= (place[1:n] != place[:n - 1]) | (inside[1:n] == 1)
        begin = np.flatnonzero(new)
        # A piece ends before the next one, or at the last suffix of its document.
        of = np.searchsorted(ends, begin, side="right")
        stop = np.minimum(np.append(begin[1:], n), ends[of] - depth + 1)
        pieces = [whole[a:b] for a, b in zip(begin.tolist(), (stop + depth - 1).tolist())]
        # The first piece with the same text, here or, below 0, among those that repeat in the texts before.
        earlier = [(p, i) for p, i in known.items() if i <= ids[0]]
        number = {p: k - len(earlier) for k, (p, _) in enumerate(earlier)}
        first = np.array(list(map(number.setdefault, pieces, range(len(pieces)))), np.int64)
        own = ids[of]
        least = np.append(own, np.array([i for _, i in earlier], np.int64))[first]
        starts = begin - (ends - lengths)[of]
        repeated = least < own
        rows = []
        if repeated.any():
            row, a, b = merge(of[repeated], starts[repeated], (starts + stop - begin)[repeated] + depth - 1)
            rows.append([int(ids[0] % buckets), ids[row], marks[row], a, b])
        send = np.flatnonzero(~repeated)
        bucket = (hashes[begin[send]] % np.uint32(buckets)).astype(np.int64)
        order = np.lexsort((first[send], bucket))
        send, bucket = send[order], bucket[order]
        for here in np.split(send, np.flatnonzero(np.diff(bucket)) + 1) if len(send) else []:
            heads = np.flatnonzero(np.diff(first[here], prepend=-len(earlier) - 1))
            one = here[heads]
            rows.append([int(hashes[begin[one[0]]] % np.uint32(buckets)), own[here], marks[of[here]], starts[here], None,
                         np.diff(np.append(heads, len(here))), (stop - begin)[one] + depth - 1,
                         place[begin[one]].astype(np.int64) - begin[one],
                         np.frombuffer(b"".join([pieces[i] for i in one.tolist()]), np.uint8)])
        return rows, {pieces[i]: int(least[i]) for i in np.flatnonzero(repeated).tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in batches:
            for low, high in slices(batch.column(2)):
                part = batch.slice(low, high - low)
                ids, marks = part.column(0).to_numpy(), part.column(1).to_numpy()
                order = np.argsort(ids, kind="stable")
                texts = part.column(2).to_pylist()
                rows, known = rows_of([texts[i] or b"" for i in order.tolist()], ids[order], marks[order], known)
                if rows:
                    columns = [[packed(r[i].astype(kind)) if len(r) > i and r[i] is not None else None for r in rows]
                               for i, kind in enumerate(KINDS, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[0] for r in rows], pa.int32())] + [pa.array(c, pa.binary()) for c in columns], names=fields)

    return docs.mapInArrow(run, PIECES)


def shared(keys: np.ndarray, at: np.ndarray, length: int, owner: np.ndarray) -> np.ndarray:
    """Which of the strings of ``length`` bytes at these places other documents may have too, judged by a hash."""
    steps = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    hashes = np.zeros(len(at), np.uint64)
    for step in steps:
        hashes = (hashes ^ keys[at + step]) * ODD
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes)
    heads = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    low, high = np.minimum.reduceat(owner[order], heads), np.maximum.reduceat(owner[order], heads)
    out = np.empty(len(at), bool)
    out[order] = np.repeat(low != high, np.diff(np.append(heads, len(at))))
    return out


def may_repeat(keys: np.ndarray, offsets: np.ndarray, counts: np.ndarray, anchor: np.ndarray, owner: np.ndarray,
               depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, place in it) of the suffixes whose anchor others have too, with the longer side of it.

    A passage holds half of its bytes that are not anchor on one side at least.
    So one look at each side of a piece's anchor spares most suffixes the sort.
    """
    side = (depth - ANCHOR) // 2
    size = counts + depth - 1
    # Suffixes that begin more than a side before the anchor come first.
    left = np.clip(anchor - side, 0, counts)
    parts = []
    for begin, n, at, has in ((np.zeros_like(left), left, anchor - side, left > 0),
                              (left, counts - left, anchor, counts > left)):
        some = np.flatnonzero(has & (at >= 0) & (at + side + ANCHOR <= size))
        if len(some):
            some = some[shared(keys, (offsets + at)[some], side + ANCHOR, owner[some])]
            m = n[some]
            parts.append((np.repeat(some, m), np.arange(m.sum()) + np.repeat(begin[some] - (np.cumsum(m) - m), m)))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    piece, into = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(offsets[piece] + into)
    return piece[order], into[order]


def equal_suffixes(keys: np.ndarray, begin: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort of the suffixes at ``begin``: (suffix, group) of those that others equal to ``depth`` bytes.

    ``keys`` has the 8 bytes from each place on.
    """
    open_, group, done = np.arange(len(begin)), np.zeros(len(begin), np.uint64), 0
    while done < depth and len(open_):
        # A pass takes as many bytes as fit beside the number of the group.
        width = min(8 if done == 0 else (64 - int(group[-1]).bit_length()) // 8, depth - done)
        digit = keys[begin[open_] + done] >> np.uint64(64 - 8 * width)
        if done:
            digit |= group << np.uint64(8 * width)
        order = np.argsort(digit)
        digit, open_ = digit[order], open_[order]
        same = digit[1:] == digit[:-1]
        stay = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        first = np.concatenate([[True], ~same])[stay]
        open_, group = open_[stay], np.cumsum(first).astype(np.uint64)
        done += width
    return open_, group.astype(np.int64)


def repeated_spans(depth: int):
    """Worker for a bucket: the spans that a document with a smaller id has too."""
    def work(bucket: pa.Table) -> pa.Table:
        known = bucket.filter(bucket.column("text").is_null())
        bucket = bucket.filter(bucket.column("text").is_valid())
        places = [(unpacked(known.column(c), np.int64)) for c in ("ids", "marks", "starts", "ends")]
        if len(bucket):
            ids, marks, starts = (unpacked(bucket.column(c), np.int64) for c in ("ids", "marks", "starts"))
            copies, sizes = (unpacked(bucket.column(c), np.int32).astype(np.int64) for c in ("copies", "sizes"))
            anchor = unpacked(bucket.column("anchors"), np.int32).astype(np.int64)
            keys = words_at(np.concatenate([unpacked(bucket.column("text"), np.uint8), np.zeros(15, np.uint8)]))
            # All places of a piece have the same id, as its other copies were settled before.
            owner = ids[np.cumsum(copies) - copies]
            offsets = np.cumsum(sizes) - sizes
            piece, into = may_repeat(keys, offsets, sizes - depth + 1, anchor, owner, depth)
            suffix, group = equal_suffixes(keys, offsets[piece] + into, depth)
            if len(suffix):
                mine = owner[piece[suffix]]
                heads = np.flatnonzero(np.diff(group, prepend=-1))
                least = np.minimum.reduceat(mine, heads)
                hit = np.sort(suffix[mine > np.repeat(least, np.diff(np.append(heads, len(group))))])
                breaks = np.flatnonzero((np.diff(into[hit]) != 1) | (np.diff(piece[hit]) != 0)) + 1 if len(hit) else np.zeros(0, int)
                a, b = hit[np.concatenate([[0], breaks]).astype(int)] if len(hit) else hit, \
                    hit[np.append(breaks, len(hit)).astype(int) - 1] if len(hit) else hit
                n = copies[piece[a]]
                at = np.arange(n.sum()) + np.repeat((np.cumsum(copies) - copies)[piece[a]] - (np.cumsum(n) - n), n)
                new = [ids[at], marks[at], starts[at] + np.repeat(into[a], n), starts[at] + np.repeat(into[b], n) + depth]
                places = [np.concatenate(p) for p in zip(places, new)]
        rows = np.unique(np.stack(places[:2], axis=1), axis=0, return_inverse=True)[1].ravel() if len(places[0]) else places[0]
        order = np.lexsort((places[2], rows))
        ids, marks = places[0][order], places[1][order]
        row, a, b = merge(rows[order], places[2][order], places[3][order])
        at = np.searchsorted(rows[order], row)
        return pa.table({"__id": ids[at], "__mark": marks[at], "start": a, "end": b})

    return work


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 50) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``removed`` added.

    Every byte goes that lies in a string of ``depth`` bytes which also starts
    in a document with a smaller id. ``kept`` has the other bytes of the UTF-8
    text, as binary because a cut can go through a character; ``removed`` lists
    the spans that went, as byte positions. Texts are compared as they came,
    not as they are left.

    A null text counts as empty. Rows with the same id never take anything from
    each other. Rows without an id come after all others. Ids are integers. A
    column that has the name of a new one is replaced.
    """
    if depth < ANCHOR:
        raise ValueError(f"depth is at least {ANCHOR}")
    new = ["kept", "n_bytes", "n_removed", "removed"]
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    seen = settle(docs.groupBy(order.alias("__id")).agg(
        F.min(F.xxhash64(text)).alias("low"), F.max(F.xxhash64(text)).alias("high"),
        F.sum(F.octet_length(text)).alias("bytes")), "ids")
    buckets = ceil((seen.agg(F.sum("bytes")).first()[0] or 0) / IN_BUCKET) or 1
    # Different texts under one id are told apart by a mark.
    unclear = seen.where("low != high").select("__id", F.lit(True).alias("__unclear"))
    held = without(docs, new).withColumn("__id", order)
    if unclear.isEmpty():
        held = held.withColumn("__mark", F.lit(0).cast("long"))
    else:
        held = held.join(unclear, "__id", "left") \
            .withColumn("__mark", F.when(F.col("__unclear"), F.xxhash64(text)).otherwise(0)).drop("__unclear")
    spans = cut_into_pieces(held.select("__id", "__mark", F.col(text).cast("binary")), depth, buckets) \
        .groupBy("bucket").applyInArrow(repeated_spans(depth), "__id long, __mark long, start long, end long") \
        .groupBy("__id", "__mark").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
    small = map_texts(held, text, "__packed binary", packer).drop(text)
    return cut_out(small.join(spans, ["__id", "__mark"], "left"), without(docs, new).schema, text)


def packer() -> Work:
    """Texts travel compressed to the join with their spans."""
    press = zstandard.ZstdCompressor(level=5)
    return lambda texts: [[None if t is None else press.compress(t.encode("utf-8", "surrogatepass")) for t in texts]]


def cut_out(docs: DataFrame, own: T.StructType, text: str) -> DataFrame:
    """Take the bytes in ``__spans`` out of each text; ``own`` are the columns to return before the new ones."""
    schema = T.StructType(own.fields + T.StructType.fromDDL(
        "kept binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>").fields)
    others = [c for c in own.names if c != text]
    at = own.names.index(text)

    def cut(packed_text: bytes | None, spans: list[dict[str, int]] | None) -> tuple:
        data = b"" if packed_text is None else zstandard.ZstdDecompressor().decompress(packed_text)
        gone: list[dict[str, int]] = []
        for s in sorted(spans or [], key=lambda s: s["start"]):
            if gone and s["start"] <= gone[-1]["end"]:
                gone[-1]["end"] = max(gone[-1]["end"], s["end"])
            else:
                gone.append(s)
        edges = [0, *(x for s in gone for x in (s["start"], s["end"])), len(data)]
        return (None if packed_text is None else data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])),
                len(data), sum(s["end"] - s["start"] for s in gone), gone)

    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(),
             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(map(cut, batch.column(len(others)).to_pylist(), batch.column(len(others) + 1).to_pylist()))
            made = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            columns = batch.columns[:len(others)]
            columns.insert(at, made[0].cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns + made[1:], names=schema.names)

    return docs.select(*others, "__packed", "__spans").mapInArrow(run, schema)
