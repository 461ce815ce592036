"""Repeated passages, fill-in-middle texts and source differences against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelspark.llm import divergence, middles, queries, repeats

LAST = 2**63 - 1
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeats(rows, depth=50):
    """For every row: bytes, removed bytes, spans and what is left."""
    first = {}
    data = [(LAST if i is None else i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for k in range(len(b) - depth + 1):
            first[b[k:k + depth]] = min(first.get(b[k:k + depth], i), i)
    out = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - depth + 1):
            if first[b[k:k + depth]] < i:
                gone[k:k + depth] = b"\1" * depth
        spans = [{"start": m.start(), "end": m.end()} for m in re.finditer(b"\1+", gone)]
        out.append((i, b, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


@pytest.fixture
def passages():
    draw = random.Random(1)
    base = "".join(draw.choice("abc dé") for _ in range(3000))
    return [(5, base), (3, base[100:700]), (9, base[:49]), (None, base[500:900]), (None, "=" * 300),
            (7, "=" * 120 + "x" + "=" * 60), (2, "-" * 70), (2, base[650:760]), (2, "-" * 70), (4, None), (6, ""),
            (8, base), (10, "q" + base[1:]), (12, base[1000:1050]), (13, base[1000:1049] + "#"),
            (11, base[200:260] + base[900:960])]


@pytest.mark.parametrize("in_bucket", [3_000_000, 300])
def test_removed_passages_equal_a_scan_of_all_windows(spark, passages, monkeypatch, in_bucket):
    monkeypatch.setattr(repeats, "IN_BUCKET", in_bucket)
    docs = spark.createDataFrame(passages, "doc_id long, text string").withColumn("Kept", F.lit(1)).repartition(3)
    got = [(LAST if r.doc_id is None else r.doc_id, (r.text or "").encode(), r.n_bytes, r.n_removed,
            [s.asDict() for s in r.removed], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(without_repeats(passages), key=str)


def test_digests_of_repeats_and_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    want = sorted((i, n, gone, len(spans), hashlib.sha256(kept).hexdigest())
                  for i, _, n, gone, spans, kept in without_repeats([tuple(r) for r in docs.collect()]))
    got = queries.documents_without_repeats(spark, odd_dir)
    assert sorted((LAST if r[0] is None else r[0], *r[1:5]) for r in got.collect()) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_middles_equal_a_cut_by_lines(spark, odd_dir):
    odd = [(1, "a\n" * 50_000 + "end"), (2, "x" * 300_000), (3, None), (None, "a\nb"), (5, "\r\n x\n\n\n"),
           (6, "$1 \\ <P>"), (7, "😀\n😀b"), (8, "$1\\\n$2\n"), (8, "$1\\\n$2\n"), (9, "")]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame(odd, "doc_id long, text string")).withColumn("Form", F.lit("other"))
    forms = Counter()
    for r in middles.move_middles(docs).withColumn("back", middles.restore(F.col("output"), F.col("form"))).collect():
        text = r.text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.n_units, r.form, r.output, r.back) == (len(lines), form, want, text)
        assert (r.prefix, r.middle, r.suffix) == ((None,) * 3 if form == "plain" else (p, m, s))
        forms[form] += 1
    assert len(forms) == 3
    assert middles.move_middles(docs.limit(0)).count() == 0


def test_marks_and_rates_can_be_chosen(spark):
    docs = spark.createDataFrame([(i, "one two three") for i in range(40)], "doc_id long, text string")
    marks = middles.Marks("$pre|", "$suf|", "$mid|")
    done = middles.move_middles(docs, rate=50, suffix_first=0, unit=r"\S+\s*", marks=marks) \
        .withColumn("back", middles.restore(F.col("output"), F.col("form"), marks)).collect()
    assert {r.form for r in done} == {"plain", "psm"} and {r.back for r in done} == {"one two three"}
    assert {r.n_units for r in done} == {3}


def differences(rows, least, top=10):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ([x or "" for x in r] for r in rows):
        groups.add((lang, source))
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

    def ranked(values, lang, source, part, most):
        order = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:most]
        out.extend((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order))

    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for own, s in groups if own == lang]
        p = {s: shares(counts[lang, s], kept) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()), kept)
        for s in sources:
            ranked([(o, sum((p[s][t] - p[o][t])**2 // (p[s][t] + p[o][t]) for t in kept)) for o in sources if o != s],
                   lang, s, "pair", None)
            ranked([(t, (p[s][t] - q[t])**2 // (p[s][t] + q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]],
                   lang, s, "term", top)
    return sorted(out)


@pytest.mark.parametrize("small, cells", [(20_000, 4_000_000), (2, 5)])
def test_source_differences_equal_exact_counts(spark, monkeypatch, small, cells):
    monkeypatch.setattr(divergence, "SMALL", small)
    monkeypatch.setattr(divergence, "CELLS", cells)
    long = "x" * 40
    rows = [(f"a b The the {long}y {long}", "en", "s1"), (f"{long} {long}y abcdefgh abcdefghi", "en", "s2"), (None, "en", "s3"),
            ("Ä b", None, None), ("b", None, "q"), ("", "fr", "z"), ("1 2", "fr", "y"), ("abcdefgh abcdefghi", "en", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, divergence.source_divergence(docs, least_docs=1).collect())) == differences(rows, 1)


def test_source_differences_of_odd_documents_and_none(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("text", "lang", "source")
    want = differences([tuple(r) for r in docs.collect()], 10)
    assert sorted(map(tuple, queries.source_differences(spark, odd_dir).collect())) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0
