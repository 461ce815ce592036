"""Operators over document texts against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelspark.llm import decontaminate, language, near_copies, pieces, pseudonyms, quality, secrets
from panelspark.llm.queries import default_pieces

ODD = [None, "", " \n\t", "!?", "x", "Ä " * 5000]


def table(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def prose(seed, words, vocabulary="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(vocabulary, k=3)) for _ in range(words))


def test_near_copies_equal_all_pairs(spark):
    base = prose(1, 200).split()
    texts = [*ODD, *(" ".join(base[:i] + ["new"] * (i % 7) + base[i:]) for i in range(0, 60, 3)),
             " ".join(base).upper(), "one two three", "One  two\nthree", *(prose(s, 80) for s in range(9)), prose(3, 80)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table(spark, texts)).collect()}
    words = [(t or "").encode().translate(near_copies.LOWER).split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_long_regular_words_stay_apart():
    word = "z" * 64 + "".join("ab"[i.bit_count() % 2] for i in range(2048))  # made up: a and b in the Thue-Morse order
    assert near_copies.shingles(word) != near_copies.shingles(word.translate(str.maketrans("ab", "ba")))


def test_groups_larger_than_a_task_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "IN_GROUP", 5)
    base = prose(2, 300).split()
    texts = [" ".join(base[:9 * i] + ["other"] + base[9 * i:]) for i in range(30)]
    got = near_copies.near_copies(table(spark, texts)).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_groups_stay_whole_when_rows_arrive_in_another_order_each_time(spark, monkeypatch):
    compare_groups = near_copies.compare_groups

    def in_any_order(percent):
        compare = compare_groups(percent)
        return lambda group: compare(group.take(random.SystemRandom().sample(range(len(group)), len(group))))

    monkeypatch.setattr(near_copies, "compare_groups", in_any_order)
    start = [f"w{i}" for i in range(60)]
    texts = [" ".join(start[:i] + [f"x{i}"] + start[i + 1:]) for i in range(60)]  # made up: one word differs
    got = near_copies.near_copies(table(spark, texts)).select("component_id").distinct().collect()
    assert [r.component_id for r in got] == [0]


def test_keeping_one_of_each_group_keeps_other_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(3, "a b c", 1), (2, "A b c", 2), (None, "a b c", 3), (7, None, 4)],
                                 "doc_id long, text string, n_shingles int")
    assert sorted(r.n_shingles for r in near_copies.keep_one(docs).collect()) == [2, 3, 4]


def test_benchmark_words_equal_a_scan_for_every_window(spark):
    items = [prose(5, 30, "ab"), prose(6, 12), "short item", None, "...", prose(5, 30, "ab")]
    texts = [*ODD, *items, items[0][7:90] + " and " + items[1], "a SHORT, item!", prose(7, 400, "ab"), "short it em"]
    asked = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)], "item_id string, text string")
    windows = {}
    for i, t in enumerate(items):
        w = decontaminate.words_of(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = decontaminate.words_of(t), set(), set()
        for k in range(len(w)):
            for n in {len(x) for x in windows}:
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, min(k + n, len(w))))
                    found |= windows[tuple(w[k:k + n])]
        want[i] = len(w), len(hit), sorted(found)
    for block in (16_000_000, 100):
        got = decontaminate.benchmark_matches(table(spark, texts), asked, block_chars=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.matched_items) for r in got} == want
    kept = decontaminate.drop_contaminated(table(spark, texts).withColumn("matches", F.lit("own")), asked)
    assert {(r.doc_id, r.matches) for r in kept.collect()} == {(i, "own") for i, w in want.items() if not w[1]}
    named = table(spark, texts).withColumn("more", F.lit("own")).withColumn("words_again", F.lit(1))
    kept = decontaminate.drop_contaminated(named, asked, block_chars=100)
    assert kept.columns == named.columns
    assert {(r.doc_id, r.more, r.words_again) for r in kept.collect()} == {(i, "own", 1) for i, w in want.items() if not w[1]}


def test_secrets_equal_the_regular_expressions(spark):
    # All credentials are made up for the test.
    texts = [*ODD, "é token=token:abcdefg passwd = 'xy' API_KEY:\"abc=def/12\"", "AKIA" + "A1" * 8 + " AKIAB",
             "0123456789abcdef" * 2 + "g" + "f" * 23, "secret: aaaaaa" * 3, "-----BEGIN RSA PRIVATE KEY-----"]
    rules = [("assign", r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        want = [(k, m.start(), m.end()) for k, p, g, n in rules for m in re.finditer(p, t or "") if len(m[g]) >= n]
        assert sorted(s for s in got[i] if s[0] in ("assign", "access", "hex")) == sorted(want)
    assert [s[0] for s in got[len(texts) - 1]] == ["private_key"]


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Names, numbers and addresses are made up for the test.
    text = "4111111111111111 4111-1111-1111-1111 +1 (017) 555-7713 1984-02-29 97.51.17.173 a.b@c.example 1984-02-31"
    rows = pseudonyms.pseudonymise(table(spark, [text, None, "", text + ".", "plain"]), "key").orderBy("doc_id").collect()
    new = rows[0].text
    assert rows[3].text == new + "." and [r.text for r in rows[1:3]] == [None, ""] and rows[4].n_replaced == 0
    old, parts = text.split(), new.split()
    assert parts[1].replace("-", "") == parts[0] and parts[-1] == old[-1]
    assert [re.sub(r"\d", "9", p) for p in parts[:6]] == [re.sub(r"\d", "9", p) for p in old[:6]]
    assert not set(parts[:1] + parts[3:-1]) & set(old)
    digits = [int(d) for d in parts[0]]
    assert (sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])) % 10 == 0


def test_texts_without_digits_in_a_row_are_searched(spark):
    # Addresses and numbers are made up for the test.
    texts = ["8.8.8.8", "in 1999: 8.8.8.8", " ".join("4111111111111111"), "-".join("4111111111111111")]
    new = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert new[0] != texts[0] and new[1] == "in 1999: " + new[0]
    assert new[2] != texts[2] and new[2].replace(" ", "-") == new[3]


def test_numbers_next_to_each_other_stay_apart(spark):
    # Numbers and addresses are made up for the test.
    values = ["4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", " ".join("4111111111111111"),
              "41 11 11 11 11 11 11 11", "+1 (826) 555-4081", "+49 151 1234 5678", "190.137.223.204", "1984-02-29"]
    after = ["", " 12/27", " 123", " 7 7"]
    # A German number may go on with two digits, so one before a card in pairs has no certain end.
    pairs = [(v, w) for v in values for w in values if not (v.startswith("+49") and w.startswith("41 "))]
    texts = [*values, *(v + a for v in values[:5] for a in after), *(f"{v} {w}" for v, w in pairs)]
    new = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    alone = dict(zip(values, new))
    assert len({re.sub(" ", "", alone[v]) for v in values[:2] + values[3:5]}) == 1 and not set(new) & set(texts)
    assert new[len(values):] == [*(alone[v] + a for v in values[:5] for a in after),
                                 *(f"{alone[v]} {alone[w]}" for v, w in pairs)]


def test_mail_addresses_in_any_script_and_dates_in_their_notation(spark):
    # Names and addresses are made up for the test.
    mails = ["josé@example.es", "jörg.müller@example.de", "иван@пример.рф", "a@exämple.com", "e\u0301va@example.fr"]
    texts = [*(f"<{m}>," for m in mails), "25/12/2020", "12/25/2020", "25.12.2020", "2020-12-25", "31/31/2020"]
    new = [r.text for r in pseudonyms.pseudonymise(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert all(re.fullmatch(r"<u[0-9a-f]{12}@s[0-9a-f]{8}\.invalid>,", t) for t in new[:len(mails)])
    day, month = (datetime.strptime(t, f) for t, f in zip(new[5:7], ("%d/%m/%Y", "%m/%d/%Y")))
    assert day == month == datetime.strptime(new[7], "%d.%m.%Y") == datetime.strptime(new[8], "%Y-%m-%d")
    assert new[9] == texts[9]


def test_digits_are_permuted(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert every.select(pseudonyms.permute_digits(F.col("d"), "k", "test").alias("p")).distinct().count() == 1000


def test_pieces_take_the_best_path_and_decode_to_the_text(spark):
    own = default_pieces()
    scores = {i: s for i, s in own.ids.values()}
    for text in ["  two  spaces\n\tand 梦𒀀", "ththth" * 300, "aaaa" * 300, prose(1, 40)]:
        plain = (" " + text).replace(" ", pieces.SPACE)
        best = [0.0] + [float("-inf")] * len(plain)
        for end in range(1, len(best)):
            for start in range(max(0, end - own.longest), end):
                if plain[start:end] in own.ids:
                    best[end] = max(best[end], best[start] + own.ids[plain[start:end]][1])
            if plain[end - 1] not in own.ids:
                best[end] = max(best[end], best[end - 1] + len(plain[end - 1].encode()) * own.byte_score)
        ids = own.search(plain)
        assert sum(scores.get(i, own.byte_score) for i in ids) == pytest.approx(best[-1])
        assert own.decode(ids) == own.decode(own.encode(text)) == text
    rows = pieces.encode_texts(table(spark, ODD), own).orderBy("doc_id").collect()
    assert [r.exact for r in rows] == [False] + [True] * 5 and rows[0].ids == rows[1].ids == []


def test_language_of_held_out_texts(spark):
    kinds = {"xx": "aeiouklm", "yy": "bcdfgaei", "zz": "stuvwxyz", "ww": "äöüßnmei", "vv": "éèêçadlu"}
    rows = [(n, prose(100 * i + n, 30, letters), name) for i, (name, letters) in enumerate(kinds.items()) for n in range(60)]
    docs = spark.createDataFrame(rows + [(1, t, None) for t in ODD], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 40"))
    got = language.identify_language(docs.where("doc_id >= 40"), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.98
    odd = language.identify_language(table(spark, ODD), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd)
    signs = language.identify_language(table(spark, ["²", "½ 5²", "5² m"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in signs] == [True, True, False]
    none = language.fit_languages(docs.limit(0))
    assert language.identify_language(table(spark, ["text"]), none).first().lang_pred == "und"


def test_languages_of_few_texts_with_many_copies_are_learned(spark):
    kinds = {"xx": ("aeiouklm", 400, 1), "yy": ("bcdfgaei", 20, 100), "zz": ("stuvwxyz", 20, 300)}
    rows = [(prose(1000 * i + n, 60, letters), name) for i, (name, (letters, texts, copies)) in enumerate(kinds.items())
            for n in range(texts) for _ in range(copies)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=60)
    asked = spark.createDataFrame([(prose(9000 + n, 40, k[0]), name) for name, k in kinds.items() for n in range(20)],
                                  "text string, lang string")
    got = language.identify_language(asked, model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 57


def test_codewords_differ_in_many_bits():
    code = language.codewords(12)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 10


def test_quality_of_held_out_texts(spark):
    rows = [(n, prose(n, 60) + "." if n % 3 else " ".join([prose(n, 2)] * 30), int(n % 3 > 0)) for n in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 300"))
    got = quality.score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in got) / len(got) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(table(spark, ODD), model).collect())
    assert quality.score_quality(table(spark, ["a"]), quality.fit_quality(docs, docs.limit(0))).count() == 1


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_copies.near_copies(none).count() == 0
    assert decontaminate.benchmark_matches(none, items).count() == 0
    assert decontaminate.benchmark_matches(table(spark, ["x"]), items).first().n_hit == 0
    assert secrets.find_secrets(none).count() == pseudonyms.pseudonymise(none, "k").count() == 0
