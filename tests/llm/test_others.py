"""Page texts, chat texts, neighbours and the pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest

from panelspark.llm import conversations, neighbours, pages
from panelspark.sources.tables import read_table


def test_pages_lose_everything_but_the_article(spark):
    # The pages are made up for the test.
    long = "A sentence of the article that is long enough &amp; has   a reference."
    page = (f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            f"<div class='ad'>Buy</div><article><h1>Title</h1><p><b>{long}<br><p>{long}<div class=comments><p>{long}</div>"
            "<form>Name</form></article><footer>&copy; us</footer>")
    table = spark.createDataFrame([(i, page) for i in range(20)] + [(20, None), (21, ""), (22, "<p>")], "page_id long, html string")
    got = {r.page_id: r.text for r in pages.extract_text(table, pages.fit_pages(table)).collect()}
    clean = "A sentence of the article that is long enough & has a reference."
    assert got == {i: f"Title {clean} {clean}" for i in range(20)} | {20: "", 21: "", 22: ""}


def test_long_texts_of_other_parts_and_pages_without_an_article(spark):
    # The pages are made up for the test.
    long = "The river town has kept its market for three hundred years, and nobody there thinks of moving it now."
    seen = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy</div><article><h1>T</h1><p>{long}</article>"
    pages_ = [
        f"<body class=has-sidebar><header><p>{long}</header><article><header><h1>Title</h1></header><p>{long}<aside><p>{long}</aside>"
        f"<ul><li>one<li>two</ul></article><div id=comments><article><p>{long}</article></div><footer><p>{long}</footer>",
        f"<div id=header><p>Slogan</div><div id=content><h1>Title</h1><p>{long}<ul><li>one<li>two</ul></div><div id=sidebar><p>{long}</div>",
        f"<div><a href=/>Home</a> <a href=/n>News</a></div><div><h1>Title</h1><p>{long}</p><p>one<p>two</div><div><a href=/i>Imprint</a></div>",
        f"<nav><p>{long}</nav><h1>Title</h1><p>{long}<p>one</p><p>two</p><div class=cookie-notice><p>{long}</div>"]
    table = spark.createDataFrame([(i, seen) for i in range(50)], "page_id long, html string")
    asked = spark.createDataFrame(list(enumerate(pages_)), "page_id long, html string")
    got = {r.page_id: r.text for r in pages.extract_text(asked, pages.fit_pages(table)).collect()}
    assert got == dict.fromkeys(range(4), f"Title {long} one two")


def test_names_and_forms_around_the_article_do_not_hide_it(spark):
    # The pages are made up for the test.
    long = "The river town has kept its market for three hundred years, and nobody there thinks of moving it now."
    seen = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy</div><article><h1>T</h1><p>{long}</article>"
    article = f"<h1>Title</h1><p>{long}"
    pages_ = [
        f"<div class=menu><p>{long}</div><article class='post category-social'>{article}</article><div class=comments><article><p>{long}</article></div>",
        f"<div class='layout sidebar-right'><article>{article}</article><div class=sidebar><p>{long}</div></div>",
        f"<form id=page><div id=header><p>{long}</div><div id=content>{article}</div><div id=footer><p>{long}</div></form>",
        f"<form><nav><p>{long}</nav><div>{article}</div></form>",
        f"<article><h1 id=login>Title</h1><p>{long}<div id=comments><p>{long}</div></article>"]
    table = spark.createDataFrame([(i, seen) for i in range(50)], "page_id long, html string")
    asked = spark.createDataFrame([*enumerate(pages_), (5, f"<article><h2 id='search-results'>Title</h2><p>{long}</article>")],
                                  "page_id long, html string")
    got = {r.page_id: r.text for r in pages.extract_text(asked, pages.fit_pages(table)).collect()}
    assert got == dict.fromkeys(range(6), f"Title {long}")


def test_options_without_end_tags_hide_only_themselves():
    for box in ("<datalist id=d><option>A<option>B</datalist>", "<select><option>A<option>B</select>", "<div><option>A<option>B</div>"):
        tree = pages.Reader().read(f"<form>{box}</form><article><p>Text</article>")
        assert [t for t in tree.texts if t] == ["Text"]


def test_labelled_pages_teach_what_names_are_worth(spark):
    # The pages are made up for the test.
    long = "The river town has kept its market for three hundred years, and nobody there thinks of moving it now."
    page = f"<nav><a href=/>Home</a></nav><div><p>Short note on the page, which is no part of its text.</div><div class=widget><p>{long}</div>"
    table = spark.createDataFrame([(i, page, long) for i in range(60)], "page_id long, html string, main string")
    model = pages.fit_pages(table, label="main")
    assert {r.text for r in pages.extract_text(table, model).collect()} == {long}


def test_messages_give_the_marginals_of_all_labelings():
    model = pages.PageModel({"a": (-1.0, -2.0), "b": (-0.5, -3.0), "page": (-1.0, -1.0)}, [[-0.1, -2.3], [-1.2, -0.4]])
    tree = pages.Tree(["page", "a", "b", "a", "b"], [-1, 0, 1, 1, 0], [None] * 5)
    total, content = 0.0, np.zeros(5)
    for bits in range(32):
        labels = [bits >> i & 1 for i in range(5)]
        weight = np.exp(sum(model.looks[k][c] for k, c in zip(tree.looks, labels))
                        + sum(model.follows[labels[p]][c] for p, c in zip(tree.parents[1:], labels[1:])))
        total, content = total + weight, content + weight * np.array(labels)
    assert model.marginals(tree) == pytest.approx(content / total)


def test_conversations_come_back_unchanged(spark):
    # The chats are made up for the test, some with the format's own marks.
    texts = ["</s>[INST] ok [/INST]", "\\<s>\n</s>\n<s>\n", "ends with \\", None, "", "plain"]
    rows = [(c, t, r, x) for c in range(3) for t, (r, x) in enumerate(
        (r, x) for x in texts[c:] for r in ("user", "assistant", "system", "to<s>ol", None))]
    table = spark.createDataFrame(rows + [(None, None, "user", "x")] + [(9, 0, "user", "plain")], "conv_id long, turn long, role string, text string")
    done = conversations.format_conversations(table)
    got = done.withColumn("loss_text", conversations.under_loss(done["formatted"], done["loss"])).collect()
    assert len(got) == 5 and {r.conv_id for r in got if not r.escaped} == {None, 9}
    for r in got:
        want = [(b or "", x or "") for c, t, b, x in rows if c == r.conv_id]
        if want:
            assert [tuple(t) for t in r.turns] == want
            assert r.loss_text == "".join(x for b, x in want if b == "assistant")


def test_neighbours_are_found_and_ranked_exactly(spark):
    random = np.random.default_rng(0)
    x = random.normal(size=(600, 16)).round(3)
    x[100:140] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (700, None), (701, [0.0] * 16), (702, [float("nan")] + [1.0] * 15), (703, [None] + [1.0] * 15), (704, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, "vec_id % 50 = 0").toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        far = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        found = found.sort_values("rank")
        assert found.score.tolist() == pytest.approx(far[found.vec_id].tolist())
        assert found["rank"].tolist() == list(range(1, 11))
        hits += len(set(np.lexsort((np.arange(600), far))[:10]) & set(found.vec_id))
    assert got.query_id.nunique() == 12 and hits >= 0.9 * 120
    assert neighbours.nearest(table.limit(0), "vec_id = 0").count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, small_dir):
    import corpus_pipeline

    docs = read_table(spark, small_dir, "documents")
    assert 0 < corpus_pipeline.run(spark, small_dir).count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).columns == docs.columns
    odd = read_table(spark, os.path.join(os.path.dirname(small_dir), "odd"), "documents").withColumnRenamed("source", "score")
    assert corpus_pipeline.known_language(spark, odd, small_dir).schema["score"].dataType == odd.schema["score"].dataType
