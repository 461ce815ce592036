"""Audits of the panel build on small tables made here."""

from __future__ import annotations

import os

import pytest

from panelspark.plans import audit, cleaning


def test_attrition_names_the_first_reason_and_the_other_spelling(spark):
    span = range(1993, 2020)
    merged = [(c, y) for c in ("Kept", " kept\t", "World", "Short", "Apart", "Alone") for y in (span if c != "Apart" else [2022])]
    ineq = [(c, y) for c in ("Kept", "World", "Apart", "Lost") for y in span] + [("Short", 1999)] * 30 + [("Alone", 1960)]
    keys = "country string, year int"
    got = audit.attrition(
        spark.createDataFrame(merged, keys), spark.createDataFrame(ineq, keys),
        spark.createDataFrame([("World",), ("World",)], "name string"),
        spark.createDataFrame([("Lost", "KEPT")], "alias string, canonical string")).collect()
    assert {r.country: (r.indicator_years, r.inequality_years, r.fate, r.other_spelling) for r in got} == {
        "Kept": (27, 27, "kept", " kept\t"), " kept\t": (27, 0, "no_inequality", "Kept"), "Lost": (0, 27, "no_indicators", " kept\t"),
        "World": (27, 27, "excluded", None), "Short": (27, 1, "short_inequality", None),
        "Apart": (1, 27, "no_common_year", None), "Alone": (27, 0, "no_inequality", None)}


def test_gap_report_counts_every_cell_once(spark):
    cols = cleaning.MEASURES
    rows = [("a", 2000, 1.0, None), ("a", 2000, None, None), ("a", 2003, 2.0, float("nan")), ("b", 2005, None, None)]
    df = spark.createDataFrame([(c, y, x, z, *[1.0] * (len(cols) - 2)) for c, y, x, z in rows],
                               "country string, year int, " + ", ".join(f"{c} double" for c in cols))
    got = {r.variable: tuple(r)[1:] for r in audit.gap_report(df).collect()}
    assert got[cols[0]] == (12, 2, 2, 2, 6, 0) and got[cols[1]] == (12, 0, 0, 0, 0, 12)
    assert got[cols[2]] == (12, 3, 2, 7, 0, 0)


def test_release_diff_of_a_panel_with_itself_and_with_changes(spark, small_dir):
    panel = spark.read.parquet(os.path.join(small_dir, "study_panel.parquet"))
    n = panel.count()
    for r in audit.release_diff(panel, panel.union(panel.limit(5))).collect():
        assert (r.n_both, r.n_only_old, r.n_only_new, r.n_changed) == (n, 0, 0, 0)
    new = panel.where("year > 1996").selectExpr("* except (co2)", "if(year = 2000, co2 + 2, co2) as co2")
    got = {r.variable: r for r in audit.release_diff(panel, new).collect()}
    assert got["co2"].n_changed == panel.where("year = 2000").count() and got["co2"].max_abs_diff == pytest.approx(2)
    assert got["urban"].n_changed == 0 and got["urban"].n_only_old == panel.where("year = 1996").count()
