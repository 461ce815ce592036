"""Edges of the statistics: null and constant columns, tiny p-values, short panels, very different units."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.functions.distributions import betainc, gammaincc
from panelspark.operators.describe import boxplot_stats, describe, jarque_bera, kernel_density, round_breaks, scatter_matrix_bins
from panelspark.operators.linalg import grouped_ols
from panelspark.plans import cleaning


def test_scatter_bins_skip_rows_with_a_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 5.0), (None, 3.0)], "a double, b double")
    got = {(r.var_x, r.bin_x, r.bin_y): r.n for r in scatter_matrix_bins(df, ["a", "b"], bins=2).collect()}
    assert got == {("a", 1, 1): 1, ("a", 2, 2): 1, ("b", 1, 1): 1, ("b", 2, 2): 1}


def test_columns_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(float(i), None) for i in range(9)], "a double, b double")
    for job in (describe, jarque_bera, boxplot_stats):
        assert {r["variable"]: r["n"] for r in job(df, ["a", "b"]).collect()} == {"a": 9, "b": 0}


def test_groups_without_a_complete_row_are_too_short(spark):
    df = spark.createDataFrame([("x", float(i), i * 2.0 + i % 2) for i in range(9)] + [("y", None, 1.0)], "g string, a double, b double")
    assert {(r.g, r.status) for r in grouped_ols(df, ["g"], "b", ["a"]).collect()} == {("x", "ok"), ("y", "too_short")}


def test_density_counts_values_far_away(spark):
    x = [0.0, 0.1, 0.2, 0.3, 1000.0]
    df = spark.createDataFrame([("g", v) for v in x], "g string, x double")
    rows = kernel_density(df, "x", ["g"]).collect()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    h = 0.9 * min(np.std(x, ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
    want = [np.mean(np.exp(-0.5 * ((r.x - np.array(x)) / h) ** 2)) / h / math.sqrt(2 * math.pi) for r in rows]
    assert [r.density for r in rows] == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_round_breaks_cover_the_values():
    for low, high, bins in ((22.3, 61.2, 9), (-1e-9, 3e-9, 4), (5, 5, 3), (0, 0, 1)):
        edges = round_breaks(low, high, bins)
        assert edges[0] <= low <= high <= edges[-1] and len(set(np.diff(edges).round(12))) == 1


def test_distribution_functions_equal_numerical_integrals():
    for a, b, x in ((2.5, 3, 0.3), (50, 40, 0.55), (30, 2, 0.9)):
        t = (np.arange(200_000) + 0.5) / 200_000 * x
        area = (t ** (a - 1) * (1 - t) ** (b - 1)).sum() * x / 200_000
        assert betainc(a, b, x) == pytest.approx(area / math.exp(math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)), rel=1e-6)
    for k, x in ((1, 0.5), (4, 9.0), (30, 22.0)):  # sums of the Poisson distribution
        want = sum(math.exp(-x + i * math.log(x) - math.lgamma(i + 1)) for i in range(k))
        assert gammaincc(k, x) == pytest.approx(want, rel=1e-12)


def test_panel_is_written_with_its_gaps_filled(spark, small_dir, tmp_path):
    panel = cleaning.build_income_panel(spark, small_dir, str(tmp_path))
    assert panel.count() == panel.select("country", "year").distinct().count() > 0
    assert panel.where(" or ".join(f"{c} is null" for c in cleaning.MEASURES)).count() == 0
    written = [f for run in tmp_path.iterdir() for f in run.glob("part-*.csv")]
    assert written and written[0].read_text().startswith("country,year,co2,")
    cleaning.build_income_panel(spark, small_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 2
