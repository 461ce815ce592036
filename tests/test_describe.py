"""The descriptive table against numpy on small rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelspark.functions.distributions import t_two_sided
from panelspark.operators.describe import correlation_test, describe


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(8)
    a = rng.gamma(2.0, 3.0, size=57)
    b = np.round(rng.normal(size=40), 1)   # many ties
    rows = [(float(x), float(y) if i < len(b) else None) for i, (x, y) in
            enumerate(zip(a, np.concatenate([b, np.zeros(len(a) - len(b))])))]
    rows.append((float("nan"), None))      # an odd row: NaN counts as missing
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r["variable"]: r for r in describe(df, ["a", "b"]).collect()}
    for name, x in [("a", a), ("b", b)]:
        r = got[name]
        n = len(x)
        g = math.floor(0.1 * n)
        s = np.sort(x)
        m2 = np.mean((x - x.mean()) ** 2)
        m3 = np.mean((x - x.mean()) ** 3)
        m4 = np.mean((x - x.mean()) ** 4)
        med = float(np.median(x))
        assert r["n"] == n
        assert r["mean"] == pytest.approx(x.mean(), rel=1e-12)
        assert r["sd"] == pytest.approx(x.std(ddof=1), rel=1e-10)
        assert r["median"] == pytest.approx(med, abs=1e-12)
        assert r["trimmed"] == pytest.approx(s[g:n - g].mean(), rel=1e-12)
        assert r["mad"] == pytest.approx(1.4826 * np.median(np.abs(x - med)), rel=1e-12)
        assert r["range"] == pytest.approx(s[-1] - s[0], rel=1e-12)
        assert r["skew"] == pytest.approx(m3 / m2 ** 1.5 * ((n - 1) / n) ** 1.5, rel=1e-9)
        assert r["kurtosis"] == pytest.approx(m4 / m2 ** 2 * ((n - 1) / n) ** 2 - 3, rel=1e-9)
        assert r["se"] == pytest.approx(x.std(ddof=1) / math.sqrt(n), rel=1e-10)


def test_correlations_of_columns_with_gaps_and_of_an_empty_table(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(60, 4)) + 1e6
    x[:, 1] += x[:, 0] - 1e6
    x[:, 3] = 5.0
    x[random.random(x.shape) < 0.2] = np.nan
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    got = {(r.var1, r.var2): r for r in correlation_test(df, list("abcd")).collect()}
    assert len(got) == 16
    for i, j in ((0, 1), (1, 0), (0, 2), (2, 1)):
        both = np.isfinite(x[:, i] + x[:, j])
        r = got["abcd"[i], "abcd"[j]]
        expected = np.corrcoef(x[both, i], x[both, j])[0, 1]
        assert r.n == both.sum() and r.r == pytest.approx(expected, rel=1e-7)
        assert r.p == pytest.approx(t_two_sided(expected * np.sqrt((r.n - 2) / (1 - expected**2)), r.n - 2), rel=1e-5)
    assert got["a", "a"].r == 1 and got["a", "a"].p is None
    assert got["d", "d"].r is None and got["a", "d"].r is None
    empty = correlation_test(df.limit(0), ["a", "b"]).collect()
    assert len(empty) == 4 and {(r.n, r.r, r.p) for r in empty} == {(0, None, None)}
