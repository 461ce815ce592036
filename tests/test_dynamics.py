"""Instrument depth, orders of integration and cointegration against plain numpy on small panels."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from panelspark.panel import Panel
from panelspark.plans.dynamics import chosen_lags, cointegration_tests, gmm_by_depth, integration_orders

PANEL = Panel("country", "year")


def fit(x, y):
    """Coefficients, t values and the sum of squared errors."""
    b = np.linalg.lstsq(x, y, rcond=None)[0]
    rss = ((y - x @ b) ** 2).sum()
    return b, b / np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - x.shape[1])), rss


def panel(spark, rows, columns):
    return spark.createDataFrame(rows, "country string, year int, " + ", ".join(f"{c} double" for c in columns))


def dense_gmm(data, depth):
    """Both steps from one big instrument table, equation by equation. ``data`` has (country, year) -> (y, x)."""
    names, years = sorted({c for c, _ in data}), sorted({t for _, t in data})
    rows = []
    for c in names:
        def get(t, i=0, c=c):
            return data.get((c, t), (None, None))[i]
        for t in years:
            y, lag, far, x, before = get(t), get(t - 1), get(t - 2), get(t, 1), get(t - 1, 1)
            if None not in (y, lag, far, x, before):
                z = {("d", t, k): get(t - k) for k in range(2, depth + 1) if get(t - k) is not None} | {"x": x - before}
                rows.append((c, "d", t, y - lag, [lag - far, x - before, 0.0], z))
            if None not in (y, lag, x):
                z = {"x": x, "one": 1.0} | ({("l", t): lag - far} if far is not None else {})
                rows.append((c, "l", t, y, [lag, x, 1.0], z))
    keys = sorted({k for r in rows for k in r[5]}, key=str)
    z = np.array([[r[5].get(k, 0.0) for k in keys] for r in rows])
    z = z[:, np.abs(z).sum(axis=0) > 0]
    y, x = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    h = np.zeros((len(rows), len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i == j:
                h[i, j] = 2 if a[1] == "d" else 1
            elif a[0] == b[0] and a[1] == b[1] == "d" and abs(a[2] - b[2]) == 1:
                h[i, j] = -1
    zx, zy = z.T @ x, z.T @ y

    def solve(w):
        return np.linalg.solve(zx.T @ w @ zx, zx.T @ w @ zy)

    one = solve(np.linalg.inv(z.T @ h @ z))
    own = np.array([sum(z[i] * (y - x @ one)[i] for i, r in enumerate(rows) if r[0] == c) for c in names])
    w = np.linalg.inv(own.T @ own)
    two = solve(w)
    g = zy - zx @ two
    return one, two, z.shape[1], g @ w @ g


def test_gmm_equals_dense_instruments_at_every_depth(spark):
    random = np.random.default_rng(6)
    data = {}
    for c in range(60):
        y, effect = 0.0, random.normal()
        for t in range(2000, 2007):
            x = float(random.normal())
            y = 0.5 * y + x + effect + random.normal()
            if (c * 7 + t) % 11:
                data[f"c{c}", t] = (float(y), x)
    rows = [(c, t, y, x) for (c, t), (y, x) in data.items()]
    got = gmm_by_depth(panel(spark, rows + [("c0", 2001, *data["c0", 2001])], ["y", "x"]), PANEL, "y", ["x"], (3, 99))
    for depth in (3, 99):
        one, two, n, hansen = dense_gmm(data, depth)
        own = [r for r in got if r[0] == depth]
        assert [r[1] for r in own] == ["y_lag1", "x", "(Intercept)"] and {r[4] for r in own} == {n}
        np.testing.assert_allclose([r[2] for r in own], one, rtol=1e-6)
        np.testing.assert_allclose([r[3] for r in own], two, rtol=1e-6)
        assert own[0][5] == pytest.approx(hansen, rel=1e-6)


def test_lag_orders_equal_separate_fits():
    random = np.random.default_rng(7)
    y = np.cumsum(random.normal(size=(6, 30)), axis=1)
    y[:, 12] = np.nan
    y[5] = np.where(np.isnan(y[5]), np.nan, 3.0)
    t, k, n = chosen_lags(y)
    for s in range(5):
        d = np.append(np.nan, np.diff(y[s]))
        use = [i for i in range(6, 30) if np.isfinite(y[s, i - 6:i + 1]).all()]
        fits = []
        for lags in range(6):
            x = np.array([[1, y[s, i - 1], *(d[i - j] for j in range(1, lags + 1))] for i in use])
            _, own, rss = fit(x, d[use])
            fits.append((len(use) * np.log(rss / len(use)) + 2 * (lags + 2), lags, own[1]))
        assert (n, k[s], t[s]) == (len(use), min(fits)[1], pytest.approx(min(fits)[2]))
    assert np.isnan(t[5])


def test_random_walks_are_rarely_called_stationary(spark):
    random = np.random.default_rng(8)
    names = [f"v{i}" for i in range(60)]
    walks = np.cumsum(random.normal(size=(12, 26, 60)), axis=1)
    steady = random.normal(size=(12, 26, 1))
    rows = [(f"c{c}", 2000 + t, *map(float, walks[c, t]), float(steady[c, t, 0]))
            for c in range(12) for t in range(26) if (c, t) != (3, 4)]
    got = integration_orders(panel(spark, rows, [*names, "steady"]), PANEL, [*names, "steady"]).collect()
    chances = np.array([r.p_value for r in got if r.form == "level" and r.variable != "steady"])
    assert (chances < 0.05).mean() < 0.15 and 0.35 < chances.mean() < 0.65
    assert {r.integration_order for r in got if r.variable == "steady"} == {0}


def test_cointegration_statistics_equal_separate_fits(spark):
    random = np.random.default_rng(9)
    rows, data = [], {}
    for c in range(5):
        x = np.cumsum(random.normal(size=(20, 2)), axis=0)
        y = x @ [1.0, -0.5] + random.normal(size=20) + c
        data[c] = np.column_stack([y, x])
        rows += [(f"c{c}", 2000 + t, *map(float, data[c][t])) for t in range(20)]
    rows += [("short", 2000, 1.0, 2.0, 3.0), ("c0", 2030, None, 1.0, 1.0)]

    def moves(e):
        d = np.diff(e)
        return np.column_stack([e[2:-1], d[1:-1], d[:-2]]), d[2:]

    residuals, west = [], []
    for s in data.values():
        x = np.column_stack([np.ones(20), s[:, 1:]])
        residuals.append(s[:, 0] - x @ fit(x, s[:, 0])[0])
        d = np.diff(s, axis=0)
        west.append(fit(np.column_stack([np.ones(19), s[:-1], d[:, 1:]]), d[:, 0])[1][1])
    pedroni = sum(fit(*moves(e))[1][0] for e in residuals) / np.sqrt(5)
    centred = [s - s.mean(axis=0) for s in data.values()]
    every = np.concatenate(centred)
    slopes = fit(every[:, 1:], every[:, 0])[0]
    parts = [moves(s[:, 0] - s[:, 1:] @ slopes) for s in centred]
    kao = fit(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))[1][0]
    got = {r.test: (r.statistic, r.n_entities) for r in
           cointegration_tests(panel(spark, rows, ["y", "a", "b"]), PANEL, "y", ["a", "b"]).collect()}
    assert got == {"pedroni": (pytest.approx(pedroni), 5), "kao": (pytest.approx(kao), 5),
                   "westerlund": (pytest.approx(np.mean(west)), 5)}
