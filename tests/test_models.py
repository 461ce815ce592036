"""Least-squares estimators against numpy on a small panel built here."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.operators.linalg import fit_ols, grouped_ols
from panelspark.plans.models import prais_winsten_fit, within_fit


def _panel(spark, seed: int = 5):
    rng = np.random.default_rng(seed)
    rows = []
    for e in range(6):
        effect = rng.normal(scale=3.0)
        for t in range(2000, 2000 + 8 + e):
            x1, x2 = rng.normal(), rng.uniform(-1, 1)
            y = effect + 1.5 * x1 - 2.0 * x2 + rng.normal(scale=0.3)
            rows.append((f"c{e}", t, float(y), float(x1), float(x2)))
    # Odd rows: a null response and a NaN regressor are left out of every fit.
    rows.append(("c0", 1999, None, 0.1, 0.2))
    rows.append(("c1", 1999, 1.0, float("nan"), 0.2))
    df = spark.createDataFrame(rows, "country string, year int, y double, x1 double, x2 double")
    clean = [r for r in rows if r[2] is not None and r[3] == r[3]]
    return df, clean


def test_pooled_ols_matches_lstsq(spark):
    df, clean = _panel(spark)
    x = np.array([[1.0, r[3], r[4]] for r in clean])
    y = np.array([r[2] for r in clean])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - 3)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    fit = fit_ols(df, "y", ["x1", "x2"])
    assert fit.estimate == pytest.approx(beta, rel=1e-8)
    assert fit.std_error() == pytest.approx(se, rel=1e-7)
    assert fit.n == len(y)


def test_within_fit_matches_dummy_regression(spark):
    df, clean = _panel(spark)
    entities = sorted({r[0] for r in clean})
    x = np.array([[r[3], r[4]] + [1.0 if r[0] == e else 0.0 for e in entities] for r in clean])
    y = np.array([r[2] for r in clean])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    fit, n_entities, _ = within_fit(df, "y", ["x1", "x2"])
    assert n_entities == len(entities)
    assert fit.estimate == pytest.approx(beta[:2], rel=1e-8)


def test_grouped_ols_fits_each_entity(spark):
    df, clean = _panel(spark)
    got = {(r["country"], r["term"]): r["estimate"]
           for r in grouped_ols(df, ["country"], "y", ["x1", "x2"]).collect()}
    for e in sorted({r[0] for r in clean}):
        sub = [r for r in clean if r[0] == e]
        x = np.array([[1.0, r[3], r[4]] for r in sub])
        y = np.array([r[2] for r in sub])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert got[(e, "x1")] == pytest.approx(beta[1], rel=1e-7)
        assert got[(e, "x2")] == pytest.approx(beta[2], rel=1e-7)


def test_panel_corrected_errors_with_gaps(spark):
    rng = np.random.default_rng(3)
    rows = {(e, t): (1.0 + 2 * x + u, x) for t in range(15) for u in [rng.normal()]
            for e in range(7) for x in [rng.normal() + e] if (e, t) not in {(0, 4), (1, 4), (2, 9), (3, 0), (3, 1), (5, 14)}}
    df = spark.createDataFrame([(f"c{e}", t, *v) for (e, t), v in rows.items()], "country string, year int, y double, x double")
    keys = list(rows)
    y, x = np.array([rows[k][0] for k in keys]), np.array([[rows[k][1], 1.0] for k in keys])
    e = dict(zip(keys, y - x @ np.linalg.lstsq(x, y, rcond=None)[0]))
    pairs = [(e[c, t], e[c, t - 1]) for c, t in keys if (c, t - 1) in e]
    rho = sum(a * b for a, b in pairs) / sum(b * b for _, b in pairs)
    at = {k: i for i, k in enumerate(keys)}

    def moved(v):
        return np.array([v[i] - rho * v[at[c, t - 1]] if (c, t - 1) in at else v[i] * np.sqrt(1 - rho ** 2)
                         for i, (c, t) in enumerate(keys)])

    y, x = moved(y), moved(x)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    u = y - x @ beta
    omega = np.zeros((len(keys), len(keys)))
    for a in range(7):
        for b in range(7):
            both = [t for t in range(15) if (a, t) in at and (b, t) in at]
            for t in both:
                omega[at[a, t], at[b, t]] = sum(u[at[a, s]] * u[at[b, s]] for s in both) / len(both)
    bread = np.linalg.inv(x.T @ x)
    _, got, se, got_rho, _ = prais_winsten_fit(df, "y", ["x"])
    assert got_rho == pytest.approx(rho) and got == pytest.approx(beta)
    assert se == pytest.approx(np.sqrt(np.diag(bread @ x.T @ omega @ x @ bread)))
