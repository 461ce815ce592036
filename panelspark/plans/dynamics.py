"""Deeper looks at the dynamics of the panel: instrument depth, orders of integration, cointegration."""

from __future__ import annotations

import math
import zlib
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.distributions import chi2_upper
from panelspark.operators.linalg import _well_conditioned
from panelspark.operators.series import Grid, entity_series, map_series, period_grid, sum_over_entities
from panelspark.panel import Panel
from panelspark.plans.analysis import MODEL_VARIABLES, REGRESSORS, RESPONSE, model_frame
from panelspark.session import settle

PANEL = Panel("country", "year")
DEPTHS = (3, 99)
MOST_LAGS = 5
WALKS = 1000


# -- system GMM with any depth of instruments -----------------------------------

def equations(series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One entity's equations, those in differences first.

    ``series`` has the response and the regressors by period. Returns the
    response, the terms (lagged response, regressors, intercept), the
    instruments and the matrix H of expected error products. The instruments
    are a column per period and lag, a column per period for levels, and the
    regressors with the intercept; the last array has the lag of each column,
    2 for those that don't depend on the depth.
    """
    t, k = series.shape
    y, x = series[:, 0], series[:, 1:]
    lag = np.append(np.nan, y[:-1])
    level = np.flatnonzero(np.isfinite(y + lag + x.sum(axis=1)))
    before = np.vstack([np.full(k, np.nan), series[:-1]])
    change = series - before
    lag_change = lag - np.append(np.nan, lag[:-1])
    moved = np.flatnonzero(np.isfinite(change.sum(axis=1) + lag_change))
    pairs = [(s, d) for s in range(t) for d in range(2, s + 1)]
    known = np.nan_to_num(y)
    early = np.zeros((len(moved), len(pairs)))
    for j, (s, d) in enumerate(pairs):
        early[moved == s, j] = known[s - d]
    late = np.zeros((len(level), t))
    late[np.arange(len(level)), level] = np.nan_to_num(lag_change[level])
    z = np.block([[early, np.zeros((len(moved), t)), change[moved, 1:], np.zeros((len(moved), 1))],
                  [np.zeros((len(level), len(pairs))), late, x[level], np.ones((len(level), 1))]])
    terms = np.block([[lag_change[moved, None], change[moved, 1:], np.zeros((len(moved), 1))],
                      [lag[level, None], x[level], np.ones((len(level), 1))]])
    h = np.diag(np.repeat([2.0, 1.0], [len(moved), len(level)]))
    near = np.abs(moved[:, None] - moved) == 1
    h[:len(moved), :len(moved)][near] = -1
    return np.concatenate([change[moved, 0], y[level]]), terms, z, h, np.array([d for _, d in pairs] + [2] * (t + k))


def _inverse(a: np.ndarray) -> np.ndarray | None:
    return np.linalg.inv(a) if _well_conditioned(a) else None


def gmm_by_depth(frame: DataFrame, p: Panel, response: str, regressors: list[str], depths=DEPTHS) -> list[tuple]:
    """(depth, term, one_step, two_step, n_instruments, hansen, p_value) of a two-step system GMM.

    Two passes over the entities: one for the moments of all instruments, of
    which a smaller depth uses a part, and one for the products of the first residuals.
    """
    cols = [response, *regressors]
    series, grid = settle(entity_series(frame, p, cols), "series"), period_grid(frame, p)
    terms = [f"{response}_lag1", *regressors, "(Intercept)"]
    k = len(terms)

    def moments(own: np.ndarray) -> np.ndarray:
        y, x, z, h, _ = equations(own)
        return np.column_stack([z.T @ h @ z, z.T @ x, z.T @ y, np.abs(z).sum(axis=0)])

    total = sum_over_entities(series, cols, grid, moments)
    if not total.size:
        return [(d, t, None, None, 0, None, None) for d in depths for t in terms]
    q = len(total)
    a, zx, zy = total[:, :q], total[:, q:q + k], total[:, q + k]
    lags = equations(np.zeros((grid[1] - grid[0] + 1, len(cols))))[4]
    used = [np.flatnonzero((lags <= d) & (total[:, -1] > 0)) for d in depths]

    def solve(w: np.ndarray | None, own: np.ndarray) -> np.ndarray | None:
        if w is None:
            return None
        inverse = _inverse(zx[own].T @ w @ zx[own])
        return None if inverse is None else inverse @ zx[own].T @ w @ zy[own]

    first = [solve(_inverse(a[np.ix_(own, own)]), own) for own in used]

    def products(own: np.ndarray) -> np.ndarray:
        y, x, z, _, _ = equations(own)
        parts = [z.T @ (y - x @ b) if b is not None else np.zeros(q) for b in first]
        return np.vstack([np.outer(s, s) for s in parts])

    second = sum_over_entities(series, cols, grid, products).reshape(len(depths), q, q)
    out = []
    for depth, own, b1, s in zip(depths, used, first, second):
        w = _inverse(s[np.ix_(own, own)]) if b1 is not None else None
        b2 = solve(w, own)
        hansen = p_value = None
        if b2 is not None:
            g = zy[own] - zx[own] @ b2
            hansen = float(g @ w @ g)
            p_value = float(chi2_upper(hansen, len(own) - k)) if len(own) > k else None
        out += [(depth, t, None if b1 is None else float(b1[i]), None if b2 is None else float(b2[i]), len(own), hansen, p_value)
                for i, t in enumerate(terms)]
    return out


def gmm_instrument_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """System GMM of renewable energy use with two lags as instruments, and with all earlier years."""
    rows = gmm_by_depth(model_frame(spark, data_dir), PANEL, RESPONSE, list(REGRESSORS))
    return spark.createDataFrame(rows, "depth int, term string, one_step double, two_step double, n_instruments long, "
                                       "hansen double, p_value double")


# -- orders of integration -----------------------------------------------------------

def chosen_lags(y: np.ndarray, most: int = MOST_LAGS) -> tuple[np.ndarray, np.ndarray, int]:
    """Dickey-Fuller t values and the number of lags that AIC chooses, for series in rows that miss the same periods.

    One factorisation of the longest regression holds all shorter ones: their
    sums of squares differ by one squared projection each. t is NaN where a
    regression is singular or fits exactly. Also returns the number of periods used.
    """
    d = np.diff(y, axis=1)
    # A period counts if it and the ``most`` + 1 before have values.
    gaps = np.convolve(np.isnan(y[0]), np.ones(most + 2))[most + 1:len(y[0])]
    at = np.flatnonzero(gaps == 0) + most
    n = len(at)
    if n < most + 4:
        return np.full(len(y), np.nan), np.zeros(len(y), int), n
    x = np.stack([np.ones((len(y), n)), y[:, at], *(d[:, at - j] for j in range(1, most + 1))], axis=2)
    # Columns of the same length keep the check for singular ones free of units.
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    q, r = np.linalg.qr(x)
    target = d[:, at]
    along = np.einsum("snk,sn->sk", q, target)
    whole = (target**2).sum(axis=1)
    rss = whole[:, None] - np.cumsum(along**2, axis=1)[:, 1:]
    bad = (np.abs(np.diagonal(r, axis1=1, axis2=2)) < 1e-9).any(axis=1) | (rss <= 1e-12 * whole[:, None]).any(axis=1)
    k = np.argmin(np.where(bad[:, None], 0, n * np.log(np.where(bad[:, None], 1, rss) / n) + 2 * (np.arange(most + 1) + 2)), axis=1)
    t = np.full(len(y), np.nan)
    for lags in np.unique(k[~bad]):
        own = np.flatnonzero(~bad & (k == lags))
        inverse = np.linalg.inv(r[own][:, :lags + 2, :lags + 2])
        slope = np.einsum("sk,sk->s", inverse[:, 1], along[own][:, :lags + 2])
        error = np.sqrt((inverse[:, 1] ** 2).sum(axis=1) * rss[own, lags] / (n - lags - 2))
        t[own] = slope / error
    return t, k, n


def integration_orders(frame: DataFrame, p: Panel, variables: list[str], level: float = 0.05, least: int = 10) -> DataFrame:
    """Unit-root tests of each variable and of its changes, with lags chosen for every entity, and what follows.

    The p-value compares the mean t value with that of random walks over the
    same periods: every entity adds the mean and variance of its own simulated walks.
    """
    grid = period_grid(frame, p)
    walks: dict[bytes, tuple[float, float]] = {}

    def work(name: str, series: np.ndarray) -> list[tuple]:
        out = []
        for i, variable in enumerate(variables):
            for form in ("level", "difference"):
                y = series[:, i] if form == "level" else np.diff(series[:, i])
                t, k, n = chosen_lags(y[None])
                if n < least or math.isnan(t[0]):
                    continue
                # Entities with the same periods differ in their draws, variables of one entity may share them.
                key = name.encode() + np.isnan(y).tobytes()
                if key not in walks:
                    random = np.random.default_rng(zlib.crc32(key))
                    drawn = np.cumsum(random.standard_normal((WALKS, len(y))), axis=1)
                    drawn[:, np.isnan(y)] = np.nan
                    null = chosen_lags(drawn)[0]
                    walks.clear() if len(walks) > 1000 else None
                    walks[key] = float(np.nanmean(null)), float(np.nanvar(null))
                out.append((variable, form, float(t[0]), int(k[0]), *walks[key]))
        return out

    tests = map_series(entity_series(frame, p, variables), variables, grid, work,
                       "variable string, form string, t double, lags int, expected double, variance double")
    found = {(r.variable, r.form): r for r in tests.groupBy("variable", "form").agg(
        F.count("*").alias("n"), F.avg("t").alias("t"), F.avg("lags").alias("lags"), F.avg("expected").alias("expected"),
        F.sum("variance").alias("variance")).collect()}
    rows = []
    for variable in variables:
        own = [found.get((variable, form)) for form in ("level", "difference")]
        chance = [None if r is None else NormalDist().cdf((r.t - r.expected) * r.n / math.sqrt(r.variance)) for r in own]
        order = next((i for i, c in enumerate(chance) if c is not None and c < level), 2)
        rows += [(variable, form, r.n if r else 0, r.t if r else None, r.lags if r else None, c, order)
                 for form, r, c in zip(("level", "difference"), own, chance)]
    return frame.sparkSession.createDataFrame(rows, "variable string, form string, n_entities long, mean_t double, mean_lag double, "
                                                    "p_value double, integration_order int")


def integration_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model variable is stationary, only after differencing, or neither."""
    return integration_orders(model_frame(spark, data_dir), PANEL, list(MODEL_VARIABLES))


# -- cointegration -------------------------------------------------------------------

def _t_value(x: np.ndarray, y: np.ndarray, at: int) -> float | None:
    """t of column ``at`` in a least-squares fit; None if it is singular, exact or has no spare row."""
    n, k = x.shape
    if n <= k:
        return None
    inverse = _inverse(x.T @ x)
    if inverse is None:
        return None
    b = inverse @ x.T @ y
    rss = float(((y - x @ b) ** 2).sum())
    if rss <= 1e-20 * max(float(y @ y), 1e-300):
        return None
    return float(b[at] / math.sqrt(inverse[at, at] * rss / (n - k)))


def _lagged(x: np.ndarray, by: int = 1) -> np.ndarray:
    return np.concatenate([np.full(by, np.nan), x[:-by]])


def error_changes(e: np.ndarray) -> np.ndarray:
    """Changes of the errors, their last value and two earlier changes, on periods where all exist."""
    d = e - _lagged(e)
    rows = np.column_stack([d, _lagged(e), _lagged(d), _lagged(d, 2)])
    return rows[np.isfinite(rows).all(axis=1)]


def cointegration_tests(frame: DataFrame, p: Panel, response: str, others: list[str]) -> DataFrame:
    """Pedroni, Kao and Westerlund statistics; without a table of critical values, p_value is null."""
    cols = [response, *others]
    k = len(others)
    rows = frame.where(" and ".join(f"`{c}` is not null and not isnan(`{c}`)" for c in cols))
    series, grid = settle(entity_series(rows, p, cols), "series"), period_grid(rows, p)

    def own_tests(_: str, s: np.ndarray) -> list[tuple]:
        full = np.isfinite(s).all(axis=1)
        out = []
        x = np.column_stack([np.ones(full.sum()), s[full, 1:]])
        inverse = _inverse(x.T @ x) if len(x) > k + 1 else None
        if inverse is not None:
            e = np.full(len(s), np.nan)
            e[full] = s[full, 0] - x @ (inverse @ x.T @ s[full, 0])
            moves = error_changes(e)
            exact = np.nansum(e**2) <= 1e-20 * (s[full, 0] @ s[full, 0])
            out.append(("pedroni", None if exact else _t_value(moves[:, 1:], moves[:, 0], 0)))
        before = np.vstack([np.full(k + 1, np.nan), s[:-1]])
        d = s - before
        use = np.isfinite(d).all(axis=1)
        terms = np.column_stack([np.ones(use.sum()), before[use], d[use, 1:]])
        out.append(("westerlund", _t_value(terms, d[use, 0], 1)))
        return [r for r in out if r[1] is not None]

    sums = map_series(series, cols, grid, own_tests, "test string, t double").groupBy("test").agg(
        F.sum("t").alias("total"), F.count("*").alias("n")).collect()
    found = {r.test: (r.total, r.n) for r in sums}

    def centred(s: np.ndarray) -> np.ndarray:
        return s - np.nanmean(s, axis=0) if np.isfinite(s).any() else s

    def products(s: np.ndarray) -> np.ndarray:
        c = np.nan_to_num(centred(s))
        return c.T @ c

    total = sum_over_entities(series, cols, grid, products)
    inverse = _inverse(total[1:, 1:]) if total.size else None
    kao, used = None, 0
    if inverse is not None:
        slopes = inverse @ total[1:, 0]

        def moves(s: np.ndarray) -> np.ndarray:
            c = centred(s)
            m = error_changes(c[:, 0] - c[:, 1:] @ slopes)
            return np.vstack([np.column_stack([m.T @ m, np.zeros(4)]), [len(m), float(len(m) > 0), 0, 0, 0]])

        both = sum_over_entities(series, cols, grid, moves)
        m, n, used = both[:4, :4], both[4, 0], int(both[4, 1])
        inner = _inverse(m[1:, 1:])
        if inner is not None and n > 3:
            b = inner @ m[1:, 0]
            rss = m[0, 0] - b @ m[1:, 0]
            if rss > 1e-12 * m[0, 0]:
                kao = float(b[0] / math.sqrt(inner[0, 0] * rss / (n - 3)))
    pedroni, west = found.get("pedroni", (None, 0)), found.get("westerlund", (None, 0))
    return frame.sparkSession.createDataFrame([
        ("pedroni", pedroni[0] / math.sqrt(pedroni[1]) if pedroni[1] else None, pedroni[1], None),
        ("kao", kao, used, None),
        ("westerlund", west[0] / west[1] if west[1] else None, west[1], None)],
        "test string, statistic double, n_entities long, p_value double")


def panel_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether renewable energy use, GDP and emissions share a long-run relation across countries."""
    return cointegration_tests(model_frame(spark, data_dir), PANEL, "REC", ["GDP", "CARBON"])
