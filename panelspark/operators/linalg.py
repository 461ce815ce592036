"""Sufficient statistics for linear models, reduced by Spark, solved in NumPy.

One aggregate pass gives, per group or overall, the row count, the column
means and the centred cross-products (``covar_pop``, which Spark computes with
a stable one-pass update and combines map-side). Every least-squares fit in
the library is solved from these k x k moments, so the driver (or, per group,
an Arrow batch of moment rows) never sees row-level data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.joins import join_null_safe

COND_LIMIT = 1e12


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every named column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def moment_columns(cols: Sequence[str], weight: Column | None = None) -> list[Column]:
    """Aggregate expressions: ``_n``, ``_m{i}`` means and ``_c{i}_{j}`` (i <= j) covariances.

    With a weight, means and covariances are weighted and ``_n`` is the sum
    of weights; ``_rows`` is always the row count.
    """
    x = [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if weight is None:
        aggs.append(F.count(F.lit(1)).cast("double").alias("_n"))
        aggs += [F.avg(v).alias(f"_m{i}") for i, v in enumerate(x)]
        for i in range(len(x)):
            for j in range(i, len(x)):
                aggs.append(F.covar_pop(x[i], x[j]).alias(f"_c{i}_{j}"))
        return aggs
    w = weight.cast("double")
    sw = F.sum(w)
    aggs.append(sw.alias("_n"))
    aggs += [(F.sum(w * v) / sw).alias(f"_m{i}") for i, v in enumerate(x)]
    for i in range(len(x)):
        for j in range(i, len(x)):
            aggs.append((F.sum(w * x[i] * x[j]) / sw).alias(f"_r{i}_{j}"))
    return aggs


@dataclass
class Moments:
    """Count, means and centred (population) covariance of a set of columns."""

    rows: int
    n: float
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def from_record(rec, k: int, weighted: bool = False) -> "Moments":
        def get(name):
            v = rec[name]
            return math.nan if v is None else float(v)
        mean = np.array([get(f"_m{i}") for i in range(k)])
        cov = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                v = get(f"_r{i}_{j}") - mean[i] * mean[j] if weighted else get(f"_c{i}_{j}")
                cov[i, j] = cov[j, i] = v
        rows = rec["_rows"]
        return Moments(int(rows or 0), get("_n") if rec["_n"] is not None else 0.0, mean, cov)

    def raw(self) -> np.ndarray:
        """Uncentred second moments E[x x'] (per unit weight)."""
        return self.cov + np.outer(self.mean, self.mean)


def moments(df: DataFrame, cols: Sequence[str], weight: Column | None = None) -> Moments:
    """Moments of the whole table, as one small record brought to the driver."""
    rec = df.agg(*moment_columns(cols, weight)).first()
    return Moments.from_record(rec.asDict(), len(cols), weighted=weight is not None)


def grouped_moments(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Moments per group, one row per group (combined map-side before the shuffle)."""
    return df.groupBy(*by).agg(*moment_columns(cols))


def _well_conditioned(a: np.ndarray) -> bool:
    if a.size == 0:
        return True
    if not np.all(np.isfinite(a)):
        return False
    d = np.sqrt(np.clip(np.diag(a), 0, None))
    if np.any(d <= 1e-300):
        return False
    r = a / np.outer(d, d)
    ev = np.linalg.eigvalsh((r + r.T) / 2)
    return ev[0] > 0 and ev[-1] / ev[0] < COND_LIMIT


@dataclass
class Fit:
    """A least-squares fit from moments."""

    terms: list[str]
    estimate: np.ndarray
    cov_unscaled: np.ndarray   # (X'X)^-1
    rss: float
    n: float
    tss: float

    @property
    def df_resid(self) -> float:
        return self.n - len(self.terms)

    def sigma2(self, df_resid: float | None = None) -> float:
        d = self.df_resid if df_resid is None else df_resid
        return self.rss / d if d > 0 else math.nan

    def std_error(self, df_resid: float | None = None) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov_unscaled), 0, None) * self.sigma2(df_resid))

    @property
    def r2(self) -> float:
        return 1.0 - self.rss / self.tss if self.tss > 0 else math.nan


class SingularFit(ValueError):
    """The regressors are collinear (or constant) in this sample."""


def ols_from_moments(m: Moments, y: int, xs: Sequence[int], names: Sequence[str],
                     intercept: bool = True, intercept_name: str = "(Intercept)") -> Fit:
    """Least squares of column ``y`` on columns ``xs`` from moments.

    With an intercept the slopes solve the centred system and the intercept
    follows from the means; without one the raw second moments are used.
    """
    n = m.n
    xs = list(xs)
    if intercept:
        sxx = m.cov[np.ix_(xs, xs)] * n
        sxy = m.cov[xs, y] * n
        syy = m.cov[y, y] * n
        if len(xs) and not _well_conditioned(sxx):
            raise SingularFit("singular regressors")
        inv = np.linalg.inv(sxx) if len(xs) else np.zeros((0, 0))
        b = inv @ sxy
        a = m.mean[y] - m.mean[xs] @ b
        rss = max(syy - b @ sxy, 0.0)
        mx = m.mean[xs]
        k = len(xs) + 1
        cov = np.zeros((k, k))
        cov[0, 0] = 1.0 / n + mx @ inv @ mx
        cov[0, 1:] = cov[1:, 0] = -(inv @ mx)
        cov[1:, 1:] = inv
        return Fit([intercept_name, *names], np.concatenate([[a], b]), cov, rss, n, syy)
    raw = m.raw()
    xx = raw[np.ix_(xs, xs)] * n
    xy = raw[xs, y] * n
    yy = raw[y, y] * n
    if not _well_conditioned(xx):
        raise SingularFit("singular regressors")
    inv = np.linalg.inv(xx)
    b = inv @ xy
    rss = max(yy - b @ xy, 0.0)
    return Fit(list(names), b, inv, rss, n, m.cov[y, y] * n)


def fit_ols(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True,
            weight: Column | None = None) -> Fit:
    """Least squares over complete rows of ``df`` (one aggregate pass)."""
    cols = [y, *xs]
    m = moments(complete_rows(df, cols), cols, weight)
    if m.rows == 0:
        raise SingularFit("no complete rows")
    return ols_from_moments(m, 0, list(range(1, len(cols))), list(xs), intercept)


GROUP_FIT_FIELDS = [
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("rss", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def grouped_ols(df: DataFrame, by: Sequence[str], y: str, xs: Sequence[str],
                min_rows: int | None = None, intercept: bool = True,
                intercept_name: str = "(Intercept)", extra=None) -> DataFrame:
    """One least-squares fit per group, in long form (group keys, term, estimate, ...).

    Spark reduces each group's complete rows to a moment row; an Arrow batch
    of moment rows is then solved per group in ``mapInPandas``. A group with
    fewer than ``min_rows`` rows (default: terms + 1) is ``too_short``, a
    collinear one ``singular``; both get null estimates. ``extra(fit)`` may
    return further (term, value) pairs per successful fit.
    """
    cols = [y, *xs]
    k = len(cols)
    terms = ([intercept_name] if intercept else []) + list(xs)
    need = min_rows if min_rows is not None else len(terms) + 1
    # Groups without a complete row are reported too.
    stats = join_null_safe(df.select(*by).distinct(), grouped_moments(complete_rows(df, cols), by, cols), by, "left") \
        .withColumn("_rows", F.coalesce("_rows", F.lit(0)))
    key_fields = [stats.schema[b] for b in by]
    schema = T.StructType(key_fields + GROUP_FIT_FIELDS)
    extra_terms = list(extra(None)) if extra is not None else []

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                keys = [rec[b] for b in by]
                m = Moments.from_record(rec, k)
                status, fit = "ok", None
                if m.rows < need:
                    status = "too_short"
                else:
                    try:
                        fit = ols_from_moments(m, 0, list(range(1, k)), list(xs), intercept,
                                               intercept_name)
                    except (SingularFit, np.linalg.LinAlgError):
                        status = "singular"
                if fit is None:
                    for t in terms + extra_terms:
                        out.append(keys + [t, None, None, m.rows, None, status])
                    continue
                se = fit.std_error() if fit.df_resid > 0 else np.full(len(terms), np.nan)
                for t, b, s in zip(terms, fit.estimate, se):
                    out.append(keys + [t, float(b), None if np.isnan(s) else float(s),
                                       m.rows, float(fit.rss), status])
                if extra is not None:
                    for t, v in extra(fit).items():
                        v = None if v is None or not np.isfinite(v) else float(v)
                        out.append(keys + [t, v, None, m.rows, float(fit.rss), status])
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return stats.mapInPandas(solve, schema)
