"""Tail probabilities of the normal, Student t, chi-squared and F laws.

Spark has no error or incomplete-beta function, so these are computed with the
classic continued-fraction and series expansions of the regularized
incomplete beta and gamma functions (Press et al., Numerical Recipes, 6.2 and
6.4), vectorised with NumPy. They are applied to result rows only, through the
Arrow-batched pandas UDFs at the bottom of this module, so they run on the
executors beside the statistics they finish.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)), the continued fraction of the incomplete beta function.

    With s = a + 2m, its parts are d(2m) = m (b - m) x / ((s - 1) s) and
    d(2m+1) = -(a + m) (a + b + m) x / (s (s + 1)). It is evaluated from the inside;
    the depth grows with the root of the parameters, as its convergence does.
    """
    value = 1.0
    for m in range(40 + int(6 * math.sqrt(max(a, b))), -1, -1):
        s = a + 2 * m
        value = 1.0 - (a + m) * (a + b + m) * x / (s * (s + 1) * value)
        if m:
            value = 1.0 + m * (b - m) * x / ((s - 1) * s * value)
    return 1.0 / value


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if not (a > 0 and b > 0) or x is None or math.isnan(x):
        return math.nan
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def gammaincc(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if not a > 0 or x is None or math.isnan(x):
        return math.nan
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    depth = 60 + int(8 * math.sqrt(max(a, x)))
    if x < a + 1.0:
        # The lower function is a power series: sum of x^n / (a (a + 1) ... (a + n)).
        series = 1.0
        for n in range(2 * depth, 0, -1):
            series = 1.0 + series * x / (a + n)
        return max(0.0, 1.0 - math.exp(log_front) * series / a)
    # The upper function is a continued fraction with parts n (a - n) / (x + 2n + 1 - a + ...).
    fraction = x + 2 * depth + 1 - a
    for n in range(depth, 0, -1):
        fraction = x + 2 * n - 1 - a + n * (a - n) / fraction
    return math.exp(log_front) / fraction


def _finite(*values) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in values)


def normal_two_sided(z: float) -> float:
    """P(|Z| > |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0)) if _finite(z) else math.nan


def normal_upper(z: float) -> float:
    """P(Z > z)."""
    return 0.5 * math.erfc(z / math.sqrt(2.0)) if _finite(z) else math.nan


def t_two_sided(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if not _finite(t, df) or df <= 0:
        return math.nan
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def chi2_upper(x: float, k: float) -> float:
    """P(X > x) for chi-squared with ``k`` degrees of freedom."""
    if not _finite(x, k) or k <= 0:
        return math.nan
    return gammaincc(k / 2.0, x / 2.0)


def f_upper(f: float, d1: float, d2: float) -> float:
    """P(F > f) for the F law with (d1, d2) degrees of freedom."""
    if not _finite(f, d1, d2) or d1 <= 0 or d2 <= 0:
        return math.nan
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_quantile(q: float, df: float) -> float:
    """The ``q`` quantile of Student's t, by bisection on the tail (0 < q < 1)."""
    if not _finite(q, df) or df <= 0 or not 0 < q < 1:
        return math.nan
    if q == 0.5:
        return 0.0
    upper_tail = 1.0 - q if q > 0.5 else q
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) / 2.0 > upper_tail:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) / 2.0 > upper_tail:
            lo = mid
        else:
            hi = mid
    t = 0.5 * (lo + hi)
    return t if q > 0.5 else -t


def _apply(fn, *series: pd.Series) -> pd.Series:
    arrays = [s.to_numpy(dtype=float, na_value=np.nan) for s in series]
    out = np.array([fn(*vals) for vals in zip(*arrays)], dtype=float)
    return pd.Series(out).where(~np.isnan(out), None)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(t_two_sided, t, df)


@F.pandas_udf(DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return _apply(normal_two_sided, z)


@F.pandas_udf(DoubleType())
def _chi2_upper_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _apply(chi2_upper, x, k)


@F.pandas_udf(DoubleType())
def _f_upper_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(f_upper, f, d1, d2)


@F.pandas_udf(DoubleType())
def _t_quantile_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return _apply(t_quantile, q, df)


def _c(x) -> Column:
    if isinstance(x, Column):
        return x.cast("double")
    if isinstance(x, str):
        return F.col(x).cast("double")
    return F.lit(float(x))


def p_t_two_sided(t, df) -> Column:
    """Column: two-sided Student-t p-value."""
    return _t_two_sided_udf(_c(t), _c(df))


def p_normal_two_sided(z) -> Column:
    """Column: two-sided standard-normal p-value."""
    return _normal_two_sided_udf(_c(z))


def p_normal_lower(z) -> Column:
    """Left-tail normal p-value."""
    half = p_normal_two_sided(z) / 2
    return F.when(_c(z) < 0, half).otherwise(1 - half)


def p_chi2_upper(x, k) -> Column:
    """Column: chi-squared upper-tail p-value."""
    return _chi2_upper_udf(_c(x), _c(k))


def p_f_upper(f, d1, d2) -> Column:
    """Column: F upper-tail p-value."""
    return _f_upper_udf(_c(f), _c(d1), _c(d2))


def t_quantile_col(q, df) -> Column:
    """Column: Student-t quantile."""
    return _t_quantile_udf(_c(q), _c(df))
