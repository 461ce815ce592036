"""Standard errors of quantile regression, and how effects differ between low and high quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.distributions import normal_two_sided
from panelspark.operators.linalg import Moments, _well_conditioned, complete_rows, moments
from panelspark.operators.quantreg import quantile_fit
from panelspark.plans.analysis import REGRESSORS, RESPONSE, model_frame

LOW, MIDDLE, HIGH = 0.25, 0.5, 0.75
NORMAL = NormalDist()


def bandwidth(tau: float, n: int) -> float:
    """How far the neighbouring quantiles lie that show the density of the residuals (Hall and Sheather's rule)."""
    q = NORMAL.inv_cdf(tau)
    h = n ** (-1 / 3) * NORMAL.inv_cdf(0.975) ** (2 / 3) * (1.5 * NORMAL.pdf(q) ** 2 / (2 * q * q + 1)) ** (1 / 3)
    while not 0 < tau - h < tau + h < 1:
        h /= 2
    return h


def products(m: Moments) -> np.ndarray:
    """X'WX with an intercept in front."""
    return m.n * np.block([[np.ones((1, 1)), m.mean[None]], [m.mean[:, None], m.raw()]])


def slope_differences(frame: DataFrame, y: str, xs: Sequence[str]) -> list[tuple]:
    """Rows of term, estimate and error at three quantiles, and the difference between the outer two.

    The density at a row comes from the distance between the fits of two
    neighbouring quantiles there. Errors are null if a density matrix is singular.
    """
    xs = list(xs)
    rows = complete_rows(frame, [y, *xs])
    plain = moments(rows, xs)
    if not plain.rows:
        return [(t, *[None] * 9) for t in ["(Intercept)", *xs]]
    widths = {tau: bandwidth(tau, plain.rows) for tau in (LOW, MIDDLE, HIGH)}
    fits = quantile_fit(rows, y, xs, [t + s * h for t, h in widths.items() for s in (-1, 0, 1)])
    inner = {}
    for tau, h in widths.items():
        apart = fits[tau + h][0] - fits[tau - h][0]
        gap = F.lit(float(apart[0]))
        for x, b in zip(xs, apart[1:]):
            gap = gap + F.lit(float(b)) * F.col(x)
        density = moments(rows, xs, F.when(gap >= 1e-6, 2 * h / gap).otherwise(0.0))
        matrix = products(density) if density.n > 0 else np.zeros((len(xs) + 1,) * 2)
        inner[tau] = np.linalg.inv(matrix) if _well_conditioned(matrix) else np.full_like(matrix, np.nan)

    def covariance(s: float, t: float) -> np.ndarray:
        return np.diag((min(s, t) - s * t) * inner[s] @ products(plain) @ inner[t])

    def known(x: float) -> float | None:
        return float(x) if math.isfinite(x) else None

    errors = {tau: np.sqrt(covariance(tau, tau)) for tau in widths}
    difference = fits[HIGH][0] - fits[LOW][0]
    spread = np.sqrt(covariance(LOW, LOW) + covariance(HIGH, HIGH) - 2 * covariance(LOW, HIGH))
    out = []
    for i, term in enumerate(["(Intercept)", *xs]):
        parts = [v for tau in widths for v in (float(fits[tau][0][i]), known(errors[tau][i]))]
        out.append((term, *parts, float(difference[i]), known(spread[i]),
                    known(normal_two_sided(difference[i] / spread[i])) if spread[i] > 0 else None))
    return out


def quantile_slope_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the effects on renewable energy use differ between its low and high quantiles."""
    rows = slope_differences(model_frame(spark, data_dir), RESPONSE, REGRESSORS)
    return spark.createDataFrame(rows, "term string, " + ", ".join(f"{c} double, {c}_error double" for c in (
        "low", "middle", "high", "difference")) + ", p_value double")
