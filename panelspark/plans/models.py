"""The study's panel models and residual tests on the model frame.

Every estimator reduces rows to moment tables in Spark (one aggregate pass,
or one grouped aggregate for per-country fits) and solves k x k systems;
residual-based tests compute residuals as column expressions from the fitted
coefficients and reduce them with a second aggregate. Result tables are
small (one row per term or test) and are built from the solved values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.distributions import (
    chi2_upper,
    f_upper,
    normal_two_sided,
    p_normal_two_sided,
    t_two_sided,
)
from panelspark.functions.labels import stars
from panelspark.operators.linalg import (
    SingularFit,
    complete_rows,
    fit_ols,
    grouped_ols,
    moments,
    ols_from_moments,
)
from panelspark.operators.windows import lag_expr
from panelspark.panel import Panel
from panelspark.plans.analysis import REGRESSORS, RESPONSE, model_frame

PANEL = Panel("country", "year")
MODEL_COLUMNS = [RESPONSE, *REGRESSORS]
MG_REGRESSORS = ["GDP", "CARBON", "GINI"]
MIN_ENTITY_ROWS = 6

COEF_SCHEMA = "term string, estimate double, std_error double, statistic double, p_value double"
TEST_SCHEMA = "statistic double, df int, p_value double"


def _none(v):
    return None if v is None or (isinstance(v, float) and not math.isfinite(v)) else float(v)


def coefficient_table(spark: SparkSession, terms, est, se, df_resid: float | None) -> DataFrame:
    """term, estimate, std_error, statistic and p (t with ``df_resid``, or normal if None)."""
    rows = []
    for t, b, s in zip(terms, est, se):
        stat = b / s if s and s > 0 else math.nan
        p = normal_two_sided(stat) if df_resid is None else t_two_sided(stat, df_resid)
        rows.append((t, _none(b), _none(s), _none(stat), _none(p)))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def _test_row(spark: SparkSession, stat: float | None, df: int, p: float | None) -> DataFrame:
    return spark.createDataFrame([(_none(stat), int(df), _none(p))], TEST_SCHEMA)


# -- pooled least squares ------------------------------------------------------

def pooled_fit(df: DataFrame, y: str = RESPONSE, xs=REGRESSORS):
    """Least squares with intercept on rows complete in ``y`` and ``xs``."""
    return fit_ols(df, y, list(xs))


def pooled_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled least squares of REC on the seven regressors with an intercept."""
    fit = pooled_fit(model_frame(spark, data_dir))
    return coefficient_table(spark, fit.terms, fit.estimate, fit.std_error(), fit.df_resid)


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested models on one set of complete rows, with marks, n and R-squared.

    One moment aggregate over the eight model columns serves all three fits.
    """
    rows = complete_rows(model_frame(spark, data_dir), MODEL_COLUMNS)
    m = moments(rows, MODEL_COLUMNS)
    specs = {1: ["GDP"], 2: ["GDP", "CARBON", "GINI"], 3: list(REGRESSORS)}
    out = []
    for model, xs in specs.items():
        idx = [MODEL_COLUMNS.index(x) for x in xs]
        fit = ols_from_moments(m, 0, idx, xs)
        se = fit.std_error()
        for t, b, s in zip(fit.terms, fit.estimate, se):
            p = t_two_sided(b / s, fit.df_resid) if s > 0 else math.nan
            out.append((model, t, _none(b), _none(s), _none(p)))
        out.append((model, "n", float(fit.n), None, None))
        out.append((model, "r2", _none(fit.r2), None, None))
    table = spark.createDataFrame(
        out, "model int, term string, estimate double, std_error double, p_value double")
    return table.withColumn("stars", stars("p_value"))


# -- fixed effects -------------------------------------------------------------

def within_rows(df: DataFrame, cols, p: Panel = PANEL) -> DataFrame:
    """Rows complete in ``cols``, each column demeaned within its entity over those rows."""
    rows = complete_rows(df, cols)
    from pyspark.sql import Window
    w = Window.partitionBy(p.entity)
    return rows.select(p.entity, p.time, *[(F.col(c) - F.avg(c).over(w)).alias(c) for c in cols])


def within_fit(df: DataFrame, y: str, xs, p: Panel = PANEL):
    """Within estimator; returns the fit and the number of entities."""
    cols = [y, *xs]
    demeaned = within_rows(df, cols, p)
    m = moments(demeaned, cols)
    n_entities = complete_rows(df, cols).select(p.entity).distinct().count()
    fit = ols_from_moments(m, 0, list(range(1, len(cols))), list(xs), intercept=False)
    return fit, n_entities, demeaned


def fixed_effects_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within (country fixed effects) regression of REC on the seven regressors."""
    fit, n_entities, _ = within_fit(model_frame(spark, data_dir), RESPONSE, REGRESSORS)
    dfr = fit.n - n_entities - len(REGRESSORS)
    return coefficient_table(spark, fit.terms, fit.estimate, fit.std_error(dfr), dfr)


# -- per-entity models -----------------------------------------------------------

ARDL_TERMS = ["intercept", "REC_lag1", "GDP", "GDP_lag1", "CARBON", "CARBON_lag1"]


def with_lags(df: DataFrame, cols, k: int = 1, p: Panel = PANEL) -> DataFrame:
    """Adds ``{c}_lag{k}``: the value of the same entity at period t - k."""
    return df.withColumns({f"{c}_lag{k}": lag_expr(c, p, k) for c in cols})


def entity_ardl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country ARDL(1,1) of REC on GDP and CARBON, with long-run effects."""
    frame = with_lags(model_frame(spark, data_dir), ["REC", "GDP", "CARBON"])
    xs = ARDL_TERMS[1:]

    def long_run(fit):
        if fit is None:
            return {"GDP_long_run": None, "CARBON_long_run": None}
        b = dict(zip(fit.terms, fit.estimate))
        denom = 1 - b["REC_lag1"]
        return {f"{v}_long_run": (b[v] + b[f"{v}_lag1"]) / denom if denom != 0 else None
                for v in ("GDP", "CARBON")}

    fits = grouped_ols(frame, ["country"], "REC", xs, min_rows=len(ARDL_TERMS) + 1,
                       intercept_name="intercept", extra=long_run)
    return fits.select("country", "term", "estimate", "status")


def entity_fits(df: DataFrame, y: str, xs, min_rows: int = MIN_ENTITY_ROWS) -> DataFrame:
    """Per-country least squares with intercept (long form, with status)."""
    return grouped_ols(df, ["country"], y, list(xs), min_rows=min_rows)


def mean_group_table(fits: DataFrame) -> DataFrame:
    """Mean of per-entity coefficients; std_error = sqrt(sample variance / N)."""
    ok = fits.where(F.col("status") == "ok")
    agg = ok.groupBy("term").agg(F.avg("estimate").alias("estimate"),
                                 F.stddev_samp("estimate").alias("_sd"),
                                 F.count("*").alias("n_entities"))
    se = F.col("_sd") / F.sqrt(F.col("n_entities"))
    stat = F.try_divide(F.col("estimate"), se)
    return agg.select("term", "estimate", se.alias("std_error"), stat.alias("statistic"),
                      p_normal_two_sided(stat).alias("p_value"),
                      F.col("n_entities").cast("long"))


def mean_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-group estimate of REC on GDP, CARBON and GINI."""
    fits = entity_fits(model_frame(spark, data_dir), RESPONSE, MG_REGRESSORS)
    return mean_group_table(fits)


def _mg_covariance(fits: DataFrame, terms) -> tuple[np.ndarray, np.ndarray, int]:
    wide = (fits.where(F.col("status") == "ok").groupBy("country")
            .pivot("term", list(terms)).agg(F.first("estimate")))
    k = len(terms)
    aggs = [F.count("*").alias("n")] + [F.avg(t).alias(f"m{i}") for i, t in enumerate(terms)]
    aggs += [F.covar_samp(terms[i], terms[j]).alias(f"c{i}_{j}")
             for i in range(k) for j in range(i, k)]
    row = wide.agg(*aggs).first()
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] or math.nan for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = math.nan if v is None else v
    return mean, cov / max(n, 1), n


def hausman_mg_vs_fe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hausman test of mean-group against fixed-effects slopes of REC on GDP, CARBON, GINI."""
    frame = complete_rows(model_frame(spark, data_dir), [RESPONSE, *MG_REGRESSORS])
    fits = entity_fits(frame, RESPONSE, MG_REGRESSORS)
    b_mg, v_mg, _ = _mg_covariance(fits, MG_REGRESSORS)
    fe, n_entities, _ = within_fit(frame, RESPONSE, MG_REGRESSORS)
    dfr = fe.n - n_entities - len(MG_REGRESSORS)
    v_fe = fe.cov_unscaled * fe.sigma2(dfr)
    d = b_mg - fe.estimate
    v = v_mg - v_fe
    stat = None
    if np.all(np.isfinite(v)) and np.all(np.isfinite(d)):
        try:
            if abs(np.linalg.det(v)) > 1e-300 and np.linalg.cond(v) < 1e12:
                stat = float(d @ np.linalg.solve(v, d))
        except np.linalg.LinAlgError:
            stat = None
    p = chi2_upper(stat, 3) if stat is not None else None
    return _test_row(spark, stat, 3, p)


# -- residual tests ---------------------------------------------------------------

def _residual(fit, y: str, xs, intercept: bool = True):
    b = dict(zip(fit.terms, fit.estimate))
    pred = F.lit(float(b.get("(Intercept)", 0.0))) if intercept else F.lit(0.0)
    for x in xs:
        pred = pred + F.lit(float(b[x])) * F.col(x)
    return F.col(y) - pred


def breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studentised Breusch-Pagan test: n R^2 of squared pooled residuals on the regressors."""
    frame = complete_rows(model_frame(spark, data_dir), MODEL_COLUMNS)
    fit = pooled_fit(frame)
    aux = frame.withColumn("_e2", F.pow(_residual(fit, RESPONSE, REGRESSORS), 2))
    second = fit_ols(aux, "_e2", REGRESSORS)
    stat = second.n * second.r2
    return _test_row(spark, stat, len(REGRESSORS), chi2_upper(stat, len(REGRESSORS)))


def breusch_godfrey_panel(spark: SparkSession, data_dir: str, order: int = 1) -> DataFrame:
    """n R^2 of within residuals on the demeaned regressors and their zero-filled lag."""
    fit, _, demeaned = within_fit(model_frame(spark, data_dir), RESPONSE, REGRESSORS)
    res = demeaned.withColumn("_e", _residual(fit, RESPONSE, REGRESSORS, intercept=False))
    lags = [f"_e_lag{k}" for k in range(1, order + 1)]
    res = res.withColumns({f"_e_lag{k}": F.coalesce(lag_expr("_e", PANEL, k), F.lit(0.0))
                           for k in range(1, order + 1)})
    aux = fit_ols(res, "_e", [*REGRESSORS, *lags])
    stat = aux.n * aux.r2
    return _test_row(spark, stat, order, chi2_upper(stat, order))


def granger_causality(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """F test that lags of GDP add to lags of REC, lags by period within country."""
    frame = model_frame(spark, data_dir)
    lagged = frame.withColumns({f"{c}_l{k}": lag_expr(c, PANEL, k)
                                for c in ("REC", "GDP") for k in range(1, order + 1)})
    own = [f"REC_l{k}" for k in range(1, order + 1)]
    other = [f"GDP_l{k}" for k in range(1, order + 1)]
    cols = ["REC", *own, *other]
    m = moments(complete_rows(lagged, cols), cols)
    full = ols_from_moments(m, 0, list(range(1, len(cols))), own + other)
    restricted = ols_from_moments(m, 0, list(range(1, 1 + order)), own)
    df2 = int(full.n) - (1 + 2 * order)
    stat = ((restricted.rss - full.rss) / order) / (full.rss / df2) if df2 > 0 else None
    p = f_upper(stat, order, df2) if stat is not None else None
    return spark.createDataFrame([(_none(stat), order, df2, _none(p))],
                                 "statistic double, df1 int, df2 long, p_value double")


# -- quantile regression ------------------------------------------------------------

QUANTILES = (0.25, 0.5, 0.75)


def _quantile_table(spark: SparkSession, fits, xs) -> DataFrame:
    rows = []
    for tau, (beta, loss) in fits.items():
        for term, b in zip(["(Intercept)", *xs], beta):
            rows.append((float(tau), term, _none(b), _none(loss)))
    return spark.createDataFrame(rows, "tau double, term string, estimate double, "
                                       "check_loss double")


def quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear quantile regression of REC on the seven regressors at 0.25, 0.5 and 0.75."""
    from panelspark.operators.quantreg import quantile_fit
    frame = complete_rows(model_frame(spark, data_dir), MODEL_COLUMNS)
    return _quantile_table(spark, quantile_fit(frame, RESPONSE, REGRESSORS, QUANTILES),
                           REGRESSORS)


def panel_quantile_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile regression on country-demeaned data, with an intercept."""
    from panelspark.operators.quantreg import quantile_fit
    demeaned = within_rows(model_frame(spark, data_dir), MODEL_COLUMNS)
    return _quantile_table(spark, quantile_fit(demeaned, RESPONSE, REGRESSORS, QUANTILES),
                           REGRESSORS)


# -- Prais-Winsten with panel-corrected errors -------------------------------------------

def _shared_periods(k: int):
    """Worker for one pair of periods: the k x k sum over pairs of period sets, each divided by its shared periods."""
    def weigh(sets: pd.DataFrame) -> pd.DataFrame:
        v = sets[[f"v{i}" for i in range(k)]].to_numpy(float)
        periods = {t: i for i, t in enumerate(sorted({t for seen in sets["_seen"] for t in seen}))}
        has = np.zeros((len(sets), len(periods)))
        for row, seen in enumerate(sets["_seen"]):
            has[row, [periods[t] for t in seen]] = 1
        total = sum(v[i:i + 1000].T @ ((1 / (has[i:i + 1000] @ has.T)) @ v) for i in range(0, len(v), 1000))
        return pd.DataFrame({"cell": np.arange(k * k, dtype=np.int32), "value": total.ravel()})

    return weigh


def prais_winsten_fit(df: DataFrame, y: str, xs, p: Panel = PANEL):
    """Pooled regression with a common AR(1) coefficient and panel-corrected errors.

    rho comes from lagged pooled residuals within entity; rows are
    Prais-Winsten transformed (the first period of an entity scaled by
    sqrt(1 - rho^2)). The panel-corrected covariance uses the contemporaneous
    residual covariance of entities, each pair's over the periods that both
    have. With v_ts = sum of x_it u_is over the entities with one set of
    observed periods, its middle term is the sum of v_ts w_ts' / T over
    periods t, s and pairs of such sets that share T periods. That is linear
    in the number of entities.
    """
    xs = list(xs)
    rows = complete_rows(df, [y, *xs]).select(p.entity, p.time, y, *xs)
    ols = fit_ols(rows, y, xs)
    res = rows.withColumn("_e", _residual(ols, y, xs))
    res = res.withColumn("_e1", lag_expr("_e", p, 1))
    r = res.agg(F.sum(F.col("_e") * F.col("_e1")).alias("num"),
                F.sum(F.when(F.col("_e1").isNotNull(), F.col("_e1") ** 2)).alias("den")).first()
    rho = float(r["num"] / r["den"]) if r["den"] else 0.0
    rho = max(min(rho, 0.999), -0.999)
    scale = math.sqrt(1 - rho * rho)
    cols = [y, *xs]
    first = lag_expr("_one", p, 1).isNull()
    trans = rows.withColumn("_one", F.lit(1.0))
    trans = trans.select(p.entity, p.time, *[
        F.when(first, F.col(c) * scale).otherwise(F.col(c) - rho * lag_expr(c, p, 1)).alias(c)
        for c in [*cols, "_one"]])
    m = moments(trans, [*cols, "_one"])
    idx = list(range(1, len(cols) + 1))
    fit = ols_from_moments(m, 0, idx, [*xs, "(Intercept)"], intercept=False)
    b = dict(zip(fit.terms, fit.estimate))
    pred = F.lit(0.0)
    for t in fit.terms:
        pred = pred + F.lit(float(b[t])) * F.col("_one" if t == "(Intercept)" else t)
    u = trans.withColumn("_u", F.col(y) - pred)
    terms = [*xs, "_one"]
    per_entity = u.groupBy(p.entity).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(p.time), F.col("_u")))).alias("_us"))
    joined = u.select(p.entity, p.time, *terms).join(per_entity, p.entity)
    exploded = joined.select(F.col(p.time).alias("_t"), *terms, F.sort_array(F.map_keys("_us")).alias("_seen"),
                             F.explode("_us").alias("_s", "_us_val"))
    v = exploded.groupBy("_t", "_s", "_seen").agg(
        *[F.sum(F.col(t) * F.col("_us_val")).alias(f"v{i}") for i, t in enumerate(terms)])
    k = len(terms)
    sums = v.groupBy("_t", "_s").applyInPandas(_shared_periods(k), "cell int, value double") \
        .groupBy("cell").agg(F.sum("value")).collect()
    middle = np.zeros(k * k)
    for cell, value in sums:
        middle[cell] = value
    middle = middle.reshape(k, k)
    bread = fit.cov_unscaled
    cov = bread @ middle @ bread
    names = [*xs, "(Intercept)"]
    return names, fit.estimate, np.sqrt(np.clip(np.diag(cov), 0, None)), rho, fit


def prais_winsten_pcse(spark: SparkSession, data_dir: str) -> DataFrame:
    """REC on the seven regressors with common AR(1) errors and panel-corrected errors."""
    names, est, se, rho, fit = prais_winsten_fit(model_frame(spark, data_dir), RESPONSE,
                                                 REGRESSORS)
    table = coefficient_table(spark, names, est, se, None)
    extra = spark.createDataFrame([("rho", rho, None, None, None)], COEF_SCHEMA)
    return table.unionByName(extra)


# -- dynamic panels ----------------------------------------------------------------

def _ardl_frame(spark: SparkSession, data_dir: str, xs=("GDP", "CARBON")) -> DataFrame:
    """REC difference, lagged levels and current differences of the regressors."""
    frame = model_frame(spark, data_dir)
    cols = {"dREC": F.col("REC") - lag_expr("REC", PANEL, 1),
            "REC_lag1": lag_expr("REC", PANEL, 1)}
    for x in xs:
        cols[f"{x}_lag1"] = lag_expr(x, PANEL, 1)
        cols[f"d{x}"] = F.col(x) - lag_expr(x, PANEL, 1)
    return frame.withColumns(cols)


def pooled_ardl(spark: SparkSession, data_dir: str) -> DataFrame:
    """dREC on common lagged levels (REC, GDP, CARBON) with country intercepts and
    country short-run terms on dGDP and dCARBON; long-run effects -delta/lambda."""
    xs = ["GDP", "CARBON"]
    frame = _ardl_frame(spark, data_dir, xs)
    from panelspark.operators.dynamic import pooled_ardl_fit
    levels = ["REC_lag1", *[f"{x}_lag1" for x in xs]]
    terms, beta, se, n, n_ent, dfr = pooled_ardl_fit(frame, "country", "dREC", levels,
                                                     [f"d{x}" for x in xs])
    table = coefficient_table(spark, terms, beta, se, dfr)
    lam = beta[0]
    long_run = [(f"{x}_long_run", _none(-beta[i + 1] / lam) if lam else None, None, None, None)
                for i, x in enumerate(xs)]
    return table.unionByName(spark.createDataFrame(long_run, COEF_SCHEMA))


def pooled_mean_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common long-run effects of GDP and CARBON on REC; mean adjustment speed across countries.

    The last rows tell how many countries entered the estimate and how many have too few years for it.
    """
    xs = ["GDP", "CARBON"]
    frame = _ardl_frame(spark, data_dir, xs)
    from panelspark.operators.dynamic import pooled_mean_group_fit
    theta, se, per_entity, _, _ = pooled_mean_group_fit(
        frame, "country", "dREC", "REC_lag1", [f"{x}_lag1" for x in xs], [f"d{x}" for x in xs])
    table = coefficient_table(spark, [f"{x}_long_run" for x in xs], theta, se, None)
    phi = per_entity.agg(F.avg("phi").alias("m"), F.stddev_samp("phi").alias("s"), F.count("phi").alias("n"),
                         F.count_if(F.col("status") == "too_short").alias("short")).first()
    phi_se = phi["s"] / math.sqrt(phi["n"]) if phi["n"] and phi["s"] is not None else None
    adj = coefficient_table(spark, ["adjustment_speed"], [phi["m"]], [phi_se], None)
    counts = [("countries", float(phi["n"]), None, None, None),
              ("countries_too_short", float(phi["short"]), None, None, None)]
    return table.unionByName(adj).unionByName(spark.createDataFrame(counts, COEF_SCHEMA))


LONG_RUN_SCHEMA = ("term string, mg_estimate double, mg_std_error double, pmg_estimate double, "
                   "pmg_std_error double, n_entities long, hausman double, p_value double, chosen string")


def long_run_choice(frame: DataFrame, y: str, xs) -> DataFrame:
    """Long-run effects of ``xs`` on ``y`` by mean group and pooled mean group, and the Hausman choice between them.

    Both use the countries whose own error-correction regression can be solved
    and has more years than it could fit exactly. The pooled estimate is chosen
    unless the two differ significantly at 5%.
    """
    from panelspark.operators.dynamic import long_run_effects, pooled_mean_group_fit
    spark, xs = frame.sparkSession, list(xs)
    cells = complete_rows(frame, [y, *xs]).groupBy("country", "year").agg(*[F.avg(c).alias(c) for c in [y, *xs]])
    rows = cells.withColumns({
        "_dy": F.col(y) - lag_expr(y, PANEL, 1), "_y1": lag_expr(y, PANEL, 1),
        **{f"_d{x}": F.col(x) - lag_expr(x, PANEL, 1) for x in xs}})
    variables = "country", "_dy", "_y1", xs, [f"_d{x}" for x in xs]
    own = long_run_effects(rows, *variables).persist()
    k = len(xs)
    got = own.agg(F.count("*"), *[F.avg(F.col("theta")[i]) for i in range(k)], *[
        F.covar_samp(F.col("theta")[i], F.col("theta")[j]) for i in range(k) for j in range(k)]).first()
    n = got[0]
    if n < 2:
        return spark.createDataFrame([(x, None, None, None, None, n, None, None, None) for x in xs], LONG_RUN_SCHEMA)
    mg, v_mg = np.array(got[1:1 + k]), np.array(got[1 + k:]).reshape(k, k) / n
    pmg, se, _, _, v_pmg = pooled_mean_group_fit(rows.join(own.select("country"), "country", "left_semi"), *variables)
    own.unpersist()
    gap, between = mg - pmg, v_mg - v_pmg
    stat = float(gap @ np.linalg.solve(between, gap)) if np.linalg.matrix_rank(between) == k else None
    p = None if stat is None else 1.0 if stat <= 0 else float(chi2_upper(stat, k))
    chosen = "MG" if p is not None and p < 0.05 else "PMG"
    return spark.createDataFrame([
        (x, float(mg[i]), math.sqrt(v_mg[i, i]), float(pmg[i]), float(se[i]), n, stat, p, chosen)
        for i, x in enumerate(xs)], LONG_RUN_SCHEMA)


def final_long_run_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run effects of GDP and CARBON on REC, and whether countries may share them."""
    return long_run_choice(model_frame(spark, data_dir), RESPONSE, ["GDP", "CARBON"])


def _gmm(spark: SparkSession, data_dir: str):
    from panelspark.operators.gmm import system_gmm as fit_system_gmm
    return fit_system_gmm(model_frame(spark, data_dir), "country", "year", RESPONSE,
                          REGRESSORS, lags=(2, 3))


def system_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step system GMM of REC on its lag and the seven regressors (Windmeijer errors)."""
    res = _gmm(spark, data_dir)
    return coefficient_table(spark, res.terms, res.estimate, res.std_error, None)


def arellano_bond_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arellano-Bond z tests of first- and second-order correlation in differenced residuals."""
    from panelspark.operators.gmm import gmm_tests
    rows = [(t, _none(s), int(d), _none(p)) for t, s, d, p in gmm_tests(_gmm(spark, data_dir))
            if t.startswith("ar")]
    return spark.createDataFrame(rows, "test string, statistic double, df int, p_value double")


def gmm_specification_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hansen J over-identification and joint Wald tests of the system GMM fit."""
    from panelspark.operators.gmm import gmm_tests
    rows = [(t, _none(s), int(d), _none(p)) for t, s, d, p in gmm_tests(_gmm(spark, data_dir))
            if not t.startswith("ar")]
    return spark.createDataFrame(rows, "test string, statistic double, df int, p_value double")
