"""The study's descriptive jobs on the clean panel.

Every job reads the delivered panel (``study_panel``), renames it to the
study's variable names and computes one statistics table. Rows are reduced by
Spark aggregates; only result-sized tables are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import guarded_log, nan_to_null
from panelspark.operators import describe as D
from panelspark.operators.aggregates import (
    coverage_report as coverage_by_entity,
    entities_per_class,
    global_means,
    group_means,
    panel_dims,
    trend_band,
)
from panelspark.operators.columns import encode_categories
from panelspark.operators.joins import join_null_safe
from panelspark.operators.missing import impute_cascade, impute_simple
from panelspark.operators.reshape import mean_matrix, melt_variables
from panelspark.operators.windows import demean, latest_per_group, lag_expr
from panelspark.panel import Panel
from panelspark.sources.tables import read_table, require_columns

PANEL = Panel("country", "year")

# Delivered column names and the study names they take.
STUDY_NAMES = {
    "renew_energy_cons": "REC", "gini_disp": "GINI", "gdp_per_capita": "GDP",
    "labour_force_total": "LABOUR", "foreign_direct_inv": "FDI", "trade": "TRADE",
    "urban": "URBAN", "co2": "CARBON", "energy_intensity": "ENERGY_INTENSITY",
    "reg_quality": "REG_QUALITY", "income_level_stable": "income_group",
}
# The ten study variables, in table order.
STUDY_VARIABLES = ["REC", "GINI", "GDP", "LABOUR", "FDI", "TRADE", "URBAN", "CARBON",
                   "ENERGY_INTENSITY", "REG_QUALITY"]
# Model-frame variables: the response first, then the seven regressors.
MODEL_VARIABLES = ["REC", "GINI", "GDP", "FDI", "TRADE", "CARBON", "ENERGY_INTENSITY",
                   "REG_QUALITY"]
RESPONSE = "REC"
REGRESSORS = MODEL_VARIABLES[1:]
PREDICTORS = ["GINI", "GDP", "LABOUR", "FDI", "TRADE", "URBAN", "CARBON", "ENERGY_INTENSITY",
              "REG_QUALITY"]
# Variable categories of the grouped descriptive tables.
CATEGORIES = {
    "Economic": ["GDP", "FDI", "TRADE", "LABOUR"],
    "Social": ["GINI", "URBAN"],
    "Environmental": ["REC", "CARBON", "ENERGY_INTENSITY"],
    "Institutional": ["REG_QUALITY"],
}
# Income groups from poorest to richest.
INCOME_ORDER = ["Low income", "Lower-middle income", "Upper-middle income", "High income"]
LOGGED = ["CARBON", "GDP"]
SHIFT_LOGGED = ["REC", "FDI"]


def to_analysis_panel(panel: DataFrame) -> DataFrame:
    """Study names; the bookkeeping flag is dropped; values unchanged."""
    require_columns(panel, ["country", "year", *STUDY_NAMES], "study panel")
    return panel.select(F.col("country"), F.col("year").cast("int"),
                        F.col("income_level_stable").alias("income_group"),
                        *[F.col(src).cast("double").alias(dst) for src, dst in STUDY_NAMES.items()
                          if dst != "income_group"])


def to_model_frame(analysis: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Logs of CARBON and GDP (null unless > 0); ln(x - min + 1) of REC and FDI. ``keep`` names further columns to pass on."""
    mins = analysis.agg(*[F.min(nan_to_null(c)).alias(c) for c in SHIFT_LOGGED]).first()
    cols = {c: guarded_log(c) for c in LOGGED}
    for c in SHIFT_LOGGED:
        m = mins[c]
        cols[c] = guarded_log(F.col(c) - F.lit(m) + F.lit(1.0)) if m is not None \
            else F.lit(None).cast("double")
    out = analysis.withColumns(cols)
    return out.select("country", "year", *keep, *MODEL_VARIABLES)


def analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered panel under study names, ready for analysis."""
    return to_analysis_panel(read_table(spark, data_dir, "study_panel"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis panel log-transformed for modelling."""
    return to_model_frame(analysis_panel(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary, mean, nulls and non-positive values per study variable."""
    return D.summarize(analysis_panel(spark, data_dir), STUDY_VARIABLES)


def describe_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full descriptive table with the Jarque-Bera test per study variable."""
    return D.describe(analysis_panel(spark, data_dir), STUDY_VARIABLES)


def jarque_bera_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jarque-Bera statistic and p-value per income group and study variable."""
    return D.jarque_bera(analysis_panel(spark, data_dir), STUDY_VARIABLES, ["income_group"]) \
        .select("income_group", "variable", "n", "jb", "p_value")


def describe_variable_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped descriptives per variable category and income group."""
    return D.describe_by(analysis_panel(spark, data_dir), STUDY_VARIABLES, ["income_group"],
                         categories=CATEGORIES).select(
        "category", "variable", "income_group", "sample_size", "mean", "sd", "min", "max",
        "skew", "kurt", "jb", "jb_p")


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per study variable."""
    return D.boxplot_stats(analysis_panel(spark, data_dir), STUDY_VARIABLES)


def linear_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of GINI on GDP per income group with a 95% band."""
    return D.linear_smooth(analysis_panel(spark, data_dir), "GDP", "GINI", ["income_group"])


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of GINI with Sturges bins and rounded breaks."""
    return D.histogram(analysis_panel(spark, data_dir), "GINI")


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of GINI per income group."""
    return D.kernel_density(analysis_panel(spark, data_dir), "GINI", ["income_group"])


def scatter_matrix_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 2-D bin counts of every pair of study variables."""
    return D.scatter_matrix_bins(analysis_panel(spark, data_dir), STUDY_VARIABLES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the model-frame variables on complete rows."""
    return D.correlation_matrix(model_frame(spark, data_dir), MODEL_VARIABLES, use="complete")


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations with counts and t-test p-values."""
    return D.correlation_test(model_frame(spark, data_dir), MODEL_VARIABLES, use="pairwise")


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower triangle of the correlation tests with printable labels."""
    return D.correlation_triangle(correlation_test(spark, data_dir), MODEL_VARIABLES)


def correlation_by_income_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of REC with each predictor within each income group."""
    return D.correlation_by_group(analysis_panel(spark, data_dir), RESPONSE, PREDICTORS,
                                  ["income_group"])


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each regressor of the REC model."""
    values = D.vif(model_frame(spark, data_dir), REGRESSORS, extra_complete=[RESPONSE])
    return spark.createDataFrame(values, "term string, vif double")


def pca_first_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """First principal component score of each complete row of standardised regressors."""
    return D.pca_scores(model_frame(spark, data_dir), REGRESSORS, ["country", "year"])


def panel_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities, periods, rows, balance and repeated keys of the panel."""
    return panel_dims(analysis_panel(spark, data_dir), PANEL)


def country_means_on_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country means of GINI, GDP and REC attached to every area shape."""
    means = group_means(analysis_panel(spark, data_dir), ["country"], ["GINI", "GDP", "REC"])
    means = means.select(F.col("country").alias("name"), F.col("GINI").alias("mean_gini"),
                         F.col("GDP").alias("mean_gdp"), F.col("REC").alias("mean_rec"))
    shapes = read_table(spark, data_dir, "area_shapes")
    return shapes.join(means, on="name", how="left").select(
        "name", "iso_code", "geometry", "mean_gini", "mean_gdp", "mean_rec")


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional mean of each study variable per year."""
    return group_means(analysis_panel(spark, data_dir), ["year"], STUDY_VARIABLES)


def column_global_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean of every study variable, the fallback for gap filling."""
    return global_means(analysis_panel(spark, data_dir), STUDY_VARIABLES)


def income_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Gini and its standard error per income group and year."""
    return trend_band(analysis_panel(spark, data_dir), ["income_group", "year"], "GINI") \
        .select("income_group", "year", "n", "mean_gini", "se_gini")


def latest_year_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend band's rows at each income group's last year."""
    band = income_trend_band(spark, data_dir)
    last = band.groupBy("income_group").agg(F.max("year").alias("year"))
    return join_null_safe(band, last, ["income_group", "year"], "left_semi").select(
        "income_group", "year", "mean_gini", "se_gini")


def lagged_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags by period, differences and log differences of REC, GDP and CARBON."""
    df = analysis_panel(spark, data_dir)
    cols = {}
    for c in ["REC", "GDP", "CARBON"]:
        lag = lag_expr(c, PANEL, 1)
        cols[f"{c}_lag1"] = lag
        cols[f"{c}_diff"] = F.col(c) - lag
        cols[f"{c}_dlog"] = F.when((F.col(c) > 0) & (lag > 0), F.log(c) - F.log(lag))
    return df.select("country", "year", *[v.alias(k) for k, v in cols.items()])


def within_demeaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each study variable minus its country mean."""
    df = analysis_panel(spark, data_dir).withColumns(
        {c: nan_to_null(c) for c in STUDY_VARIABLES})
    return demean(df, PANEL, STUDY_VARIABLES).select("country", "year", *STUDY_VARIABLES)


def simple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENERGY_INTENSITY gaps take the mean, REG_QUALITY gaps the exact median."""
    df = analysis_panel(spark, data_dir)
    values = df.select(nan_to_null("REG_QUALITY").alias("v"))
    from panelspark.operators.quantiles import exact_quantiles
    median = exact_quantiles(values, [], "v", [0.5]).first()
    mean = df.agg(F.avg(nan_to_null("ENERGY_INTENSITY"))).first()[0]
    med = median["quantile"] if median is not None else None
    return df.select("country", "year",
                     F.coalesce(nan_to_null("ENERGY_INTENSITY"),
                                F.lit(mean).cast("double")).alias("ENERGY_INTENSITY"),
                     F.coalesce(nan_to_null("REG_QUALITY"),
                                F.lit(med).cast("double")).alias("REG_QUALITY"))


def fill_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the country-year grid and fill every gap (interpolate, hold ends, mean)."""
    df = analysis_panel(spark, data_dir)
    keyed = df.groupBy("country", "year").agg(
        F.min("income_group").alias("income_group"),
        *[F.avg(nan_to_null(c)).alias(c) for c in STUDY_VARIABLES])
    filled = impute_cascade(keyed, PANEL, STUDY_VARIABLES, filled_col="filled_cells")
    return filled.select("country", "year", "income_group", *STUDY_VARIABLES, "filled_cells")


def income_group_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer level code per income group, in income order, with row counts."""
    df = analysis_panel(spark, data_dir)
    counts = df.groupBy("income_group").agg(F.count("*").alias("n_rows"))
    coded = encode_categories(counts.where(F.col("income_group").isNotNull()), "income_group",
                              INCOME_ORDER)
    nulls = counts.where(F.col("income_group").isNull()).withColumn(
        "code", F.lit(None).cast("int"))
    return coded.unionByName(nulls).select("income_group", F.col("code").cast("int"),
                                           F.col("n_rows").cast("long"))


def panel_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country, year and study variable (null values kept)."""
    return melt_variables(analysis_panel(spark, data_dir), ["country", "year", "income_group"],
                          STUDY_VARIABLES)


def year_by_country_matrix(spark: SparkSession, data_dir: str,
                           variable: str = "GDP") -> DataFrame:
    """One row per year, one column per country, of one study variable.

    The country list is the set of distinct countries (one small aggregate);
    a task lays out each year's row.
    """
    df = analysis_panel(spark, data_dir)
    countries = [r[0] for r in df.select("country").where(F.col("country").isNotNull())
                 .distinct().orderBy("country").collect()]
    return mean_matrix(df, "year", "country", variable, countries).orderBy("year")


def entities_per_income_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries per income class of the panel (1996-2022)."""
    df = read_table(spark, data_dir, "study_panel").where(F.col("year").between(1996, 2022))
    return entities_per_class(df, PANEL, "income_level_stable").select(
        F.col("income_level_stable").alias("income_level"), F.col("n_countries").cast("long"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years per country (1996-2022), most covered first."""
    df = read_table(spark, data_dir, "study_panel").where(F.col("year").between(1996, 2022))
    return coverage_by_entity(df, PANEL).select("country", F.col("years_available").cast("long"))


# Reference SQL over the delivered tables (registered as views under their
# names) for the jobs whose result plain SQL states. The tests run it in
# DuckDB and compare it with the Spark jobs.

_ANALYSIS_SELECT = (
    "SELECT country, CAST(year AS INTEGER) AS year, income_level_stable AS income_group, "
    + ", ".join(f"CAST({src} AS DOUBLE) AS {dst}" for src, dst in STUDY_NAMES.items()
                if dst != "income_group")
    + " FROM study_panel")

ANALYSIS_PANEL_SQL = _ANALYSIS_SELECT

MODEL_FRAME_SQL = f"""
WITH a AS ({_ANALYSIS_SELECT}),
m AS (SELECT min(REC) AS min_rec, min(FDI) AS min_fdi FROM a)
SELECT country, year,
  CASE WHEN REC - min_rec + 1 > 0 THEN ln(REC - min_rec + 1) END AS REC,
  GINI,
  CASE WHEN GDP > 0 THEN ln(GDP) END AS GDP,
  CASE WHEN FDI - min_fdi + 1 > 0 THEN ln(FDI - min_fdi + 1) END AS FDI,
  TRADE,
  CASE WHEN CARBON > 0 THEN ln(CARBON) END AS CARBON,
  ENERGY_INTENSITY, REG_QUALITY
FROM a CROSS JOIN m
"""

PERIOD_MEANS_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}) SELECT year, "
    + ", ".join(f"avg({v}) AS {v}" for v in STUDY_VARIABLES)
    + " FROM a GROUP BY year")

COLUMN_GLOBAL_MEANS_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}) SELECT "
    + ", ".join(f"avg(CASE WHEN isnan({v}) THEN NULL ELSE {v} END) AS {v}"
                for v in STUDY_VARIABLES)
    + " FROM a")

ENTITIES_PER_INCOME_CLASS_SQL = """
SELECT income_level_stable AS income_level, count(DISTINCT country) AS n_countries
FROM study_panel WHERE year BETWEEN 1996 AND 2022 GROUP BY income_level_stable
"""

COVERAGE_REPORT_SQL = """
SELECT country, count(DISTINCT year) AS years_available
FROM study_panel WHERE year BETWEEN 1996 AND 2022
GROUP BY country ORDER BY years_available DESC, country
"""

_TREND_BAND_SELECT = f"""
WITH a AS ({_ANALYSIS_SELECT})
SELECT income_group, year, count(GINI) AS n, avg(GINI) AS mean_gini,
  CASE WHEN count(GINI) >= 2 THEN stddev_samp(GINI) / sqrt(count(GINI)) END AS se_gini
FROM a GROUP BY income_group, year HAVING count(GINI) > 0
"""

INCOME_TREND_BAND_SQL = _TREND_BAND_SELECT

LATEST_YEAR_PER_GROUP_SQL = f"""
WITH b AS ({_TREND_BAND_SELECT})
SELECT income_group, year, mean_gini, se_gini FROM b
WHERE year = (SELECT max(year) FROM b AS b2
              WHERE b2.income_group IS NOT DISTINCT FROM b.income_group)
"""

INCOME_GROUP_CODES_SQL = f"""
WITH c AS (SELECT income_level_stable AS income_group, count(*) AS n_rows
           FROM study_panel GROUP BY income_level_stable)
SELECT income_group,
  CAST(CASE
    WHEN income_group IS NULL THEN NULL
    {" ".join(f"WHEN income_group = '{g}' THEN {i + 1}" for i, g in enumerate(INCOME_ORDER))}
    ELSE {len(INCOME_ORDER)} + (SELECT count(*) FROM c AS o
                WHERE o.income_group NOT IN ({", ".join(f"'{g}'" for g in INCOME_ORDER)})
                  AND o.income_group <= c.income_group)
  END AS INTEGER) AS code,
  n_rows
FROM c
"""

PANEL_TO_LONG_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}) "
    + " UNION ALL ".join(
        f"SELECT country, year, income_group, '{v}' AS variable, {v} AS value FROM a"
        for v in STUDY_VARIABLES))

WITHIN_DEMEANED_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}) SELECT country, year, "
    + ", ".join(f"{v} - avg({v}) OVER (PARTITION BY country) AS {v}" for v in STUDY_VARIABLES)
    + " FROM a")

PANEL_DIMENSIONS_SQL = """
WITH per AS (SELECT country, count(*) AS n, count(DISTINCT year) AS ny
             FROM study_panel GROUP BY country),
keys AS (SELECT country, year, count(*) AS c FROM study_panel GROUP BY country, year),
tot AS (SELECT count(DISTINCT country) AS n_entities, count(DISTINCT year) AS n_periods,
               count(*) AS n_rows, min(year) AS min_year, max(year) AS max_year
        FROM study_panel),
dup AS (SELECT count(*) AS duplicate_keys FROM keys WHERE c > 1)
SELECT n_entities, n_periods, n_rows, CAST(min_year AS INTEGER) AS min_year,
  CAST(max_year AS INTEGER) AS max_year,
  (SELECT min(n) FROM per) AS min_per_entity, (SELECT max(n) FROM per) AS max_per_entity,
  (SELECT bool_and(ny = n_periods) FROM per) AND duplicate_keys = 0 AS balanced,
  duplicate_keys
FROM tot CROSS JOIN dup
"""

SUMMARY_STATS_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}) "
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, min({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
        f"quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, "
        f"quantile_cont({v}, 0.75) AS q3, max({v}) AS max, "
        f"count(*) - count({v}) AS n_null, count(*) FILTER (WHERE {v} <= 0) AS n_nonpositive "
        f"FROM a" for v in STUDY_VARIABLES))

CORRELATION_MATRIX_SQL = (
    f"WITH f AS ({MODEL_FRAME_SQL}), c AS (SELECT * FROM f WHERE "
    + " AND ".join(f"{v} IS NOT NULL" for v in MODEL_VARIABLES) + ") "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS var1, '{b}' AS var2, corr({a}, {b}) AS r FROM c"
        for a in MODEL_VARIABLES for b in MODEL_VARIABLES))

COUNTRY_MEANS_ON_SHAPES_SQL = f"""
WITH a AS ({_ANALYSIS_SELECT}),
m AS (SELECT country, avg(GINI) AS mean_gini, avg(GDP) AS mean_gdp, avg(REC) AS mean_rec
      FROM a GROUP BY country)
SELECT s.name, s.iso_code, s.geometry, m.mean_gini, m.mean_gdp, m.mean_rec
FROM area_shapes AS s LEFT JOIN m ON s.name = m.country
"""

_LAGGED = ["REC", "GDP", "CARBON"]

LAGGED_DIFFERENCES_SQL = (
    f"WITH a AS ({_ANALYSIS_SELECT}), "
    "p AS (SELECT country, year, "
    + ", ".join(f"CASE WHEN count(*) = 1 THEN any_value({v}) END AS {v}" for v in _LAGGED)
    + " FROM a GROUP BY country, year) SELECT a.country, a.year, "
    + ", ".join(
        f"p.{v} AS {v}_lag1, a.{v} - p.{v} AS {v}_diff, "
        f"CASE WHEN a.{v} > 0 AND p.{v} > 0 THEN ln(a.{v}) - ln(p.{v}) END AS {v}_dlog"
        for v in _LAGGED)
    + " FROM a LEFT JOIN p ON a.country = p.country AND a.year - 1 = p.year")

SIMPLE_IMPUTATION_SQL = f"""
WITH a AS ({_ANALYSIS_SELECT})
SELECT country, year,
  coalesce(ENERGY_INTENSITY, (SELECT avg(ENERGY_INTENSITY) FROM a)) AS ENERGY_INTENSITY,
  coalesce(REG_QUALITY, (SELECT median(REG_QUALITY) FROM a)) AS REG_QUALITY
FROM a
"""
