"""The study's cleaning jobs: raw indicator downloads to a gap-free country-year panel.

Each public job is a function of ``(spark, data_dir)`` that reads named
Parquet tables and returns a DataFrame; the building blocks below take and
return DataFrames so they can be reused on other inputs.

Plan shape at scale: the eleven sources are unpivoted into one long table and
merged by a single ``groupBy(country, year).pivot(source)`` (one shuffle, with
map-side averaging of repeated cells) instead of ten full joins. Countries are
then shuffled once for the per-country windows. Hot areas delivered many
times are combined by partial aggregation before any window sees them.
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import INCOME_UNKNOWN, classify
from panelspark.functions.numbers import DECIMAL_PATTERN, nan_to_null, read_number, scrub_number
from panelspark.operators.aggregates import stable_class, transition_flags
from panelspark.operators.columns import clean_headers, recode_values
from panelspark.operators.missing import impute_cascade
from panelspark.operators.windows import interpolate_linear
from panelspark.panel import Panel
from panelspark.session import settle, shared_dir
from panelspark.sources.files import read_csv_dir, tag_source, write_snapshot
from panelspark.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)

PANEL = Panel("country", "year")

# Source names (file stems) of the nine text-valued indicator downloads.
WIDE_SOURCES = ("energy_consumption", "energy_intensity", "FDI", "fossil", "GNI", "HDI",
                "LFT", "trade", "urban")
# Source names of the two numeric downloads.
PLAIN_SOURCES = ("co2", "gdp")
# Column order of the merged country-year table.
MERGED_COLUMNS = ("co2", "gdp", "energy_consumption", "energy_intensity", "FDI", "fossil",
                  "GNI", "HDI", "LFT", "trade", "urban")
# Sources dropped from the panel after years are counted.
DROPPED_SOURCES = ("GNI", "HDI", "fossil")
# Study names of the kept sources.
PANEL_NAMES = {"gdp": "gdp_per_capita", "energy_consumption": "renew_energy_cons",
               "LFT": "labour_force_total", "FDI": "foreign_direct_inv"}
GOVERNANCE_MEASURES = ("estimate", "stddev", "nsource", "pctrank", "pctranklower",
                       "pctrankupper")

CLASS_PERIOD = (1996, 2020)
PANEL_PERIOD = (1993, 2022)
FINAL_PERIOD = (1996, 2022)
GOVERNANCE_GRID = (1993, 2002)
MIN_COVERAGE = 25

_YEAR_COLUMN = re.compile(r"^y(\d{4})$")


def year_columns(df: DataFrame) -> list[str]:
    """Columns named ``yYYYY``, in schema order."""
    return [c for c in df.columns if _YEAR_COLUMN.match(c)]


# -- building blocks ---------------------------------------------------------

def _table_names(table: DataFrame) -> DataFrame:
    """Headers such as ``Country Name`` and ``1996 [YR1996]`` become ``country_name`` and ``y1996``."""
    def named(header: str) -> str:
        return f"y{header}" if re.fullmatch(r"\d{4}", header) else header.lower().replace(" ", "_")

    table = clean_headers(table)
    return table.toDF(*map(named, table.columns))


def _stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """Indicator files as one table, the file's stem as its ``source``; they may cover different years."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [tag_source(table, source) for source, table in tables.items()])


def indicators_from_csv(spark: SparkSession, folder: str, include: list[str] | None = None) -> DataFrame:
    """A folder of downloaded CSV files as one indicator table; cells stay text."""
    tables = {source: _table_names(table) for source, table in read_csv_dir(spark, folder, include).items()}
    if not tables:
        raise ValueError(f"no CSV files to read in {folder}")
    return _stacked(tables)


def sources_from_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The indicator, governance and inequality tables of a folder of downloaded CSV files.

    An indicator file is one that is named after a source and has names, codes
    and years in its header; the other two are known by their columns. Files of
    any other layout are left alone. Names stay as they are: only an empty cell
    is missing, so a country can be called 'NA'.
    """
    wide: dict[str, DataFrame] = {}
    plain: dict[str, DataFrame] = {}
    governance = inequality = None
    for name, table in read_csv_dir(spark, folder, missing="").items():
        table = _table_names(table)
        columns = set(table.columns)
        if {"country_name", "country_code"} <= columns and year_columns(table):
            if name in WIDE_SOURCES:
                wide[name] = table
            elif name in PLAIN_SOURCES:
                plain[name] = table
        elif {"countryname", "year", "indicator", *GOVERNANCE_MEASURES} <= columns:
            governance = table
        elif {"country", "year", "gini_disp"} <= columns:
            inequality = table.withColumns({"year": F.col("year").cast("int"), "gini_disp": F.col("gini_disp").cast("double")})
    found = {"indicators": wide, "co2 or gdp": plain, "governance": governance, "inequality": inequality}
    if absent := [what for what, tables in found.items() if not tables]:
        raise ValueError(f"{folder} has no CSV file for {', '.join(absent)}")
    return _stacked(wide), _stacked(plain), governance, inequality


def unpivot_indicators(df: DataFrame, text: bool) -> DataFrame:
    """Year columns to rows of (source, country, country_code, year, value).

    The year comes from each column's name. Text cells count only when they
    read as a decimal number; numeric cells lose null and NaN.
    """
    require_columns(df, ["source", "country_name", "country_code"])
    years = year_columns(df)
    if not years:
        raise ValueError("no year columns named yYYYY in the indicator table")
    ids = ["source", "country_name", "country_code"]
    cells = df.select(*ids, *[F.col(c).cast("string" if text else "double").alias(c)
                              for c in years])
    long = cells.unpivot(ids, years, "_column", "_cell")
    value = read_number("_cell") if text else nan_to_null("_cell")
    return (long.select("source", F.col("country_name").alias("country"), "country_code",
                        F.regexp_extract("_column", r"(\d{4})", 1).cast("int").alias("year"),
                        value.alias("value"))
            .where(F.col("value").isNotNull()))


def indicator_long(wide: DataFrame, plain: DataFrame) -> DataFrame:
    """Both indicator tables as one long table."""
    return unpivot_indicators(wide, text=True).unionByName(unpivot_indicators(plain, text=False))


def merge_sources(long: DataFrame, sources=MERGED_COLUMNS) -> DataFrame:
    """One row per (country, year) in any source; the mean of each source's values.

    Equivalent to averaging repeated keys per source and full-joining the
    sources, as one aggregate over the pivoted source column.
    """
    return (long.groupBy("country", "year").pivot("source", list(sources))
            .agg(F.avg("value")))


def exclude_names(df: DataFrame, names: DataFrame, col: str = "country",
                  name_col: str = "name") -> DataFrame:
    """Drop rows whose name equals an excluded name exactly; a null name is kept.

    An anti join: Spark broadcasts the list when its measured size is under
    the broadcast threshold and shuffles otherwise.
    """
    listed = names.select(F.col(name_col).alias("_excluded")).where(
        F.col("_excluded").isNotNull()).distinct()
    return df.join(listed, df[col] == listed["_excluded"], "left_anti")


def clean_governance(gov: DataFrame) -> DataFrame:
    """Scrubbed governance measures, rows with a usable estimate."""
    require_columns(gov, ["countryname", "year", "indicator", *GOVERNANCE_MEASURES])
    return (gov.select(F.col("countryname").alias("country"), F.col("year").cast("int"),
                       "indicator", *[scrub_number(c).alias(c) for c in GOVERNANCE_MEASURES])
            .where(F.col("estimate").isNotNull()))


def regulatory_quality(gov: DataFrame, grid=GOVERNANCE_GRID) -> DataFrame:
    """Regulatory-quality series per country, gap-filled over the grid plus its own years.

    ``was_missing`` flags (country, year) cells without an estimate; they are
    filled by linear interpolation in year with the end values held.
    """
    rq = (clean_governance(gov).where(F.col("indicator") == "rq")
          .groupBy("country", "year").agg(F.avg("estimate").alias("reg_quality")))
    lo, hi = grid
    added = (rq.select("country").distinct()
             .select("country", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year")))
    full = rq.join(added, on=["country", "year"], how="full")
    flagged = full.withColumn("was_missing", F.col("reg_quality").isNull())
    return interpolate_linear(flagged, PANEL, ["reg_quality"]).select(
        "country", "year", "reg_quality", "was_missing")


def covered_inequality(ineq: DataFrame, excluded: DataFrame, period=PANEL_PERIOD,
                       min_years: int = MIN_COVERAGE) -> DataFrame:
    """Inequality rows of countries covered in at least ``min_years`` distinct years."""
    lo, hi = period
    rows = exclude_names(ineq.where(F.col("year").between(lo, hi)), excluded)
    counts = (rows.select("country", "year").distinct().groupBy("country")
              .agg(F.count("*").alias("_years")))
    kept = counts.where(F.col("_years") >= min_years).select("country")
    return rows.join(kept, rows["country"].eqNullSafe(kept["country"]), "left_semi").select(
        "country", F.col("year").cast("int"), F.col("gini_disp").cast("double"))


def _years_available(df: DataFrame) -> DataFrame:
    counts = df.groupBy("country").agg(F.count_distinct("year").alias("years_available"))
    return df.join(counts, df["country"].eqNullSafe(counts["country"]), "left").drop(
        counts["country"])


def _join_inequality_governance(main: DataFrame, ineq: DataFrame, reg: DataFrame) -> DataFrame:
    # Repeated inequality estimates of one country-year are averaged, so the
    # panel keeps one row per country and year.
    gini = ineq.groupBy("country", "year").agg(F.avg(nan_to_null("gini_disp")).alias("gini_disp"))
    return (main.join(gini, on=["country", "year"], how="inner")
            .join(reg, on=["country", "year"], how="left"))


MEASURES = ["co2", "gdp_per_capita", "renew_energy_cons", "energy_intensity", "foreign_direct_inv",
            "labour_force_total", "trade", "urban", "gini_disp", "reg_quality"]


def report_gaps(joined: DataFrame, panel: DataFrame) -> dict[str, tuple[int, int]]:
    """Log and return, for every measure, how many cells of the panel were filled and how many are still empty."""
    def observed(df: DataFrame):
        inside = df.where(F.col("year").between(*FINAL_PERIOD))
        return inside.agg(F.count("*").alias("rows"), *[F.count(nan_to_null(c)).alias(c) for c in MEASURES]).first()

    before, after = observed(joined), observed(panel)
    gaps = {c: (after[c] - before[c], after["rows"] - after[c]) for c in MEASURES}
    log.info("cells filled and still empty: %s", gaps)
    return gaps


def income_sources(wide: DataFrame, plain: DataFrame, gov: DataFrame, ineq: DataFrame,
                   excluded: DataFrame) -> DataFrame:
    """All sources joined by country and year, with stable income classes and the gaps still in."""
    merged = merge_sources(indicator_long(wide, plain))
    classes = stable_class(merged, PANEL, "gdp", CLASS_PERIOD)
    main = merged.join(classes, on="country", how="left")
    main = exclude_names(main, excluded).where(F.col("year").between(*PANEL_PERIOD))
    main = _years_available(main).drop(*DROPPED_SOURCES).withColumnsRenamed(PANEL_NAMES)
    return _join_inequality_governance(main, covered_inequality(ineq, excluded),
                                       regulatory_quality(gov))


def income_panel(joined: DataFrame) -> DataFrame:
    """The gap-free country-year panel from the joined sources."""
    filled = impute_cascade(joined, PANEL, [*MEASURES, "avg_gdp", "years_available"])
    out = (filled.where(F.col("year").between(*FINAL_PERIOD))
           .withColumn("income_level_stable", classify("avg_gdp"))
           .withColumn("income_level", F.coalesce("income_level", "income_level_stable")))
    return out.select("country", "year", "co2", "gdp_per_capita", "renew_energy_cons",
                      "energy_intensity", "foreign_direct_inv", "labour_force_total", "trade",
                      "urban", "avg_gdp", "income_level", "years_available", "gini_disp",
                      "reg_quality", "was_missing", "income_level_stable")


def income_sources_dynamic(wide: DataFrame, plain: DataFrame, gov: DataFrame, ineq: DataFrame,
                           excluded: DataFrame) -> DataFrame:
    """Variant: yearly income class per row, transition flag, working coverage rule, gaps still in."""
    merged = merge_sources(indicator_long(wide, plain))
    dynamic = merged.withColumn("income_level_dynamic", classify("gdp"))
    stable = stable_class(merged, PANEL, "gdp", CLASS_PERIOD,
                          label_col="income_level_stable").drop("avg_gdp")
    flags = transition_flags(dynamic, PANEL, "income_level_dynamic").drop("n_classes")
    main = dynamic.join(stable, on="country", how="left").join(flags, on="country", how="left") \
        .withColumn("income_level_stable", F.coalesce("income_level_stable", F.lit(INCOME_UNKNOWN)))
    main = exclude_names(main, excluded).where(F.col("year").between(*PANEL_PERIOD))
    main = _years_available(main)
    thin = (F.col("income_level_dynamic").isin("High income", "Upper-middle income")
            & (F.col("years_available") < MIN_COVERAGE))
    main = (main.where(~F.coalesce(thin, F.lit(False))).drop(*DROPPED_SOURCES)
            .withColumnsRenamed(PANEL_NAMES))
    return _join_inequality_governance(main, covered_inequality(ineq, excluded),
                                       regulatory_quality(gov))


def income_panel_dynamic(joined: DataFrame) -> DataFrame:
    """The gap-free panel with yearly classes from the joined sources."""
    filled = impute_cascade(joined, PANEL, [*MEASURES, "years_available"])
    return filled.select("country", "year", "co2", "gdp_per_capita", "renew_energy_cons",
                         "energy_intensity", "foreign_direct_inv", "labour_force_total",
                         "trade", "urban", "income_level_dynamic", "income_level_stable",
                         "transitioned", "years_available", "gini_disp", "reg_quality",
                         "was_missing")


def write_income_panel(spark: SparkSession, panel: DataFrame, output_root: str,
                       fmt: str = "csv") -> tuple[str, DataFrame]:
    """Write the panel as one new complete snapshot (CSV: header, missing as ``NA``).

    A rerun writes a new snapshot and readers take the newest committed one,
    so a stopped run never leaves half an output in place. Returns the folder
    and the written table read back.
    """
    path = write_snapshot(panel, output_root, fmt)
    if fmt == "csv":
        back = (spark.read.option("header", True).option("nullValue", "NA")
                .schema(panel.schema).csv(path))
    else:
        back = spark.read.format(fmt).load(path)
    return path, back


def _build(spark: SparkSession, joined: DataFrame, fill, name: str, fmt: str,
           output_root: str | None) -> DataFrame:
    """Write the joined sources once, fill their gaps, write the panel and report the filled cells.

    Without ``output_root`` and without a shared folder there is nowhere to write, and the panel is only returned.
    """
    joined = settle(joined, "joined_sources")
    panel = fill(joined)
    if output_root or spark.conf.get("spark.checkpoint.dir", None):
        _, panel = write_income_panel(spark, panel, output_root or f"{shared_dir(spark)}/{name}", fmt)
    report_gaps(joined, panel)
    return panel


# -- jobs --------------------------------------------------------------------

def source_tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "wide_indicators"),
            read_table(spark, data_dir, "plain_indicators"),
            read_table(spark, data_dir, "governance"),
            read_table(spark, data_dir, "inequality"),
            read_table(spark, data_dir, "excluded_names"))


def indicator_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator cell that reads as a number, as (source, country, code, year, value)."""
    return indicator_long(read_table(spark, data_dir, "wide_indicators"),
                          read_table(spark, data_dir, "plain_indicators"))


def merged_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and year with the mean of each of the eleven sources."""
    return merge_sources(indicator_long_series(spark, data_dir)).select(
        "country", "year", *MERGED_COLUMNS)


def stable_income_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class per country from its mean GDP per person over 1996-2020.

    Every readable cell counts, repeated rows included; a country whose GDP
    rows hold no value in the period gets a null mean and 'Unknown'.
    """
    plain = read_table(spark, data_dir, "plain_indicators")
    gdp = plain.where(F.col("source") == "gdp")
    years = year_columns(gdp)
    long = gdp.select("country_name", *[F.col(c).cast("double").alias(c) for c in years]) \
        .unpivot(["country_name"], years, "_column", "_cell")
    year = F.regexp_extract("_column", r"(\d{4})", 1).cast("int")
    lo, hi = CLASS_PERIOD
    value = F.when(year.between(lo, hi), nan_to_null("_cell"))
    return (long.groupBy(F.col("country_name").alias("country"))
            .agg(F.avg(value).alias("avg_gdp"))
            .withColumn("income_level", classify("avg_gdp")))


def yearly_income_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: distinct yearly income classes ('Unknown' for years without GDP)."""
    merged = merged_country_year(spark, data_dir)
    yearly = merged.withColumn("_class", classify("gdp"))
    return transition_flags(yearly, PANEL, "_class").select(
        "country", F.col("n_classes").cast("long"), "transitioned")


def canonical_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wide row's name mapped through the alias table (exact match, smallest canonical)."""
    wide = read_table(spark, data_dir, "wide_indicators")
    aliases = read_table(spark, data_dir, "name_aliases")
    rows = wide.select("source", F.col("country_name").alias("raw_name"))
    return recode_values(rows, "raw_name", aliases, output="country").select(
        "source", "raw_name", "country")


def clean_governance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governance measures scrubbed to numbers; rows with a usable estimate."""
    return clean_governance(read_table(spark, data_dir, "governance"))


def governance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regulatory quality per country and year over 1993-2002 plus observed years; logs how many cells were filled."""
    series = settle(regulatory_quality(read_table(spark, data_dir, "governance")), "governance_series")
    log.info("interpolated cells: %d", series.where("was_missing").count())
    return series


def inequality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposable-income Gini rows of countries covered in 25+ years of 1993-2022."""
    return covered_inequality(read_table(spark, data_dir, "inequality"),
                              read_table(spark, data_dir, "excluded_names"))


def build_income_panel(spark: SparkSession, data_dir: str,
                       output_root: str | None = None) -> DataFrame:
    """The clean panel, written as a new CSV snapshot below ``output_root`` (default: in the shared folder)."""
    return _build(spark, income_sources(*source_tables(spark, data_dir)), income_panel, "income_panel", "csv", output_root)


def income_panel_from_csv(spark: SparkSession, folder: str, excluded: DataFrame, output_root: str | None = None) -> DataFrame:
    """The clean panel from a folder of downloaded CSV files, written like that of ``build_income_panel``."""
    return _build(spark, income_sources(*sources_from_csv(spark, folder), excluded), income_panel, "income_panel", "csv",
                  output_root)


def build_income_panel_dynamic(spark: SparkSession, data_dir: str,
                               output_root: str | None = None) -> DataFrame:
    """The variant with yearly classes, written as a new Parquet snapshot in the same way."""
    return _build(spark, income_sources_dynamic(*source_tables(spark, data_dir)), income_panel_dynamic,
                  "income_panel_dynamic", "parquet", output_root)


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, country, year) keys of the wide sources with more than one readable value."""
    long = unpivot_indicators(read_table(spark, data_dir, "wide_indicators"), text=True)
    return (long.groupBy("source", "country", "year").agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def source_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years left after inner-joining gdp, fossil, trade, governance rq, inequality."""
    long = indicator_long_series(spark, data_dir)
    keys = long.select("source", "country", "year").distinct()
    gov = (clean_governance(read_table(spark, data_dir, "governance"))
           .where(F.col("indicator") == "rq").select(F.lit("governance rq").alias("source"),
                                                     "country", "year").distinct())
    ineq = (read_table(spark, data_dir, "inequality")
            .where(nan_to_null("gini_disp").isNotNull())
            .select(F.lit("inequality").alias("source"), "country",
                    F.col("year").cast("int")).distinct())
    order = ["gdp", "fossil", "trade", "governance rq", "inequality"]
    sets = keys.where(F.col("source").isin(order[:3])).unionByName(gov).unionByName(ineq)
    step_of = F.when(F.col("source") == order[0], 1)
    for i, name in enumerate(order[1:], start=2):
        step_of = step_of.when(F.col("source") == name, i)
    # A key survives step k when it is in each of the first k sets: with one
    # row per (source, key), that is when the smallest missing step exceeds k.
    per_key = (sets.withColumn("_step", step_of).groupBy("country", "year")
               .agg(F.collect_set("_step").alias("_steps")))
    first_gap = F.aggregate(F.sequence(F.lit(1), F.lit(len(order))), F.lit(len(order) + 1),
                            lambda acc, s: F.when(~F.array_contains("_steps", s) & (s < acc), s)
                            .otherwise(acc))
    survived = per_key.select("country", "year", (first_gap - 1).alias("_depth"))
    depths = F.when(F.col("_depth") >= 1, F.sequence(F.lit(1), F.col("_depth"))) \
        .otherwise(F.array().cast("array<int>"))
    steps = survived.select("country", "year", F.explode(depths).alias("step"))
    counts = steps.groupBy("step").agg(F.count("*").alias("n_keys"),
                                       F.count_distinct("country").alias("n_countries"))
    names = F.element_at(F.array(*[F.lit(n) for n in order]), F.col("all.step"))
    all_steps = (spark.range(1, len(order) + 1).select(F.col("id").cast("int").alias("step"))
                 .alias("all"))
    return (all_steps.join(counts.alias("c"), F.col("all.step") == F.col("c.step"), "left")
            .select(F.col("all.step").alias("step"), names.alias("source"),
                    F.coalesce("c.n_keys", F.lit(0)).cast("long").alias("n_keys"),
                    F.coalesce("c.n_countries", F.lit(0)).cast("long").alias("n_countries")))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per source column of the merged country-year table."""
    from panelspark.operators.missing import missing_counts as count_missing
    return count_missing(merged_country_year(spark, data_dir), MERGED_COLUMNS).select(
        "variable", "n_missing", "n_rows", "share")


def missing_by_year_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six years with most missing energy intensity values among merged sources."""
    from panelspark.operators.missing import missing_by_group_top
    return missing_by_group_top(merged_country_year(spark, data_dir), "energy_intensity", "year")


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per pattern of missing source columns."""
    from panelspark.operators.missing import missing_patterns as patterns
    return patterns(merged_country_year(spark, data_dir), MERGED_COLUMNS).select(
        "pattern", "n_missing_cols", "n_rows", "share")


def pmm_imputation(spark: SparkSession, data_dir: str, imputation: int = 1) -> DataFrame:
    """First of five chained predictive-mean-matching imputations of the merged sources."""
    from panelspark.operators.impute import impute_pmm
    merged = merged_country_year(spark, data_dir)
    return impute_pmm(merged, ["country", "year"], list(MERGED_COLUMNS), imputation=imputation)


def forest_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest imputation of the merged sources, stopped when the change grows."""
    from panelspark.operators.impute import impute_forest
    merged = merged_country_year(spark, data_dir)
    return impute_forest(merged, ["country", "year"], list(MERGED_COLUMNS))


# Reference SQL over the delivered tables (registered as views under their
# names) for the jobs whose result plain SQL states; the tests run it in
# DuckDB and compare it with the Spark jobs.

INDICATOR_LONG_SERIES_SQL = f"""
WITH w AS (UNPIVOT wide_indicators ON COLUMNS('^y[0-9]{{4}}$') INTO NAME col VALUE cell),
p AS (UNPIVOT plain_indicators ON COLUMNS('^y[0-9]{{4}}$') INTO NAME col VALUE cell)
SELECT source, country_name AS country, country_code,
  CAST(substr(col, 2) AS INTEGER) AS year, CAST(trim(cell) AS DOUBLE) AS value
FROM w WHERE regexp_full_match(trim(cell), '{DECIMAL_PATTERN}')
UNION ALL
SELECT source, country_name AS country, country_code,
  CAST(substr(col, 2) AS INTEGER) AS year, CAST(cell AS DOUBLE) AS value
FROM p WHERE cell IS NOT NULL AND NOT isnan(cell)
"""


def _scrub_sql(col: str) -> str:
    rest = f"regexp_replace({col}, '[^0-9.\\-]', '', 'g')"
    return f"CASE WHEN {rest} <> '' THEN TRY_CAST({rest} AS DOUBLE) END"


CLEAN_GOVERNANCE_TABLE_SQL = (
    "WITH g AS (SELECT countryname AS country, CAST(year AS INTEGER) AS year, indicator, "
    + ", ".join(f"{_scrub_sql(c)} AS {c}" for c in
                ["estimate", "stddev", "nsource", "pctrank", "pctranklower", "pctrankupper"])
    + " FROM governance) SELECT * FROM g WHERE estimate IS NOT NULL")

DUPLICATE_KEY_COUNTS_SQL = f"""
WITH w AS (UNPIVOT wide_indicators ON COLUMNS('^y[0-9]{{4}}$') INTO NAME col VALUE cell)
SELECT source, country_name AS country, CAST(substr(col, 2) AS INTEGER) AS year, count(*) AS n
FROM w WHERE regexp_full_match(trim(cell), '{DECIMAL_PATTERN}')
GROUP BY source, country_name, year HAVING count(*) > 1
"""

# Averaging each source per country and year and full-joining the sources is
# one grouped average per source over the long series.
MERGED_COUNTRY_YEAR_SQL = (
    f"WITH l AS ({INDICATOR_LONG_SERIES_SQL}) SELECT country, year, "
    + ", ".join(f"avg(value) FILTER (WHERE source = '{c}') AS {c}" for c in MERGED_COLUMNS)
    + " FROM l GROUP BY country, year")

MISSING_COUNTS_SQL = (
    f"WITH m AS ({MERGED_COUNTRY_YEAR_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS variable, count(*) - count({c}) AS n_missing, count(*) AS n_rows, "
        f"(count(*) - count({c})) / count(*) AS share FROM m" for c in MERGED_COLUMNS))

MISSING_PATTERNS_SQL = (
    f"WITH m AS ({MERGED_COUNTRY_YEAR_SQL}), p AS (SELECT concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in MERGED_COLUMNS)
    + ") AS pattern, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in MERGED_COLUMNS)
    + " AS INTEGER) AS n_missing_cols FROM m) "
    "SELECT pattern, n_missing_cols, count(*) AS n_rows, "
    "count(*) / (SELECT count(*) FROM p) AS share FROM p GROUP BY pattern, n_missing_cols")

MISSING_BY_YEAR_TOP_SQL = f"""
WITH m AS ({MERGED_COUNTRY_YEAR_SQL})
SELECT year, count(*) FILTER (WHERE energy_intensity IS NULL) AS missing_count
FROM m GROUP BY year ORDER BY missing_count DESC, year LIMIT 6
"""

# Income thresholds on mean GDP per person (current dollars), upper bounds
# inclusive: Low, Lower-middle, Upper-middle; above is High.
STABLE_INCOME_CLASS_SQL = f"""
WITH l AS ({INDICATOR_LONG_SERIES_SQL}),
countries AS (SELECT DISTINCT country_name AS country FROM plain_indicators WHERE source = 'gdp'),
means AS (SELECT country, avg(value) AS avg_gdp FROM l
          WHERE source = 'gdp' AND year BETWEEN 1996 AND 2020 GROUP BY country)
SELECT c.country, m.avg_gdp,
  CASE WHEN m.avg_gdp IS NULL THEN 'Unknown'
       WHEN m.avg_gdp <= 1135 THEN 'Low income'
       WHEN m.avg_gdp <= 4465 THEN 'Lower-middle income'
       WHEN m.avg_gdp <= 13845 THEN 'Upper-middle income'
       ELSE 'High income' END AS income_level
FROM countries AS c LEFT JOIN means AS m ON c.country = m.country
"""

INEQUALITY_SERIES_SQL = """
WITH r AS (SELECT * FROM inequality WHERE year BETWEEN 1993 AND 2022
           AND (country IS NULL OR country NOT IN (SELECT name FROM excluded_names))),
c AS (SELECT country FROM r GROUP BY country HAVING count(DISTINCT year) >= 25)
SELECT r.country, CAST(r.year AS INTEGER) AS year, r.gini_disp
FROM r JOIN c ON r.country IS NOT DISTINCT FROM c.country
"""

SOURCE_OVERLAP_COUNTS_SQL = f"""
WITH l AS ({INDICATOR_LONG_SERIES_SQL}),
s1 AS (SELECT DISTINCT country, year FROM l WHERE source = 'gdp'),
s2 AS (SELECT DISTINCT country, year FROM l WHERE source = 'fossil'),
s3 AS (SELECT DISTINCT country, year FROM l WHERE source = 'trade'),
s4 AS (SELECT DISTINCT countryname AS country, CAST(year AS INTEGER) AS year FROM governance
       WHERE indicator = 'rq' AND {_scrub_sql("estimate")} IS NOT NULL),
s5 AS (SELECT DISTINCT country, CAST(year AS INTEGER) AS year FROM inequality
       WHERE gini_disp IS NOT NULL),
i2 AS (SELECT * FROM s1 INTERSECT SELECT * FROM s2),
i3 AS (SELECT * FROM i2 INTERSECT SELECT * FROM s3),
i4 AS (SELECT * FROM i3 INTERSECT SELECT * FROM s4),
i5 AS (SELECT * FROM i4 INTERSECT SELECT * FROM s5)
SELECT CAST(1 AS INTEGER) AS step, 'gdp' AS source, count(*) AS n_keys,
       count(DISTINCT country) AS n_countries FROM s1
UNION ALL SELECT 2, 'fossil', count(*), count(DISTINCT country) FROM i2
UNION ALL SELECT 3, 'trade', count(*), count(DISTINCT country) FROM i3
UNION ALL SELECT 4, 'governance rq', count(*), count(DISTINCT country) FROM i4
UNION ALL SELECT 5, 'inequality', count(*), count(DISTINCT country) FROM i5
"""

YEARLY_INCOME_TRANSITIONS_SQL = f"""
WITH l AS ({INDICATOR_LONG_SERIES_SQL}),
k AS (SELECT country, year, avg(value) FILTER (WHERE source = 'gdp') AS g
      FROM l GROUP BY country, year),
c AS (SELECT country,
        CASE WHEN g IS NULL THEN 'Unknown'
             WHEN g <= 1135 THEN 'Low income'
             WHEN g <= 4465 THEN 'Lower-middle income'
             WHEN g <= 13845 THEN 'Upper-middle income'
             ELSE 'High income' END AS income_level
      FROM k)
SELECT country, count(DISTINCT income_level) AS n_classes,
       count(DISTINCT income_level) > 1 AS transitioned
FROM c GROUP BY country
"""

_NEAREST_BEFORE = "PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_NEAREST_AFTER = "PARTITION BY country ORDER BY year ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"

GOVERNANCE_SERIES_SQL = f"""
WITH r AS (SELECT countryname AS country, CAST(year AS INTEGER) AS year,
                  {_scrub_sql("estimate")} AS e
           FROM governance WHERE indicator = 'rq'),
k AS (SELECT country, year, avg(e) AS e FROM r WHERE e IS NOT NULL GROUP BY country, year),
grid AS (SELECT DISTINCT country, year FROM (
           SELECT country, year FROM k
           UNION ALL
           SELECT country, CAST(unnest(range(1993, 2003)) AS INTEGER) AS year
           FROM (SELECT DISTINCT country FROM k))),
j AS (SELECT g.country, g.year, k.e FROM grid AS g LEFT JOIN k USING (country, year)),
w AS (SELECT country, year, e,
        last_value(CASE WHEN e IS NOT NULL THEN year END IGNORE NULLS) OVER ({_NEAREST_BEFORE}) AS y0,
        last_value(e IGNORE NULLS) OVER ({_NEAREST_BEFORE}) AS e0,
        first_value(CASE WHEN e IS NOT NULL THEN year END IGNORE NULLS) OVER ({_NEAREST_AFTER}) AS y1,
        first_value(e IGNORE NULLS) OVER ({_NEAREST_AFTER}) AS e1
      FROM j)
SELECT country, year,
  CASE WHEN e IS NOT NULL THEN e
       WHEN y0 IS NOT NULL AND y1 IS NOT NULL THEN e0 + (e1 - e0) * (year - y0) / (y1 - y0)
       WHEN y0 IS NOT NULL THEN e0
       ELSE e1 END AS reg_quality,
  e IS NULL AS was_missing
FROM w
"""
