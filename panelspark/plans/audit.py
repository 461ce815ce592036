"""What happens to countries and cells between the sources and the clean panel.

These jobs answer the questions that come before a new panel replaces the old
one: which countries are lost and why, how many cells are estimates, and which
values changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import nan_to_null
from panelspark.operators.columns import recode_values
from panelspark.plans import cleaning
from panelspark.session import settle
from panelspark.sources.tables import read_table


def attrition(merged: DataFrame, ineq: DataFrame, excluded: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every country name of the sources: its years in each, its fate and the smallest other spelling of it."""
    years = merged.select("country", "year", F.lit(1).alias("a"), F.lit(0).alias("b")) \
        .unionByName(ineq.select("country", F.col("year").cast("int"), F.lit(0).alias("a"), F.lit(1).alias("b"))) \
        .groupBy("country", "year").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    inside = F.col("year").between(*cleaning.PANEL_PERIOD)
    names = years.groupBy("country").agg(
        F.count_if(inside & (F.col("a") == 1)).alias("indicator_years"),
        F.count_if(inside & (F.col("b") == 1)).alias("inequality_years"),
        F.count_if(inside & (F.col("a") + F.col("b") == 2)).alias("common"))
    listed = excluded.select(F.col("name").alias("country"), F.lit(True).alias("listed")).where("country is not null").distinct()
    names = names.join(listed, "country", "left").withColumn("fate", F.expr(f"""
        case when listed then 'excluded'
             when indicator_years = 0 then 'no_indicators'
             when inequality_years = 0 then 'no_inequality'
             when inequality_years < {cleaning.MIN_COVERAGE} then 'short_inequality'
             when common = 0 then 'no_common_year'
             else 'kept' end"""))
    spelled = recode_values(names, "country", aliases, output="canonical") \
        .withColumn("folded", F.lower(F.regexp_replace("canonical", r"^[ \t]+|[ \t]+$", "")))
    # The two smallest spellings of each country: a name's other one is the first that isn't itself.
    first = spelled.groupBy("folded").agg(F.min("country").alias("first"))
    second = spelled.join(first, "folded").where("country != first").groupBy("folded").agg(F.min("country").alias("second"))
    return spelled.join(first, "folded", "left").join(second, "folded", "left").select(
        "country", "indicator_years", "inequality_years", "fate",
        F.when(F.col("country") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("other_spelling"))


def gap_report(joined: DataFrame) -> DataFrame:
    """For every measure of the joined sources: cells observed, interpolated, held, set to a mean, and left empty.

    The cells are those of the completed grid, every country times every year
    from the first to the last. They are counted from each country's first and
    last observed year, without building the grid.
    """
    cols = cleaning.MEASURES
    cells = joined.groupBy("country", "year").agg(*[F.max(nan_to_null(c)).isNotNull().alias(c) for c in cols])
    observed = [F.when(F.col(c), F.col("year")) for c in cols]
    countries = cells.groupBy("country").agg(F.min("year").alias("lo"), F.max("year").alias("hi"), F.array(*[
        F.struct(F.lit(c).alias("variable"), F.count(y).alias("n"), (F.max(y) - F.min(y) + 1).alias("reach"))
        for c, y in zip(cols, observed)]).alias("found"))
    span = countries.agg((F.max("hi") - F.min("lo") + 1).cast("long").alias("span"))
    return countries.select(F.inline("found")).crossJoin(F.broadcast(span)).groupBy("variable").agg(
        F.sum("span").alias("n_cells"), F.sum("n").alias("n_observed"),
        F.coalesce(F.sum(F.col("reach") - F.col("n")), F.lit(0)).cast("long").alias("n_interpolated"),
        F.coalesce(F.sum(F.col("span") - F.col("reach")), F.lit(0)).cast("long").alias("n_held"),
        F.coalesce(F.sum(F.when(F.col("n") == 0, F.col("span"))), F.lit(0)).alias("empty")) \
        .select("variable", "n_cells", "n_observed", "n_interpolated", "n_held",
                F.when(F.col("n_observed") > 0, F.col("empty")).otherwise(0).alias("n_global_mean"),
                F.when(F.col("n_observed") == 0, F.col("empty")).otherwise(0).alias("n_remaining"))


def release_diff(old: DataFrame, new: DataFrame, label: str = "income_level_stable") -> DataFrame:
    """How the measures and the label of two panels differ, column by column, over matching countries and years.

    Repeated rows are first reduced to their means and smallest label. Numbers
    differ if they are further apart than 1e-9 of the larger one.
    """
    cols = cleaning.MEASURES

    def reduced(panel: DataFrame, side: str) -> DataFrame:
        return panel.groupBy("country", F.col("year").cast("int").alias("year")).agg(
            F.lit(True).alias(side), F.min(label).alias(f"{side}_{label}"),
            *[F.avg(nan_to_null(c)).alias(f"{side}_{c}") for c in cols])

    both = reduced(old, "old").join(reduced(new, "new"), ["country", "year"], "full")
    matched = F.col("old") & F.col("new")

    def compared(c: str):
        a, b = F.col(f"old_{c}"), F.col(f"new_{c}")
        far = F.lit(None).cast("double") if c == label else F.abs(a - b)
        differs = ~a.eqNullSafe(b) if c == label else \
            (a.isNull() != b.isNull()) | F.coalesce(far > 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return F.struct(F.lit(c).alias("variable"), F.count_if(matched & differs).alias("n_changed"),
                        F.max(F.when(matched, far)).alias("max_abs_diff"))

    counts = both.agg(F.count_if(matched).alias("n_both"), F.count_if(F.col("new").isNull()).alias("n_only_old"),
                      F.count_if(F.col("old").isNull()).alias("n_only_new"),
                      F.array(*[compared(c) for c in [*cols, label]]).alias("columns"))
    return counts.select("n_both", "n_only_old", "n_only_new", F.inline("columns")).select(
        "variable", "n_both", "n_only_old", "n_only_new", "n_changed", "max_abs_diff")


def panel_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each country name of the sources reaches the panel, and why not."""
    return attrition(settle(cleaning.merged_country_year(spark, data_dir).select("country", "year"), "merged_keys"),
                     *[read_table(spark, data_dir, t) for t in ("inequality", "excluded_names", "name_aliases")])


def panel_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells of each panel column are estimates, by the kind of estimate."""
    return gap_report(settle(cleaning.income_sources(*cleaning.source_tables(spark, data_dir)), "joined_sources"))


def panel_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel that the analysis reads against a fresh build from the sources."""
    joined = settle(cleaning.income_sources(*cleaning.source_tables(spark, data_dir)), "joined_sources")
    return release_diff(read_table(spark, data_dir, "study_panel"), cleaning.income_panel(joined))
