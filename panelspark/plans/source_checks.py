"""Faults of the source tables that cost cells or whole areas: misread numbers, and areas under several names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import DECIMAL_PATTERN, scrub_number
from panelspark.operators.columns import recode_values
from panelspark.plans.cleaning import GOVERNANCE_MEASURES, year_columns
from panelspark.sources.tables import read_table

OUTER_SPACE = r"^\s+|\s+$"
# A number whose commas set off groups of three digits, such as 1,234,567.8
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

MISREAD_SOURCE_CELLS_SQL = r"""
with cells as (
  select source as item, country_name as country, country_code as code,
         cast(substr(y, 2) as integer) as year, cell, true as wide
  from (unpivot wide_indicators on columns('^y[0-9]{4}$') into name y value cell)
  union all
  select indicator || '.' || measure, countryname, code, year, cell, false
  from (unpivot governance on estimate, stddev, nsource, pctrank, pctranklower, pctrankupper into name measure value cell)
), plain as (
  select *, regexp_replace(cell, '^\s+|\s+$', '', 'g') as trimmed,
         replace(regexp_replace(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '\*$', ''), chr(8722), '-') as bare
  from cells
), written as (
  select *, case
      when wide and regexp_matches(bare, '^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') then replace(bare, ',', '')
      when not wide and length(bare) - length(replace(bare, ',', '')) = 1 and not contains(bare, '.') then replace(bare, ',', '.')
      else bare end as number
  from plain
), numbers as (
  select item, country, code, year, cell, try_cast(number as double) as stated,
         case when not wide then try_cast(regexp_replace(cell, '[^0-9.\-]', '', 'g') as double)
              when regexp_matches(trimmed, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') then try_cast(trimmed as double) end as kept
  from written
  where regexp_matches(number, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
select * from numbers where stated is distinct from kept
"""

AREA_NAME_REGISTRY_SQL = r"""
with every as (
  select country_name as name, country_code as code from wide_indicators
  union all select country_name, country_code from plain_indicators
  union all select countryname, code from governance
  union all select name, iso_code from area_shapes
  union all select country, null from inequality
  union all select country, null from study_panel
), named as (
  select name, case when trim(code, ' ' || chr(9)) != '' then code end as code from every
  where trim(name, ' ' || chr(9)) != '' and name not in (select name from excluded_names where name is not null)
), canonical as (
  select alias, min(canonical) as canonical from name_aliases group by alias
), spelled as (
  select name, code, lower(trim(coalesce(canonical, name), ' ' || chr(9))) as spelling
  from named left join canonical on name = alias
), coded as (
  select spelling, code, row_number() over (partition by spelling order by count(*) desc, code) as place
  from spelled where code is not null group by spelling, code
), placed as (
  select name, c.code, coalesce('c' || c.code, 's' || spelling) as place, count(*) as n
  from spelled left join (select * from coded where place = 1) c using (spelling) group by all
)
select name, first_value(name) over (partition by place order by n desc, name) as area, code as area_code,
       count(*) over (partition by place) as n_names
from placed
"""


def _stated(number: Column) -> Column:
    return F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))


def _without_marks(cell: Column) -> Column:
    """A cell without outer white space and a final asterisk, its minus as a hyphen."""
    return F.translate(F.regexp_replace(F.regexp_replace(cell, OUTER_SPACE, ""), r"\*$", ""), "−", "-")


def misread_cells(wide: DataFrame, governance: DataFrame) -> DataFrame:
    """Cells that state a number which the cleaning loses (``kept`` is null) or changes.

    Both tables are read once, without a shuffle. A comma is a separator of
    thousands in the indicators and a decimal sign in the governance table.
    """
    cell = F.col("cell")
    bare = _without_marks(cell)
    years = year_columns(wide)
    trimmed = F.regexp_replace(cell, OUTER_SPACE, "")
    indicators = wide.select("source", "country_name", "country_code", *[F.col(y).cast("string").alias(y) for y in years]) \
        .unpivot(["source", "country_name", "country_code"], years, "column", "cell").select(
            F.col("source").alias("item"), F.col("country_name").alias("country"), F.col("country_code").alias("code"),
            F.substring("column", 2, 4).cast("int").alias("year"), "cell",
            _stated(F.when(bare.rlike(GROUPED_NUMBER), F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)).alias("stated"),
            _stated(trimmed).alias("kept"))
    one_comma = bare.rlike(r"^[^,.]*,[^,.]*$")
    measures = governance.select("indicator", "countryname", "code", "year", *[F.col(m).cast("string").alias(m) for m in GOVERNANCE_MEASURES]) \
        .unpivot(["indicator", "countryname", "code", "year"], list(GOVERNANCE_MEASURES), "measure", "cell").select(
            F.concat_ws(".", "indicator", "measure").alias("item"), F.col("countryname").alias("country"), "code",
            F.col("year").cast("int").alias("year"), "cell",
            _stated(F.when(one_comma, F.replace(bare, F.lit(","), F.lit("."))).otherwise(bare)).alias("stated"),
            scrub_number(cell).alias("kept"))
    return indicators.unionByName(measures).where(F.col("stated").isNotNull() & ~F.col("stated").eqNullSafe(F.col("kept")))


def _most_frequent(value: str, count: str) -> Column:
    """The value with the largest count, the smallest of several."""
    return F.min_by(value, F.struct(-F.col(count), F.col(value)))


def area_names(tables: list[DataFrame], aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """Every name of the tables with the area that it stands for.

    Each table has a column ``name`` and a column ``code``. Names that differ
    only by an alias, case or outer blanks are one spelling; spellings whose
    most frequent code is the same are one area. Rows are counted per name and
    code before anything else, so what is joined has the size of the names.
    """
    blank = r"^[ \t]*\z"
    listed = excluded.select("name").where("name is not null").distinct()
    counted = reduce(DataFrame.unionByName, [t.select("name", "code") for t in tables]) \
        .where(~F.col("name").rlike(blank)) \
        .groupBy("name", F.when(~F.col("code").rlike(blank), F.col("code")).alias("code")).agg(F.count("*").alias("n")) \
        .join(listed, "name", "left_anti")
    spelled = recode_values(counted, "name", aliases, output="canonical") \
        .withColumn("spelling", F.lower(F.regexp_replace("canonical", r"^[ \t]+|[ \t]+\z", "")))
    codes = spelled.where("code is not null").groupBy("spelling", "code").agg(F.sum("n").alias("n")) \
        .groupBy("spelling").agg(_most_frequent("code", "n").alias("area_code"))
    names = spelled.groupBy("name", "spelling").agg(F.sum("n").alias("n")).join(codes, "spelling", "left") \
        .withColumn("place", F.coalesce(F.concat(F.lit("c"), "area_code"), F.concat(F.lit("s"), "spelling")))
    areas = names.groupBy("place").agg(_most_frequent("name", "n").alias("area"), F.count("*").alias("n_names"))
    return names.join(areas, "place").select("name", "area", "area_code", "n_names")


def misread_source_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source cells whose number the cleaning loses or changes, such as '-0,42' read as -42."""
    return misread_cells(read_table(spark, data_dir, "wide_indicators"), read_table(spark, data_dir, "governance"))


def area_name_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which names across all source tables mean the same area, and its code."""
    columns = {"wide_indicators": ("country_name", "country_code"), "plain_indicators": ("country_name", "country_code"),
               "governance": ("countryname", "code"), "area_shapes": ("name", "iso_code"),
               "inequality": ("country", None), "study_panel": ("country", None)}
    tables = [read_table(spark, data_dir, table).select(
        F.col(name).alias("name"), (F.col(code) if code else F.lit(None).cast("string")).alias("code"))
        for table, (name, code) in columns.items()]
    return area_names(tables, read_table(spark, data_dir, "name_aliases"), read_table(spark, data_dir, "excluded_names"))
