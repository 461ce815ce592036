"""panelspark: panel-data preparation, description and econometrics on Spark.

A panel is a table that follows many entities (here countries) over time
(here years). The library turns raw indicator downloads into a gap-free
entity x period panel and then describes it and fits panel models, with every
pass over rows expressed as Spark DataFrame work:

* ``panelspark.sources``   - reading and writing tables (Parquet, CSV, snapshots)
* ``panelspark.functions`` - column expressions (number scrubbing, class cuts,
  labels) and distribution tails applied to result rows
* ``panelspark.operators`` - reusable operators over any ``(entity, time)``
  table: reshaping, joins, aggregates, windows, gap filling, statistics,
  estimators and tests
* ``panelspark.plans``     - the study's jobs, each a function of
  ``(spark, data_dir)`` that reads named tables and returns a DataFrame
"""

from panelspark.panel import Panel

__all__ = ["Panel"]
__version__ = "0.1.0"
