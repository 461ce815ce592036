"""The report stores each table in a new folder per run and names it."""

from __future__ import annotations

from panelspark.plans.report import store_tables


def test_store_tables_writes_a_new_folder_each_run(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    first = {r["name"]: r for r in store_tables(spark, {"tiny": a}).collect()}
    second = {r["name"]: r for r in store_tables(spark, {"tiny": a.limit(1)}).collect()}
    assert first["tiny"]["location"] != second["tiny"]["location"]
    assert first["tiny"]["n_rows"] == 2 and second["tiny"]["n_rows"] == 1
    assert spark.read.parquet(first["tiny"]["location"]).count() == 2
    assert spark.table("tiny").count() == 1
