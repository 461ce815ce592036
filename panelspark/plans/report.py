"""The panel model report: every descriptive, correlation, model and test table, stored.

Each run writes every result as Parquet into its own new folder (under the
cluster's shared checkpoint folder, else the warehouse folder) and names it
as a session view, so a rerun never replaces an earlier run's tables. The
returned index lists the stored tables with their locations and row counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from panelspark.plans import analysis, lag_orders, models, unitroot
from panelspark.session import run_folder

# Tables of the report: name and the job that computes it from the data folder.
REPORT_TABLES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "panel_dimensions": analysis.panel_dimensions,
    "summary_stats": analysis.summary_stats,
    "describe_variables": analysis.describe_variables,
    "describe_variable_groups": analysis.describe_variable_groups,
    "correlation_test": analysis.correlation_test,
    "correlation_triangle": analysis.correlation_triangle,
    "variance_inflation": analysis.variance_inflation,
    "pooled_ols": models.pooled_ols,
    "fixed_effects_within": models.fixed_effects_within,
    "mean_group": models.mean_group,
    "model_comparison_table": models.model_comparison_table,
    "quantile_regression": models.quantile_regression,
    "pooled_mean_group": models.pooled_mean_group,
    "system_gmm": models.system_gmm,
    "arellano_bond_ar": models.arellano_bond_ar,
    "gmm_specification_tests": models.gmm_specification_tests,
    "breusch_pagan": models.breusch_pagan,
    "breusch_godfrey_panel": models.breusch_godfrey_panel,
    "granger_causality": models.granger_causality,
    "hausman_mg_vs_fe": models.hausman_mg_vs_fe,
    "entity_adf": unitroot.entity_adf,
    "cips": unitroot.cips,
    "unit_root_battery": unitroot.unit_root_battery,
    "var_lag_selection": lag_orders.var_lag_selection,
}

AT_ONCE = 4


def _report_folder(spark: SparkSession) -> str:
    """A new folder for this run: under the shared checkpoint folder, else the warehouse."""
    try:
        return run_folder(spark, "report")
    except RuntimeError:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return f"{base}/panelspark/report/run-{stamp}-{uuid.uuid4().hex[:8]}"


def store_tables(spark: SparkSession, tables: dict[str, DataFrame],
                 folder: str | None = None) -> DataFrame:
    """Write each table under a new run folder and name it as a session view.

    Every run writes to its own folder, so an earlier run's tables are never
    replaced; returns the index (name, location, rows).
    """
    folder = folder or _report_folder(spark)
    index = []
    for name, df in tables.items():
        if df is None:
            continue
        location = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(location)
        stored = spark.read.parquet(location)
        stored.createOrReplaceTempView(name)
        index.append((name, location, stored.count()))
    return spark.createDataFrame(index, "name string, location string, n_rows long")


def panel_model_report(spark: SparkSession, data_dir: str,
                       folder: str | None = None) -> DataFrame:
    """Compute every report table from the panel and store each one by name.

    Estimators run many short jobs, so a few of them share the cluster.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        tables = pool.map(lambda job: job(spark, data_dir), REPORT_TABLES.values())
        return store_tables(spark, dict(zip(REPORT_TABLES, tables)), folder)
