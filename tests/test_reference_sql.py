"""Jobs whose result plain SQL states agree with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from panelspark.plans import analysis as A
from panelspark.plans import cleaning as C
from tests.compare import assert_frames_match, duckdb_result

CASES = [
    ("analysis_panel", A.analysis_panel, A.ANALYSIS_PANEL_SQL, False),
    ("model_frame", A.model_frame, A.MODEL_FRAME_SQL, False),
    ("period_means", A.period_means, A.PERIOD_MEANS_SQL, False),
    ("column_global_means", A.column_global_means, A.COLUMN_GLOBAL_MEANS_SQL, False),
    ("entities_per_income_class", A.entities_per_income_class,
     A.ENTITIES_PER_INCOME_CLASS_SQL, False),
    ("coverage_report", A.coverage_report, A.COVERAGE_REPORT_SQL, True),
    ("income_trend_band", A.income_trend_band, A.INCOME_TREND_BAND_SQL, False),
    ("latest_year_per_group", A.latest_year_per_group, A.LATEST_YEAR_PER_GROUP_SQL, False),
    ("income_group_codes", A.income_group_codes, A.INCOME_GROUP_CODES_SQL, False),
    ("panel_to_long", A.panel_to_long, A.PANEL_TO_LONG_SQL, False),
    ("within_demeaned", A.within_demeaned, A.WITHIN_DEMEANED_SQL, False),
    ("panel_dimensions", A.panel_dimensions, A.PANEL_DIMENSIONS_SQL, False),
    ("summary_stats", A.summary_stats, A.SUMMARY_STATS_SQL, False),
    ("correlation_matrix", A.correlation_matrix, A.CORRELATION_MATRIX_SQL, False),
    ("country_means_on_shapes", A.country_means_on_shapes, A.COUNTRY_MEANS_ON_SHAPES_SQL, False),
    ("lagged_differences", A.lagged_differences, A.LAGGED_DIFFERENCES_SQL, False),
    ("simple_imputation", A.simple_imputation, A.SIMPLE_IMPUTATION_SQL, False),
    ("indicator_long_series", C.indicator_long_series, C.INDICATOR_LONG_SERIES_SQL, False),
    ("clean_governance_table", C.clean_governance_table, C.CLEAN_GOVERNANCE_TABLE_SQL, False),
    ("duplicate_key_counts", C.duplicate_key_counts, C.DUPLICATE_KEY_COUNTS_SQL, False),
    ("merged_country_year", C.merged_country_year, C.MERGED_COUNTRY_YEAR_SQL, False),
    ("missing_counts", C.missing_counts, C.MISSING_COUNTS_SQL, False),
    ("missing_patterns", C.missing_patterns, C.MISSING_PATTERNS_SQL, False),
    ("missing_by_year_top", C.missing_by_year_top, C.MISSING_BY_YEAR_TOP_SQL, False),
    ("stable_income_class", C.stable_income_class, C.STABLE_INCOME_CLASS_SQL, False),
    ("inequality_series", C.inequality_series, C.INEQUALITY_SERIES_SQL, False),
    ("source_overlap_counts", C.source_overlap_counts, C.SOURCE_OVERLAP_COUNTS_SQL, False),
    ("yearly_income_transitions", C.yearly_income_transitions,
     C.YEARLY_INCOME_TRANSITIONS_SQL, False),
    ("governance_series", C.governance_series, C.GOVERNANCE_SERIES_SQL, False),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, folder, name, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(job(spark, data_dir), expected, ordered=ordered)
