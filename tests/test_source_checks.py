"""Misread cells and names of one area, on small rows and against SQL on the tables."""

from __future__ import annotations

import pytest

from panelspark.plans import source_checks as S
from tests.compare import assert_frames_match, duckdb_result


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(S.misread_source_cells, S.MISREAD_SOURCE_CELLS_SQL),
                                     (S.area_name_registry, S.AREA_NAME_REGISTRY_SQL)], ids=["cells", "names"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_result(data_dir, sql)
    assert len(expected)
    assert_frames_match(job(spark, data_dir), expected)


def test_each_way_to_misread_a_cell(spark):
    cells = ["1,234.5", "12,34", " 7 ", "5*", "..", None, "−3", "8", "1e3", "2,000,000"]
    wide = spark.createDataFrame([("trade", "A", "AA", *cells)],
                                 "source string, country_name string, country_code string, "
                                 + ", ".join(f"y{2000 + i} string" for i in range(len(cells))))
    gov = spark.createDataFrame([("A", "AA", 2001, "rq", "-0,42*", "1.5e-1", "1,2,3", "0.5", "−0.3", " 4 "),
                                 ("A", "AA", None, "rq", None, "", "#N/A", "-", "1,234.5", "7")],
                                "countryname string, code string, year int, indicator string, estimate string, stddev string, "
                                "nsource string, pctrank string, pctranklower string, pctrankupper string")
    got = {(r.item, r.cell): (r.year, r.stated, r.kept) for r in S.misread_cells(wide, gov).collect()}
    assert got == {("trade", "1,234.5"): (2000, 1234.5, None), ("trade", "5*"): (2003, 5.0, None),
                   ("trade", "−3"): (2006, -3.0, None), ("trade", "2,000,000"): (2009, 2e6, None),
                   ("rq.estimate", "-0,42*"): (2001, -0.42, -42.0), ("rq.stddev", "1.5e-1"): (2001, 0.15, None),
                   ("rq.pctranklower", "−0.3"): (2001, -0.3, 0.3)}


def test_names_with_one_code_are_one_area(spark):
    coded = spark.createDataFrame([("Ivory Coast", "CIV"), ("Ivory Coast", "CIV"), ("ivory coast ", "XXX"), ("Cote", "CIV"), ("World", "WLD"),
                                   ("NA", " "), ("\t", "TAB"), (None, "NUL"), ("Togo", "TGO"), ("Togo", "TG")], "name string, code string")
    bare = spark.createDataFrame([("Elfenbein", None), ("Atlantis", None), ("atlantis", None)], "name string, code string")
    aliases = spark.createDataFrame([("Elfenbein", "Ivory Coast"), ("Elfenbein", "Zzz"), (None, "Q")], "alias string, canonical string")
    excluded = spark.createDataFrame([("World",), (None,)], "name string")
    got = {r.name: (r.area, r.area_code, r.n_names) for r in S.area_names([coded, bare], aliases, excluded).collect()}
    assert got == {**dict.fromkeys(["Ivory Coast", "ivory coast ", "Cote", "Elfenbein"], ("Ivory Coast", "CIV", 4)),
                   "NA": ("NA", None, 1), "Togo": ("Togo", "TG", 1),
                   **dict.fromkeys(["Atlantis", "atlantis"], ("Atlantis", None, 2))}
