"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["wide_indicators", "plain_indicators", "governance", "inequality", "name_aliases",
          "excluded_names", "area_shapes", "study_panel"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_frames_match(actual, expected: pd.DataFrame, rel: float = 1e-8,
                        abs_: float = 1e-9, ordered: bool = False) -> None:
    """Same columns in order and the same multiset of rows, floats within tolerance."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                          list(expected.columns))
    rows_a = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    rows_b = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(rows_a) == len(rows_b), (len(rows_a), len(rows_b))
    if not ordered:
        rows_a.sort(key=_key)
        rows_b.sort(key=_key)
    for i, (ra, rb) in enumerate(zip(rows_a, rows_b)):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), (i, ra, rb)
