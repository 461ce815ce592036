"""Equi-joins of panel tables, with missing keys matching each other.

Joins are left to Spark's planner: it broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution
re-plans from sizes seen at run time), otherwise it shuffles both sides and
splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the key columns appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer"):
        keep = [F.col(f"_r_{k}").alias(k) for k in keys]
    elif how in ("full", "outer", "full_outer"):
        keep = [F.coalesce(left[k], F.col(f"_r_{k}")).alias(k) for k in keys]
    else:
        keep = [left[k] for k in keys]
    others = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
    return joined.select(*keep, *others)


def merge_full(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full join of any number of tables on shared keys (keys coalesced)."""
    return reduce(lambda a, b: join_null_safe(a, b, keys, "full"), dfs)


def merge_inner(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Keys present in every table."""
    return reduce(lambda a, b: join_null_safe(a, b, keys, "inner"), dfs)


def attach_lookup(df: DataFrame, other: DataFrame, on: Sequence[str] | dict[str, str]) -> DataFrame:
    """Left join of a lookup table, on shared or differently named keys."""
    if isinstance(on, dict):
        other = other.withColumnsRenamed({v: k for k, v in on.items()})
        on = list(on)
    return join_null_safe(df, other, list(on), "left")
