"""Window operators within an entity: lags, differences, demeaning and gap filling.

Every window here is partitioned by the entity, so one shuffle by entity
serves all of them and no window ever runs over the unpartitioned table.
Frames that look ahead are written as running frames over descending time,
because Spark recomputes frames ending at ``unboundedFollowing`` per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.panel import Panel


def _entity(p: Panel):
    return Window.partitionBy(p.entity)


def coverage_filter(df: DataFrame, p: Panel, min_periods: int = 25,
                    only_when: tuple[str, Sequence[str]] | None = None,
                    count_col: str = "years_available") -> DataFrame:
    """Attach the number of distinct periods per entity and drop thin entities.

    ``only_when=(column, values)`` restricts the drop to rows whose column is
    one of the values (rows of other classes stay whatever the coverage).
    Distinct periods are counted by a two-level aggregate, so repeated rows
    of a hot entity are combined map-side before the shuffle.
    """
    counts = (df.select(p.entity, p.time).where(F.col(p.time).isNotNull()).distinct()
              .groupBy(p.entity).agg(F.count("*").alias(count_col)))
    out = df.join(counts, on=p.entity, how="left").withColumn(
        count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
    thin = F.col(count_col) < min_periods
    if only_when is not None:
        col, values = only_when
        thin = thin & F.col(col).isin(list(values))
    return out.where(~F.coalesce(thin, F.lit(False)))


def panel_lag(df: DataFrame, p: Panel, cols: Sequence[str], k: int = 1,
              by_time: bool = True, suffix: str | None = None) -> DataFrame:
    """Value of the same entity ``k`` periods (or rows) earlier.

    By period, the frame is the range ``[t-k, t-k]``: a missing period gives
    null, and so does a period that occurs more than once.
    """
    suffix = suffix or f"_lag{k}"
    w = p.window()
    out = {}
    for c in cols:
        if by_time:
            frame = w.rangeBetween(-k, -k)
            out[f"{c}{suffix}"] = F.when(F.count(F.lit(1)).over(frame) == 1,
                                         F.first(c).over(frame))
        else:
            out[f"{c}{suffix}"] = F.lag(c, k).over(w)
    return df.withColumns(out)


def lag_expr(c: str, p: Panel, k: int) -> Column:
    """Column: the value of ``c`` at period ``t - k`` of the same entity (unique periods)."""
    frame = p.window().rangeBetween(-k, -k)
    return F.when(F.count(F.lit(1)).over(frame) == 1, F.first(c).over(frame))


def panel_diff(df: DataFrame, p: Panel, cols: Sequence[str], log: bool = False,
               k: int = 1) -> DataFrame:
    """First differences by period (of logs with ``log``; null unless both sides > 0)."""
    out = {}
    for c in cols:
        prev = lag_expr(c, p, k)
        if log:
            out[f"{c}_dlog"] = F.when((F.col(c) > 0) & (prev > 0), F.log(c) - F.log(prev))
        else:
            out[f"{c}_diff"] = F.col(c) - prev
    return df.withColumns(out)


def demean(df: DataFrame, p: Panel, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Subtract each column's null-skipping entity mean; nulls stay null."""
    w = _entity(p)
    return df.withColumns({f"{c}{suffix}": F.col(c) - F.avg(c).over(w) for c in cols})


def latest_per_group(df: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """Rows at each group's last period; ties are all kept."""
    w = Window.partitionBy(*by)
    return (df.withColumn("_last", F.max(time).over(w))
            .where(F.col(time) == F.col("_last")).drop("_last"))


def _neighbours(c: str, p: Panel):
    """Nearest observed (period, value) at or before and at or after each row."""
    back = p.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = (Window.partitionBy(p.entity).orderBy(F.col(p.time).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known_t = F.when(F.col(c).isNotNull(), F.col(p.time))
    return (F.last(known_t, ignorenulls=True).over(back),
            F.last(F.col(c), ignorenulls=True).over(back),
            F.last(known_t, ignorenulls=True).over(ahead),
            F.last(F.col(c), ignorenulls=True).over(ahead))


def interpolate_linear(df: DataFrame, p: Panel, cols: Sequence[str],
                       hold_ends: bool = True) -> DataFrame:
    """Linear interpolation in time between the nearest observed periods.

    With ``hold_ends`` a gap before the first or after the last observation
    takes that end value (so a single observation fills its entity); an
    entity without observations stays null.
    """
    tmp = {}
    for i, c in enumerate(cols):
        t0, x0, t1, x1 = _neighbours(c, p)
        tmp.update({f"_t0_{i}": t0, f"_x0_{i}": x0, f"_t1_{i}": t1, f"_x1_{i}": x1})
    out = df.withColumns(tmp)
    fills = {}
    for i, c in enumerate(cols):
        t0, x0, t1, x1 = (F.col(f"_{n}_{i}") for n in ("t0", "x0", "t1", "x1"))
        inner = F.when(t1 == t0, x0).otherwise(
            x0 + (x1 - x0) * ((F.col(p.time) - t0).cast("double") / (t1 - t0)))
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(t0.isNotNull() & t1.isNotNull(), inner))
        if hold_ends:
            filled = filled.when(t0.isNotNull(), x0).when(t1.isNotNull(), x1)
        fills[c] = filled.cast(df.schema[c].dataType)
    return out.withColumns(fills).drop(*tmp.keys())


def fill_forward(df: DataFrame, p: Panel, cols: Sequence[str]) -> DataFrame:
    """Carry the last observation forward; leading gaps stay."""
    w = p.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_backward(df: DataFrame, p: Panel, cols: Sequence[str]) -> DataFrame:
    """Carry the next observation backward; trailing gaps stay."""
    w = (Window.partitionBy(p.entity).orderBy(F.col(p.time).desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill remaining nulls with per-column constants (for example global means)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})
