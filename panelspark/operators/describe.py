"""Descriptive and multivariate statistics over panel columns.

Columns are melted to a long ``(variable, value)`` table once, so one grouped
aggregate serves every variable (and Spark's codegen stays within its field
limits however many variables there are). Quantiles use the exact distributed
selection in ``panelspark.operators.quantiles``; moments use Spark's one-pass
``skewness`` and ``kurtosis`` (population g1 and excess g2).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.distributions import p_t_two_sided, t_quantile_col
from panelspark.functions.labels import estimate_label
from panelspark.functions.numbers import nan_to_null
from panelspark.operators.joins import join_null_safe
from panelspark.operators.linalg import complete_rows, moments
from panelspark.operators.quantiles import exact_quantiles, interpolated, order_statistics, quantiles_wide
from panelspark.session import settle


def melt(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
         keep_null: bool = False) -> DataFrame:
    """``(ids..., variable, value)``, one row per id row and column; NaN is null."""
    long = (df.select(*ids, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
            .unpivot(list(ids), list(cols), "variable", "value"))
    return long if keep_null else long.where(F.col("value").isNotNull())


def _shape(n: Column, var_pop: Column, g1: Column, g2: Column):
    """Null shape statistics for constant or too-small samples."""
    ok = (n >= 2) & (var_pop > 0)
    return F.when(ok, g1), F.when(ok, g2)


def summarize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, quartiles (type 7), mean, max, null cells and values <= 0 per column."""
    long = melt(df, cols, keep_null=True)
    base = long.groupBy("variable").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).cast("long").alias("n_null"),
        F.count_if(F.col("value") <= 0).cast("long").alias("n_nonpositive"))
    qs = quantiles_wide(long, ["variable"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return base.join(qs, on="variable", how="left").select(
        "variable", "min", "q1", "median", "mean", "q3", "max", "n_null", "n_nonpositive")


def _trimmed_means(long: DataFrame, by: Sequence[str], near: DataFrame, trim: float) -> DataFrame:
    """Mean after dropping floor(trim * n) lowest and highest values, ties handled exactly.

    ``near`` has the order statistics at ``trim`` and ``1 - trim``; the bounds are among them.
    """
    by = list(by)
    g = F.floor(F.col("n") * trim).cast("long")
    k, low = F.col("k"), F.col("p") == trim
    bounds = near.groupBy(*by, "n", g.alias("_g")).agg(
        F.max(F.when(low, F.when(k == g, F.col("low")).otherwise(F.col("high")))).alias("_lo"),
        F.max(F.when(F.col("p") == 1 - trim, F.when(k == F.col("n") - 1 - g, F.col("low")).otherwise(F.col("high")))).alias("_hi"))
    v = F.col("value")
    parts = (join_null_safe(long, bounds, by, "inner").groupBy(*by)
             .agg(F.first("n").alias("n"), F.first("_g").alias("_g"),
                  F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
                  F.sum(F.when((v > F.col("_lo")) & (v < F.col("_hi")), v)).alias("_mid"),
                  F.count_if(v <= F.col("_lo")).alias("_le_lo"),
                  F.count_if(v < F.col("_hi")).alias("_lt_hi")))
    keep = F.col("n") - 2 * F.col("_g")
    total = (F.coalesce(F.col("_mid"), F.lit(0.0))
             + F.col("_lo") * (F.col("_le_lo") - F.col("_g"))
             + F.col("_hi") * ((F.col("n") - F.col("_g")) - F.col("_lt_hi")))
    trimmed = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(total / keep)
    return parts.select(*by, F.when(keep > 0, trimmed).alias("trimmed"))


def describe(df: DataFrame, cols: Sequence[str], trim: float = 0.1) -> DataFrame:
    """Full descriptive table per column with small-sample shape statistics and Jarque-Bera."""
    long = melt(df, cols)
    base = melt(df, cols, keep_null=True).groupBy("variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.var_pop("value").alias("_vp"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    # One search finds the median and the bounds of the trimmed mean. Its small table is read several times, so it is kept.
    near = settle(order_statistics(long, ["variable"], "value", [trim, 0.5, 1 - trim]), "order_statistics")
    med = near.where(F.col("p") == 0.5).select("variable", interpolated().alias("median"))
    dev = long.join(med, on="variable").select(
        "variable", F.abs(F.col("value") - F.col("median")).alias("value"))
    mad = exact_quantiles(dev, ["variable"], "value", [0.5]).select(
        "variable", (F.col("quantile") * 1.4826).alias("mad"))
    trimmed = _trimmed_means(long, ["variable"], near, trim)
    n = F.when(F.col("n") > 0, F.col("n").cast("double"))  # a column without values has only its n
    g1, g2 = _shape(F.col("n"), F.col("_vp"), F.col("_g1"), F.col("_g2"))
    jb = n * (g1 * g1 / 6 + g2 * g2 / 24)
    out = (base.join(med, "variable", "left").join(trimmed, "variable", "left")
           .join(mad, "variable", "left"))
    return out.select(
        "variable", F.col("n").cast("long"), "mean", "sd", "median", "trimmed", "mad",
        "min", "max", (F.col("max") - F.col("min")).alias("range"),
        (g1 * F.pow((n - 1) / n, 1.5)).alias("skew"),
        ((g2 + 3) * F.pow((n - 1) / n, 2) - 3).alias("kurtosis"),
        (F.col("sd") / F.sqrt(n)).alias("se"), jb.alias("jb"), F.exp(-jb / 2).alias("jb_p"))


def jarque_bera(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """JB = n (g1^2/6 + g2^2/24) and p = exp(-JB/2) per group and column."""
    long = melt(df, cols, ids=by, keep_null=True)
    stats = long.groupBy(*by, "variable").agg(
        F.count("value").alias("n"), F.var_pop("value").alias("_vp"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    g1, g2 = _shape(F.col("n"), F.col("_vp"), F.col("_g1"), F.col("_g2"))
    jb = F.col("n") * (g1 * g1 / 6 + g2 * g2 / 24)
    return stats.select(*by, "variable", F.col("n").cast("long"), jb.alias("jb"),
                        F.exp(-jb / 2).alias("p_value"))


def describe_by(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                categories: Mapping[str, Sequence[str]] | None = None,
                with_median: bool = False) -> DataFrame:
    """Grouped descriptives, long form: sample size (all rows), mean, sd, min, max,
    skew g1, kurtosis g2 + 3 and Jarque-Bera, optionally per variable category."""
    long = melt(df, cols, ids=by, keep_null=True)
    if categories:
        pairs = [(v, cat) for cat, vs in categories.items() for v in vs]
        lookup = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
        long = long.withColumn("category", lookup[F.col("variable")]).where(
            F.col("category").isNotNull())
    keys = (["category"] if categories else []) + ["variable", *by]
    v = F.col("value")
    stats = long.groupBy(*keys).agg(
        F.count("*").alias("sample_size"), F.count(v).alias("_n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.var_pop(v).alias("_vp"), F.skewness(v).alias("_g1"), F.kurtosis(v).alias("_g2"))
    g1, g2 = _shape(F.col("_n"), F.col("_vp"), F.col("_g1"), F.col("_g2"))
    jb = F.col("_n") * (g1 * g1 / 6 + g2 * g2 / 24)
    out = stats.select(*keys, F.col("sample_size").cast("long"), "mean", "sd", "min", "max",
                       g1.alias("skew"), (g2 + 3).alias("kurt"), jb.alias("jb"),
                       F.exp(-jb / 2).alias("jb_p"))
    if with_median:
        med = exact_quantiles(long, keys, "value", [0.5]).select(
            *keys, F.col("quantile").alias("median"))
        out = join_null_safe(out, med, keys, "left")
    return out


def boxplot_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    long = melt(df, cols, ids=by)
    keys = [*by, "variable"]
    qs = quantiles_wide(long, keys, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    v = F.col("value")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = (join_null_safe(long, qs, keys, "inner").groupBy(*keys)
                .agg(F.count("*").alias("n"), F.first("q1").alias("q1"),
                     F.first("median").alias("median"), F.first("q3").alias("q3"),
                     F.min(F.when(v >= lo_fence, v)).alias("lower"),
                     F.max(F.when(v <= hi_fence, v)).alias("upper")))
    outliers = (join_null_safe(long, whiskers.select(*keys, "lower", "upper"), keys, "inner")
                .groupBy(*keys).agg(F.count_if((v < F.col("lower")) | (v > F.col("upper")))
                                    .alias("n_outliers")))
    every = melt(df, cols, ids=by, keep_null=True).select(*keys).distinct()
    return join_null_safe(every, join_null_safe(whiskers, outliers, keys, "left"), keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "lower", "upper",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"))


def linear_smooth(df: DataFrame, x: str, y: str, by: Sequence[str], points: int = 80,
                  level: float = 0.95, min_rows: int = 3) -> DataFrame:
    """Least-squares line per group on an even grid over the group's x range, with a band."""
    rows = complete_rows(df, [x, y])
    stats = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.min(x).alias("_xmin"), F.max(x).alias("_xmax")).where(F.col("n") >= min_rows)
    n = F.col("n").cast("double")
    b = F.try_divide(F.col("_cxy"), F.col("_vx"))
    a = F.col("_my") - b * F.col("_mx")
    rss = F.greatest(n * (F.col("_vy") - b * F.col("_cxy")), F.lit(0.0))
    fitted = stats.select(*by, "n", "_mx", "_xmin", "_xmax", a.alias("_a"), b.alias("_b"),
                          F.sqrt(rss / (n - 2)).alias("_s"), (n * F.col("_vx")).alias("_sxx"),
                          t_quantile_col(F.lit(0.5 + level / 2), n - 2).alias("_t"))
    grid = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    step = (F.col("_xmax") - F.col("_xmin")) / (points - 1)
    xv = F.when(F.col("point") == points, F.col("_xmax")).otherwise(
        F.col("_xmin") + (F.col("point") - 1) * step)
    grid = grid.withColumn("x", xv)
    fit = F.col("_a") + F.col("_b") * F.col("x")
    band = F.col("_t") * F.col("_s") * F.sqrt(
        1 / F.col("n") + F.try_divide(F.pow(F.col("x") - F.col("_mx"), 2), F.col("_sxx")))
    return grid.select(*by, F.col("point").cast("int"), "x", fit.alias("fit"),
                       (fit - band).alias("lower"), (fit + band).alias("upper"))


def round_breaks(lo: float, hi: float, bins: int) -> list[float]:
    """Evenly spaced edges around [lo, hi], about ``bins`` bins apart.

    The width is the smallest of 1, 2 and 5 times a power of ten that covers
    the range in at most ``bins`` bins, and every edge is a multiple of it.
    """
    least = (hi - lo) / max(1, bins) or max(abs(lo), 1.0) / 10
    power = 10.0 ** math.floor(math.log10(least))
    width = next(m * power for m in (1, 2, 5, 10) if m * power >= least * (1 - 1e-12))
    first, last = math.floor(lo / width), math.ceil(hi / width)
    return [round(i * width, 12) for i in range(first, max(last, first + 1) + 1)]


def histogram(df: DataFrame, col: str, breaks: Sequence[float] | None = None,
              by: Sequence[str] = ()) -> DataFrame:
    """Counts in right-closed bins (the first also closed on the left).

    Without ``breaks`` the bin count follows Sturges (ceil(log2 n) + 1) and the
    breaks are rounded by ``round_breaks``. Returns bin, lower, upper, mid,
    count and density (count / (n * width)).
    """
    v = nan_to_null(F.col(col).cast("double"))
    values = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    if breaks is None:
        row = values.agg(F.count("*").alias("n"), F.min("_v").alias("lo"),
                         F.max("_v").alias("hi")).first()
        if not row["n"]:
            breaks = [0.0, 1.0]
        else:
            k = math.ceil(math.log2(row["n"]) + 1)
            breaks = round_breaks(row["lo"], row["hi"], k)
    edges = [float(b) for b in breaks]
    nb = len(edges) - 1
    idx = None
    for i in range(nb):
        cond = F.col("_v") <= F.lit(edges[i + 1])
        idx = F.when(cond, F.lit(i + 1)) if idx is None else idx.when(cond, F.lit(i + 1))
    binned = values.where((F.col("_v") >= edges[0]) & (F.col("_v") <= edges[-1])).select(
        *by, idx.alias("bin"))
    counts = binned.groupBy(*by, "bin").agg(F.count("*").alias("count"))
    table = F.array(*[F.struct(F.lit(i + 1).alias("bin"), F.lit(edges[i]).alias("lower"),
                               F.lit(edges[i + 1]).alias("upper")) for i in range(nb)])
    total = values.groupBy(*by).agg(F.count("*").alias("_n"))
    grid = total.select(*by, "_n", F.explode(table).alias("_b")).select(*by, "_n", "_b.*")
    out = join_null_safe(grid, counts, [*by, "bin"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(*by, "bin", "lower", "upper",
                      ((F.col("lower") + F.col("upper")) / 2).alias("mid"), cnt.alias("count"),
                      F.try_divide(cnt, F.col("_n") * (F.col("upper") - F.col("lower")))
                      .alias("density"))


def kernel_density(df: DataFrame, col: str, by: Sequence[str], points: int = 512,
                   cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min - 3h to max + 3h.

    Bandwidth h = 0.9 min(sd, IQR/1.34) n^-0.2 (sd when that is 0). Repeated
    values are counted once with a weight, and each distinct value adds to
    every grid point, so the work grows with distinct values, not with rows.
    """
    by = list(by)
    x = nan_to_null(F.col(col).cast("double"))
    values = df.select(*by, x.alias("value")).where(F.col("value").isNotNull())
    stats = values.groupBy(*by).agg(F.count("*").alias("n"), F.stddev_samp("value").alias("sd"),
                                    F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.where(F.col("n") >= 2)
    iqr = quantiles_wide(values, by, "value", [0.25, 0.75], ["_q1", "_q3"])
    params = join_null_safe(stats, iqr, by, "left")
    hh = 0.9 * F.least(F.col("sd"), (F.col("_q3") - F.col("_q1")) / 1.34) * F.pow(
        F.col("n").cast("double"), -0.2)
    params = params.withColumn("_h", F.when(hh > 0, hh).otherwise(F.col("sd")))
    params = params.where(F.col("_h") > 0)
    params = params.withColumn("_lo", F.col("_min") - cut * F.col("_h")).withColumn(
        "_step", (F.col("_max") + cut * F.col("_h") - F.col("_lo")) / (points - 1))
    distinct = values.groupBy(*by, "value").agg(F.count("*").alias("_w"))
    p = params.select(*by, "n", "_h", "_lo", "_step")
    near = join_null_safe(distinct, p, by, "inner")
    near = near.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i"))
    gx = F.col("_lo") + F.col("_i") * F.col("_step")
    z = (gx - F.col("value")) / F.col("_h")
    kern = F.col("_w") * F.exp(-0.5 * z * z) / (math.sqrt(2 * math.pi) * F.col("_h"))
    sums = near.groupBy(*by, "_i").agg(F.sum(kern).alias("_s"))
    grid = p.select(*by, "n", "_lo", "_step",
                    F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_i"))
    out = join_null_safe(grid, sums, [*by, "_i"], "left")
    return out.select(*by, (F.col("_i") + 1).cast("int").alias("point"),
                      (F.col("_lo") + F.col("_i") * F.col("_step")).alias("x"),
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("n")).alias("density"))


def scatter_matrix_bins(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """2-D counts of every ordered pair of columns on equal-width bins per column.

    Rows are first reduced to counts per tuple of bins (so repeated patterns
    cost one row), then each tuple is expanded to its column pairs.
    """
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    row = clean.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    bin_cols = []
    for i, c in enumerate(cols):
        lo, hi = row[f"lo_{i}"], row[f"hi_{i}"]
        if lo is None:
            b = F.lit(None).cast("int")
        elif hi == lo:
            b = F.when(F.col(c).isNotNull(), F.lit(1))
        else:
            b = F.when(F.col(c).isNotNull(), F.least(
                F.lit(bins), 1 + F.floor(bins * (F.col(c) - lo) / (hi - lo))).cast("int"))
        bin_cols.append(b.alias(f"b{i}"))
    pairs = [F.struct(F.lit(cx).alias("var_x"), F.lit(cy).alias("var_y"),
                      F.col(f"b{i}").alias("bin_x"), F.col(f"b{j}").alias("bin_y"))
             for i, cx in enumerate(cols) for j, cy in enumerate(cols) if i != j]
    exploded = clean.select(*bin_cols).select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    return (exploded.where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("var_x", "var_y", "bin_x", "bin_y").agg(F.count("*").alias("n")))


def correlation_matrix(df: DataFrame, cols: Sequence[str], use: str = "complete") -> DataFrame:
    """Pearson r of every ordered pair (diagonal included); null where a column is constant.

    ``use='complete'`` drops rows with any null first; ``'pairwise'`` uses the
    rows where both members of each pair are present.
    """
    return correlation_test(df, cols, use=use, with_p=False).select("var1", "var2", "r")


def correlation_test(df: DataFrame, cols: Sequence[str], use: str = "pairwise",
                     with_p: bool = True) -> DataFrame:
    """r, n and two-sided t-test p per ordered pair; p null on the diagonal and at |r| = 1."""
    cols = list(cols)
    data = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    if use == "complete":
        data = complete_rows(data, cols)
    # One row per pair of columns, added up before the shuffle, keeps the plan as small for many columns as for two.
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]

    def paired(value) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"), value(i).alias("_a"), value(j).alias("_b"))
                                  for i, j in pairs]))

    # A row without values gives every pair its place in the result, also for an empty table.
    rows = data.select(paired(lambda i: F.col(cols[i]))).unionByName(
        df.sparkSession.range(1).select(paired(lambda i: F.lit(None).cast("double"))))
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    a, b = F.when(both, F.col("_a")), F.when(both, F.col("_b"))
    sums = rows.groupBy("_i", "_j").agg(F.count_if(both).alias("n"), F.covar_pop(a, b).alias("_c"),
                                        F.var_pop(a).alias("_va"), F.var_pop(b).alias("_vb"))
    diagonal = F.col("_i") == F.col("_j")
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_c") / F.sqrt(F.col("_va") * F.col("_vb"))))
    names = F.array(*map(F.lit, cols))
    sides = F.array(F.struct(names[F.col("_i")].alias("var1"), names[F.col("_j")].alias("var2")),
                    F.struct(names[F.col("_j")].alias("var1"), names[F.col("_i")].alias("var2")))
    long = sums.select(F.inline(F.when(diagonal, F.slice(sides, 1, 1)).otherwise(sides)), F.when(
        (F.col("n") >= 2) & (F.col("_va") > 0) & (F.col("_vb") > 0), F.when(diagonal, 1.0).otherwise(r)).alias("r"),
        "n", diagonal.alias("_diag"))
    if not with_p:
        return long.drop("_diag")
    r, n = F.col("r"), F.col("n").cast("double")
    valid = ~F.col("_diag") & r.isNotNull() & (F.abs(r) < 1) & (n > 2)
    t = r * F.sqrt((n - 2) / (1 - r * r))
    return long.withColumn("p", F.when(valid, p_t_two_sided(F.when(valid, t), n - 2))).select(
        "var1", "var2", "r", F.col("n").cast("long"), "p")


def correlation_triangle(tested: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower triangle (diagonal kept) with 'r (p)' labels and a strong flag (|r| > 0.5)."""
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    tri = tested.where(pos[F.col("var1")] >= pos[F.col("var2")])
    diag = F.col("var1") == F.col("var2")
    label = F.when(diag, estimate_label("r", F.lit(None).cast("double"))).otherwise(
        estimate_label("r", "p"))
    return tri.select("var1", "var2", "r", "p", label.alias("label"),
                      ((F.abs("r") > 0.5) & ~diag).alias("strong"))


def correlation_by_group(df: DataFrame, y: str, xs: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Pearson r of ``y`` with each of ``xs`` per group, over rows where both are present."""
    long = df.select(*by, nan_to_null(F.col(y).cast("double")).alias("_y"),
                     *[nan_to_null(F.col(x).cast("double")).alias(x) for x in xs]) \
        .unpivot([*by, "_y"], list(xs), "predictor", "_x")
    both = F.col("_y").isNotNull() & F.col("_x").isNotNull()
    yy, xx = F.when(both, F.col("_y")), F.when(both, F.col("_x"))
    stats = long.groupBy(*by, "predictor").agg(
        F.count_if(both).alias("n"), F.covar_pop(yy, xx).alias("_c"),
        F.var_pop(yy).alias("_vy"), F.var_pop(xx).alias("_vx"))
    r = F.when((F.col("n") >= 2) & (F.col("_vy") > 0) & (F.col("_vx") > 0),
               F.col("_c") / F.sqrt(F.col("_vy") * F.col("_vx")))
    return stats.select(*by, "predictor", F.col("n").cast("long"), r.alias("r"))


def vif(df: DataFrame, xs: Sequence[str], extra_complete: Sequence[str] = ()) -> list[tuple[str, float | None]]:
    """1/(1-R^2) of each column on the others: the diagonal of the inverse correlation matrix."""
    rows = complete_rows(df, [*extra_complete, *xs])
    m = moments(rows, list(xs))
    d = np.sqrt(np.clip(np.diag(m.cov), 0, None))
    if m.rows < 2 or np.any(d <= 0):
        return [(x, None) for x in xs]
    corr = m.cov / np.outer(d, d)
    ev = np.linalg.eigvalsh(corr)
    if ev[0] <= 1e-12 * ev[-1]:
        return [(x, None) for x in xs]
    inv = np.linalg.inv(corr)
    return [(x, float(inv[i, i])) for i, x in enumerate(xs)]


def pca(df: DataFrame, cols: Sequence[str]):
    """Eigen-decomposition of the correlation matrix of complete rows.

    Returns (loadings k x k, variances, means, sds); components by decreasing
    variance, each signed so its largest-magnitude loading is positive.
    """
    m = moments(complete_rows(df, cols), list(cols))
    n = m.n
    sd = np.sqrt(np.diag(m.cov) * n / (n - 1)) if n > 1 else np.full(len(cols), np.nan)
    d = np.sqrt(np.diag(m.cov))
    corr = m.cov / np.outer(d, d)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vecs, vals, m.mean, sd


def pca_scores(df: DataFrame, cols: Sequence[str], ids: Sequence[str], k: int = 1) -> DataFrame:
    """Rows complete in ``cols`` with their first ``k`` component scores and variance shares."""
    vecs, vals, mean, sd = pca(df, cols)
    rows = complete_rows(df, cols)
    total = float(len(cols))
    out = []
    for j in range(k):
        score = None
        for i, c in enumerate(cols):
            term = (F.col(c) - float(mean[i])) / float(sd[i]) * float(vecs[i, j])
            score = term if score is None else score + term
        out += [score.alias(f"pc{j + 1}"),
                F.lit(float(vals[j]) / total).alias("variance_share" if j == 0
                                                    else f"variance_share{j + 1}")]
    return rows.select(*ids, *out)
