"""The numbers behind distribution charts: histograms, density curves, box plots,
2-D scatter grids, shares and correlations.

Values are first counted per distinct value (a map-side-combined aggregate),
so the later steps run over at most one row per distinct value. Whole-column
statistics (minimum, maximum, deviation, quartiles) come from a global
aggregate, which always has exactly one row; ``attach`` broadcasts that row to
every row that needs it. Both branches read the same upstream plan, so Spark
reuses its shuffle instead of computing the input twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.quantiles import quantile_columns

# exp(-x) is exactly 0.0 in double precision for x above about 745; a kernel
# term this many bandwidths away from a grid point adds nothing to its sum.
_KERNEL_REACH = math.sqrt(2 * 800.0)
# Enough for terms up to (40 bandwidths * 1/16 bandwidth)^k / k!, the largest that occur, to fall below 1e-12.
_MOMENTS = 22


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row``, a global aggregate of exactly one row.

    The one row is broadcast; every row of ``df`` meets it once, so the output
    has exactly the rows of ``df``.
    """
    return df.join(F.broadcast(one_row))


def weighted_values(df: DataFrame, col: str, name: str = "x") -> DataFrame:
    """(name, w): each distinct non-NULL value of ``col`` as a double, with its count."""
    x = F.col(col).cast("double")
    return df.where(x.isNotNull()).groupBy(x.alias(name)).agg(F.count(F.lit(1)).alias("w"))


def _widened_bounds(values: DataFrame, x: str, prefix: str = "") -> DataFrame:
    """One row: ``{prefix}lo``, ``{prefix}hi`` (widened by 0.5 when equal) and ``{prefix}n``."""
    stats = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.sum("w").alias("n"))
    same = F.col("lo") == F.col("hi")
    return stats.select(
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias(f"{prefix}lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias(f"{prefix}hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias(f"{prefix}n"),
    )


def bin_edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Edge i of ``bins`` equal-width bins from lo to hi; the last edge is hi itself.

    Multiplying before dividing keeps edges that are round numbers exact, so that
    values in tenths fall into the bin that they open.
    """
    return F.when(i >= bins, hi).otherwise(lo + i.cast("double") * (hi - lo) / F.lit(float(bins)))


def with_bin(df: DataFrame, x: str, lo: str, hi: str, bins: int, out: str) -> DataFrame:
    """Adds ``out``, the bin of ``x`` among equal-width bins from ``lo`` to ``hi``.

    Bins are half-open, the last one closed. The first guess from arithmetic
    is corrected against the computed edges, so a value lying on an edge always
    falls in the bin that edge opens.
    """
    xc, loc, hic = F.col(x), F.col(lo), F.col(hi)
    guess = (((xc - loc) / (hic - loc)) * F.lit(float(bins))).cast("int")
    staged = df.withColumn("__g", F.when(guess >= bins, F.lit(bins - 1)).otherwise(guess))
    g = F.col("__g")
    staged = staged.withColumn("__g", F.when(xc < bin_edge(g, loc, hic, bins), g - 1).otherwise(g))
    g = F.col("__g")
    return staged.withColumn(
        out, F.when((xc >= bin_edge(g + 1, loc, hic, bins)) & (g != bins - 1), g + 1).otherwise(g)
    ).drop("__g")


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int) -> DataFrame:
    """(bin, lower, upper, count) for ``bins`` equal-width bins over the non-NULL values.

    Empty bins are listed with count 0; no values gives no rows.
    """
    values = weighted_values(df, col)
    bounds = _widened_bounds(values, "x")
    binned = with_bin(attach(values, bounds), "x", "lo", "hi", bins, "bin")
    counts = binned.groupBy("bin").agg(F.sum("w").alias("count"))
    grid = attach(spark.range(bins).select(F.col("id").cast("int").alias("bin")), bounds).where(F.col("n") > 0)
    return grid.join(counts, "bin", "left").select(
        "bin",
        bin_edge(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("lower"),
        bin_edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curve(spark: SparkSession, df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with s the sample deviation. The sum of
    kernels is a fast Gauss transform: values are gathered in intervals an eighth of a bandwidth wide,
    of which only ``_MOMENTS`` weighted sums are kept. From these the kernels of all its values
    follow at any point, by the power series of exp. So the work per value is fixed and does not depend
    on the points. No rows if n < 2 or s = 0.
    """
    c = F.col(col).cast("double")
    stats = (
        df.where(c.isNotNull())
        .agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n"), F.stddev_samp(c).alias("s"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    )
    lo, n, h, step = F.col("lo"), F.col("n"), F.col("h"), F.col("step")
    point = lambda k: lo + k.cast("double") * step
    width = h / 8
    centre = lo + (F.col("interval") + 0.5) * width

    values = attach(df.where(c.isNotNull()).select(c.alias("x")), stats).withColumn("interval", F.floor((F.col("x") - lo) / width))
    placed = values.select("interval", ((F.col("x") - centre) / h).alias("u")).withColumn("kernel", F.exp(-F.col("u") * F.col("u") / 2))
    moments = [F.sum(F.col("kernel") * F.pow("u", F.lit(k)) / float(math.factorial(k))).alias(f"m{k}") for k in range(_MOMENTS)]
    intervals = attach(placed.groupBy("interval").agg(*moments), stats)
    reach = h * F.lit(_KERNEL_REACH)
    first = F.greatest(F.ceil((centre - reach - lo) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((centre + reach - lo) / step), F.lit(points - 1)).cast("int")
    near = F.when(first <= last, F.sequence(first, last))
    met = intervals.select("*", F.explode(near).alias("k")).withColumn("z", (point(F.col("k")) - centre) / h)
    series = F.col(f"m{_MOMENTS - 1}")
    for k in reversed(range(_MOMENTS - 1)):
        series = series * F.col("z") + F.col(f"m{k}")
    sums = met.groupBy("k").agg(F.sum(F.exp(-F.col("z") * F.col("z") / 2) * series).alias("total"))

    grid = attach(spark.range(points).select(F.col("id").cast("int").alias("k")), stats)
    norm = n.cast("double") * h * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, "k", "left").select(
        "k",
        point(F.col("k")).alias("point"),
        (F.coalesce(F.col("total"), F.lit(0.0)) / norm).alias("density"),
    )


def box_numbers(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """One row: q1, median, q3, iqr, lower_fence, upper_fence of a column (NULLs when empty)."""
    q = quantile_columns(df, [], col, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1",
        "median",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(whisker) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("upper_fence"),
    )


def box_summary(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of a column, in one row.

    Each whisker is the most extreme value inside its fence, but never inside
    the box; outliers lie strictly outside the fences.
    """
    box = box_numbers(df, col, whisker)
    values = attach(weighted_values(df, col), box)
    x, lf, uf = F.col("x"), F.col("lower_fence"), F.col("upper_fence")
    extremes = values.agg(
        F.min(F.when(x >= lf, x)).alias("__low"),
        F.max(F.when(x <= uf, x)).alias("__high"),
        F.sum(F.when((x < lf) | (x > uf), F.col("w")).otherwise(0)).alias("__out"),
        F.sum("w").alias("__n"),
    )
    q1, q3 = F.col("q1"), F.col("q3")
    return attach(box, extremes).select(
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.when(F.col("__low") > q1, q1).otherwise(F.col("__low")).alias("lower_whisker"),
        F.when(F.col("__high") < q3, q3).otherwise(F.col("__high")).alias("upper_whisker"),
        F.coalesce(F.col("__out"), F.lit(0)).cast("bigint").alias("outlier_count"),
    )


def box_outliers(df: DataFrame, col: str, whisker: float = 1.5) -> DataFrame:
    """The rows whose value lies strictly outside the box-plot fences."""
    fences = box_numbers(df, col, whisker).select("lower_fence", "upper_fence")
    x = F.col(col)
    flagged = attach(df.where(x.isNotNull()), fences)
    outside = (x < F.col("lower_fence")) | (x > F.col("upper_fence"))
    return flagged.where(outside).select(*[F.col(f"`{c}`") for c in df.columns])


def scatter_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Counts of (x, y) pairs per cell of a ``bins`` x ``bins`` grid, non-empty cells only.

    Each axis runs from its minimum to maximum over the rows where both are
    non-NULL, cut by the histogram rule. Pairs are counted per distinct pair first.
    """
    pairs = (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    bx = _widened_bounds(pairs, "__x", "x_")
    by = _widened_bounds(pairs, "__y", "y_").drop("y_n")
    cells = with_bin(attach(pairs, attach(bx, by)), "__x", "x_lo", "x_hi", bins, "x_bin")
    cells = with_bin(cells, "__y", "y_lo", "y_hi", bins, "y_bin")
    return cells.groupBy("x_bin", "y_bin").agg(F.sum("w").cast("bigint").alias("count"))


def share_in_range(col: Column, low: float | None, high: float | None, high_closed: bool = True) -> Column:
    """Aggregate: the share of non-NULL values within [low, high] (or [low, high)); NULL on no values."""
    inside = F.lit(True)
    if low is not None:
        inside = inside & (col >= low)
    if high is not None:
        inside = inside & ((col <= high) if high_closed else (col < high))
    return F.try_divide(F.count_if(col.isNotNull() & inside).cast("double"), F.count(col).cast("double"))


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-NULL.

    NULL, not an error, when either side is constant or no pair exists.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
