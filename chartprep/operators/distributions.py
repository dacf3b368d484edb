"""The numbers behind distribution plots, computed as Spark aggregates.

Histograms, kernel density curves, box statistics and scatter points are returned as
tables instead of drawn, so they work on tables far larger than one machine holds.
Inputs are "long" tables (column_name, value); per-column statistics are a small
table with one row per column, joined on the column name, so no step needs a cross
join or collects data to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.operators.quantiles import RankIndex, to_long

INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def column_stats(long_df: DataFrame) -> DataFrame:
    """Per column: n, min, max, sample standard deviation."""
    return long_df.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"),
    )


def _edges(stats: DataFrame, bins: int) -> DataFrame:
    """lo and hi widened by 0.5 when equal, and the bin width."""
    same = F.col("lo") == F.col("hi")
    return stats.select(
        "column_name",
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))


def bin_index(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Equal-width bin of x, consistent with the edges lo + i*w: a value on an edge goes
    to the upper bin, and the last bin also holds the maximum."""
    i0 = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when(x < lo + i0 * w, i0 - 1).otherwise(i0)
    up = F.when((down < bins - 1) & (x >= lo + (down + 1) * w), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.lit(bins - 1))


def histogram(long_df: DataFrame, bins: int) -> DataFrame:
    """(column_name, bin, lower, upper, count) with every bin listed, empty ones as 0.

    Each value is counted where it lies (a partial aggregate per task), and the full
    bin list is generated from the per-column statistics, so empty bins appear
    without a second pass over the data.
    """
    edges = _edges(column_stats(long_df), bins)
    counted = (
        long_df.join(F.broadcast(edges), "column_name")
        .select("column_name", bin_index(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = edges.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return (
        all_bins.join(counted, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def _grid(stats: DataFrame, points: int, hist_bins: int) -> DataFrame:
    """Curve parameters per column: grid start and step, bandwidth, histogram bin width."""
    return stats.where((F.col("n") >= 2) & (F.col("sd") > 0)).select(
        "column_name",
        "lo",
        "hi",
        ((F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("step"),
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        ((F.col("hi") - F.col("lo")) / F.lit(hist_bins)).alias("bw"),
    )


def _curve(weighted: DataFrame, grid: DataFrame, points: int) -> DataFrame:
    """Gaussian kernel sums of (column_name, value, weight) at each grid point, scaled
    to histogram counts. Each task sums its rows into `points` partial sums per column
    before the shuffle, so the exchange is tiny whatever the input size."""
    g = (
        weighted.join(F.broadcast(grid), "column_name")
        .select(
            "column_name", "value", "weight", "lo", "hi", "step", "h", "bw",
            F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        )
        .withColumn(
            "x",
            F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
                F.col("point") * F.col("step") + F.col("lo")
            ),
        )
    )
    z = (F.col("x") - F.col("value")) / F.col("h")
    contrib = F.col("weight") * F.exp(-0.5 * z * z) * F.lit(INV_SQRT_2PI) / F.col("h")
    return (
        g.groupBy("column_name", "point", "x")
        .agg((F.sum(contrib) * F.max("bw")).alias("density"))
        .select("column_name", F.col("point").cast("int").alias("point"), "x", "density")
    )


def density_curve(long_df: DataFrame, points: int = 200, hist_bins: int = 250) -> DataFrame:
    """Exact kernel density per column: Gaussian kernel, Scott's bandwidth
    sd * n^(-1/5), `points` evenly spaced points from min to max, scaled by the width
    of a `hist_bins`-bin histogram. Equal values are counted once with their weight.
    No rows for a column with fewer than two values or no spread."""
    stats = column_stats(long_df)
    weighted = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return _curve(weighted, _grid(stats, points, hist_bins), points)


def approx_density_curve(
    long_df: DataFrame, points: int = 200, hist_bins: int = 250, nodes_per_bandwidth: int = 40
) -> DataFrame:
    """Kernel density from linearly binned data: each value splits its weight between
    the two nearest nodes of a fine grid with spacing at most h / nodes_per_bandwidth,
    and the curve is summed over nodes instead of values. The node count follows the
    bandwidth, not the data size, and the binning error is far below 1% of the peak."""
    stats = column_stats(long_df)
    grid = _grid(stats, points, hist_bins)
    nodes = grid.select(
        "column_name", "lo", "hi",
        F.greatest(
            F.ceil((F.col("hi") - F.col("lo")) * F.lit(nodes_per_bandwidth) / F.col("h")), F.lit(1)
        ).cast("long").alias("k"),
    ).withColumn("delta", F.col("hi") - F.col("lo")).drop("hi")
    t = (F.col("value") - F.col("lo")) / F.col("delta") * F.col("k")
    binned = (
        long_df.join(F.broadcast(nodes), "column_name")
        .select("column_name", "lo", "delta", "k", t.alias("t"))
        .select(
            "column_name", "lo", "delta", "k",
            F.least(F.floor("t"), F.col("k") - 1).cast("long").alias("j"),
            "t",
        )
        .select(
            "column_name", "lo", "delta", "k",
            F.explode(
                F.array(
                    F.struct(F.col("j").alias("node"), (F.lit(1.0) - (F.col("t") - F.col("j"))).alias("wt")),
                    F.struct((F.col("j") + 1).alias("node"), (F.col("t") - F.col("j")).alias("wt")),
                )
            ).alias("s"),
        )
        .groupBy("column_name", "lo", "delta", "k", F.col("s.node").alias("node"))
        .agg(F.sum("s.wt").alias("weight"))
        .where(F.col("weight") != 0)
        .select(
            "column_name",
            (F.col("lo") + F.col("node") * F.col("delta") / F.col("k")).alias("value"),
            "weight",
        )
    )
    return _curve(binned, grid, points)


def box_stats(long_df: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per column: interpolated quartiles, iqr, whisker ends and outlier count (Tukey).

    Whiskers end at the most extreme values inside the fences, never inside the box;
    outliers lie strictly outside the fences.
    """
    index = RankIndex(long_df)
    q = index.interpolated([0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return whiskers(index.index, quart, whisker)


def whiskers(value_counts: DataFrame, quart: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Whisker ends and outlier counts for given quartiles, from (column_name, value, cnt)."""
    fenced = quart.select(
        "column_name", "q1", "median", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - whisker * F.col("iqr")).alias("lf"),
        (F.col("q3") + whisker * F.col("iqr")).alias("uf"),
    )
    v = F.col("value")
    agg = (
        value_counts.join(F.broadcast(fenced), "column_name")
        .groupBy("column_name", "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(v >= F.col("lf"), v)).alias("lo_in"),
            F.max(F.when(v <= F.col("uf"), v)).alias("hi_in"),
            F.sum(F.when((v < F.col("lf")) | (v > F.col("uf")), F.col("cnt")).otherwise(0)).alias("outliers"),
        )
    )
    return agg.select(
        "column_name", "q1", "median", "q3", "iqr",
        F.least(F.col("q1"), F.col("lo_in")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("hi_in")).alias("upper_whisker"),
        F.col("outliers").cast("long").alias("outliers"),
    )


def approx_box_stats(long_df: DataFrame, accuracy: int = 100_000, whisker: float = 1.5) -> DataFrame:
    """Box statistics with sketch quartiles (rank error at most n / accuracy); whiskers
    and outliers follow exactly from the returned quartiles. One pass for the sketch,
    one for the whiskers, both partial aggregates."""
    quart = long_df.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs")
    ).select(
        "column_name",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    counts = long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    return whiskers(counts, quart, whisker)


def fences(long_df: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Per column: the lower and upper Tukey fences from exact interpolated quartiles."""
    q = RankIndex(long_df).interpolated([0.25, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    return quart.select(
        "column_name",
        (F.col("q1") - whisker * iqr).alias("lf"),
        (F.col("q3") + whisker * iqr).alias("uf"),
    )


def outlier_rows(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Rows of `df` whose value in `column` lies strictly outside the Tukey fences."""
    f = fences(to_long(df, [column]), whisker).where(F.col("column_name") == column)
    bounds = f.select(F.struct("lf", "uf").alias("b")).scalar()
    v = F.col(f"`{column}`")
    return df.where((v < bounds["lf"]) | (v > bounds["uf"]))


def scatter_points(df: DataFrame, x: str, ys: Sequence[str], label: str = "feature", value: str = "value") -> DataFrame:
    """(label, x, value) for each row and each y column, leaving out pairs with a NULL."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(y).alias(label), F.col(f"`{y}`").alias(value)) for y in ys])
    )
    return (
        df.select(F.col(f"`{x}`").alias(x), pairs.alias("s"))
        .select(F.col(f"s.{label}").alias(label), x, F.col(f"s.{value}").alias(value))
        .where(F.col(x).isNotNull() & F.col(value).isNotNull())
    )
