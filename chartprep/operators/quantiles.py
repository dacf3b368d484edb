"""Exact quantiles of many columns at once, without gathering a column in one task.

Values are first counted per distinct value (a partial aggregate, so a value repeated
across a third of the table is one row per task before the shuffle). The distinct
values are range-partitioned on (column, value); each partition's total is summed
into a small offsets table (one row per column and partition, a bounded size that is
broadcast), and a running count inside each partition plus its offset gives every
distinct value's cumulative rank. A quantile is then the value whose rank interval
holds the target rank: an equi-join on the column name against a table of targets
that has a handful of rows per column.

The distinct values are materialised in the shared checkpoint folder before they are
range-partitioned, so the partition ids used for the offsets and for the running counts
come from the same fixed input and the same seeded sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartprep.context import cut_lineage


def to_long(df: DataFrame, columns: Sequence[str], values: dict[str, Column] | None = None) -> DataFrame:
    """(column_name, value double) for every non-NULL, finite value of the columns."""
    exprs = values or {}
    pairs = [
        F.struct(F.lit(c).alias("column_name"), exprs.get(c, F.col(f"`{c}`")).cast("double").alias("value"))
        for c in columns
    ]
    out = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")
    return out.where(
        F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    )


def value_counts(long_df: DataFrame) -> DataFrame:
    """(column_name, value, cnt): each distinct value once with its multiplicity."""
    return long_df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def moments(counts: DataFrame) -> DataFrame:
    """(column_name, n, mean, sd) from (column_name, value, cnt), in two passes.

    The deviations are summed around the column's mean, as NumPy does, rather than
    from running sums of squares: for values far from zero (ids around 1e10) the
    one-pass formulas lose six significant digits of the deviation.
    """
    first = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
    )
    dev = F.col("value") - F.col("mean")
    second = counts.join(F.broadcast(first), "column_name").groupBy("column_name", "n", "mean").agg(
        F.sum(dev * dev * F.col("cnt")).alias("ss")
    )
    return second.select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("sd"),
    )


class RankIndex:
    """Distinct values per column with their cumulative counts.

    `index` has column_name, value, cnt and cum (rank of the value's last copy,
    1-based); `totals` has column_name and n.
    """

    def __init__(
        self, long_df: DataFrame | None = None, partitions: int | None = None, counts: DataFrame | None = None
    ):
        """Build from (column_name, value) rows, or from `counts` (column_name, value,
        cnt) that are already materialised; NULL values in `counts` are ignored."""
        if counts is None:
            counts = value_counts(long_df)
        else:
            counts = counts.where(F.col("value").isNotNull()).select("column_name", "value", "cnt")
        spark = counts.sparkSession
        parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Range boundaries are sampled anew each time the partitioning runs, so it is
        # materialised with its partition numbers: every use below sees the same ones.
        ranged = cut_lineage(
            counts.repartitionByRange(parts, "column_name", "value").withColumn("pid", F.spark_partition_id())
        )
        per_part = ranged.groupBy("column_name", "pid").agg(F.sum("cnt").alias("tot"))
        before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = per_part.withColumn("offset", F.coalesce(F.sum("tot").over(before), F.lit(0)))
        running = Window.partitionBy("column_name", "pid").orderBy("value").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.index = (
            ranged.withColumn("cum_in", F.sum("cnt").over(running))
            .join(F.broadcast(offsets.select("column_name", "pid", "offset")), ["column_name", "pid"])
            .select("column_name", "value", "cnt", (F.col("offset") + F.col("cum_in")).alias("cum"))
        )
        self.totals = per_part.groupBy("column_name").agg(F.sum("tot").alias("n"))
        self.extremes = ranged.groupBy("column_name").agg(
            F.min("value").alias("min"), F.max("value").alias("max")
        )
        self.moments = moments(ranged.select("column_name", "value", "cnt"))

    def at_ranks(self, targets: DataFrame) -> DataFrame:
        """For targets (column_name, rank, plus any columns), the value at each 1-based rank."""
        t = targets.withColumnRenamed("column_name", "t_column")
        joined = self.index.join(
            F.broadcast(t),
            (F.col("column_name") == F.col("t_column"))
            & (F.col("rank") > F.col("cum") - F.col("cnt"))
            & (F.col("rank") <= F.col("cum")),
        )
        return joined.drop("t_column", "cnt", "cum")

    def nearest_rank(self, probs: Sequence[float]) -> DataFrame:
        """(column_name, p, value): the smallest value with at least p of values <= it."""
        targets = self.totals.select(
            "column_name",
            F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
            "n",
        ).select(
            "column_name", "p",
            F.greatest(F.ceil(F.col("p") * F.col("n")), F.lit(1)).cast("long").alias("rank"),
        )
        return self.at_ranks(targets).select("column_name", "p", "value")

    def interpolated(self, probs: Sequence[float]) -> DataFrame:
        """(column_name, p, value): linear interpolation between closest ranks."""
        targets = self.totals.select(
            "column_name",
            F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
            ((F.col("n") - 1).cast("double")).alias("span"),
        ).select(
            "column_name", "p",
            (F.col("p") * F.col("span")).alias("pos"),
        )
        lo = targets.select(
            "column_name", "p", "pos", (F.floor("pos") + 1).cast("long").alias("rank"), F.lit("lo").alias("end")
        )
        hi = targets.select(
            "column_name", "p", "pos", (F.ceil("pos") + 1).cast("long").alias("rank"), F.lit("hi").alias("end")
        )
        hit = self.at_ranks(lo.unionByName(hi))
        pivot = hit.groupBy("column_name", "p", "pos").agg(
            F.max(F.when(F.col("end") == "lo", F.col("value"))).alias("v_lo"),
            F.max(F.when(F.col("end") == "hi", F.col("value"))).alias("v_hi"),
        )
        # The same lerp NumPy uses, so results agree to the last bit: from the lower
        # end below the midpoint, from the upper end at or above it.
        frac = F.col("pos") - F.floor("pos")
        diff = F.col("v_hi") - F.col("v_lo")
        return pivot.select(
            "column_name", "p",
            F.when(frac == 0, F.col("v_lo"))
            .when(frac >= 0.5, F.col("v_hi") - diff * (1 - frac))
            .otherwise(F.col("v_lo") + diff * frac)
            .alias("value"),
        )


def wide(quantiles: DataFrame, names: dict[float, str]) -> DataFrame:
    """Pivot (column_name, p, value) into one row per column with a column per p."""
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n) for p, n in names.items()]
    return quantiles.groupBy("column_name").agg(*aggs)
