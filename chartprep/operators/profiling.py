"""Table profiles as DataFrames: shape, per-column summaries and NULL counts.

Every profile is one pass over its input with one global aggregate (plus, for exact
quartiles, the rank index of `quantiles`). Per-column results are built as arrays of
structs and exploded, so a wide table never needs a job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep.context import cut_lineage
from chartprep.functions import text_to_double
from chartprep.operators.quantiles import RankIndex, to_long, value_counts


def _c(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal, name, simple type name, and the
    table's row and column counts."""
    fields = df.schema.fields
    meta = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(meta),
        "row_count",
        F.lit(len(fields)).alias("column_count"),
    )


def _numeric_value(df: DataFrame, name: str) -> Column:
    """The value as a double: numbers as they are, text that reads as a number."""
    dt = df.schema[name].dataType
    if isinstance(dt, T.StringType):
        return text_to_double(_c(name))
    return _c(name).cast("double")


def summary_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if f.name not in exclude and isinstance(f.dataType, (T.StringType, T.NumericType))
    ]


SUMMARY_COLUMNS = ["column_name", "count", "mean", "stddev", "min", "q1", "median", "q3", "max"]


def _finish(base: DataFrame, moments_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (
        base.join(
            F.broadcast(moments_df.select("column_name", "mean", F.col("sd").alias("stddev"))),
            "column_name",
            "left",
        )
        .orderBy(order)
        .select(*SUMMARY_COLUMNS)
    )


def summary(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: count, mean, sample stddev, min, quartiles and max.

    Strings: min and max by code-point order; the other statistics over values that read
    as numbers. Quartiles are exact: the smallest value with at least p of the column's
    values at or below it (1, 2, 3, 4 give 1, 2, 3).

    One pass over `df`: every present value becomes a (column, number) row, and these are
    counted per column and number. That small table is checkpointed and answers everything
    else: counts, moments, and ranks for the quartiles. Text extremes are observed in the
    same pass, so that the counting needs no sort; as bytes, which sort by code point too.
    """
    cols = summary_columns(df, exclude)
    types = {f.name: f.dataType for f in df.schema.fields}
    is_text = {c: isinstance(types[c], T.StringType) for c in cols}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _numeric_value(df, c).alias("value"),
                _c(c).isNotNull().alias("present"),
            )
            for c in cols
        ]
    )
    texts = Observation()
    bounds = {"min": F.min, "max": F.max}
    observed = [of(_c(c).cast("binary")).alias(f"{bound} {c}") for c in cols if is_text[c] for bound, of in bounds.items()]
    long_df = (
        (df.observe(texts, *observed) if observed else df).select(F.explode(pairs).alias("p"))
        .select("p.*")
        .where(F.col("present"))
        .withColumn("value", F.when(~F.isnan("value") & (F.abs("value") != float("inf")), F.col("value")))
    )
    counts = cut_lineage(value_counts(long_df))
    found = {} if counts.isEmpty() or not observed else texts.get  # without rows nothing is observed
    index = RankIndex(counts=counts)
    per_column = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
    )

    def as_text(bound: str) -> Column:
        expr = F.lit(None).cast("string")
        for c in cols:
            value = F.lit(found.get(f"{bound} {c}")) if is_text[c] else F.col(f"v{bound}").cast(types[c])
            expr = F.when(F.col("column_name") == c, value.cast("string")).otherwise(expr)
        return expr

    q = index.nearest_rank([0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    base = per_column.select(
        "column_name", F.col("count").cast("long").alias("count"),
        as_text("min").alias("min"), as_text("max").alias("max"),
    ).join(F.broadcast(quart), "column_name", "left")
    return _finish(base, index.moments, cols)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, its number of NULLs, under the column's name. 0 when empty."""
    return df.agg(*[F.count_if(_c(c).isNull()).alias(c) for c in df.columns])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max.

    Every statistic comes from one table of distinct values with their multiplicities,
    built in one pass over `df` and checkpointed: counts and extremes from it directly,
    mean and deviation in two passes around the mean, quartiles by rank. A column with
    no values reports a count of 0 and NULL statistics.
    """
    spark = df.sparkSession
    index = RankIndex(to_long(df, columns))
    q = index.interpolated([0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q75"),
    )
    names = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"))
                           for i, c in enumerate(columns)]))
    )
    small = [F.broadcast(t) for t in (index.moments, index.extremes, quart)]
    joined = names
    for t in small:
        joined = joined.join(t, "column_name", "left")
    return joined.orderBy("ordinal").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.col("sd").alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staged_null_counts(
    rows: DataFrame,
    stages: Sequence[tuple[str, Column, Column, Mapping[str, Column]]],
) -> DataFrame:
    """NULL counts of several stages of one table from one pass over it.

    Each stage is (name, weight, keep, columns): a row counts `weight` times when
    `keep` holds, and `columns` maps the stage's column names to expressions over
    `rows`. Output: stage, column_name, nulls, rows.

    Every distinct column expression gets one bit of a NULL pattern. Rows are summed
    per (pattern, stage membership) with a partial aggregate, which leaves at most
    patterns x memberships rows however large the input; the per-stage, per-column
    counts are then read off that small table with one generator.
    """
    exprs: list[Column] = []
    position: dict[str, int] = {}
    for _, _, _, cols in stages:
        for expr in cols.values():
            position.setdefault(str(expr), len(exprs))
            if len(exprs) < len(position):
                exprs.append(expr)
    words = []
    for w in range(0, len(exprs), 62):
        bits = [F.when(e.isNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, e in enumerate(exprs[w:w + 62])]
        words.append(reduce(lambda a, b: a + b, bits).cast("long").alias(f"_m{w // 62}"))
    keeps = [keep.alias(f"_k{si}") for si, (_, _, keep, _) in enumerate(stages)]
    weights = [F.when(keep, weight).otherwise(0).cast("long").alias(f"_w{si}")
               for si, (_, weight, keep, _) in enumerate(stages)]
    patterns = (
        rows.select(*words, *keeps, *weights)
        .groupBy(*[f"_m{i}" for i in range(len(words))], *[f"_k{si}" for si in range(len(stages))])
        .agg(*[F.sum(f"_w{si}").alias(f"_w{si}") for si in range(len(stages))])
    )
    entries = []
    for si, (name, _, _, cols) in enumerate(stages):
        for cname, expr in cols.items():
            i = position[str(expr)]
            null_weight = f"CASE WHEN (_m{i // 62} & {1 << (i % 62)}) != 0 THEN _w{si} ELSE 0 END"
            entries.append(f"{_sql_text(name)}, {_sql_text(cname)}, {null_weight}, _w{si}")
    stacked = patterns.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (stage, column_name, nulls, rows)"
    )
    return stacked.groupBy("stage", "column_name").agg(
        F.sum("nulls").cast("long").alias("nulls"), F.sum("rows").cast("long").alias("rows")
    )
