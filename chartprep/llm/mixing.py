"""Mixing sources to target weights, with a cap on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartprep.llm.common import join_counted, pack, stored, unpack

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source, by a hash of its documents; only the one where a share ends is looked into.
SLICES = 4096


def n_words(text: str = "text") -> F.Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """`sources` (source, source_size) with the repeating `weights` dealt out by code point, NULL last.

    Positions come from sorted partitions and their row counts, so no task sees all sources.
    """
    order = [F.col("source").isNull(), F.col("source")]
    sorted_rows = sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    sorted_rows = stored(sorted_rows, "sorted_sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = sorted_rows.groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + F.col("before")
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return sorted_rows.join(F.broadcast(counts.drop("count")), "part").select("source", "source_size", weight.cast("double").alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """`sources` (source, source_size, weight) with `target`, the share of `total` each gets.

    Sources share by weight; one whose share exceeds `max_epochs` times its size stops
    there, and the excess goes to the others by weight, until no share is above. If even
    all caps together fall short of `total`, every source ends at its cap. Sources of
    weight 0 or less, or NULL, get nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, capped = 0.0, -1
    while True:
        # all shares at this level of words per weight; those above their cap are clamped
        above = weight * F.lit(level) >= cap
        now = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("clamped"),
            F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)).alias("free"),
            F.count(F.when(above, 1)).alias("capped"),
        ).first()
        if now.capped == capped or not now.free:
            break
        capped, level = now.capped, max(level, (total - now.clamped) / now.free)
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(0.0))


def mix(docs: DataFrame, weights: tuple[float, ...], budget: float, max_epochs: float, seed: int = 42) -> DataFrame:
    """`docs` (doc_id, text, source and any others) with the words each document adds to a mix.

    The mix holds `budget` times all words, shared among the sources by `weights` (see
    `ranked_weights`) under the cap of `water_fill`. Every document of a source repeats as
    many whole times as its target allows; what is left is filled with one more copy of
    documents in a seeded order, the last of which is taken in part. Adds size,
    source_size, target (its source's) and taken, in place of columns so named. Documents without words take none; rows
    that are alike in id and size share what the last of them takes. NULL is a source of its own.
    """
    own = ("doc_id", "source", "text")
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = pack(docs, *own).withColumn("place", place).withColumn("slice", F.pmod("place", F.lit(SLICES)).cast("int"))
    sized = rows.select("source", "place", "slice", n_words().alias("size"))
    slices = stored(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix_slices")
    sources = stored(ranked_weights(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights), "mix_sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = water_fill(sources, budget * total, max_epochs).withColumn("whole", whole)
    targets = targets.withColumn("part", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long"))
    targets = stored(targets.withColumnRenamed("source", "of_source").drop("weight"), "mix_targets")
    plan = stored(_with_ends(sized, slices, targets), "mix_plan")
    found = join_counted(rows.withColumn("size", n_words()), plan, F.col("source").eqNullSafe(F.col("of_source")), "inner")
    at_end = F.col("slice") == F.col("end_slice")
    before = F.struct("place", "size") < F.struct("end_place", "end_size")
    same = (F.col("place") == F.col("end_place")) & (F.col("size") == F.col("end_size"))
    more = F.when((F.col("slice") < F.col("end_slice")) | (at_end & before), F.col("size")).when(at_end & same, F.col("end_words")).otherwise(0)
    return found.withColumn("taken", (F.col("whole") * F.col("size") + more).cast("long")).select(
        *unpack(docs.columns, *own, added=("size", "source_size", "target", "taken"))
    )


def _with_ends(sized: DataFrame, slices: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with the document at which each source's last, partial copy ends.

    Slices are taken in order, and documents by their place in them. So a source's sums of
    slices name the slice where its `part` ends, and only that one is looked into; all
    other documents are decided by their slice alone, and no text is shuffled.
    """
    of_source = F.col("source").eqNullSafe(F.col("of_source"))
    before = lambda c, *order: F.coalesce(F.sum(c).over(Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = slices.withColumn("before", before("slice_size", "slice")).join(targets, of_source)
    ends = sums.filter("before <= part and part < before + slice_size")
    ends = stored(ends.select("of_source", F.col("slice").alias("end_slice"), (F.col("part") - F.col("before")).alias("left")), "mix_ends")
    inside = join_counted(sized, ends, of_source & (F.col("slice") == F.col("end_slice")), "inner")
    inside = inside.groupBy("source", "end_slice", "left", "place", "size").agg(F.count("*").alias("alike"))
    inside = inside.withColumn("words", F.col("size") * F.col("alike")).withColumn("before", before("words", "place", "size"))
    last = inside.filter("before <= left and left < before + words").select(
        "source", "end_slice", F.col("place").alias("end_place"), F.col("size").alias("end_size"),
        F.expr("(left - before) div alike").alias("end_words"),
    )
    found = targets.join(last, of_source, "left").drop("source")
    return found.withColumn("end_slice", F.coalesce("end_slice", F.when(F.col("part") > 0, SLICES).otherwise(0)))


def copies(mixed: DataFrame) -> DataFrame:
    """The rows of a mix written out: a document once for each whole time it is taken.

    A document taken in part adds a row with its first words, spacing kept.
    """
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0)
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0)
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), part.cast("int")), "")
    copy = F.explode(F.sequence(F.lit(1), (whole + (part > 0).cast("int")).cast("int")))
    rows = mixed.filter("taken > 0").select("*", copy.alias("_copy"))
    text = F.when(F.col("_copy") > whole, first_words).otherwise(F.col("text"))
    return rows.withColumn("text", text).drop("_copy")
