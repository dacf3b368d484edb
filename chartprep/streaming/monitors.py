"""Running counts over streamed chart lines: per delivered file, per chart week, and
per week split by whether a file landed within the allowed lateness.

Counts are kept by Spark's stateful aggregation in the checkpoint (update mode): each
micro-batch emits only the keys it changed, and those rows are appended to a
changelog partitioned by batch id. The current result is the newest version of
each key. A replayed batch overwrites its own partition, so restarts never count a
line twice. No watermark is set: lines weeks late still count, and the state holds
one row per key (file or week), not per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartprep import schema as S
from chartprep.functions import is_dirty_counter_strict
from chartprep.operators import rules as R
from chartprep.sources.manifest import days_after_week
from chartprep.streaming.sinks import batch_writer, latest_per_key


def start_keyed_counts(
    counts: DataFrame, changelog: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an idempotent changelog."""
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer([(lambda b: b, changelog)]))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dirty_counts_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines so far and lines whose streams counter is dirty."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_dirty_counter_strict(F.col(S.STREAMS))).alias("dirty_lines"),
    )


def violations_per_week(lines: DataFrame) -> DataFrame:
    """Per chart week: lines so far, NULL keys, bad keys, bad modes, out-of-range rows."""
    return lines.groupBy("chart_week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("key").isNull()).alias("null_key"),
        F.count_if(R.key_rule().breaks()).alias("bad_key"),
        F.count_if(R.mode_rule().breaks()).alias("bad_mode"),
        F.count_if(R.any_break(R.feature_rules(S.RAW_FEATURES))).alias("out_of_range"),
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per chart week and file: lines so far."""
    return lines.groupBy("chart_week", "file_id").agg(F.count(F.lit(1)).alias("lines"))


def weekly_lateness(per_file: DataFrame, files: DataFrame, allowed_days: float = 14.0) -> DataFrame:
    """Fold per-file counts into per-week on-time lines, late lines and late files.

    A file is late if it landed more than `allowed_days` after its week ended, by the
    manifest `files`. It joins the counts, not the lines, so a large file is one row here.
    Lines of a file missing from the manifest count as neither.
    """
    late = days_after_week(F.col("landed_at"), F.col("chart_week")) > allowed_days
    known = per_file.join(files.select("file_id", late.alias("late")), "file_id", "left")
    return known.groupBy("chart_week").agg(
        F.sum(F.when(~F.col("late"), F.col("lines")).otherwise(0)).cast("long").alias("on_time_lines"),
        F.sum(F.when(F.col("late"), F.col("lines")).otherwise(0)).cast("long").alias("late_lines"),
        F.count_distinct(F.when(F.col("late"), F.col("file_id"))).alias("late_files"),
    )


def current_counts(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The newest counts per key from a changelog."""
    return latest_per_key(spark, changelog, keys)


def run(
    counts: DataFrame, changelog: str, checkpoint: str, keys: Sequence[str]
) -> DataFrame:
    """Process every landed file not yet processed; return the current counts."""
    start_keyed_counts(counts, changelog, checkpoint).awaitTermination()
    return current_counts(counts.sparkSession, changelog, keys)

