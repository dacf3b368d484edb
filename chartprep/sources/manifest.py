"""The landing manifest: one row per delivered file (file_id, source_file,
file_format, chart_week, landed_at, declared_rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def received_counts(raw_tracks: DataFrame, export_lines: DataFrame) -> DataFrame:
    """(file_id, file_format, received_rows): typed lines per parquet delivery and
    non-header, non-blank lines per CSV delivery. Partial aggregates, one row per file."""
    line = F.col("line")
    blank = (line == F.lit(b"\n")) | (line == F.lit(b"\r\n"))
    typed = raw_tracks.groupBy("file_id").agg(F.count(F.lit(1)).alias("received_rows"))
    text = export_lines.groupBy("file_id").agg(
        F.count_if((F.col("line_no") != 1) & ~blank).alias("received_rows")
    )
    return typed.withColumn("file_format", F.lit("parquet")).unionByName(
        text.withColumn("file_format", F.lit("csv"))
    )


def reconcile(files: DataFrame, raw_tracks: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Declared against received rows per manifest entry, with a status."""
    got = received_counts(raw_tracks, export_lines)
    joined = files.join(got, ["file_id", "file_format"], "left")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    declared = F.col("declared_rows")
    status = (
        F.when(declared.isNull(), "missing_count")
        .when(received == declared, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "file_id", "source_file", "file_format", "declared_rows",
        received.alias("received_rows"),
        (received - declared).alias("difference"),
        status.alias("status"),
    )


def days_after_week(landed_at, chart_week, week_days: int = 7):
    """Fractional days between the end of the chart week (00:00 after its last day)
    and the landing time, on the wall clock the manifest records."""
    week_end = F.date_add(chart_week, week_days).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", week_end, landed_at.cast("timestamp_ntz"))
    return micros / F.lit(86_400_000_000.0)


def late_files(files: DataFrame, allowed_days: float = 2.0) -> DataFrame:
    """Files landing more than `allowed_days` after their week ended; redelivery is
    true when another delivery of the same source file landed earlier.

    The earliest landing per source file comes from a window over that file's few
    deliveries; no step gathers more than one source file's rows.
    """
    first = F.min("landed_at").over(Window.partitionBy("source_file"))
    late = days_after_week(F.col("landed_at"), F.col("chart_week"))
    return (
        files.select(
            "file_id", "source_file", "chart_week",
            F.col("landed_at").cast("timestamp").alias("landed_at"),
            late.alias("days_late"),
            (F.col("landed_at") > first).alias("redelivery"),
        )
        .where(F.col("days_late") > allowed_days)
    )
