"""Streaming jobs that take the chart lines in any order: the table itself is the source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chartprep.context import new_run_path
from chartprep.schema import RAW_FEATURES
from chartprep.streaming import cleaning, monitors


def _source(tables_dir: str) -> str:
    """The table's path as a pattern, which a stream accepts for a single file as well as for a folder."""
    return f"{tables_dir.rstrip('/')}/{{raw_tracks.parquet}}"


def clean_strict_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict cleaning kept current by a stream."""
    run, table = new_run_path(spark, "clean_strict_stream"), f"chart_strict_stream_{uuid.uuid4().hex[:8]}"
    return cleaning.run_strict(spark, _source(tables_dir), table, f"{run}/table", f"{run}/checkpoint")


def clean_lenient_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient cleaning kept current by a stream."""
    run, table = new_run_path(spark, "clean_lenient_stream"), f"chart_lenient_stream_{uuid.uuid4().hex[:8]}"
    return cleaning.run_lenient(spark, _source(tables_dir), table, f"{run}/table", f"{run}/checkpoint")


def stream_dirty_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dirty counters per delivered file, counted as lines arrive."""
    run = new_run_path(spark, "stream_dirty_monitor")
    lines = cleaning.read_landed_lines(spark, _source(tables_dir))
    return monitors.run(monitors.dirty_counts_per_file(lines), f"{run}/changelog", f"{run}/checkpoint", ["file_id"])


STREAM_DIRTY_MONITOR_SQL = """
SELECT file_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE coalesce(regexp_matches(streams, '[^0-9]'), false))::BIGINT AS dirty_lines
FROM raw_tracks GROUP BY file_id
"""


def stream_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breaches of the value rules per chart week, counted as lines arrive."""
    run = new_run_path(spark, "stream_violation_counts")
    lines = cleaning.read_landed_lines(spark, _source(tables_dir))
    return monitors.run(monitors.violations_per_week(lines), f"{run}/changelog", f"{run}/checkpoint", ["chart_week"])


STREAM_VIOLATION_COUNTS_SQL = """
SELECT chart_week, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE "key" IS NULL)::BIGINT AS null_key,
  count(*) FILTER (WHERE "key" IS NOT NULL AND "key" NOT IN ('C', 'C#', 'D', 'D#', 'E', 'F', 'F#', 'G', 'G#', 'A', 'A#', 'B'))::BIGINT AS bad_key,
  count(*) FILTER (WHERE "mode" IS NOT NULL AND "mode" NOT IN ('Major', 'Minor'))::BIGINT AS bad_mode,
  count(*) FILTER (WHERE """ + " OR ".join(f"({c} IS NOT NULL AND NOT ({c} BETWEEN 0 AND 100))" for c in RAW_FEATURES) + """)::BIGINT AS out_of_range
FROM raw_tracks GROUP BY chart_week
"""
