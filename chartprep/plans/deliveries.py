"""Merge typed deliveries into a cleaned table keyed by source file.

A source file may be delivered more than once; only its latest delivery (greatest
landed_at, ties to the greater file_id) may appear in the table. A merge writes the
cleaned lines of what arrived as new files and then adds the deliveries to a small index;
it rewrites nothing. Readers take the lines of each source file's winning delivery, so a
small re-delivery to a huge table costs its own lines only, a merge that fails before its
index rows are written has no effect, and merging deliveries in any order, or the same
ones again, gives the same table.

Which deliveries arrive is taken from the manifest rows, not from the cleaned lines: a
re-delivery whose lines all fail the rules, or that has no lines, still replaces the
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.context import path_exists
from chartprep.plans.cleanings import STRICT_COLUMNS, strict_distinct_rows, strict_from_distinct

DELIVERY_COLUMNS = ["source_file", "file_id", "landed_at"]
#: Names a delivery's lines: it may be merged more than once.
_KEY = ["source_file", "file_id", "merge"]


def _latest(deliveries: DataFrame) -> DataFrame:
    """Per source file, the delivery with the greatest (landed_at, file_id)."""
    best = deliveries.groupBy("source_file").agg(F.max(F.struct("landed_at", "file_id")).alias("w"))
    return best.select("source_file", F.col("w.landed_at").alias("landed_at"), F.col("w.file_id").alias("file_id"))


def clean_deliveries(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Strictly cleaned lines of the given deliveries, each with its source file and
    landing time. Only the latest delivery per source file among them is kept."""
    chosen = _latest(files.select(*DELIVERY_COLUMNS))
    joined = lines.join(chosen, "file_id", "inner").select(*lines.columns, "source_file", "landed_at")
    # source_file and landed_at are functions of file_id, so carrying them through
    # the deduplication does not change which rows merge.
    return strict_from_distinct(strict_distinct_rows(joined)).select(
        "source_file", "landed_at", *STRICT_COLUMNS
    )


def merge(spark: SparkSession, table_path: str, lines: DataFrame, files: DataFrame) -> None:
    """Merge deliveries (their raw lines and manifest rows) into the table at `table_path`.

    One merge may run at a time.
    """
    index = f"{table_path}/deliveries"
    number = 1
    if path_exists(spark, index):
        number += spark.read.parquet(index).agg(F.max("merge")).first()[0] or 0
    cleaned = clean_deliveries(lines, files).drop("landed_at")
    cleaned.write.mode("overwrite").parquet(f"{table_path}/lines/merge={number}")
    arrived = files.select(*DELIVERY_COLUMNS).distinct().withColumn("merge", F.lit(number).cast("long"))
    arrived.coalesce(1).write.mode("append").parquet(index)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table: source_file followed by the strict columns."""
    index = spark.read.parquet(f"{table_path}/deliveries")
    latest = index.groupBy("source_file").agg(F.max(F.struct("landed_at", "file_id", "merge")).alias("last"))
    latest = latest.select("source_file", "last.file_id", "last.merge")
    lines = spark.read.parquet(f"{table_path}/lines").withColumn("merge", F.col("merge").cast("long"))
    return lines.join(latest, _KEY, "left_semi").select("source_file", *STRICT_COLUMNS)
