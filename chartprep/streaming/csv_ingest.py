"""Continuous ingest of landed CSV exports.

The stream only learns which files landed, oldest first; each batch then reads its files
as text that Spark splits, so files of any size are parsed by many tasks. Every line goes
through the same expressions as in the batch ingest, into typed chart lines with the
declared export schema; malformed lines go to a quarantine changelog. The checkpoint
records which files were processed, and each batch overwrites only its own output
partition, so a file is ingested once even across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartprep import schema as S
from chartprep.context import cut_lineage
from chartprep.sources import landed_csv as L
from chartprep.streaming.cleaning import landed_files
from chartprep.streaming.sinks import read_batches, write_batch

# The fixed schema of Spark's binary file source, which reads no content unless asked for it.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landed_paths(
    spark: SparkSession, path: str, glob: str = "*.csv", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the paths of files landing under `path`."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    return landed_files(reader, files_per_batch).load(path).select("path")


def start_ingest(
    paths: DataFrame,
    file_id: Column,
    rows_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse each batch of landed files into typed rows and quarantined lines."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.collect()]  # at most the files of a batch
        if files:
            lines, _ = L.lines_from_text(batch.sparkSession, files)
            parsed = cut_lineage(L.parse_lines(lines.withColumn("file_id", file_id)))
            write_batch(L.typed_rows(parsed), rows_path, batch_id)
            write_batch(L.malformed_lines(parsed), quarantine_path, batch_id)

    writer = paths.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_rows(spark: SparkSession, rows_path: str) -> DataFrame:
    """All typed rows ingested so far, in the export's column order plus file_id."""
    return read_batches(spark, rows_path, S.RAW_SCHEMA).select(*S.RAW_COLUMNS)


def run(
    spark: SparkSession,
    landing: str,
    file_id: Column,
    rows_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest every landed file not yet ingested; return all rows ingested so far."""
    paths = landed_paths(spark, landing, files_per_batch=files_per_batch)
    start_ingest(paths, file_id, rows_path, quarantine_path, checkpoint).awaitTermination()
    return ingested_rows(spark, rows_path)
