"""Incremental load of landed typed export files into the strict table.

Each run loads the files that landed since the last run, oldest first, in batches cut by
size or by `files_per_batch`: the file source's checkpoint records which files are loaded, and
`availableNow` makes the run stop once it has caught up, like a scheduled batch job.
A file is read whole within one batch, and file_id is part of every row, so no
duplicate spans two files: each batch is cleaned with the ordinary batch cleaning,
no streaming state is needed, and the result equals the strict cleaning of all files
at once. Each batch overwrites only its own partition, so a run stopped after writing
and restarted reloads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartprep import schema as S
from chartprep.plans.cleanings import STRICT_COLUMNS, clean_strict
from chartprep.streaming.cleaning import read_landed_lines
from chartprep.streaming.sinks import batch_writer, read_batches


def load_new_files(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Load every landed file not loaded before, `files_per_batch` files or a fixed number of bytes at a time."""
    lines = read_landed_lines(spark, landing, files_per_batch)
    (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer([(clean_strict, table_path)]))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The strict table built by the incremental loads so far."""
    schema = clean_strict(spark.createDataFrame([], S.RAW_SCHEMA)).schema
    return read_batches(spark, table_path, schema).select(*STRICT_COLUMNS)
