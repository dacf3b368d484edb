"""Idempotent micro-batch sinks for streaming jobs.

Each micro-batch writes into its own `batch_id=<n>` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces exactly what its first
attempt wrote. Together with the checkpointed source offsets this gives each row
once in the output, however often the job is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep.context import path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def batch_writer(outputs: Sequence[tuple[Callable[[DataFrame], DataFrame], str]]):
    """A foreachBatch function that writes each (transform, path) output of a batch.

    With several outputs the batch is persisted while they are written, so the source
    files are read once per batch, and released afterwards.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) == 1:
            transform, path = outputs[0]
            write_batch(transform(batch), path, batch_id)
            return
        batch.persist()
        try:
            for transform, path in outputs:
                write_batch(transform(batch), path, batch_id)
        finally:
            batch.unpersist()

    return run


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every row written by the micro-batches, without the batch column. With a
    schema, a changelog no batch has written to yet reads as an empty table."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())]))
    return reader.parquet(path).drop(BATCH_COLUMN)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest version of each key from a changelog of updated rows: the row
    written by the greatest batch. One window per key over its few versions."""
    log = spark.read.parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (
        log.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", BATCH_COLUMN)
    )
