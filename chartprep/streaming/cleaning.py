"""The two cleanings as streaming queries over landed typed chart lines.

Lines may arrive in any order and batch size, weeks after their chart week, and none is
dropped as late. file_id is part of every line, so a copy can only follow within its file.
Each batch is therefore deduplicated by itself, then compared with digests of the lines
that its own files brought earlier. Only digests are shuffled, compared and stored for this;
of whole lines, only those that have a copy in their batch are. The digests lie in the
checkpoint folder by file, so a batch reads those of the files it touches, and the stream
keeps no state in memory. A batch replaces what an earlier attempt at it wrote, so each line
counts once however often the stream is stopped and restarted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from chartprep import schema as S
from chartprep.context import cut_lineage, path_exists
from chartprep.functions import is_dirty_counter_strict
from chartprep.operators import cleaning as C
from chartprep.plans.cleanings import lenient_from_distinct, strict_from_distinct
from chartprep.sources.sinks import create_view_of_files
from chartprep.streaming.sinks import BATCH_COLUMN, read_batches, write_batch

#: Spark passes over files this much older than the newest one it has seen; late files must not be.
MAX_FILE_AGE = "36500d"
#: Bytes of new files that a batch takes unless it is told a number of files.
BYTES_PER_BATCH = 256 << 20
#: Digests of lines seen before, or with copies in a batch, that are sent to every task; for more, lines are shuffled.
MOST_BROADCAST = 1_000_000
#: The type of a line's digest, which the files of a streamed table hold besides its columns.
DIGEST = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
#: Folders that the digests of seen lines are dealt to, by file.
PARTS = 256


def landed_files(reader: DataStreamReader, files_per_batch: int | None = None) -> DataStreamReader:
    """`reader` set to take landed files of any age, oldest first.

    A batch takes `files_per_batch` files, or as many as make up `BYTES_PER_BATCH`: every
    batch has a fixed cost, so their number should follow the data, not its files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFileAge", MAX_FILE_AGE).option(*limit)


def read_landed_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed chart-line files landing under `path`, as a stream with the declared schema."""
    return landed_files(spark.readStream.schema(S.RAW_SCHEMA), files_per_batch).parquet(path)


def _part() -> Column:
    """The part of a line's file."""
    return F.pmod(F.xxhash64("file_id"), F.lit(PARTS)).cast("int").alias("part")


def _with_digest(lines: DataFrame) -> DataFrame:
    """`lines` with two hashes of all columns, which also tell where a line has NULL."""
    columns = [C.q(c) for c in lines.columns]
    whole = [*columns, *(c.isNull() for c in columns)]
    return lines.withColumn("digest", F.struct(F.xxhash64(*whole).alias("a"), F.xxhash64(F.lit(1), *whole).alias("b")))


def distinct_lines(lines: DataFrame, copied_path: str, batch_id: int) -> DataFrame:
    """The distinct `lines` of a batch with their `digest`.

    Most lines have no copy, which their digests tell, so they stay in the tasks that read
    them. Digests that occur again are written to `copied_path`; their lines are compared whole.
    """
    marked = _with_digest(lines)
    digests = marked.groupBy("digest.a", "digest.b").count()
    write_batch(digests.filter("count > 1").select(F.struct("a", "b").alias("digest")), copied_path, batch_id)
    written = T.StructType([T.StructField("digest", DIGEST), T.StructField(BATCH_COLUMN, T.LongType())])
    copied = lines.sparkSession.read.schema(written).parquet(copied_path).filter(F.col(BATCH_COLUMN) == batch_id).select("digest")
    if copied.count() > MOST_BROADCAST:
        return _with_digest(lines.distinct())
    with_copies = marked.join(F.broadcast(copied), "digest", "left_semi").select(*marked.columns)
    return marked.join(F.broadcast(copied), "digest", "left_anti").select(*marked.columns).union(with_copies.distinct())


def unseen_lines(lines: DataFrame, seen_path: str, copied_path: str, batch_id: int) -> DataFrame:
    """The distinct `lines` of a batch that no earlier batch had, with their `digest`."""
    spark = lines.sparkSession
    fresh = distinct_lines(lines, copied_path, batch_id)
    if not path_exists(spark, seen_path):
        return fresh
    files = lines.select("file_id").distinct()
    parts = [r.part for r in files.select(_part()).distinct().collect()]
    seen = spark.read.parquet(seen_path).filter(F.col("part").isin(parts) & (F.col(BATCH_COLUMN) < batch_id))
    seen = seen.join(F.broadcast(files.toDF("of")), F.col("file_id").eqNullSafe(F.col("of")), "left_semi")
    if seen.isEmpty():
        return fresh
    known = F.broadcast(seen.select(F.col("file_id").alias("of")).distinct())
    arrived = _with_digest(lines).select("file_id", "digest").join(known, F.col("file_id").eqNullSafe(F.col("of")), "left_semi")
    again = cut_lineage(seen.select("file_id", "digest").join(arrived, _same_line(seen, arrived), "left_semi"))
    if again.isEmpty():
        return fresh
    few = again.count() <= MOST_BROADCAST
    return fresh.join(F.broadcast(again) if few else again, _same_line(fresh, again), "left_anti")


def _same_line(a: DataFrame, b: DataFrame) -> Column:
    return a["file_id"].eqNullSafe(b["file_id"]) & (a["digest"] == b["digest"])


def store_digests(cleaned: DataFrame, seen_path: str, batch_id: int) -> None:
    """Remember a batch's cleaned lines. Those that a rule dropped need no digest: it drops their copies too."""
    digests = cleaned.select("file_id", "digest", _part(), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
    writer = digests.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("part", BATCH_COLUMN).parquet(seen_path)


def _run(
    lines: DataFrame, prepare: Callable, finish: Callable, table: str, path: str, checkpoint: str
) -> DataFrame:
    """Clean every landed line not yet processed; `table` becomes a view of all cleaned lines, which are returned."""
    spark = lines.sparkSession
    schema = finish(prepare(spark.createDataFrame([], S.RAW_SCHEMA))).schema
    written = T.StructType([*schema, T.StructField("digest", DIGEST), T.StructField(BATCH_COLUMN, T.LongType())])

    def clean(batch: DataFrame, batch_id: int) -> None:
        kept = prepare(batch).where(~is_dirty_counter_strict(C.q(S.STREAMS)))
        seen, copied = f"{checkpoint}/seen", f"{checkpoint}/copied"
        write_batch(finish(unseen_lines(kept, seen, copied, batch_id)).select(*map(C.q, schema.names), "digest"), path, batch_id)
        store_digests(spark.read.schema(written).parquet(path).filter(F.col(BATCH_COLUMN) == batch_id), seen, batch_id)

    if not path_exists(spark, path):  # so that a stream without lines leaves an empty table
        spark.createDataFrame([], schema).write.parquet(f"{path}/{BATCH_COLUMN}=-1")
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(clean)
    writer.trigger(availableNow=True).start().awaitTermination()
    create_view_of_files(spark, table, path, schema.names)
    return read_batches(spark, path, schema).select(*map(C.q, schema.names))


def run_strict(
    spark: SparkSession, source: str, table: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Strictly clean every landed file not yet processed, then return the cleaned table."""
    lines = read_landed_lines(spark, source, files_per_batch)
    return _run(lines, C.trim_names, strict_from_distinct, table, path, checkpoint)


def run_lenient(
    spark: SparkSession, source: str, table: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Leniently clean every landed file not yet processed, then return the cleaned table.

    Names are trimmed after the deduplication, so copies differing only in padding both stay."""
    lines = read_landed_lines(spark, source, files_per_batch)
    return _run(lines, lambda rows: rows, lenient_from_distinct, table, path, checkpoint)
