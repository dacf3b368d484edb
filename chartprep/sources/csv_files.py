"""CSV files as a source: read with a header, types inferred or declared.

A quoted field may hold line breaks. Reading such files as a whole would leave each to one
task, so they are read as lines that Spark splits, and lines are put together again where
a quote is open. Whether one is open at a line depends on all lines before it, but each
line only keeps, sets or turns that state; what a whole part of a file does follows from
its lines, so the parts need no order until their few results are combined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import cut_lineage

# Reader settings matching the export: RFC 4180 quoting, inferred types, spaces kept.
CSV_IMPORT_OPTIONS = {
    "header": "true",
    "inferSchema": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Publishers' own header names of columns that are named otherwise here.
PUBLISHER_NAMES = {"artist(s)_name": "artists_name"} | {f"{name}_%": f"{name}_pct" for name in S.FEATURES}


_QUOTED = r'[^"]*+(?:""[^"]*+)*+'  # what stands between quotes
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+'  # whole fields, each with its comma
_OPENS = rf'(?s)^{_FIELDS}"{_QUOTED}$'
_STAYS_OPEN = rf'(?s)^{_QUOTED}(?:$|"[^,]*+,{_FIELDS}"{_QUOTED}$)'


def _open_before(part: list[str], order: str, start: Column | int) -> Column:
    """Whether a quote is open before a row, given whether one is at the `start` of its part.

    Rows have `after_shut` and `after_open`: whether a quote is open after them if none, or
    one, was before. If both are equal they set the state; if both differ from before they turn it.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turned = F.coalesce(F.sum("turns").over(before), F.lit(0))
    last = F.last("set_to", ignorenulls=True).over(before)
    return F.when(last.isNull(), F.lit(start) + turned).otherwise(last["open"] + turned - last["turns"]) % 2


def _with_turns(rows: DataFrame, part: list[str], order: str) -> DataFrame:
    """`rows` with what `_open_before` reads: turns, and set_to with the turns up to there."""
    up_to = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("turns", (F.col("after_shut") > F.col("after_open")).cast("int"))
    here = F.struct(F.col("after_shut").alias("open"), F.sum("turns").over(up_to).alias("turns"))
    return rows.withColumn("set_to", F.when(F.col("after_shut") == F.col("after_open"), here))


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """(path, record, text): the records of CSV files, numbered from 1 in each, their line breaks kept.

    None if no record has a line break, so that each line is one. Only records of several
    lines are grouped; a quote that is never closed makes one of the rest of its file.
    """
    quoted = F.contains("raw", F.lit('"'))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("raw"),
    )
    lines = lines.withColumn("after_shut", (quoted & F.col("raw").rlike(_OPENS)).cast("int"))
    if lines.filter("after_shut = 1").isEmpty():
        return None
    split = ["path", "split"]
    lines = _with_turns(lines.withColumn("after_open", (~quoted | F.col("raw").rlike(_STAYS_OPEN)).cast("int")), split, "place")
    lines = lines.withColumn("if_shut", _open_before(split, "place", 0)).withColumn("if_open", _open_before(split, "place", 1))
    after = lambda before: F.when(F.col(before) == 1, F.col("after_open")).otherwise(F.col("after_shut"))
    splits = lines.groupBy(*split).agg(
        F.max_by(after("if_shut"), "place").alias("after_shut"), F.max_by(after("if_open"), "place").alias("after_open"),
        F.count_if(F.col("if_shut") == 0).alias("starts_if_shut"), F.count_if(F.col("if_open") == 0).alias("starts_if_open"),
    )
    splits = _with_turns(splits, ["path"], "split").withColumn("open_at_start", _open_before(["path"], "split", 0))
    starts = F.when(F.col("open_at_start") == 1, F.col("starts_if_open")).otherwise(F.col("starts_if_shut"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, "open_at_start", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("records_before"))
    lines = lines.join(cut_lineage(splits), split)
    lines = lines.withColumn("open", F.when(F.col("open_at_start") == 1, F.col("if_open")).otherwise(F.col("if_shut")))
    so_far = Window.partitionBy(*split).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    record = F.col("records_before") + F.count_if(F.col("open") == 0).over(so_far)
    lines = cut_lineage(lines.select("path", record.alias("record"), "place", "raw", ((F.col("open") == 0) & (F.col("after_shut") == 0)).alias("whole")))
    several = lines.filter("not whole").groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("place", "raw")))["raw"].alias("raws"))
    records = lines.filter("whole").select("path", "record", "raw").union(several.select("path", "record", F.array_join("raws", "\n")))
    return records.select("path", "record", F.regexp_replace("raw", "\r$", "").alias("text"))


def _parsed(spark: SparkSession, texts: DataFrame, options: Mapping[str, str], schema=None) -> DataFrame:
    """The fields of CSV records, one in each row of `texts`, with Spark's own parser and inference."""
    reader = spark.read.options(**{**options, "header": "false"})
    reader = reader.schema(schema) if schema is not None else reader
    as_text = getattr(texts._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(reader._jreader.csv(as_text), spark)


def _read_in_parts(spark: SparkSession, path: str, options: Mapping[str, str], schema) -> DataFrame | None:
    records = read_records(spark, path)
    if records is None:
        return None
    header = records.filter("record = 1").orderBy("path").select("text").first()
    names = _parsed(spark, spark.createDataFrame([header]), {**options, "inferSchema": "false"}).first()
    found = _parsed(spark, records.filter("record > 1").select("text"), options, schema)
    return found if schema is not None else found.toDF(*(name or f"_c{n}" for n, name in enumerate(names)))


def read_csv(spark: SparkSession, path: str, schema=None, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV with a header; types are inferred unless a schema is given. A leading
    byte-order mark is not part of the first column's name. Files of any size are read in
    parts, quoted line breaks included, unless the options name another quote or escape."""
    opts = {**CSV_IMPORT_OPTIONS, **dict(options or {})}
    if opts["multiLine"] == "true" and opts["quote"] == opts["escape"] == '"' and "lineSep" not in opts:
        found = _read_in_parts(spark, path, opts, schema)
        if found is not None:
            return _without_mark(found)
        opts["multiLine"] = "false"
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("inferSchema", "false")
    return _without_mark(reader.csv(path))


def _without_mark(df: DataFrame) -> DataFrame:
    names = [c[1:] if i == 0 and c.startswith("\ufeff") else c for i, c in enumerate(df.columns)]
    return df.toDF(*names) if names != df.columns else df
