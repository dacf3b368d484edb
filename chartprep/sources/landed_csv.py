"""Landed CSV chart exports: line checks, parsing into typed chart lines, quarantine.

A landed export arrives either as the lines of a file (file_id, line_no, line bytes)
or as whole files in a landing folder. Both become decoded text lines, which are
split into fields with Spark's own string and array functions:

* splitting the line at `"` gives segments that alternate outside / inside quotes
  (a doubled quote inside quotes is an empty outside segment, so it does not change
  which side a comma is on);
* commas in the outside segments separate fields; a line with an odd number of `"`
  leaves a quote open;
* a field enclosed in quotes loses them and its doubled quotes become one.

Everything runs per line inside the scan's code-generated stage: no Python, no
shuffle, and a file of any size is spread over as many tasks as its lines fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep import schema as S
from chartprep.context import cut_lineage
from chartprep.sources.csv_files import PUBLISHER_NAMES

BOM = "﻿"
FIELD_BREAK = "\u0000"
#: Stand in for a field break or a mark that a line holds itself.
MARK, MARKED_BREAK, MARKED_MARK = "\u0001", "\u0001b", "\u0001m"
EXPECTED_HEADER = ",".join(S.EXPORT_COLUMNS)


def _decode(binary: Column) -> Column:
    """Bytes as text; sequences that are not valid UTF-8 become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def _strip_ending(text: Column) -> Column:
    return F.regexp_replace(text, r"\r?\n$", "")


def lines_from_table(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line bytes) -> file_id, line_no, text (decoded, without its
    line ending and, on line 1, without a byte-order mark), is_blank."""
    line = F.col("line")
    blank = (line == F.lit(b"\n")) | (line == F.lit(b"\r\n"))
    text = _strip_ending(_decode(line))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.select("file_id", "line_no", text.alias("text"), blank.alias("is_blank"))


def lines_from_text(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """CSV files under one or more paths -> the same decoded lines as `lines_from_table`, with their `path`, and the first line of each.

    Files are read as text that Spark splits, so no task holds a whole file. Lines are
    numbered from their place in a split and the lines of the splits before it. A file_id
    is the number in a path segment `delivery=<id>`, else a hash of the path.
    """
    place = F.monotonically_increasing_id()
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("raw"), place.alias("place"),
    )
    splits = lines.groupBy("path", "split").agg(
        F.min("place").alias("first"), F.count("*").alias("n"),
        F.min_by(F.when(F.col("split") == 0, F.col("raw")), "place").alias("header"),
    )
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = cut_lineage(splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    numbered = lines.join(splits.drop("header"), ["path", "split"]).withColumn("line_no", F.expr("place - first + before + 1"))
    return _named_lines(numbered), _named_lines(splits.filter("split = 0").selectExpr("path", "header as raw", "1L as line_no"))


def _named_lines(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace("raw", r"\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    named = F.regexp_extract("path", r"delivery=(\d+)", 1).try_cast("long")
    return lines.select(
        F.coalesce(named, F.xxhash64("path")).alias("file_id"), "line_no", text.alias("text"), (text == "").alias("is_blank"), "path"
    )


def split_fields(text: Column) -> tuple[Column, Column, Column]:
    """(fields, field_count, open_quote) of one CSV line of text."""
    text = F.replace(F.replace(text, F.lit(MARK), F.lit(MARKED_MARK)), F.lit(FIELD_BREAK), F.lit(MARKED_BREAK))
    segments = F.split(text, '"', -1)
    outside_commas = F.aggregate(
        F.transform(
            segments,
            lambda s, i: F.when(i % 2 == 0, F.length(s) - F.length(F.replace(s, F.lit(","), F.lit("")))).otherwise(0),
        ),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    open_quote = (F.size(segments) - 1) % 2 == 1
    marked = F.array_join(
        F.transform(
            segments,
            lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit(FIELD_BREAK))).otherwise(s),
        ),
        '"',
    )
    raw_fields = F.split(marked, FIELD_BREAK, -1)
    fields = F.transform(raw_fields, _unquote)
    return fields, (outside_commas + 1).cast("int"), open_quote


def _unquote(f: Column) -> Column:
    enclosed = F.startswith(f, F.lit('"')) & F.endswith(f, F.lit('"')) & (F.length(f) >= 2)
    inner = F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    value = F.when(enclosed, inner).otherwise(f)
    plain = F.replace(F.replace(value, F.lit(MARKED_BREAK), F.lit(FIELD_BREAK)), F.lit(MARKED_MARK), F.lit(MARK))
    value = F.when(F.contains(value, F.lit(MARK)), plain).otherwise(value)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not blank) with fields, field_count and open_quote."""
    data = lines.where((F.col("line_no") > 1) & ~F.col("is_blank"))
    fields, count, open_quote = split_fields(F.col("text"))
    return data.select(
        "file_id", "line_no", "text", fields.alias("fields"), count.alias("field_count"),
        open_quote.alias("open_quote"), F.lit(len(S.EXPORT_FIELDS)).alias("expected_count"),
    )


def read_headers(headers: DataFrame) -> tuple[DataFrame, list[str]]:
    """The columns each file's header names, and all names among them that the export lacks.

    `headers` are first lines of files (see `lines_from_table`). Publishers' names become
    the export's. A name that a header repeats gets a number from its second place on, an
    empty one that of its place. Unknown names come by their place, then alphabetically.
    """
    names, count, _ = split_fields(F.col("text"))
    known = {c: c for c in S.RAW_COLUMNS} | PUBLISHER_NAMES
    known = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    named = F.transform(names, lambda n, i: F.coalesce(F.try_element_at(known, F.trim(n)), n, F.concat(F.lit("column_"), i + 1)))
    headers = headers.select("file_id", named.alias("first_names"), count.alias("in_header"))
    earlier = lambda n, i: F.size(F.filter(F.slice("first_names", F.lit(1), i), lambda m: m == n))
    numbered = lambda n, i: F.when(earlier(n, i) > 0, F.concat(n, F.lit("_"), earlier(n, i) + 1)).otherwise(n)
    headers = cut_lineage(headers.select("file_id", F.transform("first_names", numbered).alias("names"), "in_header"))
    unknown = headers.select(F.posexplode("names").alias("place", "name")).filter(~F.col("name").isin(S.RAW_COLUMNS))
    return headers, [r.name for r in unknown.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]


def parse_named_lines(lines: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """`parse_lines` for files whose headers name their columns in an order of their own, and their further columns.

    Fields are put in the export's order, by the publishers' names or the export's; a
    column that a header lacks is NULL. Columns the export does not know go to the array
    `further`, in the order of the names returned. A line should have as many fields as its
    header. `headers` are the files' first lines, found among `lines` if not given.
    """
    headers, unknown = read_headers(lines.where(F.col("line_no") == 1) if headers is None else headers)
    places = lambda columns: F.array(*[(F.array_position("names", F.lit(c)) - 1).cast("int") for c in columns])
    headers = headers.select("file_id", places(S.RAW_COLUMNS).alias("places"), places(unknown).alias("further_places"), "in_header")
    parsed = parse_lines(lines).join(headers, "file_id", "left")
    ordered = lambda places: F.transform(places, lambda place: F.get(F.col("fields"), place))
    further = [ordered("further_places").alias("further")] if unknown else []
    return parsed.select(
        *further,  # before the new fields, which a select would otherwise read them from
        "file_id", "line_no", "text", F.coalesce(ordered("places"), "fields").alias("fields"), "field_count", "open_quote",
        F.coalesce("in_header", "expected_count").alias("expected_count"),
    ), unknown


def with_further_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """`rows` with a text column for each of the `names` in place of the array `further`.

    A name that `rows` has already, in any letter case, gets `_as_sent` at its end.
    """
    if not names:
        return rows
    taken, columns = {c.lower() for c in rows.columns if c != "further"}, []
    for n, name in enumerate(names):
        while name.lower() in taken:
            name += "_as_sent"
        taken.add(name.lower())
        columns.append(F.get("further", F.lit(n)).alias(name))
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != "further"], *columns)


def _well_formed(parsed: DataFrame) -> Column:
    return ~F.col("open_quote") & (F.col("field_count") == F.col("expected_count"))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """One typed chart line per well-formed data line, with its file_id; a value that
    does not parse as its column's type is NULL. Further columns stay as they are."""
    cols = [
        _typed(F.get(F.col("fields"), i), dtype).alias(name)
        for i, (name, dtype) in enumerate(S.EXPORT_FIELDS)
    ]
    named = F.get(F.col("fields"), len(S.EXPORT_FIELDS)).try_cast("long")  # where a header has a file_id
    further = ["further"] if "further" in parsed.columns else []
    return parsed.where(_well_formed(parsed)).select(*cols, F.coalesce(named, F.col("file_id").cast("long")).alias("file_id"), *further)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be parsed into a chart line: file_id, line_no, the decoded
    text, the fields found and why (an open quote, else a wrong field count)."""
    reason = F.when(F.col("open_quote"), "unclosed_quote").otherwise("field_count")
    return parsed.where(~_well_formed(parsed)).select(
        "file_id", "line_no", F.col("text").alias("line_text"), "field_count", reason.alias("reason")
    )


def format_report(lines: DataFrame) -> DataFrame:
    """Per file: byte-order mark and CRLF on line 1, whether the header is exactly the
    export's 23 names, data lines and blank lines. One partial aggregate per file."""
    line = F.col("line")
    first = F.col("line_no") == 1
    blank = (line == F.lit(b"\n")) | (line == F.lit(b"\r\n"))
    header_text = F.regexp_replace(_strip_ending(_decode(line)), "^" + BOM, "")
    return lines.groupBy("file_id").agg(
        F.coalesce(F.max(F.when(first, F.startswith(line, F.lit(BOM.encode("utf-8"))))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(F.when(first, F.endswith(line, F.lit(b"\r\n")))), F.lit(False)).alias("crlf"),
        F.coalesce(F.max(F.when(first, header_text == EXPECTED_HEADER)), F.lit(False)).alias("header_ok"),
        F.count_if(~first & ~blank).alias("data_lines"),
        F.count_if(~first & blank).alias("blank_lines"),
    )


def encoding_report(lines: DataFrame) -> DataFrame:
    """Per file: its lines, lines that are not valid UTF-8, and the first such line."""
    bad = ~F.is_valid_utf8(F.col("line").cast("string"))
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("bad_utf8_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    )


def delivery_id_from_path(path: Column, key: str = "delivery") -> Column:
    """The delivery id carried in a landing path segment `<key>=<id>`."""
    return F.regexp_extract(path, rf"{key}=(\d+)", 1).cast("long")
