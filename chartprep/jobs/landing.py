"""Landing-zone jobs: check landed files against the manifest, check and parse CSV
exports, quarantine what cannot be parsed, and load the result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartprep import schema as S
from chartprep.context import cut_lineage, read_table, state_path
from chartprep.jobs.warehouse import WAREHOUSE_DB, load_strict
from chartprep.plans.cleanings import STRICT_COLUMNS, clean_strict
from chartprep.sources import landed_csv as L
from chartprep.sources import manifest as M
from chartprep.sources import sinks


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def csv_file_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: byte-order mark, CRLF, exact header, data and blank lines."""
    return L.format_report(_lines(spark, tables_dir))


def encoding_errors_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed CSV file: lines, lines that are not valid UTF-8, first such line."""
    return L.encoding_report(_lines(spark, tables_dir))


def csv_malformed_quarantine(
    spark: SparkSession, tables_dir: str, table: str = "chart_quarantine_csv_lines"
) -> DataFrame:
    """Write the landed CSV lines that cannot be parsed into a chart line to a side
    table, with file, line number, text, fields found and reason; return that table."""
    bad = L.malformed_lines(L.parse_lines(L.lines_from_table(_lines(spark, tables_dir))))
    sinks.replace_table(bad, table, path=state_path(spark, "quarantine", table))
    return spark.table(table)


def parsed_once(spark: SparkSession, parsed: DataFrame, quarantine_table: str) -> DataFrame:
    """Typed chart lines of parsed CSV lines; malformed ones replace the quarantine table. Lines are parsed once."""
    parsed = cut_lineage(parsed)
    sinks.replace_table(L.malformed_lines(parsed), quarantine_table, path=state_path(spark, "quarantine", quarantine_table))
    return L.typed_rows(parsed)


def csv_exports_ingest(
    spark: SparkSession, tables_dir: str, quarantine_table: str = "chart_quarantine_csv_lines"
) -> DataFrame:
    """Typed chart lines from the landed CSV exports, each with its file_id; malformed
    lines go to the quarantine table instead."""
    return parsed_once(spark, L.parse_lines(L.lines_from_table(_lines(spark, tables_dir))), quarantine_table)


def csv_clean_strict_load(
    spark: SparkSession,
    tables_dir: str,
    table: str = f"{WAREHOUSE_DB}.cleaned_tracks_from_exports",
    quarantine_table: str = "chart_quarantine_csv_lines",
) -> DataFrame:
    """The warehouse job end to end from CSV: ingest the landed exports (quarantining
    malformed lines), clean strictly, replace the cleaned-tracks table."""
    rows = csv_exports_ingest(spark, tables_dir, quarantine_table)
    return load_strict(spark, rows, table)


def clean_publisher_lines(
    spark: SparkSession, lines: DataFrame, quarantine_table: str, headers: DataFrame | None = None
) -> DataFrame:
    """Strictly clean CSV lines of files with the publishers' own headers; malformed lines go to the quarantine table.

    Every column the cleaning does not name comes through as text, at the end, and keeps
    lines apart that differ only there.
    """
    parsed, further = L.parse_named_lines(lines, headers)
    return L.with_further_columns(clean_strict(parsed_once(spark, parsed, quarantine_table)), further)


def publisher_lines(lines: DataFrame) -> DataFrame:
    """The lines (delivery_id, line_no, line) of deliveries sent as text, with delivery_id as file_id."""
    return L.lines_from_table(lines.withColumnRenamed("delivery_id", "file_id"))


def load_publisher_lines(
    lines: DataFrame,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    quarantine_table: str = "chart_quarantine_publisher_lines",
) -> DataFrame:
    """The strict load of CSV files as publishers send them, from their lines, saved to any sink and read back."""
    spark = lines.sparkSession
    options = dict(options or {"path": state_path(spark, "exports", "publisher_tracks")})
    sinks.save(clean_publisher_lines(spark, publisher_lines(lines), quarantine_table), fmt, options)
    return spark.read.format(fmt).options(**options).load().withColumnRenamed("file_id", "delivery_id")


def publisher_csv_strict_load(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """The strict load of the text halves of deliveries sent in two formats."""
    return load_publisher_lines(read_table(spark, tables_dir, "paired_lines"), fmt, options)


def csv_vs_typed_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery sent both as text and typed, the chart lines that one format holds more often.

    Both halves are counted together, each line once for one side, so one grouping by the
    whole line finds the differences. Empty text counts as NULL.
    """
    parsed, _ = L.parse_named_lines(publisher_lines(read_table(spark, tables_dir, "paired_lines")))
    text = L.typed_rows(parsed).withColumnRenamed("file_id", "delivery_id")
    typed = read_table(spark, tables_dir, "paired_tracks")
    in_text = read_table(spark, tables_dir, "paired_lines").select("delivery_id").distinct()
    both = in_text.join(typed.select("delivery_id").distinct(), "delivery_id", "left_semi")
    columns = [F.expr(f"nullif({f.name}, '')").alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in S.RAW_SCHEMA if f.name != "file_id"]
    side = lambda rows, sign: rows.select("delivery_id", *columns, F.lit(sign).alias("side"))
    lines = side(text, 1).union(side(typed, -1)).join(both, "delivery_id", "left_semi")
    more = lines.groupBy("delivery_id", *S.EXPORT_COLUMNS).agg(F.sum("side").alias("more")).filter("more <> 0")
    only_in = F.when(F.col("more") > 0, "csv").otherwise("typed").alias("only_in")
    return more.select("delivery_id", only_in, F.abs("more").alias("copies"), *S.EXPORT_COLUMNS)


def landing_zone_load(
    spark: SparkSession,
    tables_dir: str,
    table: str = f"{WAREHOUSE_DB}.cleaned_tracks_by_file",
    held_back_table: str = "chart_held_back_files",
    quarantine_table: str = "chart_quarantine_csv_lines",
) -> DataFrame:
    """Strictly clean the latest delivery of every landed file, typed or text, and replace `table`.

    A delivery whose received lines differ from the declared count is held back and
    listed in `held_back_table`; no earlier delivery takes its place.
    """
    files = read_table(spark, tables_dir, "export_files")
    latest = files.groupBy("source_file").agg(F.max(F.struct("landed_at", "file_id"))["file_id"].alias("file_id"))
    checked = cut_lineage(manifest_reconciliation(spark, tables_dir).join(latest, ["source_file", "file_id"], "left_semi"))
    held = checked.filter("status = 'mismatch'").select("source_file", "file_id", "file_format", "declared_rows", "received_rows")
    sinks.replace_table(held, held_back_table, path=state_path(spark, "quarantine", held_back_table))
    loaded = checked.filter("status <> 'mismatch'").select("source_file", "file_id", "file_format")
    typed = read_table(spark, tables_dir, "raw_tracks").select(*S.RAW_COLUMNS, F.lit("parquet").alias("file_format"))
    text = csv_exports_ingest(spark, tables_dir, quarantine_table).withColumn("file_format", F.lit("csv"))
    lines = typed.unionByName(text).join(loaded, ["file_id", "file_format"]).drop("file_format")
    return load_strict(spark, lines, table).select("source_file", *STRICT_COLUMNS)


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest entry with the data lines actually received and whether they match
    the sender's declared count, so mismatched files are flagged before loading."""
    return M.reconcile(
        read_table(spark, tables_dir, "export_files"),
        read_table(spark, tables_dir, "raw_tracks"),
        _lines(spark, tables_dir),
    )


MANIFEST_RECONCILIATION_SQL = """
WITH p AS (SELECT file_id, count(*) AS n FROM raw_tracks GROUP BY file_id),
c AS (
  SELECT file_id, count(*) FILTER (WHERE line_no <> 1 AND hex(line) NOT IN ('0A', '0D0A')) AS n
  FROM export_lines GROUP BY file_id
), r AS (
  SELECT f.file_id, f.source_file, f.file_format, f.declared_rows,
         coalesce(CASE WHEN f.file_format = 'parquet' THEN p.n WHEN f.file_format = 'csv' THEN c.n END, 0)::BIGINT AS received_rows
  FROM export_files f LEFT JOIN p USING (file_id) LEFT JOIN c USING (file_id)
)
SELECT file_id, source_file, file_format, declared_rows, received_rows,
       received_rows - declared_rows AS difference,
       CASE WHEN declared_rows IS NULL THEN 'missing_count'
            WHEN received_rows = declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM r
"""


def late_file_report(spark: SparkSession, tables_dir: str, allowed_days: float = 2.0) -> DataFrame:
    """Files that landed more than `allowed_days` after their chart week ended, with
    how late and whether the file is a re-delivery."""
    return M.late_files(read_table(spark, tables_dir, "export_files"), allowed_days)


LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT *, date_diff('microsecond', CAST(chart_week + 7 AS TIMESTAMP), landed_at) / 86400000000.0 AS days_late
  FROM export_files
)
SELECT file_id, source_file, chart_week, landed_at, days_late,
       EXISTS (SELECT 1 FROM export_files g WHERE g.source_file = f.source_file AND g.landed_at < f.landed_at) AS redelivery
FROM f WHERE days_late > 2
"""

CSV_FILE_FORMAT_REPORT_SQL = f"""
SELECT file_id,
  coalesce(bool_or(line_no = 1 AND hex(line) LIKE 'EFBBBF%'), false) AS has_bom,
  coalesce(bool_or(line_no = 1 AND hex(line) LIKE '%0D0A'), false) AS crlf,
  coalesce(bool_or(line_no = 1 AND regexp_matches(hex(line),
      '^(EFBBBF)?' || '{L.EXPECTED_HEADER.encode().hex().upper()}' || '(0D)?0A$')), false) AS header_ok,
  count(*) FILTER (WHERE line_no <> 1 AND hex(line) NOT IN ('0A', '0D0A'))::BIGINT AS data_lines,
  count(*) FILTER (WHERE line_no <> 1 AND hex(line) IN ('0A', '0D0A'))::BIGINT AS blank_lines
FROM export_lines GROUP BY file_id
"""

