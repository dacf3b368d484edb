"""Warehouse jobs: the strict load, the lenient export and what publishes them.

Each job takes the folder holding the input tables and the names or locations of what
it writes. Defaults place written tables under the session's shared checkpoint folder,
so every executor and later run can reach them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.context import cut_lineage, new_run_path, read_table, state_path
from chartprep.jobs.sql_fragments import LENIENT_CTE, LENIENT_SELECT, STRICT_CTE, STRICT_SELECT
from chartprep.operators.repairs import repair, repairs
from chartprep.plans.cleanings import clean_lenient, clean_strict
from chartprep.sources import sinks

WAREHOUSE_DB = "chart_warehouse"
CLEANED_TABLE = "cleaned_tracks"


def warehouse_location(spark: SparkSession) -> str:
    return state_path(spark, "warehouse")


def _table_path(spark: SparkSession, table: str) -> str:
    return state_path(spark, "warehouse", *table.split("."))


def ensure_warehouse(spark: SparkSession, database: str = WAREHOUSE_DB) -> None:
    sinks.create_database(spark, database, warehouse_location(spark) + f"/{database}.db")


def load_strict(
    spark: SparkSession,
    raw: DataFrame,
    table: str = f"{WAREHOUSE_DB}.{CLEANED_TABLE}",
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean `raw` strictly and replace `table` with the result; returns the table."""
    return load_cleaned(spark, clean_strict(raw), table, path, fmt, options)


def load_cleaned(
    spark: SparkSession,
    cleaned: DataFrame,
    table: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace `table`, in a database made if missing, with cleaned rows; returns the table."""
    if "." in table:
        ensure_warehouse(spark, table.split(".")[0])
    sinks.replace_table(cleaned, table, path=path or _table_path(spark, table), fmt=fmt, options=options)
    return spark.table(table)


def clean_strict_load(
    spark: SparkSession,
    tables_dir: str,
    input_table: str = "raw_tracks",
    table: str = f"{WAREHOUSE_DB}.{CLEANED_TABLE}",
) -> DataFrame:
    """The warehouse job: strictly clean every chart line and replace the cleaned-tracks
    table. Rerunning replaces the table again; it never appends."""
    return load_strict(spark, read_table(spark, tables_dir, input_table), table)


CLEAN_STRICT_LOAD_SQL = f"WITH {STRICT_CTE}\nSELECT {STRICT_SELECT} FROM strict"


def repaired_strict_load(
    spark: SparkSession,
    tables_dir: str,
    table: str = f"{WAREHOUSE_DB}.cleaned_tracks_repaired",
    repairs_table: str = "chart_repairs",
) -> DataFrame:
    """The strict load after mending values that only their spelling makes invalid.

    Every repair is listed in `repairs_table` with its file, column, old and new value.
    """
    raw = read_table(spark, tables_dir, "raw_tracks")
    sinks.replace_table(repairs(raw), repairs_table, path=state_path(spark, "quarantine", repairs_table))
    return load_strict(spark, repair(raw), table)


_ENDS = "' ' || chr(9) || chr(160)"
_COUNTER = f"regexp_replace(trim(streams, {_ENDS}), '\\.0$', '')"
_KEY = f"trim(\"key\", {_ENDS})"
REPAIRED_STRICT_LOAD_SQL = f"""
WITH named AS (SELECT *, replace(upper({_KEY}[1]) || {_KEY}[2:], '♭', 'b') AS k, lower(trim("mode", {_ENDS})) AS m FROM raw_tracks),
repaired AS (SELECT * EXCLUDE (k, m) REPLACE (
  CASE WHEN regexp_full_match({_COUNTER}, '[0-9]{{1,3}}(,[0-9]{{3}})+') THEN replace({_COUNTER}, ',', '') ELSE {_COUNTER} END AS streams,
  CASE k WHEN 'Db' THEN 'C#' WHEN 'Eb' THEN 'D#' WHEN 'Gb' THEN 'F#' WHEN 'Ab' THEN 'G#' WHEN 'Bb' THEN 'A#' ELSE k END AS "key",
  CASE WHEN m IN ('major', 'maj') THEN 'Major' WHEN m IN ('minor', 'min') THEN 'Minor' ELSE trim("mode", {_ENDS}) END AS "mode") FROM named),
{STRICT_CTE.replace('FROM raw_tracks', 'FROM repaired')}
SELECT {STRICT_SELECT} FROM strict
"""


def export_lenient(raw: DataFrame, csv_path: str) -> None:
    """Clean `raw` leniently and write the rows as CSV to `csv_path`, replacing what was there."""
    sinks.export_csv(clean_lenient(raw), csv_path)


def clean_lenient_export(
    spark: SparkSession, tables_dir: str, csv_path: str | None = None
) -> DataFrame:
    """The exploratory cleaning: leniently clean every chart line, keep rule breaches in
    place, and export the rows as CSV. Returns the cleaned rows, which are kept in a
    checkpoint so that export and caller share one cleaning."""
    cleaned = cut_lineage(clean_lenient(read_table(spark, tables_dir, "raw_tracks")))
    sinks.export_csv(cleaned, csv_path or state_path(spark, "exports", "cleaned_tracks_csv"))
    return cleaned


CLEAN_LENIENT_EXPORT_SQL = f"WITH {LENIENT_CTE}\nSELECT {LENIENT_SELECT} FROM lenient"


def warehouse_load_from_csv(
    spark: SparkSession,
    tables_dir: str,
    csv_path: str | None = None,
    database: str = "chart_reports",
    table: str = "cleaned_tracks_from_csv",
) -> DataFrame:
    """Export the lenient cleaned rows as CSV, then load that file into a new table of a
    dataset (created if missing) with column types detected from the file."""
    path = csv_path or state_path(spark, "exports", "cleaned_tracks_csv")
    export_lenient(read_table(spark, tables_dir, "raw_tracks"), path)
    db_location = warehouse_location(spark) + f"/{database}.db"
    return sinks.load_csv_table(
        spark, path, database, table,
        location=f"{db_location}/{table}", database_location=db_location,
    )


WAREHOUSE_LOAD_FROM_CSV_SQL = (
    f"WITH {LENIENT_CTE}\nSELECT " + LENIENT_SELECT.replace(
        "main_artist, featuring_artists",
        "nullif(main_artist, '') AS main_artist, nullif(featuring_artists, '') AS featuring_artists",
    ).replace("track_name,", "nullif(track_name, '') AS track_name,", 1)
    + " FROM lenient"
)


def reporting_view(
    spark: SparkSession,
    tables_dir: str,
    view: str = "cleaned_tracks_report",
    table: str = f"{WAREHOUSE_DB}.{CLEANED_TABLE}",
    columns: list[str] | None = None,
) -> DataFrame:
    """Load the strict table, then publish it through a view over all (or the chosen)
    columns. Later loads show through the view without recreating it."""
    clean_strict_load(spark, tables_dir, table=table)
    return sinks.create_view(spark, view, table, columns)


REPORTING_VIEW_SQL = CLEAN_STRICT_LOAD_SQL


def weeks_without_lines(raw: DataFrame, partition_column: str = "chart_week") -> DataFrame:
    """Weeks of `raw` in which no line survives the strict cleaning.

    Every strict step after the distinct is row-wise and a distinct never empties a
    week, so this is the row filters and a partial-aggregated flag per week, without
    the deduplication's shuffle of whole rows.
    """
    from chartprep.functions import is_dirty_counter_strict
    from chartprep.operators import cleaning as C
    from chartprep.plans.cleanings import strict_from_distinct

    survivors = strict_from_distinct(C.trim_names(raw).where(~is_dirty_counter_strict(F.col("streams"))))
    loaded = raw.groupBy(partition_column).agg(F.lit(1).alias("_loaded"))
    kept = survivors.groupBy(partition_column).agg(F.lit(1).alias("_kept"))
    return loaded.join(kept, partition_column, "left_anti").select(partition_column)


def overwrite_weeks(
    spark: SparkSession, raw: DataFrame, path: str, partition_column: str = "chart_week"
) -> None:
    """Strictly clean `raw` and store it partitioned by chart week, replacing only the
    weeks present in this load. Loading the whole table, week by week in any order,
    or twice, leaves the same content.

    A week of the load whose lines all fail the rules is still replaced: it is written
    as one marker row whose line columns are all NULL (a stored line always has its
    streams), so the overwrite empties it; `read_weeks` skips markers.
    """
    cleaned = clean_strict(raw)
    markers = weeks_without_lines(raw, partition_column).select(
        *[
            F.col(c) if c == partition_column else F.lit(None).cast(cleaned.schema[c].dataType).alias(c)
            for c in cleaned.columns
        ]
    )
    sinks.overwrite_partitions(cleaned.unionByName(markers), path, [partition_column])


def read_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The week-partitioned table with the strict column order restored, markers of
    emptied weeks left out."""
    from chartprep.plans.cleanings import STRICT_COLUMNS

    return spark.read.parquet(path).where(F.col("streams_in_millions").isNotNull()).select(*STRICT_COLUMNS)


def overwrite_weeks_partitioned(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Load the whole raw table into the week-partitioned strict table and read it back.
    Without a `path` the table starts empty, so it holds the current input only; name one
    to keep the weeks of earlier loads."""
    target = path or new_run_path(spark, "cleaned_tracks_by_week")
    overwrite_weeks(spark, read_table(spark, tables_dir, "raw_tracks"), target)
    return read_weeks(spark, target)


OVERWRITE_WEEKS_PARTITIONED_SQL = CLEAN_STRICT_LOAD_SQL


def upsert_redelivered_files(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, merges: int = 2
) -> DataFrame:
    """Merge the typed deliveries into the cleaned table by source file, so a
    re-delivered file replaces its earlier delivery instead of adding to it.

    Deliveries are merged in `merges` batches by landing order, as they would arrive;
    without a `table_path` the table starts empty, so it holds the current input only.
    """
    from chartprep.plans import deliveries

    path = table_path or new_run_path(spark, "cleaned_tracks_by_source")
    raw = read_table(spark, tables_dir, "raw_tracks")
    files = read_table(spark, tables_dir, "export_files").where(F.col("file_format") == "parquet")
    landed = F.unix_micros(F.col("landed_at").cast("timestamp"))
    cuts = files.select(
        F.percentile_approx(landed, [i / merges for i in range(1, merges)] or [0.5], 10_000)
    ).scalar()
    batch = F.lit(0)
    for i in range(merges - 1):
        batch = batch + F.when(cuts.getItem(i) < landed, 1).otherwise(0)
    ranked = files.withColumn("batch", batch)
    for batch in range(merges):
        chosen = ranked.where(F.col("batch") == batch).drop("batch")
        lines = raw.join(chosen.select("file_id"), "file_id", "left_semi")
        deliveries.merge(spark, path, lines, chosen)
    return deliveries.read_merged(spark, path)


UPSERT_REDELIVERED_FILES_SQL = f"""
WITH chosen AS (
  SELECT source_file, arg_max(file_id, (landed_at, file_id)) AS file_id
  FROM export_files WHERE file_format = 'parquet' GROUP BY source_file
), {STRICT_CTE.replace('FROM raw_tracks', 'FROM (SELECT r.* FROM raw_tracks r JOIN chosen c USING (file_id))')}
SELECT c.source_file, {', '.join('s.' + c.strip() for c in STRICT_SELECT.split(','))}
FROM strict s JOIN chosen c USING (file_id)
"""
