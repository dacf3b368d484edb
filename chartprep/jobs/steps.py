"""Single cleaning steps run on the whole raw chart-line table.

Each job reads `raw_tracks` from a tables folder and applies one operator, so a user
can see what one step does to the data before composing the full cleanings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import read_table
from chartprep.jobs.sql_fragments import (
    DIRTY,
    FEATURING,
    KEY_OK,
    MAIN_ARTIST,
    MILLIONS,
    MODE_OK,
    RANGES_OK_RAW,
    RAW_COLS,
    RELEASED_DATE,
)
from chartprep.operators import cleaning as C
from chartprep.operators import rules as R


def raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tracks")


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate chart lines removed; all columns compared, NULLs equal."""
    return C.dedup_rows(raw_tracks(spark, tables_dir))


DEDUP_ROWS_SQL = f"SELECT DISTINCT {RAW_COLS} FROM raw_tracks"


def except_dirty_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct chart lines whose streams counter is digits only (or NULL or '')."""
    return C.except_dirty(raw_tracks(spark, tables_dir))


EXCEPT_DIRTY_STREAMS_SQL = f"SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}"


def count_dirty_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct chart lines carry a dirty streams counter.

    The dirty test is row-wise, so it runs before the deduplication and only dirty
    lines are shuffled.
    """
    dirty = C.dirty_counter_rows(raw_tracks(spark, tables_dir))
    return C.dedup_rows(dirty).agg(F.count(F.lit(1)).alias("dirty_rows"))


COUNT_DIRTY_STREAMS_SQL = (
    f"SELECT CAST(count(*) FILTER (WHERE {DIRTY}) AS BIGINT) AS dirty_rows "
    f"FROM (SELECT DISTINCT {RAW_COLS} FROM raw_tracks)"
)


def clean_streams_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dirty counters dropped, rows deduplicated, streams in millions, zeros dropped."""
    return C.clean_counter(raw_tracks(spark, tables_dir))


_NO_STREAMS = RAW_COLS.replace(" streams,", "")

CLEAN_STREAMS_COUNTER_SQL = f"""
WITH d AS (SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}),
c AS (SELECT *, {MILLIONS} AS streams_in_millions FROM d)
SELECT {_NO_STREAMS}, streams_in_millions FROM c WHERE streams_in_millions <> 0
"""


def split_artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit list replaced by main_artist and the untrimmed featuring_artists."""
    return C.split_credits(raw_tracks(spark, tables_dir))


SPLIT_ARTIST_CREDITS_SQL = (
    "SELECT " + RAW_COLS.replace(" artists_name,", "")
    + f", {MAIN_ARTIST} AS main_artist, {FEATURING} AS featuring_artists FROM raw_tracks"
)


def release_date_from_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day replaced by released_date; impossible dates give NULL."""
    return C.release_date(raw_tracks(spark, tables_dir))


RELEASE_DATE_FROM_PARTS_SQL = (
    "SELECT " + RAW_COLS.replace(" released_year, released_month, released_day,", "")
    + f", {RELEASED_DATE} AS released_date FROM raw_tracks"
)


def filter_key_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lines with a valid pitch class and mode Major or Minor; repeats kept."""
    return R.enforce(raw_tracks(spark, tables_dir), [R.key_rule(), R.mode_rule()])


FILTER_KEY_MODE_SQL = f"SELECT {RAW_COLS} FROM raw_tracks WHERE {KEY_OK} AND {MODE_OK}"


def filter_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lines whose seven audio features all lie in 0..100; NULL fails."""
    return R.enforce(raw_tracks(spark, tables_dir), R.feature_rules(S.RAW_FEATURES))


FILTER_FEATURE_RANGES_SQL = f"SELECT {RAW_COLS} FROM raw_tracks WHERE {RANGES_OK_RAW}"


def drop_null_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart lines with a key; empty or invalid keys stay."""
    return C.drop_null_in(raw_tracks(spark, tables_dir), ["key"])


DROP_NULL_KEY_SQL = f"SELECT {RAW_COLS} FROM raw_tracks WHERE \"key\" IS NOT NULL"


def trim_name_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """track_name and artists_name stripped of surrounding U+0020 only."""
    return C.trim_names(raw_tracks(spark, tables_dir))


TRIM_NAME_COLUMNS_SQL = "SELECT " + RAW_COLS.replace(
    "track_name, artists_name,",
    "trim(track_name, ' ') AS track_name, trim(artists_name, ' ') AS artists_name,",
    1,
) + " FROM raw_tracks"


def streams_to_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """streams replaced by streams_in_millions on every row; nothing filtered."""
    return C.counter_to_units(raw_tracks(spark, tables_dir))
