"""Profiles of the chart-line tables: shape, summaries, NULL counts and previews, each
taken at the cleaning stage where it tells the most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import read_table
from chartprep.functions import (
    counter_in_units,
    credit_head,
    credit_tail,
    date_from_parts,
    is_dirty_counter_strict,
    trim_spaces,
)
from chartprep.jobs.sql_fragments import DIRTY, LENIENT_CTE, MILLIONS, RAW_COLS
from chartprep.operators import cleaning as C
from chartprep.operators import profiling as P
from chartprep.plans.cleanings import clean_lenient


def profile_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's columns in order with their types, row count and column count."""
    return P.table_shape(read_table(spark, tables_dir, "raw_tracks"))


def profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min, quartiles and max of every column of the
    deduplicated raw table except the chart week."""
    return P.summary(C.dedup_rows(read_table(spark, tables_dir, "raw_tracks"), few_copies=True), exclude=["chart_week"])


def profile_summary_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary for users who rely on exact quartiles; `profile_summary` promises only close ones."""
    return profile_summary(spark, tables_dir)


def counter_cleaned(raw: DataFrame) -> DataFrame:
    """The exploratory cleaning up to trimmed names: counter cleaned, names trimmed."""
    return C.trim_names(C.clean_counter(raw))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column, in one pass, once the counter is cleaned and names trimmed."""
    return P.null_counts(counter_cleaned(read_table(spark, tables_dir, "raw_tracks")))


_NO_STREAMS = RAW_COLS.replace(" streams,", "")

PROFILE_NULLS_SQL = f"""
WITH d AS (SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}),
c AS (SELECT {_NO_STREAMS}, {MILLIONS} AS streams_in_millions FROM d)
SELECT {', '.join(f'count(*) FILTER (WHERE {c.strip()} IS NULL)::BIGINT AS {c.strip()}' for c in (_NO_STREAMS + ', streams_in_millions').split(','))}
FROM c WHERE streams_in_millions <> 0
"""


def null_profile_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per column at each stage of the exploratory cleaning.

    One shuffle groups the raw rows into distinct rows with their multiplicity; every
    stage is then a weighted, filtered count over those rows, all in one aggregate.
    """
    raw = read_table(spark, tables_dir, "raw_tracks")
    cols = raw.columns
    grouped = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    col = {c: F.col(f"`{c}`") for c in cols}
    clean = ~is_dirty_counter_strict(col[S.STREAMS])
    millions = counter_in_units(col[S.STREAMS])
    nonzero = clean & F.coalesce(millions != 0, F.lit(False))
    key_present = nonzero & col["key"].isNotNull()

    as_is = {c: col[c] for c in cols}
    trimmed = {c: (trim_spaces(col[c]) if c in S.NAME_COLUMNS else col[c]) for c in cols if c != S.STREAMS}
    trimmed[S.STREAMS_MILLIONS] = millions
    chart_only = {c: e for c, e in trimmed.items() if c not in S.PLATFORM_COLUMNS}
    final = {
        "track_name": trimmed["track_name"],
        "artist_count": col["artist_count"],
        "bpm": col["bpm"],
        "key": col["key"],
        "mode": col["mode"],
        **{f: col[raw_f] for raw_f, f in S.FEATURE_RENAMES.items()},
        "chart_week": col["chart_week"],
        "file_id": col["file_id"],
        S.STREAMS_MILLIONS: millions,
        S.RELEASED_DATE: date_from_parts(*[col[p] for p in S.DATE_PARTS]),
        S.MAIN_ARTIST: credit_head(trim_spaces(col[S.CREDITS])),
        S.FEATURING: credit_tail(trim_spaces(col[S.CREDITS])),
    }
    one = F.lit(1)
    stages = [
        ("raw", F.col("_n"), F.lit(True), as_is),
        ("deduplicated", one, F.lit(True), as_is),
        ("clean_counter", one, clean, as_is),
        ("nonzero_streams", one, nonzero, trimmed),
        ("key_present", one, key_present, chart_only),
        ("final", one, key_present, final),
    ]
    return P.staged_null_counts(grouped, stages)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric
    column of the lenient cleaned table."""
    lenient = clean_lenient(read_table(spark, tables_dir, "raw_tracks"))
    return P.describe(lenient, S.DESCRIBED_COLUMNS)


def preview_rows(
    spark: SparkSession, tables_dir: str, n: int = 5, order_by: list[str] | None = None
) -> DataFrame:
    """A few rows of the lenient cleaned table, for a look: any n rows, or the first n
    by `order_by` for a repeatable preview (a top-n sort, not a full one).

    Any rows come from a small slice of the raw rows, by a hash of all columns: copies of
    a row share its slice, so cleaning the slice alone gives true rows of the cleaned
    table. Wider slices follow while fewer than n rows are found.
    """
    raw = read_table(spark, tables_dir, "raw_tracks")
    if order_by:
        return clean_lenient(raw).orderBy(*order_by).limit(n)
    for slices in (4096, 64, 1):
        cleaned = clean_lenient(raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(slices)) == 0))
        found = cleaned.take(n)
        if len(found) == n or slices == 1:
            return spark.createDataFrame(found, cleaned.schema)


_DESCRIBED = ["artist_count", "bpm", "danceability", "valence", "energy", "acousticness",
              "instrumentalness", "liveness", "speechiness", "file_id", "streams_in_millions"]

# Standard deviation in two passes (deviations from the mean), as NumPy computes it.
DESCRIBE_NUMERIC_SQL = f"WITH {LENIENT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"(SELECT CASE WHEN count({c}) > 1 THEN sqrt(sum(({c} - m) * ({c} - m)) / (count({c}) - 1)) END "
    f"FROM lenient, (SELECT avg({c}::DOUBLE) AS m FROM lenient)) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM lenient"
    for c in _DESCRIBED
)
