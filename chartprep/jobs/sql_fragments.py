"""Shared pieces of the DuckDB reference SQL that tests compare the jobs against.

Each job module keeps its own reference statement as a top-level constant built from
these pieces. The SQL is written independently of the Spark code: it states what a
job returns over the input tables registered as views under their names.
"""

from __future__ import annotations

RAW_COLS = (
    "track_name, artists_name, artist_count, released_year, released_month, released_day, "
    "streams, in_apple_playlists, in_apple_charts, in_deezer_playlists, in_deezer_charts, "
    "in_shazam_charts, bpm, \"key\", \"mode\", danceability_pct, valence_pct, energy_pct, "
    "acousticness_pct, instrumentalness_pct, liveness_pct, speechiness_pct, chart_week, file_id"
)

TRIMMED_RAW_COLS = RAW_COLS.replace(
    "track_name, artists_name,",
    "trim(track_name, ' ') AS track_name, trim(artists_name, ' ') AS artists_name,",
    1,
)

DIRTY = "coalesce(regexp_matches(streams, '[^0-9]'), false)"

# Round half up to two places of streams / 1e6, after the 32-bit float step, in exact
# integer arithmetic (the float of a digit string is a whole number).
MILLIONS = "floor((try_cast(streams AS FLOAT)::DOUBLE + 5000) / 10000) / 100"

MAIN_ARTIST = "CASE WHEN artists_name IS NOT NULL THEN split_part(artists_name, ',', 1) END"
FEATURING = (
    "CASE WHEN strpos(artists_name, ',') > 0 "
    "THEN substr(artists_name, strpos(artists_name, ',') + 1) ELSE '-' END"
)
RELEASED_DATE = (
    "CASE WHEN released_year BETWEEN 1000 AND 9999 AND released_month BETWEEN 1 AND 12 "
    "AND released_day BETWEEN 1 AND 31 THEN try_strptime(CAST(released_year AS VARCHAR) || '-' || "
    "CAST(released_month AS VARCHAR) || '-' || CAST(released_day AS VARCHAR), '%Y-%m-%d')::DATE END"
)

KEY_OK = "\"key\" IN ('C', 'C#', 'D', 'D#', 'E', 'F', 'F#', 'G', 'G#', 'A', 'A#', 'B')"
MODE_OK = "\"mode\" IN ('Major', 'Minor')"

FEATURES = ["danceability", "valence", "energy", "acousticness", "instrumentalness", "liveness", "speechiness"]

RANGES_OK_RAW = " AND ".join(f"{f}_pct BETWEEN 0 AND 100" for f in FEATURES)
RANGES_OK = " AND ".join(f"{f} BETWEEN 0 AND 100" for f in FEATURES)

RENAMED_FEATURES = ", ".join(f"{f}_pct AS {f}" for f in FEATURES)
FEATURE_LIST = ", ".join(FEATURES)

STRICT_SELECT = (
    "track_name, artist_count, bpm, \"key\", \"mode\", " + FEATURE_LIST + ", chart_week, file_id, "
    "main_artist, featuring_artists, streams_in_millions, released_date"
)
LENIENT_SELECT = (
    "track_name, artist_count, bpm, \"key\", \"mode\", " + FEATURE_LIST + ", chart_week, file_id, "
    "streams_in_millions, released_date, main_artist, featuring_artists"
)

# Common table expressions: `strict` and `lenient` hold the two cleaned tables.
STRICT_CTE = f"""
strict_distinct AS (
  SELECT DISTINCT {TRIMMED_RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}
), strict_counted AS (
  SELECT *, {MILLIONS} AS streams_in_millions FROM strict_distinct
), strict AS (
  SELECT track_name, artist_count, bpm, "key", "mode", {RENAMED_FEATURES}, chart_week, file_id,
         {MAIN_ARTIST} AS main_artist, {FEATURING} AS featuring_artists,
         streams_in_millions, {RELEASED_DATE} AS released_date
  FROM strict_counted
  WHERE streams_in_millions <> 0 AND "key" IS NOT NULL AND {KEY_OK} AND {MODE_OK} AND {RANGES_OK_RAW}
)"""

LENIENT_CTE = f"""
lenient_distinct AS (
  SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}
), lenient_counted AS (
  SELECT * REPLACE (trim(track_name, ' ') AS track_name, trim(artists_name, ' ') AS artists_name),
         {MILLIONS} AS streams_in_millions
  FROM lenient_distinct
), lenient AS (
  SELECT track_name, artist_count, bpm, "key", "mode", {RENAMED_FEATURES}, chart_week, file_id,
         streams_in_millions, {RELEASED_DATE} AS released_date,
         {MAIN_ARTIST} AS main_artist, {FEATURING} AS featuring_artists
  FROM lenient_counted
  WHERE streams_in_millions <> 0 AND "key" IS NOT NULL
)"""
