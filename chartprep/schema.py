"""Names, types and value domains of chart-line tables.

A chart line is one row of a weekly chart export. The raw table keeps the export's
column names; the cleaned tables rename the audio features and replace the counter,
the credit list and the date parts with derived columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve pitch classes a valid `key` may hold, spelled as the charts spell them.
PITCH_CLASSES = ["C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B"]

# The two valid values of `mode`.
MODES = ["Major", "Minor"]

# Audio features, as named after cleaning; the raw export appends `_pct` to each.
FEATURES = [
    "danceability",
    "valence",
    "energy",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
]
RAW_FEATURE_SUFFIX = "_pct"
RAW_FEATURES = [f + RAW_FEATURE_SUFFIX for f in FEATURES]
FEATURE_RENAMES = dict(zip(RAW_FEATURES, FEATURES))

# Inclusive bounds every audio feature must lie in.
FEATURE_LOW, FEATURE_HIGH = 0, 100

# Counts from other platforms, dropped by both cleanings.
PLATFORM_COLUMNS = [
    "in_apple_playlists",
    "in_apple_charts",
    "in_deezer_playlists",
    "in_deezer_charts",
    "in_shazam_charts",
]

TRACK_NAME = "track_name"
CREDITS = "artists_name"
STREAMS = "streams"
DATE_PARTS = ("released_year", "released_month", "released_day")
MAIN_ARTIST = "main_artist"
FEATURING = "featuring_artists"
STREAMS_MILLIONS = "streams_in_millions"
RELEASED_DATE = "released_date"
NAME_COLUMNS = [TRACK_NAME, CREDITS]

# The columns of a chart export, in file order, with the types an inferring CSV
# reader gives them. The typed table adds `file_id` at the end.
EXPORT_FIELDS = [
    ("track_name", T.StringType()),
    ("artists_name", T.StringType()),
    ("artist_count", T.IntegerType()),
    ("released_year", T.IntegerType()),
    ("released_month", T.IntegerType()),
    ("released_day", T.IntegerType()),
    ("streams", T.StringType()),
    ("in_apple_playlists", T.IntegerType()),
    ("in_apple_charts", T.IntegerType()),
    ("in_deezer_playlists", T.StringType()),
    ("in_deezer_charts", T.IntegerType()),
    ("in_shazam_charts", T.StringType()),
    ("bpm", T.IntegerType()),
    ("key", T.StringType()),
    ("mode", T.StringType()),
    ("danceability_pct", T.IntegerType()),
    ("valence_pct", T.IntegerType()),
    ("energy_pct", T.IntegerType()),
    ("acousticness_pct", T.IntegerType()),
    ("instrumentalness_pct", T.IntegerType()),
    ("liveness_pct", T.IntegerType()),
    ("speechiness_pct", T.IntegerType()),
    ("chart_week", T.DateType()),
]
EXPORT_COLUMNS = [name for name, _ in EXPORT_FIELDS]

RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in EXPORT_FIELDS]
    + [T.StructField("file_id", T.LongType(), True)]
)
RAW_COLUMNS = RAW_SCHEMA.fieldNames()

# Numeric columns of the lenient cleaned table that `describe_numeric` covers.
DESCRIBED_COLUMNS = ["artist_count", "bpm", *FEATURES, "file_id", STREAMS_MILLIONS]

# Columns plotted against streams and histogrammed with 20 bins each.
PLOTTED_COLUMNS = ["bpm", *FEATURES]
