"""Distribution tables of the lenient cleaned chart lines: what the exploratory plots
show, as numbers.

All of them start from the lenient cleaning of the whole raw table; the streams
distributions use streams_in_millions, the feature histograms tempo and the seven
audio features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import read_table
from chartprep.jobs.sql_fragments import LENIENT_CTE, LENIENT_SELECT
from chartprep.operators import distributions as D
from chartprep.operators.quantiles import to_long
from chartprep.plans.cleanings import clean_lenient

STREAMS_BINS = 250
FEATURE_BINS = 20
DENSITY_POINTS = 200


def lenient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lenient(read_table(spark, tables_dir, "raw_tracks"))


def _streams_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_long(lenient_rows(spark, tables_dir), [S.STREAMS_MILLIONS])


def histogram_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """streams_in_millions in 250 equal-width bins over its observed range."""
    return D.histogram(_streams_long(spark, tables_dir), STREAMS_BINS).drop("column_name")


def histogram_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tempo and each audio feature in 20 equal-width bins over its own range."""
    long_df = to_long(lenient_rows(spark, tables_dir), S.PLOTTED_COLUMNS)
    return D.histogram(long_df, FEATURE_BINS)


def density_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of streams_in_millions at 200 points, scaled to the
    250-bin histogram's counts."""
    return D.density_curve(_streams_long(spark, tables_dir), DENSITY_POINTS, STREAMS_BINS).drop("column_name")


def approx_density_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streams density from linearly binned values: within 1% of the curve's peak,
    with work that follows the bandwidth rather than the number of values."""
    return D.approx_density_curve(_streams_long(spark, tables_dir), DENSITY_POINTS, STREAMS_BINS).drop(
        "column_name"
    )


def box_stats_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier count of streams_in_millions."""
    return D.box_stats(_streams_long(spark, tables_dir)).drop("column_name")


def approx_box_stats_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics with sketch quartiles, for tables too large for exact ones."""
    return D.approx_box_stats(_streams_long(spark, tables_dir)).drop("column_name")


def box_outliers_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows whose streams_in_millions lies beyond the box-plot fences."""
    return D.outlier_rows(lenient_rows(spark, tables_dir), S.STREAMS_MILLIONS)


def scatter_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(feature, streams_in_millions, value) for tempo and each audio feature."""
    return D.scatter_points(
        lenient_rows(spark, tables_dir), S.STREAMS_MILLIONS, S.PLOTTED_COLUMNS
    ).select("feature", S.STREAMS_MILLIONS, F.col("value").cast("int").alias("value"))


_PLOTTED = ["bpm", "danceability", "valence", "energy", "acousticness", "instrumentalness", "liveness", "speechiness"]

SCATTER_PAIRS_SQL = f"WITH {LENIENT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, streams_in_millions, {c} AS value FROM lenient "
    f"WHERE streams_in_millions IS NOT NULL AND {c} IS NOT NULL"
    for c in _PLOTTED
)

# Bins as NumPy assigns them: the first guess is corrected against the edges
# lo + i*w, so a value on an edge lands in the upper bin.
_HIST_TEMPLATE = """
WITH {cte}, v AS (
  SELECT {col_name} AS column_name, CAST({col} AS DOUBLE) AS x FROM lenient
  WHERE {col} IS NOT NULL AND isfinite(CAST({col} AS DOUBLE))
), s AS (
  SELECT column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY column_name
), e AS (SELECT column_name, lo, (hi - lo) / {bins} AS w FROM s),
g AS (
  SELECT v.column_name, x, lo, w,
         least(greatest(floor((x - lo) / w), 0), {last})::INTEGER AS i0 FROM v JOIN e USING (column_name)
), d AS (
  SELECT column_name, x, lo, w, CASE WHEN x < lo + i0 * w THEN i0 - 1 ELSE i0 END AS i1 FROM g
), f AS (
  SELECT column_name,
         least(greatest(CASE WHEN i1 < {last} AND x >= lo + (i1 + 1) * w THEN i1 + 1 ELSE i1 END, 0), {last}) AS bin
  FROM d
), c AS (SELECT column_name, bin, count(*) AS n FROM f GROUP BY ALL)
SELECT {out_name}b.bin::INTEGER AS bin, e.lo + b.bin * e.w AS lower, e.lo + (b.bin + 1) * e.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM e CROSS JOIN range(0, {bins}) b(bin)
LEFT JOIN c ON c.column_name = e.column_name AND c.bin = b.bin
"""

HISTOGRAM_STREAMS_SQL = _HIST_TEMPLATE.format(
    cte=LENIENT_CTE, col="streams_in_millions", col_name="'streams_in_millions'",
    bins=STREAMS_BINS, last=STREAMS_BINS - 1, out_name="",
)

HISTOGRAM_FEATURES_SQL = _HIST_TEMPLATE.replace(
    "SELECT {col_name} AS column_name, CAST({col} AS DOUBLE) AS x FROM lenient\n  WHERE {col} IS NOT NULL AND isfinite(CAST({col} AS DOUBLE))",
    "SELECT column_name, x FROM (UNPIVOT (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _PLOTTED)
    + " FROM lenient) ON " + ", ".join(_PLOTTED) + " INTO NAME column_name VALUE x)\n  WHERE isfinite(x)",
).format(cte=LENIENT_CTE, bins=FEATURE_BINS, last=FEATURE_BINS - 1, out_name="e.column_name, ")

BOX_OUTLIERS_STREAMS_SQL = f"""
WITH {LENIENT_CTE}, q AS (
  SELECT quantile_cont(streams_in_millions, 0.25) AS q1, quantile_cont(streams_in_millions, 0.75) AS q3
  FROM lenient
)
SELECT {', '.join('l.' + c.strip() for c in LENIENT_SELECT.split(','))}
FROM lenient l, q
WHERE l.streams_in_millions < q.q1 - 1.5 * (q.q3 - q.q1) OR l.streams_in_millions > q.q3 + 1.5 * (q.q3 - q.q1)
"""

BOX_STATS_STREAMS_SQL = f"""
WITH {LENIENT_CTE}, v AS (SELECT streams_in_millions AS x FROM lenient WHERE streams_in_millions IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT q1, median, q3, iqr,
       least(q1, (SELECT min(x) FROM v WHERE x >= lf)) AS lower_whisker,
       greatest(q3, (SELECT max(x) FROM v WHERE x <= uf)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lf OR x > uf)::BIGINT AS outliers
FROM f
"""
