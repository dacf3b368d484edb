"""Tables behind dashboards: a cube of all subtotals, drift between weeks, and how tracks spread between markets."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import cut_lineage, read_table
from chartprep.jobs.sql_fragments import LENIENT_CTE
from chartprep.jobs.tracks import catalogue_lines
from chartprep.jobs.warehouse import UPSERT_REDELIVERED_FILES_SQL
from chartprep.operators.quantiles import RankIndex
from chartprep.plans.cleanings import clean_lenient

DIMENSIONS = ["chart_week", "release_year", "key", "mode"]
ALL = "all"
#: Orders of the dimensions such that each of their 16 subsets begins at least one of them.
ORDERS = [
    ("chart_week", "release_year", "key", "mode"), ("release_year", "key", "mode", "chart_week"),
    ("key", "chart_week", "mode", "release_year"), ("mode", "chart_week", "release_year", "key"),
    ("key", "mode", "chart_week", "release_year"), ("release_year", "mode", "chart_week", "key"),
]


def _with_shared(rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds `shared_0`, `shared_1`...: with the rows of the same `names` sorted by each of
    `ORDERS`, how many leading dimensions a row shares with the row before it; -1 if none is before it."""
    for n, order in enumerate(ORDERS):
        rows = rows.withColumn("before", F.lag(F.struct(*order)).over(Window.partitionBy(*names).orderBy(*order)))
        shared = F.when(F.col("before").isNull(), -1)
        for k, d in enumerate(order):
            shared = shared.when(~F.col(d).eqNullSafe(F.col(f"before.{d}")), k)
        rows = rows.withColumn(f"shared_{n}", shared.otherwise(len(order))).drop("before")
    return rows


def _is_first(subset: set[str]) -> Column:
    """Whether no row before this one, of the same names, has the same values in `subset`."""
    n = next(n for n, order in enumerate(ORDERS) if set(order[: len(subset)]) == subset)
    return F.col(f"shared_{n}") < len(subset)


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct tracks, distinct artists and mean streams for every combination of
    chart week, release year, key and mode, and for every subtotal; `all` stands for a
    dimension that is summed over.

    Lines merge by track and are dealt to tasks by artist. Sorting shows which line is the
    first of its track, and then of its artist, in each subtotal; only first lines count
    there. So no task holds lines repeated for the subtotals, and only sums are shuffled.
    """
    year = F.coalesce(F.year("released_date").cast("string"), F.lit("unknown"))
    rows = catalogue_lines(spark, tables_dir).select(
        "track", "artist", F.col("chart_week").cast("string").alias("chart_week"), year.alias("release_year"), "key", "mode",
        F.round(F.col("streams_in_millions") * 100).cast("long").alias("cents"),
    )
    names = ["artist", "track"]
    merged = rows.groupBy(*DIMENSIONS, *names).agg(F.count("*").alias("lines"), F.sum("cents").alias("cents"))
    subsets = [set(s) for size in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, size)]
    sums = [F.sum("lines").alias("lines"), F.sum("cents").alias("cents")]
    by_artist = _with_shared(merged.repartition("artist"), names).groupBy(*DIMENSIONS, "artist").agg(
        *sums, *[F.count_if(_is_first(s)).alias(f"tracks_{n}") for n, s in enumerate(subsets)]
    )
    subtotals = [
        F.struct(
            *[(F.col(d) if d in s else F.lit(ALL)).alias(d) for d in DIMENSIONS],
            "lines", "cents", F.col(f"tracks_{n}").alias("tracks"), _is_first(s).cast("long").alias("artists"),
        )
        for n, s in enumerate(subsets)
    ]
    cube = _with_shared(by_artist, ["artist"]).select(F.inline(F.array(*subtotals))).groupBy(*DIMENSIONS).agg(
        *sums, F.sum("tracks").alias("tracks"), F.sum("artists").alias("artists")
    )
    return cube.select(*DIMENSIONS, "lines", "tracks", "artists", (F.col("cents") / 100 / F.col("lines")).alias("mean_streams"))


_LINES_CTE = f"""u AS ({UPSERT_REDELIVERED_FILES_SQL}),
t AS (SELECT lower(trim(track_name, ' ' || chr(9))) AS track, lower(trim(main_artist, ' ' || chr(9))) AS artist, *
      FROM u WHERE track_name IS NOT NULL AND main_artist IS NOT NULL)"""

DASHBOARD_CUBE_SQL = f"""
WITH {_LINES_CTE},
d AS (SELECT chart_week::VARCHAR AS w, coalesce(year(released_date)::VARCHAR, 'unknown') AS y, "key" AS k, "mode" AS m, track, artist, streams_in_millions FROM t)
SELECT coalesce(w, 'all') AS chart_week, coalesce(y, 'all') AS release_year, coalesce(k, 'all') AS "key", coalesce(m, 'all') AS "mode",
       count(*) AS lines, count(DISTINCT (track, artist)) AS tracks, count(DISTINCT artist) AS artists,
       sum((streams_in_millions * 100)::BIGINT)::DOUBLE / 100 / count(*) AS mean_streams
FROM d GROUP BY CUBE (w, y, k, m) HAVING count(*) > 0
"""

DRIFTING = [S.STREAMS_MILLIONS, "bpm", *S.FEATURES]


def weekly_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values shifted since the chart week before.

    The shift is the largest gap between the two weeks' cumulative shares (the
    Kolmogorov-Smirnov distance). Lines become counts of values at once, so what is sorted
    grows with the distinct values of a week and not with its lines.
    """
    rows = clean_lenient(read_table(spark, tables_dir, "raw_tracks"))
    each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in DRIFTING])
    counts = rows.select("chart_week", F.inline(each)).groupBy("chart_week", "column_name", "value").agg(F.count("*").alias("n"))
    counts = cut_lineage(counts)
    weeks = counts.select("chart_week").distinct()
    weeks = weeks.withColumn("week_before", F.lag("chart_week").over(Window.orderBy("chart_week"))).filter("week_before is not null")
    weeks = cut_lineage(weeks.toDF("week", "week_before"))
    present = F.col("value").isNotNull()
    side = lambda week, now: counts.join(weeks, F.col("chart_week") == F.col(week)).select(
        "week", "column_name", "value", *[F.when(present & keep, F.col("n")).otherwise(0).alias(c) for c, keep in (("now", F.lit(now)), ("before", F.lit(not now)))]
    )
    both = side("week", True).union(side("week_before", False)).groupBy("week", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    of_column = Window.partitionBy("week", "column_name")
    up_to = of_column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    both = both.select(
        "week", "column_name",
        *[F.sum(c).over(w).alias(f"{c}_{name}") for c in ("now", "before") for name, w in (("total", of_column), ("so_far", up_to))],
    )
    share = lambda c: F.col(f"{c}_so_far") / F.nullif(F.col(f"{c}_total"), F.lit(0))
    return both.groupBy(F.col("week").alias("chart_week"), "column_name").agg(
        F.max("now_total").alias("value_count"), F.max("before_total").alias("previous_count"),
        F.max(F.abs(share("now") - share("before"))).alias("shift"),
    )


WEEKLY_DRIFT_SQL = f"""
WITH {LENIENT_CTE},
w AS (SELECT chart_week, lag(chart_week) OVER (ORDER BY chart_week) AS week_before FROM (SELECT DISTINCT chart_week FROM lenient)),
v AS ({" UNION ALL ".join(f"SELECT chart_week, '{c}' AS column_name, {c}::DOUBLE AS x FROM lenient" for c in DRIFTING)}),
p AS (SELECT w.chart_week, column_name, x, v.chart_week = w.chart_week AS now
      FROM w JOIN v ON v.chart_week IN (w.chart_week, w.week_before) WHERE week_before IS NOT NULL),
s AS (SELECT chart_week, column_name, x,
        count(x) FILTER (WHERE now) OVER a AS n, count(x) FILTER (WHERE NOT now) OVER a AS m,
        count(x) FILTER (WHERE now) OVER o AS i, count(x) FILTER (WHERE NOT now) OVER o AS j
      FROM p WINDOW a AS (PARTITION BY chart_week, column_name), o AS (PARTITION BY chart_week, column_name ORDER BY x NULLS FIRST))
SELECT chart_week, column_name, max(n) AS value_count, max(m) AS previous_count,
       max(abs(i / nullif(n, 0)::DOUBLE - j / nullif(m, 0)::DOUBLE)) AS shift
FROM s GROUP BY ALL
"""


def market_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track and market, when it arrived there, how many weeks after its first market, and its best rank.

    A file's market is the first folder of its path named m and two digits. Ranks come
    from counts of equal streams in value order, so no task holds a market's whole week.
    """
    market = F.regexp_extract("source_file", "(?:^|/)(m[0-9]{2})/", 1)
    lines = catalogue_lines(spark, tables_dir).withColumn("market", market).filter("market <> ''")
    cents = F.max(F.round(F.col("streams_in_millions") * 100).cast("long")).alias("cents")
    weekly = cut_lineage(lines.groupBy("track", "artist", "market", "chart_week").agg(cents))
    chart = F.concat_ws(" ", "market", "chart_week")
    falling = (-F.col("cents")).cast("double").alias("value")
    counts = cut_lineage(weekly.groupBy(chart.alias("column_name"), falling).agg(F.count("*").alias("cnt")))
    ranks = RankIndex(counts=counts).index.select(
        F.col("column_name").alias("chart"), (-F.col("value")).cast("long").alias("cents"), (F.col("cum") - F.col("cnt") + 1).alias("rank")
    )
    found = weekly.withColumn("chart", chart).join(ranks, ["chart", "cents"]).groupBy("track", "artist", "market").agg(
        F.min("chart_week").alias("first_week"), F.count("*").alias("weeks"), F.min("rank").cast("long").alias("best_rank")
    )
    began = F.min("first_week").over(Window.partitionBy("track", "artist"))
    behind = F.floor(F.datediff("first_week", began) / 7).cast("long").alias("weeks_behind")
    return found.select("track", "artist", "market", "first_week", "weeks", behind, "best_rank")


MARKET_BREAKOUTS_SQL = f"""
WITH {_LINES_CTE},
k AS (SELECT track, artist, regexp_extract(source_file, '(?:^|/)(m[0-9]{{2}})/', 1) AS market, chart_week, max(streams_in_millions) AS s
      FROM t GROUP BY ALL HAVING market <> ''),
r AS (SELECT *, rank() OVER (PARTITION BY market, chart_week ORDER BY s DESC) AS place, min(chart_week) OVER (PARTITION BY track, artist) AS began FROM k)
SELECT track, artist, market, min(chart_week) AS first_week, count(*) AS weeks,
       (min(chart_week) - min(began)) // 7 AS weeks_behind, min(place) AS best_rank
FROM r GROUP BY track, artist, market
"""
