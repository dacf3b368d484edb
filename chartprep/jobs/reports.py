"""Reports over the strictly cleaned chart lines, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep.context import read_table
from chartprep.jobs.sql_fragments import RAW_COLS, STRICT_CTE
from chartprep.plans.cleanings import clean_strict


def artist_weekly_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main artist and chart week: chart lines, distinct track titles, and the sum
    and maximum of streams in millions over the strict table.

    Distinct titles are counted in two steps: first one row per (artist, week, title),
    shuffled on all three, then a partial-aggregated count per (artist, week). One
    artist heads about a tenth of all lines, and this way no task holds that artist's
    lines, only its distinct titles per week.
    """
    strict = clean_strict(read_table(spark, tables_dir, "raw_tracks"))
    per_title = strict.groupBy("main_artist", "chart_week", "track_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("streams_in_millions").alias("streams"),
        F.max("streams_in_millions").alias("top"),
    )
    return per_title.groupBy("main_artist", "chart_week").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("titles"),
        F.round(F.sum("streams"), 2).alias("streams_in_millions"),
        F.max("top").alias("max_streams_in_millions"),
    )


ARTIST_WEEKLY_STREAMS_SQL = f"""
WITH {STRICT_CTE}
SELECT main_artist, chart_week, count(*)::BIGINT AS lines, count(DISTINCT track_name)
       + max(CASE WHEN track_name IS NULL THEN 1 ELSE 0 END) AS titles,
       round(sum(streams_in_millions), 2) AS streams_in_millions,
       max(streams_in_millions) AS max_streams_in_millions
FROM strict GROUP BY main_artist, chart_week
"""


def redelivery_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each typed delivery that re-delivers a source file, how its lines compare
    with the delivery before it: lines in each, lines in common (as multisets, all
    columns but file_id compared with NULLs equal), and lines only in one of them.

    Lines are first counted per (delivery, content), so repeated lines are one row per
    task before any shuffle; the two deliveries are then joined on (source file,
    content) between these counted rows, one row per side, so no line is ever paired
    with more than one other.
    """
    raw = read_table(spark, tables_dir, "raw_tracks")
    files = read_table(spark, tables_dir, "export_files").where(F.col("file_format") == "parquet")
    order = Window.partitionBy("source_file").orderBy("landed_at", "file_id")
    ranked = files.select("file_id", "source_file", F.row_number().over(order).alias("delivery"))
    redelivered = ranked.where(F.col("delivery") > 1).select("source_file")
    ranked = ranked.join(redelivered, "source_file", "left_semi")
    content = [c for c in raw.columns if c != "file_id"]
    counted = (
        raw.join(ranked, "file_id")
        .groupBy("source_file", "delivery", *content)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("source_file", "delivery", F.struct(*content).alias("line"), "n")
    )
    later = counted.where(F.col("delivery") > 1)
    earlier = counted.select(
        "source_file", (F.col("delivery") + 1).alias("delivery"), "line", F.col("n").alias("n_prev")
    )
    paired = later.join(earlier, ["source_file", "delivery", "line"], "full_outer").where(
        F.col("delivery") > 1
    )
    per_pair = paired.groupBy("source_file", "delivery").agg(
        F.sum(F.coalesce("n", F.lit(0))).alias("lines"),
        F.sum(F.coalesce("n_prev", F.lit(0))).alias("previous_lines"),
        F.sum(F.least(F.coalesce("n", F.lit(0)), F.coalesce("n_prev", F.lit(0)))).alias("common_lines"),
    )
    ids = ranked.select("source_file", "delivery", "file_id")
    prev_ids = ranked.select(
        "source_file", (F.col("delivery") + 1).alias("delivery"), F.col("file_id").alias("previous_file_id")
    )
    return (
        ids.join(prev_ids, ["source_file", "delivery"])
        .join(per_pair, ["source_file", "delivery"], "left")
        .select(
            "source_file", "file_id", "previous_file_id",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("previous_lines", F.lit(0)).cast("long").alias("previous_lines"),
            F.coalesce("common_lines", F.lit(0)).cast("long").alias("common_lines"),
        )
        .withColumn("only_new_lines", F.col("lines") - F.col("common_lines"))
        .withColumn("only_previous_lines", F.col("previous_lines") - F.col("common_lines"))
    )


REDELIVERY_OVERLAP_SQL = f"""
WITH d AS (
  SELECT file_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY landed_at, file_id) AS delivery
  FROM export_files WHERE file_format = 'parquet'
), c AS (
  SELECT d.source_file, d.delivery, {", ".join("r." + x.strip() for x in RAW_COLS.split(",") if x.strip() != "file_id")}, count(*) AS n
  FROM raw_tracks r JOIN d USING (file_id) GROUP BY ALL
), p AS (
  SELECT d.source_file, d.file_id, e.file_id AS previous_file_id, d.delivery
  FROM d JOIN d e ON e.source_file = d.source_file AND e.delivery = d.delivery - 1
), sums AS (
  SELECT p.source_file, p.delivery,
    (SELECT coalesce(sum(n), 0) FROM c WHERE c.source_file = p.source_file AND c.delivery = p.delivery) AS lines,
    (SELECT coalesce(sum(n), 0) FROM c WHERE c.source_file = p.source_file AND c.delivery = p.delivery - 1) AS previous_lines
  FROM p
), common AS (
  SELECT a.source_file, a.delivery, sum(least(a.n, b.n)) AS common_lines
  FROM c a JOIN c b ON a.source_file = b.source_file AND b.delivery = a.delivery - 1
   AND {" AND ".join(f"a.{x.strip()} IS NOT DISTINCT FROM b.{x.strip()}" for x in RAW_COLS.split(",") if x.strip() != "file_id")}
  GROUP BY ALL
)
SELECT p.source_file, p.file_id, p.previous_file_id, s.lines::BIGINT AS lines, s.previous_lines::BIGINT AS previous_lines,
       coalesce(m.common_lines, 0)::BIGINT AS common_lines,
       (s.lines - coalesce(m.common_lines, 0))::BIGINT AS only_new_lines,
       (s.previous_lines - coalesce(m.common_lines, 0))::BIGINT AS only_previous_lines
FROM p JOIN sums s USING (source_file, delivery) LEFT JOIN common m USING (source_file, delivery)
"""


def top_tracks_per_week(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per chart week, the k tracks (title and main artist) with the most streams in
    millions summed over the week's strict chart lines, with their rank and the number
    of chart lines behind each sum.

    The sums are a partial-aggregated grouping on (week, title, artist). The ranking is
    `row_number() <= k` over the week, which Spark plans with a per-partition group
    limit before the shuffle on the week: a week holding a third of all tracks sends
    at most k rows from each task, never all of its tracks to one task. Ranks follow
    the rounded sum, then title and artist (NULLs first), so they are fully determined.
    """
    strict = clean_strict(read_table(spark, tables_dir, "raw_tracks"))
    sums = strict.groupBy("chart_week", "track_name", "main_artist").agg(
        F.round(F.sum("streams_in_millions"), 2).alias("streams_in_millions"),
        F.count(F.lit(1)).alias("chart_lines"),
    )
    order = Window.partitionBy("chart_week").orderBy(
        F.desc("streams_in_millions"), F.asc_nulls_first("track_name"), F.asc_nulls_first("main_artist")
    )
    return (
        sums.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("chart_week", "rank", "track_name", "main_artist", "streams_in_millions", "chart_lines")
    )


TOP_TRACKS_PER_WEEK_SQL = f"""
WITH {STRICT_CTE}, sums AS (
  SELECT chart_week, track_name, main_artist, round(sum(streams_in_millions), 2) AS streams_in_millions,
         count(*)::BIGINT AS chart_lines
  FROM strict GROUP BY chart_week, track_name, main_artist
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY chart_week ORDER BY streams_in_millions DESC,
         track_name ASC NULLS FIRST, main_artist ASC NULLS FIRST)::INTEGER AS "rank"
  FROM sums
)
SELECT chart_week, "rank", track_name, main_artist, streams_in_millions, chart_lines
FROM ranked WHERE "rank" <= 10
"""


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of artists credited on a line of the strict table, with the distinct
    tracks and chart weeks they share.

    Names are compared trimmed and in lower case. A credit list is short, so its pairs are
    built row by row; what many lines repeat is merged before pairs are counted.
    """
    tidy = lambda c: F.lower(F.regexp_replace(c, "^[ \t]+|[ \t]+$", ""))
    strict = clean_strict(read_table(spark, tables_dir, "raw_tracks"))
    credited = F.concat(F.array("main_artist"), F.coalesce(F.split("featuring_artists", ","), F.array()))
    # a main artist is split too: some names hold a comma themselves
    names = F.array_distinct(F.transform(F.flatten(F.transform(credited, lambda c: F.split(c, ","))), tidy))
    lines = strict.select(
        F.array_sort(F.filter(names, lambda n: n.isNotNull() & ~n.isin("", "-"))).alias("names"),
        tidy(F.col("track_name")).alias("track"),
        "chart_week",
    ).distinct()
    firsts = lines.select("*", F.posexplode("names").alias("at", "artist_a"))
    pairs = firsts.select("artist_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("artist_b"), "track", "chart_week")
    count = lambda what: pairs.select("artist_a", "artist_b", what).distinct().groupBy("artist_a", "artist_b").agg(F.count(what).alias("n"))
    tracks, weeks = count("track").withColumnRenamed("n", "tracks"), count("chart_week").withColumnRenamed("n", "weeks")
    return tracks.join(weeks, ["artist_a", "artist_b"])


ARTIST_COLLABORATIONS_SQL = f"""
WITH {STRICT_CTE},
lines AS (SELECT row_number() OVER () AS n, main_artist || ',' || coalesce(featuring_artists, '') AS credits,
          lower(trim(track_name, ' ' || chr(9))) AS track, chart_week FROM strict WHERE main_artist IS NOT NULL),
names AS (SELECT DISTINCT n, lower(trim(x, ' ' || chr(9))) AS artist, track, chart_week
          FROM (SELECT *, unnest(string_split(credits, ',')) AS x FROM lines))
SELECT a.artist AS artist_a, b.artist AS artist_b, count(DISTINCT a.track) AS tracks, count(DISTINCT a.chart_week) AS weeks
FROM names a JOIN names b ON a.n = b.n AND a.artist < b.artist
WHERE a.artist NOT IN ('', '-') AND b.artist NOT IN ('', '-') GROUP BY ALL
"""
