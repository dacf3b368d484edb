"""Forecasts of tracks' streams for a chart week, from the weeks before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.context import cut_lineage, read_table, state_path
from chartprep.jobs.tracks import catalogue_lines
from chartprep.sources import sinks

NAMES = ["track", "artist"]
#: Levels further than this from a track's mean, as a natural logarithm, are taken for errors
#: when growth is measured; counts ten times too large are 2.3 away.
MOST_CHANGE = 1.2


def forecast_levels(weekly: DataFrame, week: dt.date) -> DataFrame:
    """(track, artist, previous, forecast) for `week`, from the earlier rows of `weekly` (track, artist, chart_week, level).

    All tracks share a weekly growth rate, fitted to how each one's levels move around
    their mean. A track's levels are carried to `week` at that rate, and their median is
    the forecast, which single wrong counts hardly move. A track's weeks are one small
    row, so after the grouping by track nothing is shuffled.
    """
    ahead = F.datediff(F.lit(week), "chart_week") / 7
    earlier = weekly.filter(F.col("chart_week") < F.lit(week)).withColumns({"ahead": ahead, "log": F.ln("level")})
    tracks = cut_lineage(earlier.groupBy(*NAMES).agg(
        F.max_by("level", "chart_week").alias("previous"), F.avg("ahead").alias("mean_ahead"), F.avg("log").alias("mean_log"),
        F.collect_list(F.struct("ahead", "log")).alias("weeks"),
    ))
    moves = tracks.select("mean_ahead", "mean_log", F.inline("weeks")).selectExpr("mean_ahead - ahead as x", "log - mean_log as y")
    fit = moves.filter(F.abs("y") < MOST_CHANGE).agg(F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx")).first()
    growth = fit.xy / fit.xx if fit.xx else 0.0
    carried = F.sort_array(F.transform("weeks", lambda w: w["log"] + F.lit(growth) * w["ahead"]))
    middle = lambda k: F.get("carried", F.floor((F.size("carried") - k) / 2).cast("int"))
    return tracks.withColumn("carried", carried).select(*NAMES, "previous", F.exp((middle(1) + middle(0)) / 2).alias("forecast"))


def streams_forecast(spark: SparkSession, tables_dir: str, table: str = "chart_streams_forecast") -> DataFrame:
    """Forecast and actual streams of every track in the latest chart week, to judge the forecasts by.

    The forecasts for the week after it, made alike from all weeks, replace `table`.
    """
    lines = catalogue_lines(spark, tables_dir)
    weekly = cut_lineage(lines.groupBy(*NAMES, "chart_week").agg(F.avg("streams_in_millions").alias("level")))
    latest = weekly.agg(F.max("chart_week")).first()[0] or dt.date(1970, 1, 5)
    coming = latest + dt.timedelta(days=7)
    ahead = forecast_levels(weekly, coming).withColumn("chart_week", F.lit(coming))
    sinks.replace_table(ahead, table, path=state_path(spark, "warehouse", table))
    actual = weekly.filter(F.col("chart_week") == F.lit(latest)).select(*NAMES, F.col("level").alias("actual"))
    return forecast_levels(weekly, latest).join(actual, NAMES)
