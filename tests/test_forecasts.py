"""Forecasts beat the previous level, and know nothing of the week they are for."""

from __future__ import annotations

import datetime as dt
import math
import statistics
import uuid

import pytest
from pyspark.sql import functions as F

from chartprep.jobs import forecasts


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_forecasts_beat_the_previous_level(spark, request, scratch_dir, folder):
    tables, name = request.getfixturevalue(folder), f"forecast_{uuid.uuid4().hex[:8]}"
    rows = {(r.track, r.artist): r for r in forecasts.streams_forecast(spark, tables, name).collect()}
    error = lambda column: statistics.mean(abs(math.log(r[column] / r.actual)) for r in rows.values())
    assert len(rows) >= 200 and error("forecast") <= 0.9 * error("previous")
    weeks = spark.read.parquet(f"{tables}/raw_tracks.parquet").agg(F.max("chart_week")).first()[0]
    assert {r.chart_week for r in spark.table(name).select("chart_week").distinct().collect()} == {weeks + dt.timedelta(days=7)}
    assert spark.table(name).count() >= len(rows)

    changed = spark.read.parquet(f"{tables}/raw_tracks.parquet")
    last = F.col("chart_week") == F.lit(weeks)
    changed.withColumn("streams", F.when(last, F.lit("77000000")).otherwise(F.col("streams"))).write.parquet(f"{scratch_dir}/raw_tracks.parquet")
    spark.read.parquet(f"{tables}/export_files.parquet").write.parquet(f"{scratch_dir}/export_files.parquet")
    for r in forecasts.streams_forecast(spark, scratch_dir, name).collect():
        before = rows.get((r.track, r.artist))
        assert before is None or math.isclose(r.forecast, before.forecast, rel_tol=1e-9)


def test_steady_growth_is_carried_on(spark):
    levels = [(t, "a", dt.date(2024, 1, 1) + dt.timedelta(weeks=w), (2.0 + len(t)) * 1.1**w) for t in ("x", "yy") for w in range(6)]
    weekly = spark.createDataFrame([*levels, ("new", "b", dt.date(2024, 2, 12), 5.0)], "track string, artist string, chart_week date, level double")
    found = {r.track: (r.previous, r.forecast) for r in forecasts.forecast_levels(weekly, dt.date(2024, 2, 12)).collect()}
    assert found == {t: (pytest.approx(n * 1.1**5), pytest.approx(n * 1.1**6)) for t, n in (("x", 3.0), ("yy", 4.0))}
    assert forecasts.forecast_levels(weekly, dt.date(2020, 1, 1)).count() == 0
