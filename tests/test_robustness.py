"""Results that must not depend on file ages, reused shuffles, loose casts or earlier runs."""

from __future__ import annotations

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from chartprep.functions import counter_in_units, text_to_double
from chartprep.jobs import warehouse
from chartprep.operators.quantiles import RankIndex
from chartprep.streaming import cleaning


def test_a_stream_reads_files_older_than_those_it_has_seen(spark, small, scratch_dir):
    landing, checkpoint = (os.path.join(scratch_dir, uuid.uuid4().hex) for _ in range(2))
    raw = spark.read.parquet(f"{small}/raw_tracks.parquet")

    def land(rows, days_ago):
        rows.coalesce(1).write.mode("append").parquet(landing)
        for name in set(os.listdir(landing)) - seen:
            seen.add(name)
            os.utime(os.path.join(landing, name), (time.time() - 86400 * days_ago,) * 2)

    def read_now():
        counted = []
        lines = cleaning.read_landed_lines(spark, landing)
        query = lines.writeStream.foreachBatch(lambda df, _: counted.append(df.count()))
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        return sum(counted)

    seen = set()
    land(raw.limit(20), 0)
    assert read_now() == 20
    land(raw.limit(7), 30)
    assert read_now() == 7


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quartiles_do_not_depend_on_shuffle_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(200_001).select(F.lit("x").alias("column_name"), (F.col("id") / 2).alias("value"))
        found = RankIndex(values).interpolated([0.25, 0.5, 0.75]).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {r.p: r.value for r in found} == {0.25: 25_000, 0.5: 50_000, 0.75: 75_000}


def test_only_plain_numbers_are_read_from_text(spark):
    texts = {"7000000": 7.0, " -5e6 ": -5.0, "7000000d": None, "0x1p23": None, "NaN": None, "Infinity": None, "": None, "1.5f": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", counter_in_units(F.col("t")).alias("m"), text_to_double(F.col("t")).alias("d")).collect()
    assert {r.t: r.m for r in found} == texts
    assert {r.t: r.d is None for r in found} == {t: m is None for t, m in texts.items()}


def test_loads_without_a_named_table_hold_the_current_input_only(spark, small, scratch_dir):
    tables = os.path.join(scratch_dir, uuid.uuid4().hex)
    raw = spark.read.parquet(f"{small}/raw_tracks.parquet").cache()
    spark.read.parquet(f"{small}/export_files.parquet").write.parquet(f"{tables}/export_files.parquet")
    first_week = raw.agg(F.min("chart_week")).first()[0]
    for rows in (raw, raw.filter(F.col("chart_week") == first_week)):
        rows.write.mode("overwrite").parquet(f"{tables}/raw_tracks.parquet")
        for job in (warehouse.overwrite_weeks_partitioned, warehouse.upsert_redelivered_files):
            weeks = {r[0] for r in job(spark, tables).select("chart_week").distinct().collect()}
    assert weeks == {first_week}
    assert {r[0] for r in warehouse.overwrite_weeks_partitioned(spark, tables).select("chart_week").distinct().collect()} == {first_week}
