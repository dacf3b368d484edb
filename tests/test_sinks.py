"""Sources and sinks: replacing tables, CSV export and reload, views over later loads,
and week-partitioned loads that replace only their own weeks."""

from __future__ import annotations

import csv
import io
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from chartprep.context import read_table
from chartprep.functions.numbers import text_to_double
from chartprep.jobs import warehouse
from chartprep.plans.cleanings import clean_lenient, clean_strict
from chartprep.sources import csv_files, sinks
from tests.conftest import assert_same_rows, duck_query


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_replace_table_replaces(spark, scratch_dir):
    name = _name("t")
    path = os.path.join(scratch_dir, name)
    sinks.replace_table(spark.range(5), name, path=path)
    sinks.replace_table(spark.range(3).withColumn("id", F.col("id") + 10), name, path=path)
    assert sorted(r.id for r in spark.table(name).collect()) == [10, 11, 12]


def test_csv_export_round_trip_keeps_spaces_and_quotes(spark, scratch_dir):
    # made-up values: padding, a quote inside, a comma inside, an empty string
    df = spark.createDataFrame(
        [(" p ", 'x "y", z', "", 1), ("a", "b", None, 2)], "a string, b string, c string, n int"
    )
    path = os.path.join(scratch_dir, "export")
    sinks.export_csv(df, path)
    sinks.export_csv(df, path)
    back = csv_files.read_csv(spark, path)
    assert back.schema.simpleString() == "struct<a:string,b:string,c:string,n:int>"
    assert sorted(back.collect()) == sorted([(" p ", 'x "y", z', None, 1), ("a", "b", None, 2)])


def test_warehouse_load_from_csv_detects_types(spark, sf):
    got = warehouse.warehouse_load_from_csv(spark, sf, database=_name("db"))
    assert_same_rows(got, duck_query(sf, warehouse.WAREHOUSE_LOAD_FROM_CSV_SQL))
    again = spark.createDataFrame(got.collect(), got.schema)
    assert again.exceptAll(got).count() == 0


def test_view_shows_later_loads(spark, scratch_dir, small, sf):
    table = f"{warehouse.WAREHOUSE_DB}.{_name('strict')}"
    view = _name("v")
    warehouse.reporting_view(spark, small, view=view, table=table)
    n_small = spark.table(view).count()
    warehouse.clean_strict_load(spark, sf, table=table)
    assert spark.table(view).count() == spark.table(table).count() != n_small
    chosen = sinks.create_view(spark, _name("v"), table, ["track_name", "streams_in_millions"])
    assert chosen.columns == ["track_name", "streams_in_millions"]


def test_week_partitioned_loads_replace_only_their_weeks(spark, scratch_dir, sf):
    raw = read_table(spark, sf, "raw_tracks")
    weeks = [r.chart_week for r in raw.select("chart_week").distinct().orderBy("chart_week").collect()]
    path = os.path.join(scratch_dir, "by_week")
    for w in reversed(weeks):
        warehouse.overwrite_weeks(spark, raw.where(F.col("chart_week") == w), path)
    warehouse.overwrite_weeks(spark, raw.where(F.col("chart_week") == weeks[0]), path)
    warehouse.overwrite_weeks(spark, raw, path)
    got = warehouse.read_weeks(spark, path)
    assert_same_rows(got, duck_query(sf, warehouse.CLEAN_STRICT_LOAD_SQL))


def test_upsert_keeps_only_latest_delivery(spark, sf):
    got = warehouse.upsert_redelivered_files(spark, sf)
    files = read_table(spark, sf, "export_files").where(F.col("file_format") == "parquet")
    per_source = files.groupBy("source_file").count().where("count > 1").count()
    assert per_source > 0
    assert got.select("source_file", "file_id").distinct().groupBy("source_file").count().where("count > 1").count() == 0


def test_strict_is_deterministic_across_partitionings(spark, sf):
    raw = read_table(spark, sf, "raw_tracks")
    a = clean_strict(raw)
    b = clean_strict(raw.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = clean_lenient(raw.repartition(5, "file_id"))
    assert c.exceptAll(clean_lenient(raw)).count() == 0


def test_week_load_whose_lines_all_fail_empties_the_week(spark, scratch_dir, sf):
    raw = read_table(spark, sf, "raw_tracks")
    weeks = [r.chart_week for r in raw.select("chart_week").distinct().orderBy("chart_week").collect()]
    path = os.path.join(scratch_dir, "by_week")
    warehouse.overwrite_weeks(spark, raw, path)
    # A reload of the first week in which every counter is dirty: the week must end up empty.
    dirty = raw.where(F.col("chart_week") == weeks[0]).withColumn("streams", F.lit("n/a"))
    warehouse.overwrite_weeks(spark, dirty, path)
    got = warehouse.read_weeks(spark, path)
    assert got.where(F.col("chart_week") == weeks[0]).count() == 0
    rest = clean_strict(raw.where(F.col("chart_week") != weeks[0]))
    assert got.count() == rest.count() and got.exceptAll(rest).count() == 0
    # Loading the week again restores it.
    warehouse.overwrite_weeks(spark, raw.where(F.col("chart_week") == weeks[0]), path)
    assert_same_rows(warehouse.read_weeks(spark, path), duck_query(sf, warehouse.CLEAN_STRICT_LOAD_SQL))


def test_a_load_that_fails_leaves_the_table_as_it_was(spark, scratch_dir):
    name = _name("t")
    path = os.path.join(scratch_dir, name)
    sinks.replace_table(spark.range(100), name, path=path)
    open_before = spark.table(name)
    broken = spark.range(0, 1000, 1, 8).selectExpr("if(id = 999, cast(raise_error('made to fail') as bigint), id) as id")
    with pytest.raises(Exception, match="made to fail"):
        sinks.replace_table(broken, name, path=path)
    assert spark.table(name).count() == 100
    sinks.replace_table(spark.range(7), name, path=path)
    assert spark.table(name).count() == 7 and open_before.count() == 100
    sinks.replace_table(spark.range(7).selectExpr("id % 2 as `odd one`", "id"), name, path=path, partition_by=["odd one"])
    assert spark.table(name).columns == ["id", "odd one"] and spark.table(name).count() == 7
    sinks.replace_table(spark.range(3).selectExpr("id", "'x' as b"), name)
    assert spark.table(name).columns == ["id", "b"] and spark.table(name).count() == 3


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_with_quoted_line_breaks_is_read_in_parts(spark, scratch_dir, ending):
    draw = random.Random(7)
    parts = ["a", "b c", '"', ",", "\n", "\n\n", " ", '",', "é"]  # made up: fields with breaks, quotes and commas
    rows = [["".join(draw.choices(parts, k=draw.randrange(1, 6))) for _ in range(3)] + [str(n)] for n in range(4_000)]
    rows[50][1] = 'x"y'  # a quote that opens nothing, written plainly below
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=ending).writerows([["one", "two\nlines", "three", "n"], *rows])
    text = "﻿" + text.getvalue().replace('"x""y"', 'x"y')
    with open(f"{scratch_dir}/big.csv", "w", newline="") as f:
        f.write(text)
    settings = {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert csv_files.read_records(spark, f"{scratch_dir}/big.csv").rdd.getNumPartitions() > 4
        got = csv_files.read_csv(spark, f"{scratch_dir}/big.csv")
        assert got.columns == ["one", "two\nlines", "three", "n"] and dict(got.dtypes)["n"] == "int"
        want = [tuple(r) for r in csv.reader(io.StringIO(text, newline=""))][1:]
        assert sorted(tuple(r)[:3] + (str(r.n),) for r in got.collect()) == sorted(want)
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_padded_numbers_are_numbers(spark):
    found = spark.createDataFrame([("\x1f7.5\x00",), (" 8 ",), ("\x7f9",)], "a string").select(text_to_double(F.col("a")))
    assert [r[0] for r in found.collect()] == [7.5, 8.0, None]
