"""Cleaning rules on small hand-built rows: one field of a valid chart line changed at
a time, plus copies that differ only in padding or in a dropped column.

The rows are made up for these tests; names and counts are invented.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.operators import cleaning as C
from chartprep.operators import rules as R
from chartprep.plans.cleanings import LENIENT_COLUMNS, STRICT_COLUMNS, clean_lenient, clean_strict

VALID = {
    "track_name": "Song",
    "artists_name": "Main, Guest",
    "artist_count": 2,
    "released_year": 2020,
    "released_month": 2,
    "released_day": 29,
    "streams": "1005000",
    "in_apple_playlists": 1,
    "in_apple_charts": 2,
    "in_deezer_playlists": "1,021",
    "in_deezer_charts": 3,
    "in_shazam_charts": None,
    "bpm": 120,
    "key": "C#",
    "mode": "Major",
    **{f: 50 for f in S.RAW_FEATURES},
    "chart_week": dt.date(2023, 1, 2),
    "file_id": 1,
}


def rows(spark, *changes):
    data = [tuple({**VALID, **c}[n] for n in S.RAW_COLUMNS) for c in changes]
    return spark.createDataFrame(data, S.RAW_SCHEMA)


@pytest.mark.parametrize("value", ["n/a", "-5000000", "1e7", "1,234,567", " 7000000", "１２３", "7000000\xa0"])
def test_dirty_counters_drop_the_row(spark, value):
    df = rows(spark, {"streams": value})
    assert clean_strict(df).count() == 0
    assert clean_lenient(df).count() == 0
    assert C.dirty_counter_rows(df).count() == 1


@pytest.mark.parametrize("value", [None, "", "0", "4999"])
def test_empty_or_small_counters_are_clean_but_dropped_as_zero(spark, value):
    df = rows(spark, {"streams": value})
    assert C.dirty_counter_rows(df).count() == 0
    assert C.except_dirty(df).count() == 1
    assert clean_strict(df).count() == 0 and clean_lenient(df).count() == 0


@pytest.mark.parametrize("value,millions", [("5000", 0.01), ("1005000", 1.01), ("100004999", 100.01)])
def test_counter_passes_through_float(spark, value, millions):
    (r,) = clean_strict(rows(spark, {"streams": value})).collect()
    assert r.streams_in_millions == millions


def test_streams_to_millions_converts_number_text(spark):
    df = rows(spark, {"streams": " 7000000"}, {"streams": "1e7"}, {"streams": "n/a"}, {"streams": ""})
    got = sorted(C.counter_to_units(df).select(S.STREAMS_MILLIONS).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [r[0] for r in got] == [7.0, 10.0, None, None]


def test_trim_removes_only_spaces(spark):
    (r,) = C.trim_names(rows(spark, {"track_name": " \ta\xa0 ", "artists_name": "   "})).collect()
    assert r.track_name == "\ta\xa0" and r.artists_name == ""


@pytest.mark.parametrize(
    "credit,main,rest",
    [("x", "x", "-"), ("", "", "-"), (None, None, "-"), ("x, y, z", "x", " y, z"), ("x,", "x", ""), (",y", "", "y")],
)
def test_credit_split(spark, credit, main, rest):
    (r,) = C.split_credits(rows(spark, {"artists_name": credit})).collect()
    assert (r.main_artist, r.featuring_artists) == (main, rest)


@pytest.mark.parametrize(
    "parts,expected",
    [
        ((2020, 2, 29), dt.date(2020, 2, 29)),
        ((2021, 2, 29), None),
        ((2021, 2, 30), None),
        ((21, 2, 3), None),
        ((2021, None, 3), None),
        ((2021, 13, 1), None),
        ((2021, 4, 0), None),
        ((1900, 2, 29), None),
        ((2000, 2, 29), dt.date(2000, 2, 29)),
    ],
)
def test_release_date(spark, parts, expected):
    y, m, d = parts
    df = rows(spark, {"released_year": y, "released_month": m, "released_day": d})
    (r,) = C.release_date(df).collect()
    assert r.released_date == expected
    assert clean_strict(df).count() == 1


def test_null_key_dropped_by_both(spark):
    df = rows(spark, {"key": None})
    assert clean_strict(df).count() == 0 and clean_lenient(df).count() == 0


@pytest.mark.parametrize("change", [{"key": "Db"}, {"key": "c#"}, {"mode": "major"}, {"mode": None},
                                    {"danceability_pct": -1}, {"valence_pct": 101}, {"energy_pct": None}])
def test_rule_breaches_strict_drops_lenient_keeps(spark, change):
    df = rows(spark, change)
    assert clean_strict(df).count() == 0
    assert clean_lenient(df).count() == 1


@pytest.mark.parametrize("value", [0, 100])
def test_feature_bounds_are_inclusive(spark, value):
    assert clean_strict(rows(spark, {"liveness_pct": value})).count() == 1


def test_audits_report_breaches_but_not_nulls(spark):
    df = clean_lenient(rows(spark, {"key": "Db", "mode": "major"}, {"mode": None}, {"energy_pct": 101}))
    audit = R.audit_rows(df, [R.key_rule(), R.mode_rule()], "violated_column", "bad_value").collect()
    assert sorted((r.violated_column, r.bad_value) for r in audit) == [("key", "Db"), ("mode", "major")]
    ranges = R.audit_rows(df, R.feature_rules(), "feature", "bad_value", "int").collect()
    assert [(r.feature, r.bad_value) for r in ranges] == [("energy", 101)]


def test_copies(spark):
    exact = rows(spark, {}, {})
    assert clean_strict(exact).count() == 1 and clean_lenient(exact).count() == 1
    padded = rows(spark, {}, {"track_name": "  Song"})
    assert clean_strict(padded).count() == 1
    assert clean_lenient(padded).count() == 2
    dropped_only = rows(spark, {}, {"in_apple_playlists": 99})
    got = clean_strict(dropped_only).collect()
    assert len(got) == 2 and got[0] == got[1]


def test_column_orders(spark):
    df = rows(spark, {})
    assert clean_strict(df).columns == STRICT_COLUMNS
    assert clean_lenient(df).columns == LENIENT_COLUMNS


def test_strict_rows_are_a_subset_of_lenient_rows(spark, odd):
    from chartprep.context import read_table

    raw = read_table(spark, odd, "raw_tracks")
    strict = clean_strict(raw)
    lenient = clean_lenient(raw).select(*STRICT_COLUMNS)
    assert strict.exceptAll(lenient).count() == 0


def test_empty_input(spark):
    empty = spark.createDataFrame([], S.RAW_SCHEMA)
    assert clean_strict(empty).count() == 0
    from chartprep.operators.profiling import null_counts

    (r,) = null_counts(empty).collect()
    assert all(v == 0 for v in r)


def test_rules_table_with_open_bound(spark):
    rules_df = spark.createDataFrame(
        [(1, "key", "not_null", None, None, None), (2, "speechiness", "range", None, None, 100)],
        "rule_id long, column_name string, rule_kind string, allowed_values array<string>, "
        "lower_bound int, upper_bound int",
    )
    rules = R.rules_from_table(rules_df)
    df = clean_lenient(rows(spark, {"speechiness_pct": -7}, {"speechiness_pct": 101}, {}))
    kept = R.enforce(df, rules).select("speechiness").collect()
    assert sorted(r[0] for r in kept) == [-7, 50]


def test_no_python_in_cleaning_plans(spark):
    plan = clean_strict(rows(spark, {}))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pushdown_reaches_the_scan(spark, sf):
    from chartprep.jobs import steps

    plan = steps.filter_key_mode(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(key" in plan or "PushedFilters: [IsNotNull(key)" in plan


def test_dirty_counter_null_is_not_dirty(spark):
    from chartprep.functions import is_dirty_counter_strict

    df = rows(spark, {"streams": None}, {"streams": ""})
    assert [r[0] for r in df.select(is_dirty_counter_strict(F.col("streams"))).collect()] == [False, False]
