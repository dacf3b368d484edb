"""Dashboard tables and repaired loads against their statements, on ordinary and odd rows."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest
from pyspark.sql import types as T
from chartprep.jobs import dashboards, warehouse
from chartprep.operators.repairs import repair, repairs
from chartprep.plans.cleanings import clean_strict
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (dashboards.dashboard_cube, dashboards.DASHBOARD_CUBE_SQL),
    (dashboards.weekly_drift, dashboards.WEEKLY_DRIFT_SQL),
    (dashboards.market_breakouts, dashboards.MARKET_BREAKOUTS_SQL),
    (warehouse.repaired_strict_load, warehouse.REPAIRED_STRICT_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, job, sql, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck_query(tables, sql))


def test_repairs_mend_spelling_only(spark, sf):
    sent = [  # made-up spellings
        ("\u00a01,234,567 ", "db", "MAJOR", "1234567", "C#", "Major"), ("3000000.0", "B♭", "min\t", "3000000", "A#", "Minor"),
        ("12,34", "H", "dorian", "12,34", "H", "dorian"), ("3e7", " C", "Maj", "3e7", "C", "Major"), (None, None, None, None, None, None),
    ]
    rows = spark.createDataFrame([(7, *r) for r in sent], "file_id int, streams string, key string, mode string, a string, b string, c string")
    assert all(tuple(r)[1:4] == tuple(r)[4:] for r in repair(rows).collect())
    listed = {(r.column_name, r.old_value, r.new_value) for r in repairs(rows).collect()}
    assert ("streams", "\u00a01,234,567 ", "1234567") in listed and ("key", "B♭", "A#") in listed and len(listed) == 8
    raw = spark.read.parquet(f"{sf}/raw_tracks.parquet")
    assert clean_strict(raw).exceptAll(clean_strict(repair(raw))).isEmpty()


def test_no_rows_give_no_rows(spark, sf, scratch_dir):
    for name in ("raw_tracks", "export_files"):
        spark.read.parquet(f"{sf}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job, _ in CASES:
        assert job(spark, scratch_dir).count() == 0


def test_cube_shuffles_no_repeated_lines(spark, sf):
    plan = dashboards.dashboard_cube(spark, sf)._jdf.queryExecution().executedPlan().toString()
    after_repeating = plan[: plan.index("Generate")]  # the plan begins with its last step
    assert after_repeating.count("Exchange hashpartitioning") == 1


def test_cube_holds_no_names_for_every_subtotal(spark, sf):
    plan = dashboards.dashboard_cube(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    after_repeating = plan[: plan.index("Generate")]
    assert "artist#" not in after_repeating and "track#" not in after_repeating
