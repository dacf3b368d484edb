"""Cleaning jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from chartprep.jobs import steps, warehouse
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (steps.dedup_rows, steps.DEDUP_ROWS_SQL),
    (steps.except_dirty_streams, steps.EXCEPT_DIRTY_STREAMS_SQL),
    (steps.count_dirty_streams, steps.COUNT_DIRTY_STREAMS_SQL),
    (steps.clean_streams_counter, steps.CLEAN_STREAMS_COUNTER_SQL),
    (steps.split_artist_credits, steps.SPLIT_ARTIST_CREDITS_SQL),
    (steps.release_date_from_parts, steps.RELEASE_DATE_FROM_PARTS_SQL),
    (steps.filter_key_mode, steps.FILTER_KEY_MODE_SQL),
    (steps.filter_feature_ranges, steps.FILTER_FEATURE_RANGES_SQL),
    (steps.drop_null_key, steps.DROP_NULL_KEY_SQL),
    (steps.trim_name_columns, steps.TRIM_NAME_COLUMNS_SQL),
    (warehouse.clean_strict_load, warehouse.CLEAN_STRICT_LOAD_SQL),
    (warehouse.clean_lenient_export, warehouse.CLEAN_LENIENT_EXPORT_SQL),
    (warehouse.upsert_redelivered_files, warehouse.UPSERT_REDELIVERED_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck_query(sf, sql))


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[10:12], ids=[c[0].__name__ for c in CASES[:4] + CASES[10:12]])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_query(odd, sql))
