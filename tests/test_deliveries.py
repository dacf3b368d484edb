"""Merging deliveries by source file: any order, reruns and re-deliveries give the
table built from each source file's latest delivery."""

from __future__ import annotations

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from chartprep import schema as S

from chartprep.context import read_table
from chartprep.jobs import warehouse
from chartprep.plans import deliveries
from tests.conftest import assert_same_rows, duck_query

EDGE_LINE = {
    "track_name": "Song", "artists_name": "Main", "artist_count": 1, "released_year": 2020,
    "released_month": 1, "released_day": 1, "streams": "2000000", "in_apple_playlists": 1,
    "in_apple_charts": 1, "in_deezer_playlists": "1", "in_deezer_charts": 1, "in_shazam_charts": "1",
    "bpm": 100, "key": "A", "mode": "Minor", **{f: 10 for f in S.RAW_FEATURES},
    "chart_week": dt.date(2023, 1, 2), "file_id": 0,
}


def test_upsert_job_matches_sql(spark, sf, scratch_dir):
    got = warehouse.upsert_redelivered_files(spark, sf, table_path=os.path.join(scratch_dir, "t"), merges=3)
    assert_same_rows(got, duck_query(sf, warehouse.UPSERT_REDELIVERED_FILES_SQL))


def test_merge_order_and_reruns_do_not_matter(spark, sf, scratch_dir):
    raw = read_table(spark, sf, "raw_tracks")
    files = read_table(spark, sf, "export_files").where(F.col("file_format") == "parquet")
    ids = [r.file_id for r in files.orderBy(F.col("landed_at").desc()).collect()]
    path = os.path.join(scratch_dir, "merged")
    # newest deliveries first, one at a time, then everything again
    for fid in ids:
        one = files.where(F.col("file_id") == fid)
        deliveries.merge(spark, path, raw.where(F.col("file_id") == fid), one)
    deliveries.merge(spark, path, raw, files)
    assert_same_rows(deliveries.read_merged(spark, path), duck_query(sf, warehouse.UPSERT_REDELIVERED_FILES_SQL))


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(s, f, dt.datetime(2023, 1, d)) for s, f, d in rows], "source_file string, file_id long, landed_at timestamp"
    )


def _raw(spark, rows):
    base = {**EDGE_LINE}
    return spark.createDataFrame(
        [tuple({**base, **r}[c] for c in S.RAW_COLUMNS) for r in rows], S.RAW_SCHEMA
    )


def _merged_files(spark, path):
    return sorted((r.source_file, r.file_id) for r in deliveries.read_merged(spark, path).collect())


@pytest.mark.parametrize("order", [(1, 2), (2, 1), (1, 2, 1)])
def test_redelivery_without_clean_lines_still_replaces(spark, scratch_dir, order):
    # a.csv: delivery 2 holds only a dirty counter; b.csv: delivery 4 holds no lines at all.
    lines = _raw(spark, [
        {"file_id": 1}, {"file_id": 2, "streams": "n/a"},
        {"file_id": 3}, {"file_id": 5},
    ])
    manifest = _manifest(spark, [("a", 1, 1), ("a", 2, 3), ("b", 3, 1), ("b", 4, 3), ("c", 5, 2)])
    groups = {1: [1, 3, 5], 2: [2, 4]}
    path = os.path.join(scratch_dir, "merged")
    for g in order:
        ids = groups[g]
        deliveries.merge(
            spark, path, lines.where(F.col("file_id").isin(ids)),
            manifest.where(F.col("file_id").isin(ids)),
        )
    assert _merged_files(spark, path) == [("c", 5)]


def test_a_small_redelivery_touches_no_other_file(spark, sf, scratch_dir):
    raw = read_table(spark, sf, "raw_tracks")
    files = read_table(spark, sf, "export_files").where(F.col("file_format") == "parquet")
    deliveries.merge(spark, scratch_dir, raw, files)
    content = lambda: {p: (p.stat().st_mtime_ns, p.read_bytes()) for p in pathlib.Path(scratch_dir).rglob("*.parquet")}
    before = content()
    again = files.orderBy("file_id").limit(1).selectExpr("source_file", "9000L as file_id", "timestamp'2030-01-01' as landed_at")
    deliveries.merge(spark, scratch_dir, _raw(spark, [{"file_id": 9000}]), again)
    assert {p: c for p, c in content().items() if p in before} == before
    replaced = again.first().source_file
    rows = deliveries.read_merged(spark, scratch_dir)
    assert [r.file_id for r in rows.where(F.col("source_file") == replaced).collect()] == [9000]
    # lines whose merge broke off before its deliveries were listed do not count
    rows.write.parquet(f"{scratch_dir}/lines/merge=3")
    assert deliveries.read_merged(spark, scratch_dir).count() == rows.count()
