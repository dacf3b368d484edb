"""Streams over the whole table end where the batch statements do."""

from __future__ import annotations

import os

import pytest

from chartprep.jobs import streams, warehouse
from chartprep.streaming import cleaning
from tests.conftest import assert_same_rows, duck_query

CASES = [
    (streams.clean_strict_stream, warehouse.CLEAN_STRICT_LOAD_SQL),
    (streams.clean_lenient_stream, warehouse.CLEAN_LENIENT_EXPORT_SQL),
    (streams.stream_dirty_monitor, streams.STREAM_DIRTY_MONITOR_SQL),
    (streams.stream_violation_counts, streams.STREAM_VIOLATION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_streamed_result_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), duck_query(sf, sql))


def test_stream_reads_a_table_stored_as_a_folder(spark, sf, scratch_dir):
    spark.read.parquet(f"{sf}/raw_tracks.parquet").repartition(3).write.parquet(f"{scratch_dir}/parts/raw_tracks.parquet")
    assert_same_rows(
        streams.stream_dirty_monitor(spark, f"{scratch_dir}/parts"), duck_query(sf, streams.STREAM_DIRTY_MONITOR_SQL)
    )


def test_batches_are_cut_by_size(spark, sf, scratch_dir, monkeypatch):
    spark.read.parquet(f"{sf}/raw_tracks.parquet").repartition(3).write.parquet(f"{scratch_dir}/parts/raw_tracks.parquet")
    for size, batches in ((1, 3), (1 << 30, 1)):
        monkeypatch.setattr(cleaning, "BYTES_PER_BATCH", size)
        monkeypatch.setattr(streams, "new_run_path", lambda *_: f"{scratch_dir}/{size}")
        # copies of a line lie in several of the parts here
        assert_same_rows(streams.clean_strict_stream(spark, f"{scratch_dir}/parts"), duck_query(sf, warehouse.CLEAN_STRICT_LOAD_SQL))
        assert len([f for f in os.listdir(f"{scratch_dir}/{size}/checkpoint/commits") if f.isdigit()]) == batches


@pytest.mark.parametrize("job,sql", CASES[:2], ids=lambda c: getattr(c, "__name__", ""))
def test_only_digests_are_kept_to_find_copies(spark, small, scratch_dir, monkeypatch, job, sql):
    """The table arrives twice, in two batches; what is stored on the way holds no whole lines."""
    for _ in range(2):
        spark.read.parquet(f"{small}/raw_tracks.parquet").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/raw_tracks.parquet")
    stored, store = [], cleaning.cut_lineage
    monkeypatch.setattr(cleaning, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: stored.append(df.columns) or store(df))
    assert_same_rows(job(spark, scratch_dir), duck_query(small, sql))
    assert stored == [["file_id", "digest"]]


def test_lines_without_copies_are_not_shuffled(spark, small, scratch_dir):
    """Lines are told apart by digests; only those that have a copy are moved to meet it."""
    lines = spark.read.parquet(f"{small}/raw_tracks.parquet").distinct().coalesce(1)
    lines.write.parquet(f"{scratch_dir}/lines")
    spark.read.parquet(f"{scratch_dir}/lines").limit(5).write.parquet(f"{scratch_dir}/copies")
    twice = spark.read.parquet(f"{scratch_dir}/lines", f"{scratch_dir}/copies")
    found = cleaning.distinct_lines(twice, f"{scratch_dir}/copied", 0)
    assert sorted(map(repr, found.drop("digest").collect())) == sorted(map(repr, lines.collect()))
    assert spark.read.parquet(f"{scratch_dir}/copied").count() == 5
    alone = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in alone and "Aggregate" not in alone
