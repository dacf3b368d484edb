"""Loads of publishers' files, the comparison of formats and the mood clusters, against plain Python."""

from __future__ import annotations

import csv
import uuid
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.__main__ import main
from chartprep.jobs import landing
from chartprep.plans.cleanings import clean_strict
from chartprep.sources import landed_csv as L
from chartprep.sources.csv_files import PUBLISHER_NAMES
from tests.conftest import rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf, odd):
    return {"sf0.01": sf, "odd": odd}[request.param]


def _parsed(lines):
    """Rows (delivery_id, then the export's columns as text) read with Python's csv module."""
    files = defaultdict(dict)
    for r in lines.collect():
        files[r.delivery_id][r.line_no] = bytes(r.line).decode("utf-8", "replace").rstrip("\n").removesuffix("\r")
    for delivery, by_no in files.items():
        header = [PUBLISHER_NAMES.get(n, n) for n in by_no.pop(1).removeprefix("﻿").split(",")]
        for text in by_no.values():
            if text and text.count('"') % 2 == 0:
                fields = next(csv.reader([text]))
                if len(fields) == len(header):
                    named = dict(zip(header, fields))
                    yield (delivery, *(named[c] or None for c in S.EXPORT_COLUMNS))


def _as_raw(spark, rows):
    text = spark.createDataFrame(rows, ", ".join(["file_id long", *(f"`{c}` string" for c in S.EXPORT_COLUMNS)]))
    return text.select(*[text[f.name].try_cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA])


def test_publisher_files_load_strictly(spark, folder):
    rows = list(_parsed(spark.read.parquet(f"{folder}/paired_lines.parquet")))
    want = rows_of(clean_strict(_as_raw(spark, rows)).collect())
    for _ in range(2):  # a rerun replaces the sink
        assert want and rows_of(landing.publisher_csv_strict_load(spark, folder).collect()) == want


def test_formats_compared_as_multisets(spark, folder):
    typed = spark.read.parquet(f"{folder}/paired_tracks.parquet")
    lines = spark.read.parquet(f"{folder}/paired_lines.parquet")
    plain = lambda r: (r["delivery_id"], *(r[c] if r[c] != "" else None for c in S.EXPORT_COLUMNS))
    text = _as_raw(spark, list(_parsed(lines))).withColumnRenamed("file_id", "delivery_id")
    a, b = Counter(map(plain, text.collect())), Counter(map(plain, typed.collect()))
    both = {r[0] for r in lines.select("delivery_id").collect()} & {r[0] for r in b}
    want = [(r[0], side, n, *r[1:]) for side, more in (("csv", a - b), ("typed", b - a)) for r, n in more.items() if r[0] in both]
    assert want and rows_of(landing.csv_vs_typed_consistency(spark, folder).collect()) == rows_of(want)


def test_landing_zone_takes_latest_matching_deliveries(spark, sf, scratch_dir):
    folder = scratch_dir  # with two declared counts changed for the test, of a typed and a text file
    for name in ("raw_tracks", "export_lines", "export_files"):
        table = spark.read.parquet(f"{sf}/{name}.parquet")
        if name == "export_files":
            changed = table.groupBy("file_format").agg(F.max("file_id").alias("file_id")).drop("file_format")
            changed = table.join(changed, "file_id").withColumn("declared_rows", F.lit(1).cast("long"))
            table = table.join(changed, "file_id", "left_anti").unionByName(changed)
        table.write.parquet(f"{folder}/{name}.parquet")
    files = spark.read.parquet(f"{folder}/export_files.parquet").collect()
    latest = {f.source_file: f for f in sorted(files, key=lambda f: (f.landed_at, f.file_id))}
    status = {r.file_id: r.status for r in landing.manifest_reconciliation(spark, folder).collect()}
    chosen = {k: f for k, f in latest.items() if status[f.file_id] != "mismatch"}
    assert len(chosen) < len(latest) < len(files)
    of = lambda kind: [f.file_id for f in chosen.values() if f.file_format == kind]
    assert of("parquet") and of("csv")
    typed = spark.read.parquet(f"{folder}/raw_tracks.parquet").filter(F.col("file_id").isin(of("parquet")))
    text = landing.csv_exports_ingest(spark, folder)
    want = clean_strict(typed.union(text.filter(text.file_id.isin(of("csv")))))
    paths = {f.file_id: f.source_file for f in chosen.values()}
    got = landing.landing_zone_load(spark, folder)
    assert rows_of(got.drop("source_file").collect()) == rows_of(want.collect())
    assert all(paths[r.file_id] == r.source_file for r in got.select("file_id", "source_file").distinct().collect())


def test_a_field_may_hold_separator_characters(spark):
    text = 'a\x00b,"c\x01m,\x01b\x00",\x01'  # made up: control characters inside fields
    fields, count, _ = L.split_fields(F.col("text"))
    row = spark.createDataFrame([(text,)], "text string").select(fields.alias("f"), count.alias("n")).first()
    assert row.f == ["a\x00b", "c\x01m,\x01b\x00", "\x01"] and row.n == 3


def test_text_files_in_parts_keep_line_numbers(spark, scratch_dir):
    for name, order in (("delivery=7.csv", 1), ("delivery=8.csv", -1)):  # made-up lines, columns in two orders
        header = ["artist(s)_name" if c == "artists_name" else c for c in S.EXPORT_COLUMNS][::order]
        body = [",".join([f"T{n}", *[""] * 22][::order]) for n in range(2000)]
        body[1500] = "broken"
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            f.write("\r\n".join([",".join(header), *body]) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        parsed, further = L.parse_named_lines(*L.lines_from_text(spark, scratch_dir))
        assert further == []
        assert sorted(r[:2] for r in L.malformed_lines(parsed).collect()) == [(7, 1502), (8, 1502)]
        names = Counter(r[0] for r in L.typed_rows(parsed).select("track_name").collect())
        assert names == {f"T{n}": 2 for n in range(2000) if n != 1500}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_incremental_load_from_the_command_line(spark, small, scratch_dir):
    raw = spark.read.parquet(f"{small}/raw_tracks.parquet")
    raw.repartition(1).write.parquet(f"{scratch_dir}/landing")
    for _ in range(2):
        assert main(["incremental-load", "--landing", f"{scratch_dir}/landing", "--path", f"{scratch_dir}/t", "--checkpoint", f"{scratch_dir}/c"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/t").count() == clean_strict(raw).count()


def test_further_columns_reach_the_sink(spark, scratch_dir):
    line = ["T", "A, B", "2", "2020", "1", "2", "5000000", *"11111", "100", "C", "Major", *["50"] * 7, "2023-01-02"]
    odd = {"in_spotify_playlists": ["7", "8", "8"], "Main_Artist": ["x", "x", "x"], "a.b `c`, %": [" p ", "", ""], "": ["1", "1", "1"]}
    files = {"delivery=1.csv": odd, "delivery=2.csv": {"in_spotify_charts": ["3", "4", "4"]}}  # made up for this test
    for name, more in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as f:
            rows = [S.EXPORT_COLUMNS + list(more), *(line + [v[n] for v in more.values()] for n in range(3)), line]
            csv.writer(f).writerows(rows)
    out = f"{scratch_dir}/out"
    assert main(["strict-load", "--csv", f"{scratch_dir}/delivery=*", "--format", "parquet", "--option", f"path={out}"]) == 0
    found = spark.read.parquet(out)
    names = ["in_spotify_charts", "in_spotify_playlists", "Main_Artist_as_sent", "a.b `c`, %", "column_27"]
    assert found.columns[-5:] == names and len(found.columns) == 23
    rows = sorted((r[13], *r[-5:]) for r in found.fillna("-", names[:1] + names[1:3] + names[4:]).collect())
    assert rows == [(1, "-", "7", "x", " p ", "1"), (1, "-", "8", "x", None, "1"), (2, "3", "-", "-", None, "-"), (2, "4", "-", "-", None, "-")]


def _mean_ranks(x):
    return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])
