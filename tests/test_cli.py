"""The command line runs jobs in the current session."""

from __future__ import annotations

import os
import uuid

from chartprep.__main__ import main
from chartprep.plans.cleanings import clean_strict


def test_report_to_table(spark, small):
    name = f"funnel_{uuid.uuid4().hex[:8]}"
    assert main(["report", "cleaning-funnel", "--tables", small, "--table", name]) == 0
    assert [r.rows for r in spark.table(name).orderBy("stage_order").collect()][0] > 0


def test_strict_load_and_view(spark, small):
    table = f"chart_warehouse.strict_{uuid.uuid4().hex[:8]}"
    view = f"v_{uuid.uuid4().hex[:8]}"
    assert main(["strict-load", "--tables", small, "--table", table]) == 0
    assert main(["view", "--view", view, "--table", table, "--columns", "track_name", "main_artist"]) == 0
    assert spark.table(view).columns == ["track_name", "main_artist"]
    assert spark.table(view).count() == spark.table(table).count()


def test_export_then_load(spark, small, scratch_dir):
    csv = os.path.join(scratch_dir, "export")
    assert main(["lenient-export", "--tables", small, "--csv", csv]) == 0
    db = f"reports_{uuid.uuid4().hex[:8]}"
    assert main(["load-csv", "--csv", csv, "--database", db, "--table", "tracks"]) == 0
    assert spark.table(f"{db}.tracks").count() > 0


def test_strict_load_of_publisher_csv_to_any_sink(spark, small, scratch_dir):
    raw = spark.read.parquet(f"{small}/raw_tracks.parquet").filter("track_name not like '%\\n%'")
    theirs = {"artists_name": "artist(s)_name", **{c: c.removesuffix("_pct") + "_%" for c in raw.columns if c.endswith("_pct")}}
    source, sink = os.path.join(scratch_dir, "publisher"), os.path.join(scratch_dir, "sink")
    sent = raw.select(*[raw[c].alias(theirs.get(c, c)) for c in reversed(raw.columns)])
    sent.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(source)
    for _ in range(2):  # a rerun replaces what the sink holds
        assert main(["strict-load", "--csv", source, "--format", "orc", "--option", f"path={sink}"]) == 0
    saved, want = spark.read.orc(sink), clean_strict(raw)
    assert saved.count() > 0 and saved.exceptAll(want).isEmpty() and want.exceptAll(saved).isEmpty()
