"""The weekly top-tracks report on hand-built chart lines, against a plain-Python ranking."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from chartprep import schema as S
from chartprep.jobs import reports

WEEK_A = dt.date(2023, 1, 2)
WEEK_B = dt.date(2023, 1, 9)

BASE = {
    "track_name": "Song",
    "artists_name": "Main, Guest",
    "artist_count": 2,
    "released_year": 2020,
    "released_month": 2,
    "released_day": 1,
    "streams": "1000000",
    "in_apple_playlists": 1,
    "in_apple_charts": 2,
    "in_deezer_playlists": "3",
    "in_deezer_charts": 3,
    "in_shazam_charts": None,
    "bpm": 120,
    "key": "C#",
    "mode": "Major",
    **{f: 50 for f in S.RAW_FEATURES},
    "chart_week": WEEK_A,
    "file_id": 1,
}


def _lines():
    out = []
    # A hot week: 40 tracks over two market files, so sums run across files.
    for i in range(40):
        for file_id in (1, 2):
            out.append({"track_name": f"T{i:02d}", "artists_name": f"A{i % 7}",
                        "streams": str(1_000_000 * (i % 13 + 1) + 10_000 * file_id), "file_id": file_id})
    # Equal sums: ties broken by title, a NULL title first.
    for name in ("Tie b", "Tie a", None):
        out.append({"track_name": name, "artists_name": "Same", "streams": "90000000", "file_id": 3})
    # Same title under two main artists stays two tracks; padding merges after trim.
    out.append({"track_name": "Twin", "artists_name": "X", "streams": "50000000", "file_id": 1})
    out.append({"track_name": "Twin", "artists_name": "Y, Z", "streams": "50000000", "file_id": 1})
    out.append({"track_name": "  Twin", "artists_name": "X", "streams": "50000000", "file_id": 2})
    # Lines the strict cleaning drops never count.
    out.append({"track_name": "Gone", "streams": "999999999", "key": "Db"})
    out.append({"track_name": "Dirty", "streams": "9,999,999"})
    # A small week with fewer tracks than k.
    out.append({"track_name": "Only", "chart_week": WEEK_B, "file_id": 4})
    out.append({"track_name": "Only", "chart_week": WEEK_B, "file_id": 5, "streams": "2000000"})
    return [{**BASE, **c} for c in out]


def _expected(lines, k):
    """Rank by summed streams in millions per (week, title, main artist), in Python."""
    kept = []
    seen = set()
    for r in lines:
        if any(ch not in "0123456789" for ch in r["streams"]) or r["key"] == "Db":
            continue
        row = {**r, "track_name": r["track_name"].strip(" ") if r["track_name"] else None}
        key = tuple(row[c] for c in S.RAW_COLUMNS)
        if key in seen:
            continue
        seen.add(key)
        kept.append(row)
    sums = defaultdict(lambda: [0.0, 0])
    for r in kept:
        millions = round(int(r["streams"]) / 1e6 + 1e-12, 2)
        s = sums[(r["chart_week"], r["track_name"], r["artists_name"].split(",")[0])]
        s[0] += millions
        s[1] += 1
    out = []
    for week in sorted({w for w, _, _ in sums}):
        group = [(round(v[0], 2), t, a, v[1]) for (w, t, a), v in sums.items() if w == week]
        group.sort(key=lambda g: (-g[0], g[1] is not None, g[1] or "", g[2]))
        out += [(week, i + 1, t, a, v, n) for i, (v, t, a, n) in enumerate(group[:k])]
    return out


def _write(spark, scratch_dir, lines):
    data = [tuple(r[c] for c in S.RAW_COLUMNS) for r in lines]
    # Several files, so the ranking's partial limit runs in several tasks.
    spark.createDataFrame(data, S.RAW_SCHEMA).repartition(6).write.parquet(
        os.path.join(scratch_dir, "raw_tracks.parquet")
    )
    return scratch_dir


def test_top_tracks_match_plain_python(spark, scratch_dir):
    lines = _lines()
    folder = _write(spark, scratch_dir, lines)
    for k in (3, 10):
        got = sorted(tuple(r) for r in reports.top_tracks_per_week(spark, folder, k=k).collect())
        got = sorted(got, key=lambda r: (r[0], r[1]))
        assert got == _expected(lines, k)


def test_top_tracks_ties_and_small_weeks(spark, scratch_dir):
    folder = _write(spark, scratch_dir, _lines())
    rows = reports.top_tracks_per_week(spark, folder, k=3).orderBy("chart_week", "rank").collect()
    week_a = [(r.track_name, r.main_artist) for r in rows if r.chart_week == WEEK_A]
    assert week_a == [("Twin", "X"), (None, "Same"), ("Tie a", "Same")]
    twin = [r for r in rows if r.track_name == "Twin"][0]
    assert (twin.streams_in_millions, twin.chart_lines) == (100.0, 2)
    week_b = [(r.rank, r.track_name, r.streams_in_millions, r.chart_lines) for r in rows if r.chart_week == WEEK_B]
    assert week_b == [(1, "Only", 3.0, 2)]


def test_top_tracks_limit_runs_before_the_week_shuffle(spark, sf):
    plan = reports.top_tracks_per_week(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
