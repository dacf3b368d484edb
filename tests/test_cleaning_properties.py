"""Both cleanings against a plain-Python version of their rules, on random small tables.

The rows are made up by Hypothesis from small pools of values, including copies,
padding variants, dirty counters, impossible dates and out-of-domain keys.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chartprep import schema as S
from chartprep.plans.cleanings import STRICT_COLUMNS, clean_lenient, clean_strict

NAMES = ["Song", " Song", "Song ", "\tSong", None, ""]
CREDITS = ["A", "A, B", "A,", ",B", "A,B, C", " A ", None, ""]
STREAMS = ["5000", "4999", "100004999", "123456789", "0", "", None, "n/a", "1e7", " 7", "1,000", "-5"]
KEYS = ["C", "C#", "Db", "c#", "B", None, ""]
MODES = ["Major", "Minor", "major", "Minor ", None]
FEATURES = [-1, 0, 50, 100, 101, None]
YEARS = [2020, 2021, 21, None]
MONTHS = [2, 13, None]
DAYS = [29, 30, 0, None]

row = st.fixed_dictionaries(
    {
        "track_name": st.sampled_from(NAMES),
        "artists_name": st.sampled_from(CREDITS),
        "artist_count": st.sampled_from([1, 2]),
        "released_year": st.sampled_from(YEARS),
        "released_month": st.sampled_from(MONTHS),
        "released_day": st.sampled_from(DAYS),
        "streams": st.sampled_from(STREAMS),
        "in_apple_playlists": st.sampled_from([1, 2]),
        "in_apple_charts": st.just(0),
        "in_deezer_playlists": st.sampled_from(["1,021", None]),
        "in_deezer_charts": st.just(0),
        "in_shazam_charts": st.sampled_from(["5", None]),
        "bpm": st.sampled_from([120, None]),
        "key": st.sampled_from(KEYS),
        "mode": st.sampled_from(MODES),
        **{f: st.sampled_from(FEATURES) for f in S.RAW_FEATURES},
        "chart_week": st.just(dt.date(2023, 1, 2)),
        "file_id": st.sampled_from([1, 2]),
    }
)
tables = st.lists(row, min_size=1, max_size=6).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), min_size=len(rows), max_size=3 * len(rows))
)


def _millions(s):
    if s is None or s == "":
        return None
    x = int(np.float32(s))
    return math.floor((x + 5000) / 10000) / 100


def _date(y, m, d):
    if None in (y, m, d) or not 1000 <= y <= 9999:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _split(c):
    if c is None:
        return None, "-"
    head, sep, tail = c.partition(",")
    return head, tail if sep else "-"


def _dirty(s):
    return s is not None and any(ch not in "0123456789" for ch in s)


def _clean(rows, strict):
    rows = {tuple(r[c] for c in S.RAW_COLUMNS) for r in rows}
    rows = [dict(zip(S.RAW_COLUMNS, r)) for r in rows]
    if strict:
        rows = [{**r, "track_name": None if r["track_name"] is None else r["track_name"].strip(" "),
                 "artists_name": None if r["artists_name"] is None else r["artists_name"].strip(" ")} for r in rows]
    rows = {tuple(r[c] for c in S.RAW_COLUMNS) for r in [r for r in rows if not _dirty(r["streams"])]}
    out = []
    for t in rows:
        r = dict(zip(S.RAW_COLUMNS, t))
        m = _millions(r["streams"])
        if not m or r["key"] is None:
            continue
        if strict:
            if r["key"] not in S.PITCH_CLASSES or r["mode"] not in S.MODES:
                continue
            if any(r[f] is None or not 0 <= r[f] <= 100 for f in S.RAW_FEATURES):
                continue
        name = r["track_name"] if strict or r["track_name"] is None else r["track_name"].strip(" ")
        credit = r["artists_name"] if strict or r["artists_name"] is None else r["artists_name"].strip(" ")
        main, feat = _split(credit)
        cleaned = {
            "track_name": name, "artist_count": r["artist_count"], "bpm": r["bpm"], "key": r["key"],
            "mode": r["mode"], **{f: r[f + "_pct"] for f in S.FEATURES}, "chart_week": r["chart_week"],
            "file_id": r["file_id"], "main_artist": main, "featuring_artists": feat,
            "streams_in_millions": m,
            "released_date": _date(r["released_year"], r["released_month"], r["released_day"]),
        }
        out.append(tuple(cleaned[c] for c in STRICT_COLUMNS))
    return Counter(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_cleanings_match_python_rules(spark, rows):
    df = spark.createDataFrame([tuple(r[c] for c in S.RAW_COLUMNS) for r in rows], S.RAW_SCHEMA)
    strict = Counter(tuple(r) for r in clean_strict(df).select(*STRICT_COLUMNS).collect())
    lenient = Counter(tuple(r) for r in clean_lenient(df).select(*STRICT_COLUMNS).collect())
    assert strict == _clean(rows, strict=True)
    assert lenient == _clean(rows, strict=False)
    assert not strict - lenient
