"""CSV line checks and parsing against Python's csv module on the same bytes, plus
hand-written lines with the dirt the landing zone sees.

Every line below is made up for the tests.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import read_table
from chartprep.jobs import landing, warehouse
from chartprep.sources import landed_csv as L
from tests.conftest import assert_same_rows, duck_query


def _expected(folder):
    """Brute force over export_lines: decode, split lines, parse with the csv module."""
    import duckdb

    rows = duckdb.sql(
        f"SELECT file_id, line_no, line FROM read_parquet('{folder}/export_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    good, bad, report, enc = [], [], {}, defaultdict(lambda: [0, 0, None])
    for file_id, line_no, line in rows:
        line = bytes(line)
        e = enc[file_id]
        e[0] += 1
        try:
            line.decode("utf-8")
        except UnicodeDecodeError:
            e[1] += 1
            e[2] = line_no if e[2] is None else min(e[2], line_no)
        blank = line in (b"\n", b"\r\n")
        r = report.setdefault(file_id, [False, False, False, 0, 0])
        text = line.decode("utf-8", "replace")
        text = text[:-1] if text.endswith("\n") else text
        text = text[:-1] if text.endswith("\r") else text
        if line_no == 1:
            r[0] = line.startswith(b"\xef\xbb\xbf")
            r[1] = line.endswith(b"\r\n")
            r[2] = text.lstrip("﻿") == ",".join(S.EXPORT_COLUMNS)
            continue
        if blank:
            r[4] += 1
            continue
        r[3] += 1
        if text.count('"') % 2:
            quoted, count = False, 1
            for ch in text:
                if ch == '"':
                    quoted = not quoted
                elif ch == "," and not quoted:
                    count += 1
            bad.append((file_id, line_no, text, count, "unclosed_quote"))
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) != len(S.EXPORT_FIELDS):
            bad.append((file_id, line_no, text, len(fields), "field_count"))
            continue
        good.append((file_id, line_no, [f if f != "" else None for f in fields]))
    return good, bad, report, enc


@pytest.fixture(scope="module")
def expected(sf):
    return _expected(sf)


def test_malformed_lines_match_brute_force(spark, sf, expected):
    _, bad, _, _ = expected
    got = L.malformed_lines(L.parse_lines(L.lines_from_table(read_table(spark, sf, "export_lines"))))
    assert sorted(tuple(r) for r in got.collect()) == sorted(bad)


def test_typed_rows_match_csv_module(spark, sf, expected):
    good, _, _, _ = expected
    got = landing.csv_exports_ingest(spark, sf)
    assert got.columns == S.RAW_COLUMNS
    strings = [n for n, t in S.EXPORT_FIELDS if t.simpleString() == "string"]
    text = {tuple(r[c] for c in strings) + (r.file_id,) for r in got.collect()}
    idx = [S.EXPORT_COLUMNS.index(c) for c in strings]
    want = {tuple(f[i] for i in idx) + (fid,) for fid, _, f in good}
    assert got.count() == len(good)
    assert text == want


def _as(value, kind):
    """A field as its column's type; None where it is none."""
    try:
        return None if value is None else {"string": str, "int": int, "date": date.fromisoformat}[kind](value)
    except ValueError:
        return None


def test_strict_load_of_csv_lines_matches_sql(spark, sf, expected, scratch_dir):
    good, _, _, _ = expected
    kinds = [t.simpleString() for _, t in S.EXPORT_FIELDS]
    rows = [[*map(_as, fields, kinds), file_id] for file_id, _, fields in good]
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "date": pa.date32()}
    columns = [pa.array(column, types[kind]) for column, kind in zip(zip(*rows), [*kinds, "bigint"])]
    pq.write_table(pa.table(columns, names=S.RAW_COLUMNS), f"{scratch_dir}/raw_tracks.parquet")
    want = duck_query(scratch_dir, warehouse.CLEAN_STRICT_LOAD_SQL)
    assert want.rows
    assert_same_rows(landing.csv_clean_strict_load(spark, sf), want)


def test_quarantine_table_holds_the_malformed_lines(spark, sf, expected):
    _, bad, _, _ = expected
    landing.csv_malformed_quarantine(spark, sf, table="quarantine_under_test")
    assert sorted(tuple(r) for r in spark.table("quarantine_under_test").collect()) == sorted(bad)


def test_format_report_matches_brute_force(spark, sf, expected):
    _, _, report, _ = expected
    got = {r.file_id: [r.has_bom, r.crlf, r.header_ok, r.data_lines, r.blank_lines]
           for r in landing.csv_file_format_report(spark, sf).collect()}
    assert got == report


def test_encoding_report_matches_python_decoder(spark, sf, expected):
    _, _, _, enc = expected
    got = {r.file_id: [r.lines, r.bad_utf8_lines, r.first_bad_line]
           for r in landing.encoding_errors_by_file(spark, sf).collect()}
    assert got == {k: list(v) for k, v in enc.items()}


def _lines(spark, *lines: bytes):
    data = [(7, i + 1, b) for i, b in enumerate(lines)]
    return spark.createDataFrame(data, "file_id long, line_no long, line binary")


HEADER = (",".join(S.EXPORT_COLUMNS) + "\r\n").encode()


def test_hand_written_lines(spark):
    ok = b'"x ""y"", z",A,1,2020,1,2,5000000,1,2,"1,021",3,,120,C,Major,1,2,3,4,5,6,7,2023-01-02\r\n'
    spaced = b' p ,A,1,2020,1,2,5000000,1,2,3,3,4,120,C,Major,1,2,3,4,5,6,7,2023-01-02\r\n'
    latin = b'caf\xe9,A,1,2020,1,2,5000000,1,2,3,3,4,120,C,Major,1,2,3,4,5,6,7,2023-01-02\r\n'
    badint = b'q,A,1x,2020,1,2,5000000,1,2,3,3,4,120,C,Major,1,2,3,4,5,6,7,not-a-date\r\n'
    short = b"a,b,c\r\n"
    open_quote = b'"a,b\r\n'
    lines = _lines(spark, b"\xef\xbb\xbf" + HEADER, ok, b"\r\n", spaced, latin, badint, short, open_quote)
    parsed = L.parse_lines(L.lines_from_table(lines))
    rows = {r.line_no: r for r in parsed.select("line_no", "fields").collect()}
    typed = sorted(L.typed_rows(parsed).collect(), key=lambda r: r.track_name)
    assert [r.track_name for r in typed] == [" p ", "caf�", "q", 'x "y", z']
    first = [r for r in typed if r.track_name.startswith("x")][0]
    assert first.in_deezer_playlists == "1,021" and first.in_shazam_charts is None
    bad = [r for r in typed if r.track_name == "q"][0]
    assert bad.artist_count is None and bad.chart_week is None
    quarantined = {r.line_no: (r.field_count, r.reason) for r in L.malformed_lines(parsed).collect()}
    assert quarantined == {7: (3, "field_count"), 8: (1, "unclosed_quote")}
    assert 3 not in rows
    report = L.format_report(lines).collect()[0]
    assert (report.has_bom, report.crlf, report.header_ok, report.data_lines, report.blank_lines) == (
        True, True, True, 6, 1)


# Made-up field values: commas, quotes, spaces and non-ASCII text in any mix.
field = st.text(alphabet=st.sampled_from(["a", "b", " ", ",", '"', "'", "\t", "é", "€", "사"]), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=8))
def test_fields_round_trip_through_csv_writer(spark, records):
    lines = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, text string")
    fields, count, open_quote = L.split_fields(F.col("text"))
    got = {r.i: (list(r.f), r.n, r.o) for r in df.select("i", fields.alias("f"), count.alias("n"), open_quote.alias("o")).collect()}
    for i, rec in enumerate(records):
        want = [v if v != "" else None for v in rec]
        if rec == [""]:
            want = [None]
        assert got[i] == (want, len(rec), False), (lines[i], got[i], want)
