"""Profiles checked by brute force: every stage table built in DuckDB, NULLs counted
in Python."""

from __future__ import annotations

from collections import Counter

from chartprep import schema as S
from chartprep.jobs import audits, profiles, warehouse
from chartprep.operators import cleaning as C
from chartprep.operators import profiling as P
from chartprep.operators.rules import rules_from_table
from chartprep.jobs.sql_fragments import DIRTY, LENIENT_CTE, LENIENT_SELECT, MILLIONS, RAW_COLS
from tests.conftest import duck_query, rows_of

_NO_STREAMS = RAW_COLS.replace(" streams,", "")
_PLATFORM = set(S.PLATFORM_COLUMNS)

STAGE_SQL = {
    "raw": "SELECT * FROM raw_tracks",
    "deduplicated": f"SELECT DISTINCT {RAW_COLS} FROM raw_tracks",
    "clean_counter": f"SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}",
    "nonzero_streams": f"""SELECT * REPLACE (trim(track_name, ' ') AS track_name, trim(artists_name, ' ') AS artists_name)
        FROM (SELECT {_NO_STREAMS}, {MILLIONS} AS streams_in_millions
              FROM (SELECT DISTINCT {RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}))
        WHERE streams_in_millions <> 0""",
    "final": f"WITH {LENIENT_CTE} SELECT {LENIENT_SELECT} FROM lenient",
}


def _counts(folder):
    out = {}
    for stage, sql in STAGE_SQL.items():
        res = duck_query(folder, sql)
        for i, c in enumerate(res.columns):
            out[(stage, c)] = (sum(1 for r in res.rows if r[i] is None), len(res.rows))
    nz = duck_query(folder, STAGE_SQL["nonzero_streams"])
    keep = [i for i, c in enumerate(nz.columns) if c not in _PLATFORM]
    key = nz.columns.index("key")
    rows = [r for r in nz.rows if r[key] is not None]
    for i in keep:
        out[("key_present", nz.columns[i])] = (sum(1 for r in rows if r[i] is None), len(rows))
    return out


def test_null_profile_by_stage(spark, sf, odd):
    for folder in (sf, odd):
        got = {(r.stage, r.column_name): (r.nulls, r.rows) for r in profiles.null_profile_by_stage(spark, folder).collect()}
        assert got == _counts(folder)


def test_profile_table_shape(spark, sf):
    got = profiles.profile_table_shape(spark, sf).collect()
    assert [r.column_name for r in sorted(got)] == S.RAW_COLUMNS
    assert {r.data_type for r in got} == {"string", "int", "bigint", "date"}
    (n,) = duck_query(sf, "SELECT count(*) FROM raw_tracks").rows[0]
    assert {(r.row_count, r.column_count) for r in got} == {(n, 24)}


def test_rules_driven_audit_matches_fixed_rules(spark, sf, odd):
    for folder in (sf, odd):
        rules = {r.rule_id: r for r in rules_from_table(spark.read.parquet(f"{folder}/feature_rules.parquet"))}
        got = {r.rule_id: r.violations for r in audits.rules_driven_audit(spark, folder).collect()}
        assert set(got) == set(rules)
        lenient = duck_query(folder, f"WITH {LENIENT_CTE} SELECT {LENIENT_SELECT} FROM lenient")
        for rid, rule in rules.items():
            i = lenient.columns.index(rule.column)
            vals = [r[i] for r in lenient.rows]
            if rule.kind == "not_null":
                want = sum(v is None for v in vals)
            elif rule.kind == "allowed":
                want = sum(v is not None and v not in rule.values for v in vals)
            else:
                want = sum(
                    v is not None and ((rule.low is not None and v < rule.low) or (rule.high is not None and v > rule.high))
                    for v in vals
                )
            assert got[rid] == want, (rid, got[rid], want)


def test_preview_shows_rows_of_the_lenient_table(spark, sf):
    table = Counter(rows_of(duck_query(sf, warehouse.CLEAN_LENIENT_EXPORT_SQL).rows))
    shown = Counter(rows_of(profiles.preview_rows(spark, sf, 7).collect()))
    assert shown.total() == 7 and shown <= table
    first = [r.track_name for r in profiles.preview_rows(spark, sf, 3, ["track_name"]).collect()]
    assert first == [r.track_name for r in profiles.preview_rows(spark, sf, 7, ["track_name"]).collect()][:3]


ODD_ROWS = [("a", 1, None), ("a", 1, None), ("b", None, 2.5), (None, None, None), (None, None, None), (" 7", 3, 0.0), (" 7", 3, -0.0), ("é", 3, float("nan"))]


def test_few_copies_give_the_same_distinct_rows(spark, monkeypatch):
    rows = spark.createDataFrame(ODD_ROWS, "t string, n int, x double")
    expected = Counter(map(str, C.dedup_rows(rows).collect()))
    for most in (100, 0):
        monkeypatch.setattr(C, "MOST_BROADCAST", most)
        assert Counter(map(str, C.dedup_rows(rows, few_copies=True).collect())) == expected
    assert C.dedup_rows(rows.limit(0), few_copies=True).isEmpty()


def test_summary_of_odd_rows(spark):
    rows = spark.createDataFrame(ODD_ROWS, "t string, n int, x double")
    got = {r.column_name: r for r in P.summary(C.dedup_rows(rows, few_copies=True)).collect()}
    assert tuple(got["t"]) == ("t", 4, 7.0, None, " 7", 7.0, 7.0, 7.0, "é")
    assert (got["n"]["count"], got["n"]["min"], got["n"]["max"]) == (3, "1", "3")
    assert P.summary(rows.limit(0)).isEmpty()
    assert P.summary(rows.filter("t is null")).isEmpty()


def test_rows_without_copies_are_not_shuffled(spark):
    rows = spark.range(100).selectExpr("id", "string(id) name")
    plan = C.dedup_rows(rows, few_copies=True)._jdf.queryExecution().executedPlan().toString()
    alone = plan[: plan.index("HashAggregate")]  # only rows with copies are aggregated
    assert "LeftAnti" in alone and "hashpartitioning" not in alone
