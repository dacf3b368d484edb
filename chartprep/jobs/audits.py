"""Audits and data-quality reports over chart lines: which rules break, where rows are
lost, and which raw values need fixing at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import read_table, state_path
from chartprep.functions import (
    counter_in_units,
    is_dirty_counter_strict,
    is_valid_date_parts,
    trim_spaces,
)
from chartprep.jobs.sql_fragments import (
    DIRTY,
    KEY_OK,
    LENIENT_CTE,
    LENIENT_SELECT,
    MILLIONS,
    MODE_OK,
    RANGES_OK,
    RAW_COLS,
    STRICT_CTE,
    STRICT_SELECT,
    TRIMMED_RAW_COLS,
)
from chartprep.operators import cleaning as C
from chartprep.operators import rules as R
from chartprep.plans.cleanings import STRICT_COLUMNS, clean_lenient, lenient_from_distinct, strict_rules
from chartprep.sources import sinks


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tracks")


def _lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lenient(_raw(spark, tables_dir))


def audit_key_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows whose key or mode lies outside its domain, once per broken column;
    nothing is removed and NULLs are not reported."""
    return R.audit_rows(
        _lenient(spark, tables_dir), [R.key_rule(), R.mode_rule()], "violated_column", "bad_value"
    )


_LENIENT_L = ", ".join("l." + c.strip() for c in LENIENT_SELECT.split(","))

AUDIT_KEY_MODE_SQL = f"""
WITH {LENIENT_CTE}
SELECT 'key' AS violated_column, "key" AS bad_value, {_LENIENT_L} FROM lenient l WHERE "key" IS NOT NULL AND NOT {KEY_OK}
UNION ALL
SELECT 'mode' AS violated_column, "mode" AS bad_value, {_LENIENT_L} FROM lenient l WHERE "mode" IS NOT NULL AND NOT {MODE_OK}
"""


def audit_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows with an audio feature outside 0..100, once per broken feature."""
    return R.audit_rows(_lenient(spark, tables_dir), R.feature_rules(), "feature", "bad_value", "int")


AUDIT_FEATURE_RANGES_SQL = f"WITH {LENIENT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {f} AS bad_value, {_LENIENT_L} FROM lenient l "
    f"WHERE {f} IS NOT NULL AND NOT ({f} BETWEEN 0 AND 100)"
    for f in S.FEATURES
)


def violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule column: lenient rows breaking the rule, and NULLs reported apart."""
    df = _lenient(spark, tables_dir)
    rules = [R.key_rule(), R.mode_rule(), *R.feature_rules()]
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.breaks()).alias(f"v{i}"), F.count_if(F.col(r.column).isNull()).alias(f"n{i}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.col(f"v{i}").alias("violations"),
                F.col(f"n{i}").alias("nulls"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


VIOLATION_COUNTS_SQL = f"WITH {LENIENT_CTE}\n" + "\nUNION ALL\n".join(
    [
        f"SELECT 'key' AS column_name, count(*) FILTER (WHERE \"key\" IS NOT NULL AND NOT {KEY_OK})::BIGINT AS violations, "
        f"count(*) FILTER (WHERE \"key\" IS NULL)::BIGINT AS nulls FROM lenient",
        f"SELECT 'mode', count(*) FILTER (WHERE \"mode\" IS NOT NULL AND NOT {MODE_OK})::BIGINT, "
        f"count(*) FILTER (WHERE \"mode\" IS NULL)::BIGINT FROM lenient",
    ]
    + [
        f"SELECT '{f}', count(*) FILTER (WHERE {f} IS NOT NULL AND NOT ({f} BETWEEN 0 AND 100))::BIGINT, "
        f"count(*) FILTER (WHERE {f} IS NULL)::BIGINT FROM lenient"
        for f in S.FEATURES
    ]
)


def rules_driven_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule of the rules table, the lenient rows breaking it, zeros included."""
    rules = R.rules_from_table(read_table(spark, tables_dir, "feature_rules"))
    df = _lenient(spark, tables_dir)
    if not rules:
        return spark.createDataFrame([], "rule_id bigint, column_name string, rule_kind string, violations bigint")
    aggs = [F.count_if(r.breaks()).alias(f"v{i}") for i, r in enumerate(rules)]
    rows = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.kind).alias("rule_kind"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def rules_driven_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows that pass every rule held in the rules table."""
    rules = R.rules_from_table(read_table(spark, tables_dir, "feature_rules"))
    return R.enforce(_lenient(spark, tables_dir), rules)


def key_mode_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct key and mode spelling with its row count and whether it is valid."""
    raw = _raw(spark, tables_dir)
    pairs = F.explode(
        F.array(
            F.struct(F.lit("key").alias("column_name"), F.col("key").alias("value")),
            F.struct(F.lit("mode").alias("column_name"), F.col("mode").alias("value")),
        )
    )
    counted = (
        raw.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    valid = (
        F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("column_name") == "key", F.col("value").isin(S.PITCH_CLASSES))
        .otherwise(F.col("value").isin(S.MODES))
    )
    return counted.select("column_name", "value", "rows", valid.alias("valid"))


KEY_MODE_VALUE_COUNTS_SQL = f"""
SELECT 'key' AS column_name, "key" AS value, count(*)::BIGINT AS rows,
       CASE WHEN "key" IS NULL THEN NULL ELSE {KEY_OK} END AS valid
FROM raw_tracks GROUP BY "key"
UNION ALL
SELECT 'mode', "mode", count(*)::BIGINT, CASE WHEN "mode" IS NULL THEN NULL ELSE {MODE_OK} END
FROM raw_tracks GROUP BY "mode"
"""


FUNNEL_STAGES = [
    "raw", "deduplicated", "clean_counter", "nonzero_streams",
    "key_present", "key_mode_allowed", "features_in_range",
]


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each step of the strict cleaning.

    One shuffle groups raw rows by their trimmed form, counting copies and distinct
    untrimmed variants; every stage is then a count over those groups in one
    aggregate. The grouping key is the whole row, so one hot value cannot skew it.
    """
    raw = _raw(spark, tables_dir)
    raw_names = F.struct(*[F.col(c).alias(f"raw_{c}") for c in S.NAME_COLUMNS])
    groups = (
        raw.select(
            *[trim_spaces(F.col(c)).alias(c) if c in S.NAME_COLUMNS else F.col(c) for c in raw.columns],
            raw_names.alias("_raw_names"),
        )
        .groupBy(*raw.columns)
        .agg(
            F.count(F.lit(1)).alias("_copies"),
            F.count_distinct("_raw_names").alias("_variants"),
        )
    )
    clean = ~is_dirty_counter_strict(F.col(S.STREAMS))
    nonzero = clean & F.coalesce(counter_in_units(F.col(S.STREAMS)) != 0, F.lit(False))
    key_present = nonzero & F.col("key").isNotNull()
    key_mode = key_present & R.key_rule().passes() & R.mode_rule().passes()
    in_range = key_mode & R.all_pass(R.feature_rules(S.RAW_FEATURES))
    counts = groups.agg(
        F.sum("_copies").alias("s1"),
        F.sum("_variants").alias("s2"),
        F.count_if(clean).alias("s3"),
        F.count_if(nonzero).alias("s4"),
        F.count_if(key_present).alias("s5"),
        F.count_if(key_mode).alias("s6"),
        F.count_if(in_range).alias("s7"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(name).alias("stage"),
                F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("long").alias("rows"),
            )
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    return counts.select(F.inline(rows))


CLEANING_FUNNEL_SQL = f"""
WITH t AS (SELECT DISTINCT {TRIMMED_RAW_COLS} FROM raw_tracks WHERE NOT {DIRTY}),
c AS (SELECT *, {MILLIONS} AS m FROM t)
SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM raw_tracks)::BIGINT AS rows
UNION ALL SELECT 2, 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT {RAW_COLS} FROM raw_tracks))::BIGINT
UNION ALL SELECT 3, 'clean_counter', (SELECT count(*) FROM t)::BIGINT
UNION ALL SELECT 4, 'nonzero_streams', (SELECT count(*) FROM c WHERE m <> 0)::BIGINT
UNION ALL SELECT 5, 'key_present', (SELECT count(*) FROM c WHERE m <> 0 AND "key" IS NOT NULL)::BIGINT
UNION ALL SELECT 6, 'key_mode_allowed', (SELECT count(*) FROM c WHERE m <> 0 AND {KEY_OK} AND {MODE_OK})::BIGINT
UNION ALL SELECT 7, 'features_in_range', (SELECT count(*) FROM c WHERE m <> 0 AND {KEY_OK} AND {MODE_OK}
  AND {RANGES_OK.replace(' BETWEEN', '_pct BETWEEN')})::BIGINT
"""


def strict_rejects(raw: DataFrame) -> DataFrame:
    """Trimmed distinct raw rows the strict cleaning removes, with the first rule each
    fails: dirty_streams, zero_streams, null_key, key_or_mode, feature_range."""
    rows = C.dedup_rows(C.trim_names(raw))
    dirty = is_dirty_counter_strict(F.col(S.STREAMS))
    zero = F.coalesce(counter_in_units(F.col(S.STREAMS)) == 0, F.lit(True))
    reason = (
        F.when(dirty, "dirty_streams")
        .when(zero, "zero_streams")
        .when(F.col("key").isNull(), "null_key")
        .when(~(R.key_rule().passes() & R.mode_rule().passes()), "key_or_mode")
        .when(~R.all_pass(R.feature_rules(S.RAW_FEATURES)), "feature_range")
    )
    return rows.select(reason.alias("reason"), *[C.q(c) for c in raw.columns]).where(F.col("reason").isNotNull())


def strict_rejects_with_reason(
    spark: SparkSession, tables_dir: str, table: str | None = None
) -> DataFrame:
    """Write the rows the strict cleaning removes, each with its first failing rule,
    to a quarantine table, and return that table."""
    name = table or "chart_quarantine_rejects"
    sinks.replace_table(
        strict_rejects(_raw(spark, tables_dir)), name, path=state_path(spark, "quarantine", name)
    )
    return spark.table(name)


STRICT_REJECTS_WITH_REASON_SQL = f"""
WITH t AS (SELECT DISTINCT {TRIMMED_RAW_COLS} FROM raw_tracks),
r AS (
  SELECT CASE
    WHEN {DIRTY} THEN 'dirty_streams'
    WHEN coalesce({MILLIONS} = 0, true) THEN 'zero_streams'
    WHEN "key" IS NULL THEN 'null_key'
    WHEN NOT (coalesce({KEY_OK}, false) AND coalesce({MODE_OK}, false)) THEN 'key_or_mode'
    WHEN NOT coalesce({RANGES_OK.replace(' BETWEEN', '_pct BETWEEN')}, false) THEN 'feature_range'
  END AS reason, * FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def strict_lenient_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows minus strict rows as multisets, in the strict column order.

    One grouping by the trimmed row serves both cleanings: the lenient one keeps a row for
    each padding of the names, the strict one a single row if it passes the rules.
    """
    clean = _raw(spark, tables_dir).where(~is_dirty_counter_strict(F.col(S.STREAMS)))
    trimmed = C.trim_names(clean.withColumn("padding", F.struct(*S.NAME_COLUMNS)))
    rows = trimmed.groupBy(*S.RAW_COLUMNS).agg(F.size(F.collect_set("padding")).alias("copies"))
    lenient = lenient_from_distinct(rows)
    only = F.col("copies") - R.all_pass(strict_rules()).cast("int")
    return lenient.select(*STRICT_COLUMNS, F.explode(F.array_repeat(F.lit(0), only)).alias("copy")).drop("copy")


STRICT_LENIENT_DIFFERENCE_SQL = f"""
WITH {LENIENT_CTE}, {STRICT_CTE}
SELECT {STRICT_SELECT} FROM lenient
EXCEPT ALL
SELECT {STRICT_SELECT} FROM strict
"""


def invalid_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete (year, month, day) triples that form no date, with the lines
    and files carrying each."""
    y, m, d = (F.col(c) for c in S.DATE_PARTS)
    bad = _raw(spark, tables_dir).where(
        y.isNotNull() & m.isNotNull() & d.isNotNull() & ~is_valid_date_parts(y, m, d)
    )
    return bad.groupBy(*S.DATE_PARTS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("files")
    )


INVALID_RELEASE_DATES_SQL = """
SELECT released_year, released_month, released_day, count(*)::BIGINT AS rows, count(DISTINCT file_id)::BIGINT AS files
FROM raw_tracks
WHERE released_year IS NOT NULL AND released_month IS NOT NULL AND released_day IS NOT NULL
  AND NOT coalesce(released_year BETWEEN 1000 AND 9999 AND released_month BETWEEN 1 AND 12 AND released_day BETWEEN 1 AND 31
      AND try_strptime(released_year::VARCHAR || '-' || released_month::VARCHAR || '-' || released_day::VARCHAR, '%Y-%m-%d') IS NOT NULL, false)
GROUP BY ALL
"""


def dirty_stream_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct dirty streams value with its line and file counts."""
    return (
        _raw(spark, tables_dir)
        .where(is_dirty_counter_strict(F.col(S.STREAMS)))
        .groupBy(S.STREAMS)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("files"))
    )


DIRTY_STREAM_VALUES_SQL = f"""
SELECT streams, count(*)::BIGINT AS rows, count(DISTINCT file_id)::BIGINT AS files
FROM raw_tracks WHERE {DIRTY} GROUP BY streams
"""


def profile_by_export_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered typed file: lines, distinct lines, and rows breaking each rule.

    Rows are first grouped by their whole content (shuffled on every column, so a
    file holding a third of all lines still spreads over all tasks), then summed per
    file with a partial aggregate that sends one row per file and task.
    """
    raw = _raw(spark, tables_dir)
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    key_mode_bad = R.any_break([R.key_rule(), R.mode_rule()])
    out_of_range = R.any_break(R.feature_rules(S.RAW_FEATURES))
    return grouped.groupBy("file_id").agg(
        F.sum(n).alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        weighted(is_dirty_counter_strict(F.col(S.STREAMS))).alias("dirty_streams"),
        weighted(F.col("key").isNull()).alias("null_key"),
        weighted(key_mode_bad).alias("bad_key_mode"),
        weighted(out_of_range).alias("out_of_range"),
    )


PROFILE_BY_EXPORT_FILE_SQL = f"""
WITH d AS (SELECT {RAW_COLS}, count(*) AS n FROM raw_tracks GROUP BY ALL)
SELECT file_id, sum(n)::BIGINT AS lines, count(*)::BIGINT AS distinct_lines,
  coalesce(sum(n) FILTER (WHERE {DIRTY}), 0)::BIGINT AS dirty_streams,
  coalesce(sum(n) FILTER (WHERE "key" IS NULL), 0)::BIGINT AS null_key,
  coalesce(sum(n) FILTER (WHERE ("key" IS NOT NULL AND NOT {KEY_OK}) OR ("mode" IS NOT NULL AND NOT {MODE_OK})), 0)::BIGINT AS bad_key_mode,
  coalesce(sum(n) FILTER (WHERE {' OR '.join(f'({f}_pct IS NOT NULL AND NOT ({f}_pct BETWEEN 0 AND 100))' for f in S.FEATURES)}), 0)::BIGINT AS out_of_range
FROM d GROUP BY file_id
"""

# The rule columns of the lenient table in long form: text values and numbers apart.
_RULE_TEXT = ["track_name", "key", "mode", "main_artist", "featuring_artists"]
_RULE_NUMBERS = ["artist_count", "bpm", *S.FEATURES, "file_id", "streams_in_millions"]

_RULE_VALUES = f"""
numbered AS (SELECT row_number() OVER () AS rid, * FROM lenient),
rule_values AS (
  {" UNION ALL ".join(
      [f"SELECT rid, '{c}' AS column_name, \"{c}\" AS t, NULL::DOUBLE AS x FROM numbered" for c in _RULE_TEXT]
      + [f"SELECT rid, '{c}', CAST({c} AS VARCHAR), CAST({c} AS DOUBLE) FROM numbered" for c in _RULE_NUMBERS]
  )}
), breaches AS (
  SELECT r.rule_id, v.rid FROM rule_values v JOIN feature_rules r USING (column_name)
  WHERE (r.rule_kind = 'not_null' AND v.t IS NULL)
     OR (r.rule_kind = 'allowed' AND v.t IS NOT NULL AND NOT list_contains(r.allowed_values, v.t))
     OR (r.rule_kind = 'range' AND v.x IS NOT NULL AND ((r.lower_bound IS NOT NULL AND v.x < r.lower_bound)
                                                    OR (r.upper_bound IS NOT NULL AND v.x > r.upper_bound)))
), fails AS (
  SELECT DISTINCT v.rid FROM rule_values v JOIN feature_rules r USING (column_name)
  WHERE (r.rule_kind = 'not_null' AND v.t IS NULL)
     OR (r.rule_kind = 'allowed' AND (v.t IS NULL OR NOT list_contains(r.allowed_values, v.t)))
     OR (r.rule_kind = 'range' AND (v.x IS NULL OR (r.lower_bound IS NOT NULL AND v.x < r.lower_bound)
                                              OR (r.upper_bound IS NOT NULL AND v.x > r.upper_bound)))
)"""

RULES_DRIVEN_FILTER_SQL = (
    f"WITH {LENIENT_CTE}, {_RULE_VALUES}\n"
    f"SELECT {', '.join(c.strip() for c in LENIENT_SELECT.split(','))} FROM numbered WHERE rid NOT IN (SELECT rid FROM fails)"
)

RULES_DRIVEN_AUDIT_SQL = (
    f"WITH {LENIENT_CTE}, {_RULE_VALUES}\n"
    "SELECT r.rule_id, r.column_name, r.rule_kind, count(b.rid)::BIGINT AS violations "
    "FROM feature_rules r LEFT JOIN breaches b USING (rule_id) GROUP BY ALL"
)
