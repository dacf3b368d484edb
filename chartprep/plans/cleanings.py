"""The two cleanings of a raw chart-line table.

Both give a table of chart lines with the counter in millions, the credit list split
and the release date built. They differ on purpose:

* `clean_strict` (the warehouse load) trims names *before* deduplicating, so copies
  that differ only in padding merge, and enforces the key, mode and range rules.
* `clean_lenient` (the exploratory cleaning) trims *after* deduplicating, so such
  copies both stay, and leaves rule breaches in place for the audits to report.

Each cleaning deduplicates exactly once, in one shuffle; every other step is a
projection or filter that Catalyst fuses into the scan's code-generated stage.
Neither adds a final distinct: rows that differed only in a dropped column repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartprep import schema as S
from chartprep.operators import cleaning as C
from chartprep.operators import rules as R

STRICT_COLUMNS = [
    "track_name", "artist_count", "bpm", "key", "mode", *S.FEATURES, "chart_week", "file_id",
    S.MAIN_ARTIST, S.FEATURING, S.STREAMS_MILLIONS, S.RELEASED_DATE,
]

LENIENT_COLUMNS = [
    "track_name", "artist_count", "bpm", "key", "mode", *S.FEATURES, "chart_week", "file_id",
    S.STREAMS_MILLIONS, S.RELEASED_DATE, S.MAIN_ARTIST, S.FEATURING,
]


def strict_rules() -> list[R.Rule]:
    """Rules the strict cleaning enforces after renaming: key, mode, seven features."""
    return [R.key_rule(), R.mode_rule(), *R.feature_rules()]


def strict_distinct_rows(raw: DataFrame) -> DataFrame:
    """Trimmed, counter-clean raw rows, each distinct row once.

    Deduplicate, trim, drop dirty counters and deduplicate again collapse into one
    distinct: trimming and the dirty test are row-wise, so distinct(trim(distinct(x)))
    equals distinct(trim(x)).
    """
    return C.except_dirty(C.trim_names(raw))


def strict_from_distinct(rows: DataFrame) -> DataFrame:
    """Everything after the distinct: row-wise steps only, no shuffle."""
    df = C.split_credits(rows)
    df = C.drop_zero_units(C.counter_to_units(df))
    df = C.release_date(df)
    df = C.drop_platform_columns(df)
    df = C.drop_null_in(df, ["key"])
    df = R.enforce(df, [R.key_rule(), R.mode_rule()])
    df = C.rename_features(df)
    return R.enforce(df, R.feature_rules())


def clean_strict(raw: DataFrame) -> DataFrame:
    """The warehouse cleaning: every rule enforced; columns as in `STRICT_COLUMNS`."""
    return strict_from_distinct(strict_distinct_rows(raw))


def lenient_distinct_rows(raw: DataFrame, few_copies: bool = False) -> DataFrame:
    """Raw rows without dirty counters, each distinct row once (names untrimmed)."""
    return C.except_dirty(raw, few_copies=few_copies)


def lenient_from_distinct(rows: DataFrame) -> DataFrame:
    """Everything after the distinct: row-wise steps only, no shuffle."""
    df = C.drop_zero_units(C.counter_to_units(rows))
    df = C.trim_names(df)
    df = C.drop_platform_columns(df)
    df = C.drop_null_in(df, ["key"])
    df = C.rename_features(df)
    df = C.release_date(df)
    return C.split_credits(df)


def clean_lenient(raw: DataFrame, few_copies: bool = False) -> DataFrame:
    """The exploratory cleaning: rule breaches stay; columns as in `LENIENT_COLUMNS`.
    `few_copies` is as in `dedup_rows`."""
    return lenient_from_distinct(lenient_distinct_rows(raw, few_copies))
