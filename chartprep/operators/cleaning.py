"""Cleaning operators: DataFrame -> DataFrame steps that both cleanings compose.

Every step is lazy and built from Spark's own expressions, so Catalyst can merge the
projections, push the filters into the scan and keep the whole chain inside
whole-stage code generation. Only the deduplicating steps shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.context import cut_lineage
from chartprep.functions import (
    counter_in_units,
    credit_head,
    credit_tail,
    date_from_parts,
    is_dirty_counter,
    is_dirty_counter_strict,
    trim_spaces,
)

#: Hashes of rows that may have copies which are sent to every task.
MOST_BROADCAST = 1_000_000


def q(name: str) -> Column:
    """A column reference that tolerates any characters in the name (dots, `%`, `(`)."""
    return F.col("`" + name.replace("`", "``") + "`")


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, keeping their position; one projection."""
    return df.select(*[exprs[c].alias(c) if c in exprs else q(c) for c in df.columns])


def dedup_rows(df: DataFrame, few_copies: bool = False) -> DataFrame:
    """Distinct rows over all columns; NULLs compare equal.

    Spark plans this as a partial aggregate before the shuffle and a final one after,
    so a row repeated a third of the table collapses on the map side.

    With `few_copies`, hashes of the rows are counted first, and only rows whose hash
    occurs again are shuffled and compared. This reads `df` three times, so it suits stored
    tables; with more than `MOST_BROADCAST` such hashes all rows are shuffled as usual.
    """
    if not few_copies:
        return df.distinct()
    hashed = df.withColumn("_row_hash", F.xxhash64(*map(q, df.columns)))
    again = cut_lineage(hashed.groupBy("_row_hash").count().where("count > 1").select("_row_hash"))
    if again.count() > MOST_BROADCAST:
        return df.distinct()
    alone, copied = (hashed.join(F.broadcast(again), "_row_hash", how).select(*map(q, df.columns)) for how in ("left_anti", "left_semi"))
    return alone.union(copied.distinct())


def trim_names(df: DataFrame, columns: Sequence[str] = tuple(S.NAME_COLUMNS)) -> DataFrame:
    """Strip U+0020 from both ends of the given text columns, in place."""
    return replace_columns(df, {c: trim_spaces(q(c)) for c in columns})


def dirty_counter_rows(df: DataFrame, column: str = S.STREAMS) -> DataFrame:
    """Rows whose counter holds a character outside 0-9 (NULL and '' are not dirty)."""
    return df.where(is_dirty_counter(q(column)))


def except_dirty(df: DataFrame, column: str = S.STREAMS, few_copies: bool = False) -> DataFrame:
    """The table minus its dirty-counter rows, as a set difference: distinct, NULL-safe.

    Written as a filter plus one distinct rather than an EXCEPT against a second scan
    of the same table: the result is the same and the plan has one shuffle. `few_copies`
    is as in `dedup_rows`.
    """
    return dedup_rows(df.where(~is_dirty_counter_strict(q(column))), few_copies)


def counter_to_units(
    df: DataFrame,
    column: str = S.STREAMS,
    out: str = S.STREAMS_MILLIONS,
    divisor: int = 1_000_000,
    places: int = 2,
) -> DataFrame:
    """Replace the counter text with its value in units of `divisor`, as the last column.

    No row is removed; text that does not read as a number gives NULL.
    """
    keep = [q(c) for c in df.columns if c != column]
    return df.select(*keep, counter_in_units(q(column), divisor, places).alias(out))


def drop_zero_units(df: DataFrame, column: str = S.STREAMS_MILLIONS) -> DataFrame:
    """Keep rows whose rounded counter is neither 0 nor NULL."""
    return df.where(q(column) != 0)


def clean_counter(
    df: DataFrame,
    column: str = S.STREAMS,
    out: str = S.STREAMS_MILLIONS,
    divisor: int = 1_000_000,
    places: int = 2,
) -> DataFrame:
    """Drop dirty counters, keep each distinct row once, convert, drop zeros.

    The distinct runs over every column while the counter text is still present, so
    rows that later differ only in a dropped column both survive.
    """
    return drop_zero_units(
        counter_to_units(except_dirty(df, column), column, out, divisor, places), out
    )


def split_credits(
    df: DataFrame,
    column: str = S.CREDITS,
    first: str = S.MAIN_ARTIST,
    rest: str = S.FEATURING,
    sep: str = ",",
    default: str = "-",
) -> DataFrame:
    """Replace a credit list with its first name and the untrimmed rest, as last columns.

    'x, y, z' gives 'x' and ' y, z'; 'x,' gives 'x' and ''; no separator gives the
    whole text and `default`; NULL gives NULL and `default`.
    """
    keep = [q(c) for c in df.columns if c != column]
    return df.select(
        *keep,
        credit_head(q(column), sep).alias(first),
        credit_tail(q(column), sep, default).alias(rest),
    )


def release_date(
    df: DataFrame,
    parts: Sequence[str] = S.DATE_PARTS,
    out: str = S.RELEASED_DATE,
) -> DataFrame:
    """Replace year, month and day with one date column, last; invalid parts give NULL."""
    y, m, d = parts
    keep = [q(c) for c in df.columns if c not in parts]
    return df.select(*keep, date_from_parts(q(y), q(m), q(d)).alias(out))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


def drop_platform_columns(df: DataFrame) -> DataFrame:
    return drop_columns(df, S.PLATFORM_COLUMNS)


def drop_null_in(df: DataFrame, columns: Sequence[str] = ("key",)) -> DataFrame:
    """Drop rows with NULL in any of the columns; empty or invalid values stay. Written
    as IS NOT NULL tests so the scan can skip the rows."""
    keep = [q(c).isNotNull() for c in columns]
    return df.where(reduce(lambda a, b: a & b, keep)) if keep else df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def rename_features(df: DataFrame) -> DataFrame:
    """Take the `_pct` suffix off the seven audio features."""
    return rename_columns(df, S.FEATURE_RENAMES)
