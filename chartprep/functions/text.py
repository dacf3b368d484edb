"""Column expressions over text: padding, dirty counters and credit lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character outside ASCII 0-9 makes a counter dirty: signs, points, exponents,
# separators, spaces and non-ASCII digits all count.
DIRTY_COUNTER_PATTERN = "[^0-9]"


def trim_spaces(col: Column) -> Column:
    """Strip U+0020 from both ends; tabs and no-break spaces stay, NULL stays NULL."""
    return F.trim(col)


def is_dirty_counter(col: Column) -> Column:
    """True when the text holds a character outside 0-9; NULL for NULL, False for ''."""
    return col.rlike(DIRTY_COUNTER_PATTERN)


def is_dirty_counter_strict(col: Column) -> Column:
    """`is_dirty_counter` with NULL read as not dirty, for use in filters and counts."""
    return F.coalesce(is_dirty_counter(col), F.lit(False))


def credit_head(col: Column, sep: str = ",") -> Column:
    """Text before the first separator, the whole text without one, NULL for NULL."""
    return F.substring_index(col, sep, 1)


def credit_tail(col: Column, sep: str = ",", default: str = "-") -> Column:
    """Text after the first separator, untrimmed; `default` without one or for NULL."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substr(col, pos + len(sep))).otherwise(F.lit(default))
