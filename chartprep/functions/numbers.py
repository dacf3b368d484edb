"""Column expressions over counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A number in text: an optional sign, ASCII digits with an optional point, an optional
#: exponent, characters up to U+0020 around. Spark's cast alone also reads `7d`, `0x1p3`, `NaN` and `Infinity`.
NUMBER = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"


def counter_in_units(col: Column, divisor: int = 1_000_000, places: int = 2) -> Column:
    """Read a counter text as a 32-bit float, divide and round half up.

    The float step is deliberate: cleaned tables have always carried counts through
    a 32-bit float, so 100004999 becomes 100005000.0 and rounds to 100.01. Text that
    does not read as a number gives NULL in every ANSI mode.
    """
    return F.round(F.when(col.rlike(NUMBER), col.try_cast("float")) / F.lit(divisor), places)


def text_to_double(col: Column) -> Column:
    """The text read as a double; NULL when it is not a number, see `NUMBER`.

    Only text of that form is cast: a failed parse costs a thrown exception per value,
    which dominates a profile of name columns.
    """
    return F.when(col.rlike(NUMBER), col.try_cast("double"))


def is_number_text(col: Column) -> Column:
    """True when the text reads as a number, surrounding white space allowed."""
    return text_to_double(col).isNotNull()
