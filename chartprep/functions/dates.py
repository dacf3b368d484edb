"""Column expressions over calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_date_parts(year: Column, month: Column, day: Column) -> Column:
    """True when all parts are present, the year has four digits, the month is 1..12
    and the day exists in that month (Gregorian leap years); False otherwise."""
    in_range = (
        year.between(1000, 9999)
        & month.between(1, 12)
        & (day >= 1)
    )
    month_days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.coalesce(F.when(in_range, day <= month_days), F.lit(False))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date year-month-day, or NULL when the parts do not form one.

    Never raises: a NULL part, a two-digit year, month 13 or 30 February all give NULL,
    whichever ANSI mode the session runs in.
    """
    return F.when(is_valid_date_parts(year, month, day), F.make_date(year, month, day))
