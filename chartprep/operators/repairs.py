"""Repairs of values that mean something valid but are spelled otherwise.

Only spelling is mended: a counter with thousands separators, a pitch class written as a
flat, a mode in another letter case. Whatever else is wrong stays as sent and fails the
rules as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep import schema as S
from chartprep.operators.cleaning import replace_columns

#: Flats and the pitch classes they are the same tone as.
FLATS = {"Db": "C#", "Eb": "D#", "Gb": "F#", "Ab": "G#", "Bb": "A#"}
MODE_SPELLINGS = {"major": "Major", "maj": "Major", "minor": "Minor", "min": "Minor"}


def _stripped(column: str) -> Column:
    """Text without spaces, tabs and no-break spaces at its ends."""
    return F.regexp_replace(column, "^[ \t\u00a0]+|[ \t\u00a0]+\\z", "")


def _looked_up(names: dict[str, str], text: Column, otherwise: Column) -> Column:
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(F.try_element_at(table, text), otherwise)


def repaired_values() -> dict[str, Column]:
    """The repaired counter, key and mode of raw chart lines; NULL stays NULL."""
    counter = F.regexp_replace(_stripped(S.STREAMS), "\\.0\\z", "")
    grouped = counter.rlike("^[0-9]{1,3}(,[0-9]{3})+\\z")
    key = _stripped("key")
    key = F.replace(F.concat(F.upper(F.substring(key, 1, 1)), F.substr(key, F.lit(2))), F.lit("♭"), F.lit("b"))
    mode = _stripped("mode")
    return {
        S.STREAMS: F.when(grouped, F.replace(counter, F.lit(","), F.lit(""))).otherwise(counter),
        "key": _looked_up(FLATS, key, key),
        "mode": _looked_up(MODE_SPELLINGS, F.lower(mode), mode),
    }


def repair(raw: DataFrame) -> DataFrame:
    """Raw chart lines with repaired counters, keys and modes."""
    return replace_columns(raw, repaired_values())


def repairs(raw: DataFrame) -> DataFrame:
    """Every repair: file, column, the value as sent and as repaired, and the lines it was made in."""
    values = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), new.alias("new_value"))
        for c, new in repaired_values().items()
    ]
    changed = raw.select("file_id", F.inline(F.array(*values))).where("old_value <> new_value")
    return changed.groupBy("file_id", "column_name", "old_value", "new_value").agg(F.count("*").alias("lines"))
