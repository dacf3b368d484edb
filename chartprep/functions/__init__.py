"""Column expressions: built-in Spark functions composed for chart-line cleaning."""

from chartprep.functions.dates import date_from_parts, is_valid_date_parts
from chartprep.functions.numbers import counter_in_units, is_number_text, text_to_double
from chartprep.functions.text import (
    DIRTY_COUNTER_PATTERN,
    credit_head,
    credit_tail,
    is_dirty_counter,
    is_dirty_counter_strict,
    trim_spaces,
)

__all__ = [
    "DIRTY_COUNTER_PATTERN",
    "counter_in_units",
    "credit_head",
    "credit_tail",
    "date_from_parts",
    "is_dirty_counter",
    "is_dirty_counter_strict",
    "is_number_text",
    "is_valid_date_parts",
    "text_to_double",
    "trim_spaces",
]
