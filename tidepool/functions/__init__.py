"""Column expressions shared by the jobs. All are built-in Spark expressions except the
Unicode canonical form of labels, which Spark SQL lacks and which runs as an Arrow-batched
pandas UDF over distinct labels only."""

from tidepool.functions.days import (
    hours_between,
    lenient_day,
    path_day_text,
    path_real_day,
    strict_day,
)
from tidepool.functions.text import blank_text, canonical_label
from tidepool.functions.states import clean_op, clean_state

__all__ = [
    "blank_text",
    "canonical_label",
    "clean_op",
    "clean_state",
    "hours_between",
    "lenient_day",
    "path_day_text",
    "path_real_day",
    "strict_day",
]
