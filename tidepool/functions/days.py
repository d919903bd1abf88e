"""Partition-day text and time arithmetic.

Partition days arrive as free text. A *strict* day is text that is exactly ``yyyy-MM-dd`` and names
a real calendar date; a *lenient* day also accepts surrounding spaces and ``yyyy/MM/dd``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, dash, two digits, dash, two digits; ``\z`` is the absolute end (``$`` would
# also match before a trailing newline).
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The same with slashes.
SLASH_DAY = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_day(text: Column | str) -> Column:
    """The date named by text that is exactly ``yyyy-MM-dd`` and a real date, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))


def lenient_day(text: Column | str) -> Column:
    """Parse after removing surrounding spaces; accepts ``yyyy-MM-dd`` and ``yyyy/MM/dd``.

    Anything else, and impossible dates such as 2026-02-30, give NULL. Real dates outside the
    data span (1970-01-01) parse.
    """
    t = F.trim(_col(text), F.lit(" "))
    return (
        F.when(t.rlike(ISO_DAY), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(SLASH_DAY), F.try_to_date(t, "yyyy/MM/dd"))
    )


def path_day_text(path: Column | str) -> Column:
    """The text after the first ``dt=`` of an object path up to the next ``/``; NULL without ``dt=``."""
    p = _col(path)
    return F.when(p.contains("dt="), F.regexp_extract(p, r"dt=([^/]*)", 1))


def path_real_day(path: Column | str) -> Column:
    """The date of a ``dt=yyyy-MM-dd`` folder in a path when it names a real date, else NULL."""
    p = _col(path)
    text = F.regexp_extract(p, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional hours, exact to the microsecond, for timestamps without zone.

    A date argument counts as its midnight.
    """
    s = _col(start).cast("timestamp_ntz")
    e = _col(end).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds for timestamps without zone."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1_000_000.0)
