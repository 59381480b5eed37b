"""Date and trading week expressions. A trading week runs from Wednesday to Tuesday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    greatest,
    lit,
    next_day,
    to_date,
    unix_date,
)

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Malformed input raises an error."""
    return to_date(text, "yyyy-MM-dd")


def epoch_seconds(day: Column | str) -> Column:
    """Return Unix epoch seconds at the start of ``day``, independent of the time zone."""
    return unix_date(day).cast("double") * SECONDS_PER_DAY


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a date. Inverse of :func:`epoch_seconds`."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def week_ending(day: Column | str) -> Column:
    """Return the Tuesday on or after ``day``."""
    return next_day(date_sub(day, 1), "TUE")


def days_since(day: Column | str, as_of: Column) -> Column:
    """Return the days from ``day`` to ``as_of``, at least 1, so a same-day purchase has age 1."""
    return greatest(datediff(as_of, day), lit(1))


def date_literal(day: dt.date | None) -> Column:
    """Return a date literal, or a date-typed null if ``day`` is None."""
    return lit(None if day is None else day.isoformat()).cast("date")
