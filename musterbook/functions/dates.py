"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_diff,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    try_mod,
    when,
)

from musterbook.settings import Period

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
SECONDS_PER_HOUR = 3600
DAYS_PER_WEEK = 7


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def is_in_period(timestamp: Column, period: Period) -> Column:
    """Check whether a timestamp's date is in the period, using a range on the raw column for predicate pushdown."""
    return timestamp.between(
        timestamp_ntz_literal(datetime.combine(period.start, time.min)),
        timestamp_ntz_literal(datetime.combine(period.end, time.max)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds as a decimal with microsecond precision, so that sums don't depend on row order."""
    return (end - start).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert decimal seconds to hours, dividing whole microseconds so that the result is rounded only once."""
    return (seconds * 1_000_000).cast("double") / (SECONDS_PER_HOUR * 1_000_000)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast would also accept `2026-3-1 x`."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from `start` to `end` inclusive; none if a bound is null or the range is inverted."""
    return explode(when(start <= end, sequence(start, end)))


def explode_period(period: Period) -> Column:
    return explode_date_range(lit(period.start), lit(period.end))


def cycle_day(day: str, cycle_start: str, cycle_days: str) -> Column:
    """Return the 1-based position of a day in a repeating cycle, or null if the cycle length is zero or null.

    The remainder keeps the dividend's sign, so dates before the start are only valid at whole-cycle offsets.
    """
    return try_mod(date_diff(day, cycle_start), cycle_days) + 1
