"""Date and time arithmetic in UTC.

Everything is computed on microseconds since the epoch, so results don't depend on the session or system
time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return the start of `day` as a UTC datetime."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date` inclusive; empty if the range is reversed."""
    return [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(bucket_width))


def floor_to(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Round `timestamp` down to the start of its time bucket."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_micros(bucket_width)))
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact `duration` to `timestamp`, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing `timestamp`."""
    return trunc(to_utc_date(timestamp), "week")


def within_days(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on `timestamp_col` that supports predicate pushdown."""
    return (col(timestamp_col) >= midnight(start_date)) & (
        col(timestamp_col) < midnight(end_date + DAY)
    )
