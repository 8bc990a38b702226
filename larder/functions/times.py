"""Time arithmetic in UTC.

All calculations use microseconds since the epoch, so a day is always 24 hours and no result
depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)

Time = Column | str | datetime


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from a year, month, day and optional time of day."""
    return datetime(*fields, tzinfo=timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds."""
    return (
        as_utc(value) - _EPOCH if isinstance(value, datetime) else value
    ) // _MICROSECOND


def from_micros(at: int) -> datetime | None:
    """Convert epoch microseconds to a datetime. Return None outside the years 1 to 9999."""
    try:
        return _EPOCH + at * _MICROSECOND
    except OverflowError:
        return None


def epoch_day(day: date) -> int:
    """Return the number of days from the epoch to ``day``."""
    return (day - _EPOCH.date()).days


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return utc(day.year, day.month, day.day)


def as_timestamp(time: Time) -> Column:
    """Build a timestamp column from a column, a column name or a datetime literal."""
    if isinstance(time, datetime):
        return timestamp_micros(lit(micros(time)))
    return col(time) if isinstance(time, str) else time


def epoch_micros(time: Time) -> Column:
    """Convert ``time`` to microseconds since the epoch."""
    return unix_micros(as_timestamp(time))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, including for negative dividends."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def shift_time(time: Time, offset: timedelta) -> Column:
    """Add a fixed ``offset`` to ``time``."""
    return timestamp_micros(epoch_micros(time) + micros(offset))


def period_number(time: Time, period: timedelta) -> Column:
    """Return the index of the period containing ``time``, counted from the epoch."""
    return floor_div(epoch_micros(time), micros(period))


def floor_time(time: Time, period: timedelta) -> Column:
    """Round ``time`` down to a period boundary."""
    return timestamp_micros(period_number(time, period) * micros(period))


def ceil_time(time: Time, period: timedelta) -> Column:
    """Round ``time`` up to a period boundary."""
    return floor_time(shift_time(time, period - _MICROSECOND), period)


def utc_date(time: Time) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def week_start(time: Time) -> Column:
    """Return the Monday on or before ``time``."""
    day = utc_date(time)
    return date_sub(day, weekday(day))


def elapsed_micros(start: Time, end: Time) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return epoch_micros(end) - epoch_micros(start)


def elapsed_days(start: Time, end: Time) -> Column:
    """Count 24-hour periods (not calendar days) from ``start`` to ``end``, rounding down."""
    return floor_div(elapsed_micros(start, end), micros(DAY))


def age_hours(start: Time, end: Time) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return elapsed_micros(start, end) / float(micros(HOUR))


def not_expired(event_time: Time, now: Time, ttl: timedelta | None) -> Column:
    """Check whether a value's age is at most ``ttl``. If ``ttl`` is None, it never expires."""
    return lit(True) if ttl is None else elapsed_micros(event_time, now) <= micros(ttl)


def within(time: Time, start: Time | None, end: Time | None) -> Column:
    """Check whether ``time`` is in ``[start, end]``. None leaves that side unbounded."""
    condition = (
        lit(True) if start is None else as_timestamp(time) >= as_timestamp(start)
    )
    return (
        condition
        if end is None
        else condition & (as_timestamp(time) <= as_timestamp(end))
    )


def is_midnight(time: Time) -> Column:
    """Check whether ``time`` is exactly midnight UTC."""
    return as_timestamp(time) == floor_time(time, DAY)


def on_date(time: Time, day: date) -> Column:
    """Check whether ``time`` falls on ``day``, using a range to allow predicate pushdown."""
    return within(time, midnight(day), midnight(day) + DAY - _MICROSECOND)


def in_trailing_window(time: Time, end: Time, duration: timedelta) -> Column:
    """Check whether ``time`` is in ``[end - duration, end]``."""
    return within(time, shift_time(end, -duration), end)


def since(
    time: Time, checkpoint: datetime | None, buffer: timedelta = timedelta(0)
) -> Column:
    """Check whether ``time > checkpoint - buffer``. With no checkpoint, match any non-null time."""
    if checkpoint is None:
        return as_timestamp(time).isNotNull()
    return as_timestamp(time) > shift_time(checkpoint, -buffer)
