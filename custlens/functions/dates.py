"""Date arithmetic on timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed days from start to end, rounded down (negative-safe), as double.

    Elapsed time, not calendar days: 23:00 to 01:00 the next day is 0 days.
    Computed as the calendar-day difference minus one when the end's time of
    day is earlier than the start's, which equals floor(elapsed / 24 h).
    """
    calendar = F.datediff(F.to_date(end), F.to_date(start))
    earlier_in_day = _time_of_day(end) < _time_of_day(start)
    return (calendar - F.when(earlier_in_day, F.lit(1)).otherwise(F.lit(0))).cast("double")


def _time_of_day(ts: Column) -> Column:
    """Seconds since midnight (with fraction), read from the wall-clock fields, so
    timestamp_ntz values never pass through a session time zone."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)


def plus_days(ts: Column, days: int) -> Column:
    """The timestamp moved by a whole number of days (time of day kept)."""
    return ts + F.make_dt_interval(days=F.lit(int(days)))


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month at 00:00, kept as timestamp_ntz."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def format_ts(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
