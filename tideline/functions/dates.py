"""Calendar arithmetic on UTC dates and timestamps.

The session time zone is UTC, so ``to_date`` of a timestamp is its UTC date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(ts)


def local_date(ts: Column, time_zone: str) -> Column:
    """Calendar date of a UTC timestamp in a named time zone."""
    return F.to_date(F.from_utc_timestamp(ts, time_zone))


def week_monday(d: Column) -> Column:
    """Monday on or before the date (weeks run Monday to Sunday)."""
    return F.date_sub(d, F.weekday(d))


def week_number_sunday(d: Column) -> Column:
    """Week of the year counted from Sundays, 0 to 53 (as strftime's %U)."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def months_between_calendar(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from start to end: 31 Jan to 1 Feb is 1."""
    return (month_index(end) - month_index(start)).cast("int")


def years_between_calendar(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)).cast("int")


def days_between(start: Column, end: Column) -> Column:
    return F.datediff(end, start).cast("int")


def parse_yyyymmdd(s: Column) -> Column:
    """``yyyyMMdd`` text to a date; text that is not such a date gives NULL."""
    return F.try_to_date(s, "yyyyMMdd")


def epoch_seconds_date(seconds: Column) -> Column:
    return F.to_date(F.timestamp_seconds(seconds))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
