"""Date and period expressions.

All calendar arithmetic is done on UTC dates, independent of the session time
zone, and stays inside Spark's generated code (no Python UDFs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# The two calendar grains every period metric is computed for.
GRAINS = ("week", "month")


def utc_date_of_timestamp(col: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP column, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_millis(col: str | Column) -> Column:
    """UTC calendar date of an epoch-milliseconds BIGINT column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Start of a UTC day as an aware datetime, usable as a TIMESTAMP literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def timestamp_on_utc_dates(col: str, start: dt.date, end: dt.date) -> Column:
    """`col` falls on a UTC date from start to end inclusive.

    Written as a half-open range of timestamp literals so that the predicate
    reaches the Parquet reader as pushed filters and prunes row groups.
    """
    lo = F.lit(utc_midnight(start))
    hi = F.lit(utc_midnight(end + dt.timedelta(days=1)))
    return (F.col(col) >= lo) & (F.col(col) < hi)


def date_in_range(col: str | Column, start: dt.date, end: dt.date) -> Column:
    """A DATE column from start to end inclusive (pushed to Parquet as a range filter)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(start), F.lit(end))


def week_start(col: str | Column) -> Column:
    """Monday on or before the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def month_start(col: str | Column) -> Column:
    """First day of the date's month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def period_index(col: str | Column, grain: str) -> Column:
    """Consecutive integer per period, so that the previous period is index - 1.

    Weeks: 1970-01-01 was a Thursday, so shifting the day number by 3 makes
    each block of 7 start on a Monday. Months: year * 12 + month.
    """
    c = F.col(col) if isinstance(col, str) else col
    if grain == "week":
        return F.floor((F.unix_date(c) + F.lit(3)) / F.lit(7)).cast("int")
    if grain == "month":
        return F.year(c) * F.lit(12) + F.month(c)
    raise ValueError(f"unknown grain {grain!r}")


def days_in_month(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.dayofmonth(F.last_day(c))


def day_number(col: str | Column) -> Column:
    """Days since 1970-01-01; an integer ordering key for calendar-day frames."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()
