"""Calendar buckets of wall-clock timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listen_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def listen_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(ts)


def wallclock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def month_start(date: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """True division, 0.0 when the denominator is zero."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
