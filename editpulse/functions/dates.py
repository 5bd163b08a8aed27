"""Date bucketing and epoch conversions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def mid_month(day: Column | str) -> Column:
    """Return the 15th of the date's month, where charts plot monthly values."""
    return F.date_add(F.trunc(day, "month"), 14)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def epoch_seconds(day: Column | str) -> Column:
    """Convert a date to 32-bit epoch seconds at midnight UTC, as stored in the map layers."""
    return F.unix_date(day) * SECONDS_PER_DAY


def epoch_millis(day: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC, as used by JavaScript."""
    return F.unix_date(day).cast("bigint") * (SECONDS_PER_DAY * 1000)


def day_from_epoch_millis(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / (SECONDS_PER_DAY * 1000)).cast("int"))


def in_period(day: Column, start: date, end: date) -> Column:
    """Check whether ``day`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (day >= F.lit(start)) & (day < F.lit(end))


def first_month_after(day: date) -> date:
    """Return the first day of the earliest month whose 15th is later than ``day``.

    Used to rewrite a month-label filter as a date filter that is pushed down to the Parquet scan.
    """
    if day.day < 15:
        return day.replace(day=1)
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)
