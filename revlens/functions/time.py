"""Calendar parts of timestamps, always in UTC.

Spark renders timestamps in the session time zone, so ``to_date(ts)`` can
move a review to another day.  These helpers derive the UTC day from the
epoch value instead, so results never depend on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of a timestamp, as an int."""
    return F.year(utc_day(ts))


def utc_month_number(ts: Column) -> Column:
    """The UTC calendar month (1-12) of a timestamp, as an int."""
    return F.month(utc_day(ts))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3_600_000_000.0
