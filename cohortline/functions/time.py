"""Time buckets computed from epoch microseconds, so they are UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")
