"""Time buckets computed on epoch microseconds, so they never depend on the
session time zone: hours, days and tumbling windows are UTC by construction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros`` since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def bucket_index(ts: Column | str, micros: int) -> Column:
    """Index of the ``micros``-wide bucket holding a timestamp."""
    us = F.unix_micros(_col(ts))
    # Whole numbers only: as a double, microseconds far from the epoch get rounded.
    return F.call_function("div", us - F.pmod(us, F.lit(micros)), F.lit(micros)).cast("long")


def utc_hour(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_index(ts, MICROS_PER_DAY).cast("int"))
