"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = date(1970, 1, 1)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def truncate_timestamp(timestamp: Column | str, unit: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``unit``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_microseconds(unit))))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_in_dates(date_col: Column | str, dates: Iterable[date]) -> Column:
    """Return whether ``date_col`` is one of ``dates``.

    Dates are compared as epoch days. Date literals passed to Spark or to a Parquet filter go
    through Java's legacy calendar, which rejects early years and skips ten days in 1582.
    """
    return F.unix_date(date_col).isin([(day - _EPOCH).days for day in dates])


def processing_time(now: datetime | Column | None = None) -> Column:
    """Return ``now`` if provided (e.g. for a backfill), otherwise the current timestamp."""
    return F.current_timestamp() if now is None else F.lit(now)
