"""Calendar buckets and exact time differences (the session runs in UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def day_start(ts: Column) -> Column:
    """00:00 UTC of the timestamp's UTC day."""
    return F.date_trunc("DAY", ts)


def month_start(ts: Column) -> Column:
    """00:00 UTC on the first day of the timestamp's (or date's) UTC month."""
    return F.date_trunc("MONTH", ts)


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def lag_ms(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds."""
    return millis(later) - millis(earlier)


def floor_days(ms: Column) -> Column:
    """Whole days in a millisecond difference, rounded toward minus infinity."""
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def utc_instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal; naive datetimes, dates and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).isoformat()).cast("timestamp")
