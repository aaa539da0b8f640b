"""Event-time columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import MAX_EVENT_MS, MIN_EVENT_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_event_range(ms: Column | str) -> Column:
    """True when epoch milliseconds fall in years 1 to 9999 (NULL for NULL)."""
    m = _col(ms)
    return m.between(F.lit(MIN_EVENT_MS), F.lit(MAX_EVENT_MS))


def event_instant(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC instant; NULL when missing or out of range.

    `timestamp_millis` fails on overflow under ANSI mode, so the range is
    checked first and out-of-range values give NULL instead of failing the job.
    """
    m = _col(ms)
    return F.when(in_event_range(m), F.timestamp_millis(m))


def format_epoch_millis(ms: Column | str) -> Column:
    """UTC date-time text `yyyy-MM-dd HH:mm:ss`, plus `.SSSSSS` when not a whole second."""
    m = _col(ms)
    ts = event_instant(m)
    return F.when(
        (m % 1000) == 0, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(_col(ts))


def iso_weekday(ts: Column | str) -> Column:
    """ISO weekday of an instant's UTC date: 1 for Monday through 7 for Sunday."""
    # dayofweek counts 1 = Sunday .. 7 = Saturday.
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")
