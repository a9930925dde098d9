"""Epoch-aligned time buckets as native expressions.

``window()`` drops rows with null times and returns a struct; these helpers
floor a timestamp in microseconds, which keeps the column a plain timestamp
that a later ``groupBy`` or join can use as a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def floor_minutes(ts: Column, minutes: int) -> Column:
    width = F.lit(minutes * MICROS_PER_MINUTE)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and a 'Z', e.g. 2026-03-11T00:05:03.123Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def between_closed(ts: Column, start, end) -> Column:
    return (ts >= F.lit(start)) & (ts <= F.lit(end))


def between_half_open(ts: Column, start, end) -> Column:
    return (ts >= F.lit(start)) & (ts < F.lit(end))
