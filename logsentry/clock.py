"""The reporting clock and the time ranges derived from it.

Jobs are scheduled against a clock ``now``.  It is resolved, in order, from the
explicit argument, the session setting ``logsentry.now``, a process default set
with :func:`set_default_now`, and finally the wall clock.  All bounds are folded
into literals on the driver, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

UTC = timezone.utc
SESSION_KEY = "logsentry.now"
_process_default: datetime | None = None


def parse_time(value) -> datetime:
    """Turn ISO text or a datetime into an aware UTC datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def set_default_now(value) -> None:
    """Fix the clock for every job of this process that is given none."""
    global _process_default
    _process_default = None if value is None else parse_time(value)


def resolve_now(spark=None, now=None) -> datetime:
    if now is not None:
        return parse_time(now)
    if spark is not None:
        configured = spark.conf.get(SESSION_KEY, None)
        if configured:
            return parse_time(configured)
    if _process_default is not None:
        return _process_default
    return datetime.now(UTC)


def start_of_day(t: datetime) -> datetime:
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def day_range(now: datetime, days_back: int, span_days: int = 1):
    """Half-open range of whole UTC days: [D - days_back, D - days_back + span_days)."""
    start = start_of_day(now) - timedelta(days=days_back)
    return start, start + timedelta(days=span_days)


def trailing_range(now: datetime, minutes: float):
    """Closed range [now - minutes, now]."""
    return now - timedelta(minutes=minutes), now


def last_complete_window(now: datetime, minutes: int):
    """The aligned window that just ended, aligned within the hour.

    The end is ``now`` floored to a multiple of ``minutes`` inside its hour, and
    the start is one width earlier.  Widths must divide 60 so that windows do
    not overlap across hours.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"window width must divide 60, got {minutes}")
    end = now.replace(minute=(now.minute // minutes) * minutes, second=0, microsecond=0)
    return end - timedelta(minutes=minutes), end


def version_stamp(now: datetime) -> str:
    """Model version name, ``yyyyMMdd_HHmmss``; text order is time order."""
    return now.strftime("%Y%m%d_%H%M%S")
