"""Time expressions: epoch-aligned windows, UTC days and text bounds.

Window starts are computed from microseconds since the epoch, so they do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "sec": 1, "s": 1,
    "minute": 60, "min": 60, "m": 60, "hour": 3600, "h": 3600, "day": 86400, "d": 86400,
    "week": 604800,
}

RETENTION_SECONDS = 7_776_000  # pair history rows live 90 days after they are written


def duration_seconds(value) -> int:
    """Seconds in ``value``: a number of seconds, a timedelta or text like '1 hour'."""
    if isinstance(value, dt.timedelta):
        secs = value.total_seconds()
    elif isinstance(value, (int, float)):
        secs = float(value)
    else:
        m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", str(value))
        if not m or m.group(2).lower() not in _UNITS:
            raise ValueError(f"not a duration: {value!r}")
        secs = float(m.group(1)) * _UNITS[m.group(2).lower()]
    if secs <= 0 or secs != int(secs):
        raise ValueError(f"duration must be a positive whole number of seconds: {value!r}")
    return int(secs)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


def ntz_as_utc(ts: Column) -> Column:
    """Read a TIMESTAMP_NTZ column as a UTC instant, independent of session zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ts).cast("timestamp")


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def window_start(ts: Column, window) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + w)`` holding ``ts``."""
    us = duration_seconds(window) * 1_000_000
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(us)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def days_between(start: dt.datetime | None, end: dt.datetime | None) -> tuple:
    """UTC dates bounding ``[start, end]`` for partition pruning on ``day``."""
    lo = start.astimezone(dt.timezone.utc).date() if start else None
    hi = end.astimezone(dt.timezone.utc).date() if end else None
    return lo, hi


# Accepted text forms of a search bound: YYYY-MM-DD, YYYY-MM-DD HH:MM or
# YYYY-MM-DD HH:MM:SS, with a space or T between date and time and an
# optional trailing Z; always UTC.  A date alone is that day's first instant.
BOUND_PATTERN = r"\A(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?)?Z?\z"


def parse_bound(text: Column) -> Column:
    """Parse a bound given as text into a TIMESTAMP; null if it does not parse."""
    ok = text.rlike(BOUND_PATTERN)
    date = F.regexp_extract(text, BOUND_PATTERN, 1)
    hm = F.regexp_extract(text, BOUND_PATTERN, 2)
    sec = F.regexp_extract(text, BOUND_PATTERN, 3)
    iso = F.concat(
        date, F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.lit("Z"),
    )
    return F.when(ok, iso.try_cast("timestamp"))


def parse_bound_py(value) -> dt.datetime:
    """Parse a scalar bound (text or datetime) into an aware UTC datetime.

    Raises ``ValueError`` on text that is not in an accepted form.
    """
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?)?Z?", str(value))
    if not m:
        raise ValueError(f"not a time bound: {value!r}")
    text = f"{m.group(1)}T{m.group(2) or '00:00'}{m.group(3) or ':00'}"
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text in UTC with milliseconds, like 2025-03-01T12:00:00.123Z."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
