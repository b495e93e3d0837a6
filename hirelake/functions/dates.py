"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_midnight(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# Accepted timestamp text: date, T or one space, time with optional
# fraction, optional Z or +HH:MM/-HH:MM offset.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ISO-like text to a timestamp; no offset means UTC; else NULL."""
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    normal = F.replace(text, F.lit(" "), F.lit("T"))
    with_zone = F.when(has_zone, normal).otherwise(F.concat(normal, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), with_zone.try_cast("timestamp"))


# Strict envelope time: UTC text YYYY-MM-DDTHH:MM:SSZ or YYYY-MM-DD HH:MM:SS.
ENVELOPE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})\z"


def parse_envelope_time(text: Column) -> Column:
    """Parse the strict UTC envelope time; anything else gives NULL."""
    iso = F.concat(F.replace(F.replace(text, F.lit(" "), F.lit("T")), F.lit("Z"), F.lit("")), F.lit("Z"))
    return F.when(text.rlike(ENVELOPE_TIME), iso.try_cast("timestamp"))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_utc_seconds(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text of a timestamp in UTC, fraction cut."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("Z"))
