"""Event time parsing and time bucketing.

All arithmetic is in UTC, so results do not depend on the session time zone. Unparseable event
times become null instead of failing the job.
"""

import calendar
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = datetime | str

CALENDAR_INTERVALS = ("week", "month", "year")

# Bounds of the supported timestamp range, years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799
FIRST_INSTANT, LAST_INSTANT = (
    bound.replace(tzinfo=UTC) for bound in (datetime.min, datetime.max)
)

_UNIT_SECONDS = {
    "second": 1,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}
_UNIT_MONTHS = {"month": 1, "year": 12}
_DURATION_PATTERN = re.compile(r"(\d+)?\s*(second|minute|hour|day|week|month|year)s?")

_ISO_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def time_from_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    seconds = epoch_seconds.try_cast("bigint")
    return F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def time_from_millis(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds (integer or digit string) to a timestamp truncated to seconds."""
    millis_str = epoch_millis.cast("string")
    seconds = (millis_str.try_cast("bigint") / 1000).cast("bigint")
    return F.timestamp_seconds(
        F.when(millis_str.rlike(r"^\d+\z") & (seconds <= _MAX_EPOCH_SECONDS), seconds)
    )


def time_from_iso(text: Column) -> Column:
    """Parse an ISO-8601 datetime string as a timestamp, assuming UTC if it has no offset.

    The format is validated first because a plain cast also accepts partial values like ``2025``.
    """
    with_offset = F.when(
        text.rlike(rf"{_ISO_LOCAL_TIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def time_from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ column to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _UNIT_SECONDS["day"]).cast("int")
    )


def bucket_start(timestamp: Column, interval: str) -> Column:
    """Return the start of the time bucket containing ``timestamp``.

    ``week`` (starting Monday), ``month`` and ``year`` follow the UTC calendar. Any other interval
    is a fixed duration aligned to the epoch.
    """
    if interval in CALENDAR_INTERVALS:
        first_day = F.unix_date(F.trunc(utc_date(timestamp), interval)).cast("bigint")
        return F.timestamp_seconds(first_day * _UNIT_SECONDS["day"])
    bucket_seconds = duration_seconds(interval)
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / bucket_seconds) * bucket_seconds
    )


def duration_seconds(duration: str) -> int:
    """Convert a fixed duration such as ``5 minutes`` or ``day`` to seconds."""
    amount, unit = _parse_duration(duration)
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"{duration!r} has no fixed length")
    return amount * _UNIT_SECONDS[unit]


def as_utc(instant: Instant | None = None) -> datetime:
    """Convert ``instant`` (default: now) to a UTC datetime. Naive values are assumed to be UTC."""
    if instant is None:
        return datetime.now(UTC)
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_micros(instant: Instant) -> int:
    """Convert ``instant`` to microseconds since the Unix epoch."""
    return (as_utc(instant) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )


def time_ago(duration: str, now: Instant | None = None) -> datetime:
    """Subtract ``duration`` from ``now``, using calendar arithmetic for months and years."""
    now_utc = as_utc(now)
    amount, unit = _parse_duration(duration)
    if unit in _UNIT_SECONDS:
        return now_utc - timedelta(seconds=amount * _UNIT_SECONDS[unit])
    year, month_index = divmod(
        now_utc.year * 12 + now_utc.month - 1 - amount * _UNIT_MONTHS[unit], 12
    )
    _, last_day = calendar.monthrange(year, month_index + 1)
    return now_utc.replace(
        year=year, month=month_index + 1, day=min(now_utc.day, last_day)
    )


def _parse_duration(duration: str) -> tuple[int, str]:
    match = _DURATION_PATTERN.fullmatch(duration.strip().lower())
    if not match:
        raise ValueError(f"{duration!r} is not a duration such as '5 minutes'")
    return int(match[1] or 1), match[2]
