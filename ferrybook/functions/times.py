"""Parse, convert and format timestamps. Tables store timestamps as ``timestamp_ntz`` in UTC."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = datetime | str

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ZONE_NAME_PATTERN = r"[A-Za-z][A-Za-z_/]*"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def as_utc(instant: Instant) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime."""
    dt = datetime.fromisoformat(instant) if isinstance(instant, str) else instant
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(instant: Instant) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{as_utc(instant).isoformat()}'")


def in_range(time: Column, start: Instant, end: Instant) -> Column:
    """Check whether ``start <= time < end``. The interval is half-open so adjacent ranges don't overlap."""
    return (time >= time_literal(start)) & (time < time_literal(end))


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input."""
    return F.regexp_substr(text, F.lit(rf"^{_DATE_PATTERN}\z")).try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp and convert it to UTC. Assume UTC if there is no offset; return null for invalid input."""
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"),
        to_utc(text.try_cast("timestamp")),
    ).when(
        text.rlike(rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_wall_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a wall-clock timestamp without time zone conversion, ignoring any trailing zone name or offset.

    Non-ISO strings are parsed with the first matching Spark datetime pattern in ``formats``, or else become null.
    """
    iso_pattern = rf"^{_DATE_PATTERN}(?:{_TIME_PATTERN}(?= ?(?:{_OFFSET_PATTERN}|{_ZONE_NAME_PATTERN})?\z)|\z)"
    text_without_zone = F.regexp_replace(
        text, rf"(?: ?{_OFFSET_PATTERN}| {_ZONE_NAME_PATTERN})\z", ""
    )
    fallbacks = [
        _parse_formatted(candidate, pattern)
        for pattern in formats
        for candidate in (text, text_without_zone)
    ]
    return F.coalesce(
        F.regexp_substr(text, F.lit(iso_pattern)).try_cast("timestamp_ntz"), *fallbacks
    )


def _parse_formatted(text: Column, pattern: str) -> Column:
    """Parse via JSON, as ``to_timestamp_ntz`` raises on bad input and ``try_to_timestamp`` uses the session time zone."""
    json_text = F.to_json(F.struct(text.alias("time")))
    return F.from_json(
        json_text, "time timestamp_ntz", {"timestampNTZFormat": pattern}
    )["time"]


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_epoch_seconds(F.floor(epoch_seconds(time)))


def epoch_millis(time: Column) -> Column:
    """Convert a timestamp, or a date at midnight, to epoch milliseconds, truncated toward zero."""
    return (epoch_seconds(time) * 1000).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp, or a date at midnight, to epoch seconds as an exact decimal."""
    return (time.cast("timestamp_ntz") - F.expr(_EPOCH)).cast("decimal(20,6)")


def format_utc(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(time.cast("string"), ".", 1)


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.000Z``, dropping fractional seconds."""
    return F.concat(F.replace(format_utc(time), F.lit(" "), F.lit("T")), F.lit(".000Z"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def expiry_time(base_time: Column, ttl_seconds: Column) -> Column:
    """Return ``base_time`` plus a TTL, or null if the TTL is null or the result is outside the years 1 to 9999."""
    expiry_seconds = epoch_seconds(base_time) + ttl_seconds
    return F.when(
        (expiry_seconds >= _FIRST_SECOND) & (expiry_seconds < _LAST_SECOND + 1),
        from_epoch_seconds(expiry_seconds),
    )
