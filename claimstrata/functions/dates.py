"""Strict parsers for date and timestamp strings.

A string is parsed only if it exactly matches the expected format (zero-padded ASCII digits, no surrounding
characters) and is a valid date in the years 0001 to 9999. Invalid input returns null and never raises.
Source systems use `dd.MM.yyyy` and `dd.MM.yyyy HH:mm`; silver uses `yyyy-MM-dd` and
`yyyy-MM-dd HH:mm:ss`. All times are UTC.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROS_PER_MINUTE = 60_000_000

_YEAR = "(?!0000)[0-9]{4}"
_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = f"{_MINUTE}:[0-5][0-9]"
_SOURCE_DATE = rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}"
# Days 1-28 exist in every month, so these dates can be reformatted without calendar validation.
_ALWAYS_VALID_SOURCE_DATE = rf"(?:0[1-9]|1[0-9]|2[0-8])\.(?:0[1-9]|1[0-2])\.{_YEAR}"
_ISO_DATE = f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _date_prefix_to_iso(text: Column) -> Column:
    # Valid input is ASCII, and slicing bytes is faster than slicing characters.
    raw = text.cast("string").cast("binary")
    dash = F.lit(b"-")
    return F.concat(
        raw.substr(7, 4), dash, raw.substr(4, 2), dash, raw.substr(1, 2)
    ).cast("string")


def _parse_source_date_prefix(text: Column) -> Column:
    # Reformatting and casting is more than twice as fast as a pattern-based parser.
    return _date_prefix_to_iso(text).try_cast("date")


def _parse_utc_timestamp(iso_text: Column) -> Column:
    return F.concat(iso_text, F.lit("Z")).try_cast("timestamp")


def source_date(text: Column) -> Column:
    """Parse a `dd.MM.yyyy` string as a date."""
    return F.when(_matches_pattern(text, _SOURCE_DATE), _parse_source_date_prefix(text))


def source_time_day(text: Column) -> Column:
    """Extract the date from a `dd.MM.yyyy HH:mm` string."""
    return F.when(
        _matches_pattern(text, f"{_SOURCE_DATE} {_MINUTE}"),
        _parse_source_date_prefix(text),
    )


def source_date_as_iso(text: Column) -> Column:
    """Reformat a `dd.MM.yyyy` string as `yyyy-MM-dd`."""
    is_valid = (
        _matches_pattern(text, _ALWAYS_VALID_SOURCE_DATE)
        | source_date(text).isNotNull()
    )
    return F.when(is_valid, _date_prefix_to_iso(text))


def source_time_as_iso(text: Column) -> Column:
    """Reformat a `dd.MM.yyyy HH:mm` string as `yyyy-MM-dd HH:mm:00`."""
    is_valid = (
        _matches_pattern(text, f"{_ALWAYS_VALID_SOURCE_DATE} {_MINUTE}")
        | source_time_day(text).isNotNull()
    )
    return F.when(
        is_valid, F.concat(_date_prefix_to_iso(text), text.substr(11, 6), F.lit(":00"))
    )


def source_time(text: Column) -> Column:
    """Parse a `dd.MM.yyyy HH:mm` string as a timestamp."""
    minutes = text.substr(12, 2).try_cast("bigint") * 60 + text.substr(15, 2).try_cast(
        "bigint"
    )
    return F.timestamp_micros(
        F.unix_micros(utc_midnight(source_time_day(text)))
        + minutes * _MICROS_PER_MINUTE
    )


def iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` string as a date."""
    return F.when(_matches_pattern(text, _ISO_DATE), text.try_cast("date"))


def iso_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a timestamp."""
    return F.when(
        _matches_pattern(text, f"{_ISO_DATE} {_SECOND}"), _parse_utc_timestamp(text)
    )


def iso_timestamp_to_date(text: Column) -> Column:
    """Extract the date from a `yyyy-MM-dd HH:mm:ss` string."""
    return F.when(
        _matches_pattern(text, f"{_ISO_DATE} {_SECOND}"),
        text.substr(1, 10).try_cast("date"),
    )


def iso_instant(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` string as a timestamp.

    Accepts up to six fractional digits and an optional `Z`, `+HH:mm` or `-HH:mm` offset.
    """
    zone_pattern = f"(?:Z|[+-]{_MINUTE})"
    local_timestamp = _parse_utc_timestamp(
        F.regexp_replace(text, rf"{zone_pattern}\z", "")
    )
    offset = F.coalesce(
        F.regexp_substr(text, F.lit(rf"[+-]{_MINUTE}\z")), F.lit("00:00")
    )
    offset_minutes = offset.try_cast("interval hour to minute").cast("bigint")
    return F.when(
        _matches_pattern(
            text, rf"{_ISO_DATE}T{_SECOND}(?:\.[0-9]{{1,6}})?{zone_pattern}?"
        ),
        F.timestamp_micros(
            F.unix_micros(local_timestamp) - offset_minutes * _MICROS_PER_MINUTE
        ),
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)


def quarter_number(date_col: Column) -> Column:
    """Return the calendar quarter index since year 0, for computing the number of quarters between two dates."""
    return F.year(date_col) * 4 + F.quarter(date_col)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC rather than system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return `dt` as a timestamp literal, defaulting to the current time."""
    return F.lit(as_utc(dt or datetime.now(UTC)))
