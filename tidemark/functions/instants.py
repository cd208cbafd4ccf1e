"""UTC timestamp arithmetic. All calculations use epoch values, so they are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.definitions import DAY
from tidemark.functions.arithmetic import floor_to_multiple

# An ISO-8601 timestamp: date, time to the second, up to nine fractional digits, and a UTC offset.
ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"
)


def truncate_to_millis(timestamp: Column | str) -> Column:
    return F.timestamp_millis(F.unix_millis(timestamp))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds. Spark intervals count days in the session time zone, where DST days last 23 or 25 hours."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing `timestamp`."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), period_seconds)
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def is_on_utc_date(timestamp: Column, day: date) -> Column:
    """Return whether `timestamp` falls on a UTC date, using a range predicate so Parquet can skip row groups."""
    return (timestamp >= utc_midnight(day)) & (
        timestamp < utc_midnight(day) + timedelta(days=1)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to millisecond precision; return null if the format or value is invalid."""
    return truncate_to_millis(
        F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    )


def format_instant(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. `2025-03-08T10:00:00Z`."""
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end`, rounded down to seconds."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))
