"""Timestamp and date functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400

# By default, Spark writes JSON timestamps in the session time zone with only millisecond precision.
JSON_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_ISO_DATE_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    validated = regexp_extract(text, _ISO_DATE_TIME, 0)
    with_seconds = regexp_replace(validated, r"\A.{16}(?!:)", "$0:00")
    with_zone = regexp_replace(with_seconds, r"\A.{19}[.,0-9]*\z", "$0Z")
    return translate(with_zone, ",", ".").try_cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / 3600)


def utc_midnight(date: Column) -> Column:
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add days of exactly 24 hours, regardless of daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + days * lit(SECONDS_PER_DAY * 1_000_000)
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6
