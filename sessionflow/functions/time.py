"""Time expressions shared by the jobs. They assume a UTC session (see ``configure``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output format of every printed time: UTC, three fraction digits and a trailing Z.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_from_millis(ms: Column) -> Column:
    """Epoch milliseconds printed as ISO-8601 in UTC, e.g. 2026-03-01T22:14:37.324Z."""
    return F.date_format(F.timestamp_millis(ms), ISO_MILLIS)


def iso_from_timestamp(ts: Column) -> Column:
    """A timestamp printed as ISO-8601 in UTC with milliseconds."""
    return F.date_format(ts, ISO_MILLIS)


def millis_of(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(F.timestamp_millis(ms))


def seconds_between(later_ms: Column, earlier_ms: Column) -> Column:
    """Difference of two epoch-millisecond values in seconds, as a double."""
    return (later_ms - earlier_ms).cast("double") / F.lit(1000.0)
