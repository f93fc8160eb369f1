"""Enrichment of session-ordered views: position, previous time, time on page, ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.time import iso_from_millis, iso_from_timestamp, seconds_between
from sessionflow.operators.sessions import ordered_scan, session_id
from sessionflow.session import staged

SESSION_GAP_MS = 60_000
ARRIVAL_BUCKET_US = 60_000_000


def time_on_page(ts: Column, next_ts: Column, is_last: Column, engaged_time: Column) -> Column:
    """Seconds until the next view of the session; the last view takes its engaged time or 0."""
    fallback = F.coalesce(engaged_time.cast("double"), F.lit(0.0))
    return F.when(is_last, fallback).otherwise(seconds_between(next_ts, ts))


def processing_clock(clock: Column | None = None) -> Column:
    """The run's clock printed like every other time; a fixed clock column can be passed in."""
    return iso_from_timestamp(clock if clock is not None else F.current_timestamp())


def enriched_columns(
    session: Column,
    clock: Column | None = None,
    ts: str = "timestamp_ms",
) -> list[Column]:
    """The enriched-view columns for rows that carry the scan columns of one session order."""
    t = F.col(ts)
    return [
        F.col("event_name"),
        F.col("user_id"),
        F.col("page_id"),
        iso_from_millis(t).alias("timestamp_iso"),
        processing_clock(clock).alias("processing_timestamp_iso"),
        time_on_page(t, F.col("_next"), F.col("_is_last"), F.col("event_params.engaged_time")).alias(
            "time_spent_on_page_seconds"
        ),
        F.col("_seq").alias("sequence_number"),
        session.alias("session_id"),
        iso_from_millis(F.col("_prev")).alias("previous_timestamp_iso"),
        F.col("event_params"),
    ]


def sessions_by_event_time(
    views: DataFrame,
    key: str = "group_key",
    ties: Sequence[str] = ("kafka_partition", "kafka_offset"),
    gap_ms: int = SESSION_GAP_MS,
    dedupe_on: Sequence[str] | None = None,
    bucket_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Cuts each key's views into sessions on timestamp_ms; exactly ``gap_ms`` splits."""
    return ordered_scan(views, [key], "timestamp_ms", ties, gap=gap_ms, bucket_width=bucket_ms, dedupe_on=dedupe_on)


def sessions_by_arrival(
    views: DataFrame,
    key: str = "group_key",
    ties: Sequence[str] = ("kafka_partition", "kafka_offset"),
    gap_ms: int = SESSION_GAP_MS,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Cuts sessions on arrival time, then orders each session's views by timestamp_ms.

    Adds ``_arrival_start`` and ``_arrival_end`` (microseconds of the session's first and
    last arrival) and ``_arrival_rows``, plus the scan columns of the second, in-session
    order by timestamp_ms.
    """
    cut = ordered_scan(
        views.withColumn("_arrival_us", F.unix_micros("arrival_ts")),
        [key],
        "_arrival_us",
        ties,
        gap=gap_ms * 1000,
        bucket_width=ARRIVAL_BUCKET_US,
        dedupe_on=dedupe_on,
    )
    cut = cut.select(
        *[c for c in views.columns],
        "_arrival_us",
        F.col("_session_start").alias("_arrival_start"),
        F.col("_session_end").alias("_arrival_end"),
        F.col("_session_rows").alias("_arrival_rows"),
    )
    cut = staged(cut, "arrival-sessions")
    return ordered_scan(cut, [key, "_arrival_start"], "timestamp_ms", ties, gap=None, bucket_width=SESSION_GAP_MS)


def event_time_session_id(key: str = "group_key") -> Column:
    return session_id([F.col(key)], F.col("_session_start"))


def arrival_session_id(key: str = "group_key") -> Column:
    return session_id([F.col(key)], F.col("_arrival_start"), F.lit("arrival"))
