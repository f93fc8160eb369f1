"""Validation rules, test-traffic filter and grouping-key choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes_validation(params: Column) -> Column:
    """Event parameters present, with a test flag and a non-empty title (blanks pass)."""
    return (
        params.isNotNull()
        & params["test_event"].isNotNull()
        & params["page_title"].isNotNull()
        & (F.length(params["page_title"]) > 0)
    )


def is_test_event(params: Column) -> Column:
    """True only for events flagged as test traffic; null flags and parameters are not."""
    return F.coalesce(params["test_event"], F.lit(False))


def reject_reason(decode_ok: Column, params: Column, timestamp_ms: Column, group_key: Column | None) -> Column:
    """The first rule a record fails, or null when it is kept."""
    reason = (
        F.when(~decode_ok, "decode_error")
        .when(params.isNull(), "missing_event_params")
        .when(params["test_event"].isNull(), "missing_test_event")
        .when(params["page_title"].isNull() | (F.length(params["page_title"]) == 0), "missing_page_title")
        .when(params["test_event"], "test_event")
        .when(timestamp_ms.isNull(), "missing_timestamp")
    )
    if group_key is not None:
        reason = reason.when(group_key.isNull(), "missing_key")
    return reason


def group_key(record_key: Column, user_id: Column) -> Column:
    """The record key exactly as stored, else the payload user id."""
    return F.coalesce(record_key, user_id)


def key_source(record_key: Column, user_id: Column) -> Column:
    return F.when(record_key.isNotNull(), "record_key").when(user_id.isNotNull(), "user_id")


def with_outcome(decoded: DataFrame, key: Column) -> DataFrame:
    """Adds group_key and reject_reason to decoded rows."""
    return decoded.withColumn("group_key", key).withColumn(
        "reject_reason",
        reject_reason(F.col("decode_ok"), F.col("event_params"), F.col("timestamp_ms"), F.col("group_key")),
    )
