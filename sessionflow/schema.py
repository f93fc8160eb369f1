"""Schemas of the page-view data model."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_PARAMS = T.StructType(
    [
        T.StructField("engaged_time", T.LongType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField("test_event", T.BooleanType()),
    ]
)

# Decoded payload columns, in output order.
PAYLOAD_COLUMNS = ["event_name", "user_id", "page_id", "timestamp_ms", "event_params"]

# Topic records as landed: one row per delivery; (kafka_partition, kafka_offset) names a record.
RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "record_key", "value", "arrival_ts"]
RECORD_ID = ["kafka_partition", "kafka_offset"]

# Lines of landed JSON-lines files; (file_path, line_no) names a line.
LINE_ID = ["file_path", "line_no"]

# Columns of an enriched page view, after the row's identifying columns.
ENRICHED_COLUMNS = [
    "event_name",
    "user_id",
    "page_id",
    "timestamp_iso",
    "processing_timestamp_iso",
    "time_spent_on_page_seconds",
    "sequence_number",
    "session_id",
    "previous_timestamp_iso",
    "event_params",
]

# Reject reasons, in the order the rules are applied.
REJECT_REASONS = [
    "decode_error",
    "missing_event_params",
    "missing_test_event",
    "missing_page_title",
    "test_event",
    "missing_timestamp",
    "missing_key",
]
