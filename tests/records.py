"""Builders of small landed-record tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

RECORD_DDL = "kafka_partition int, kafka_offset bigint, record_key string, value string, arrival_ts timestamp"


def payload(user="user_1", page="page_1", ts=1_700_000_000_000, engaged=5, title="Title", source="organic", test=False, **extra):
    body = {
        "event_name": "page_view",
        "user_id": user,
        "page_id": page,
        "timestamp_ms": ts,
        "event_params": {"engaged_time": engaged, "page_title": title, "traffic_source": source, "test_event": test},
    }
    body.update(extra)
    return json.dumps(body)


def at(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).replace(tzinfo=None)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (partition, offset, key, value, arrival epoch ms)."""
    return spark.createDataFrame([(p, o, k, v, at(a)) for p, o, k, v, a in rows], RECORD_DDL)


def write_tables(spark: SparkSession, folder: str, recs: DataFrame) -> str:
    recs.write.mode("overwrite").parquet(f"{folder}/page_view_records.parquet")
    return folder
