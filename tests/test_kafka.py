"""Kafka options and the projection of connector rows to landed records."""

import datetime as dt

from sessionflow.sources.kafka import as_records, consumer_options


def test_consumer_settings_are_prefixed_and_offset_reset_becomes_starting_offsets():
    opts = consumer_options("b:9092", "views", consumer_config={"group.id": "g", "auto.offset.reset": "earliest"})
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "views",
        "kafka.group.id": "g",
        "startingOffsets": "earliest",
    }


def test_explicit_starting_offsets_win():
    opts = consumer_options("b:9092", "views", starting_offsets="earliest", consumer_config={"auto.offset.reset": "latest"})
    assert opts["startingOffsets"] == "earliest"
    assert "kafka.auto.offset.reset" not in opts


def test_default_start_is_latest():
    assert consumer_options("b:9092", "views")["startingOffsets"] == "latest"


def test_connector_rows_become_records(spark):
    raw = spark.createDataFrame(
        [(bytearray(b"user_1"), bytearray(b'{"a": 1}'), "views", 3, 42, dt.datetime(2026, 3, 1, 12, 0, 0), 1)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    row = as_records(raw).first()
    assert row.asDict() == {
        "kafka_partition": 3,
        "kafka_offset": 42,
        "record_key": "user_1",
        "value": '{"a": 1}',
        "arrival_ts": dt.datetime(2026, 3, 1, 12, 0, 0),
    }
