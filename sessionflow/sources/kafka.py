"""Kafka source and sink in the shape the jobs use.

A topic read with Spark's Kafka connector is projected to the landed-record columns:
kafka_partition, kafka_offset, record_key, value and arrival_ts (the record timestamp,
which is the arrival time on topics with log-append time).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = "earliest"
LATEST = "latest"


def consumer_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | None = None,
    consumer_config: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")``.

    Consumer settings are passed with the ``kafka.`` prefix. Spark manages offsets itself,
    so an ``auto.offset.reset`` setting is turned into ``startingOffsets``; an explicit
    ``starting_offsets`` wins over it. Without either, reading starts at the latest offset.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    config = dict(consumer_config or {})
    reset = config.pop("auto.offset.reset", None)
    if starting_offsets is None:
        starting_offsets = reset if reset in (EARLIEST, LATEST) else LATEST
    for key, value in config.items():
        options[f"kafka.{key}"] = str(value)
    options["startingOffsets"] = starting_offsets
    return options


def as_records(raw: DataFrame) -> DataFrame:
    """Projects Kafka rows to the landed-record columns; other metadata is dropped."""
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def read_topic_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """The topic as a stream of landed-record rows."""
    return as_records(spark.readStream.format("kafka").options(**options).load())


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """The topic as a batch of landed-record rows (from the starting offsets to the end)."""
    batch_options = dict(options)
    if batch_options.get("startingOffsets") == LATEST:
        batch_options["startingOffsets"] = EARLIEST
    return as_records(spark.read.format("kafka").options(**batch_options).load())


def write_topic(keyed: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publishes (key, value) rows as UTF-8 text records."""
    (
        keyed.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
