"""Record-level jobs over the landed topic: decode, check, key and clean each record.

Every job counts copies of one (kafka_partition, kafka_offset) once. Decoding runs on the
map side; only narrow projections of the decoded records are shuffled to remove copies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.decode import decode_payload
from sessionflow.operators.quality import (
    group_key,
    is_test_event,
    key_source,
    passes_validation,
    with_outcome,
)
from sessionflow.schema import PAYLOAD_COLUMNS, RECORD_COLUMNS, RECORD_ID
from sessionflow.session import work_dir
from sessionflow.sources.tables import read_records

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "group_key", *PAYLOAD_COLUMNS]


def decoded_records(records: DataFrame) -> DataFrame:
    """Every delivered row with decode_ok, the payload, group_key and reject_reason.

    Copies of a record are still present; they decode alike.
    """
    decoded = decode_payload(records, "value")
    return with_outcome(decoded, group_key(F.col("record_key"), F.col("user_id")))


def decode_records(records: DataFrame) -> DataFrame:
    """One row per record: its id, decode_ok and the decoded payload."""
    return decode_payload(records, "value").select(*RECORD_ID, "decode_ok", *PAYLOAD_COLUMNS).dropDuplicates(RECORD_ID)


def clean_views(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Kept views: decoded, valid, not test traffic, timed and keyed.

    With ``dedupe=False`` copies of a record stay, for jobs that remove them in a later
    shuffle they need anyway.
    """
    clean = decoded_records(records).where(F.col("reject_reason").isNull()).select(*CLEAN_COLUMNS)
    return clean.dropDuplicates(RECORD_ID) if dedupe else clean


def record_outcomes(records: DataFrame) -> DataFrame:
    """One row per record: kafka_partition, kafka_offset, reject_reason."""
    return decoded_records(records).select(*RECORD_ID, "reject_reason").dropDuplicates(RECORD_ID)


def outcome_counts(outcomes: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """Records per outcome, with 'kept' for a null reason."""
    return (
        outcomes.select(F.coalesce(F.col(reason), F.lit("kept")).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records, raw and unchanged, with their reason; one row per record."""
    return (
        decoded_records(records)
        .where(F.col("reject_reason").isNotNull())
        .select(*RECORD_COLUMNS, "reject_reason")
        .dropDuplicates(RECORD_ID)
    )


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Writes rejected records to a quarantine table and logs the count of each reason."""
    rejects.write.mode("errorifexists").partitionBy("reject_reason").parquet(path)
    stored = rejects.sparkSession.read.parquet(path)
    for row in stored.groupBy("reject_reason").count().collect():
        log.warning("quarantined %d records: %s", row["count"], row["reject_reason"])
    return stored.select(*RECORD_COLUMNS, "reject_reason")


# Jobs taking (spark, tables_dir).


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodes each record's JSON text into typed fields, flagging undecodable records."""
    return decode_records(read_records(spark, tables_dir))


def _decoded_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_records(read_records(spark, tables_dir)).where("decode_ok").drop("decode_ok")


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation alone: keeps decoded records with parameters, a test flag and a title."""
    return _decoded_ok(spark, tables_dir).where(passes_validation(F.col("event_params")))


def drop_test_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-traffic filter alone: drops decoded records flagged as test events."""
    return _decoded_ok(spark, tables_dir).where(~is_test_event(F.col("event_params")))


def drop_untimed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops decoded records without timestamp_ms, which cannot be placed in a session."""
    return _decoded_ok(spark, tables_dir).where(F.col("timestamp_ms").isNotNull())


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's outcome: its first failed rule, or null when it is kept."""
    return record_outcomes(read_records(spark, tables_dir))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per outcome, to reconcile kept plus rejected against the whole input."""
    return outcome_counts(record_outcomes(read_records(spark, tables_dir)))


def resolve_record_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's grouping key and where it came from."""
    decoded = decode_payload(read_records(spark, tables_dir), "value")
    return decoded.select(
        *RECORD_ID,
        group_key(F.col("record_key"), F.col("user_id")).alias("group_key"),
        key_source(F.col("record_key"), F.col("user_id")).alias("key_source"),
    ).dropDuplicates(RECORD_ID)


def clean_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned view set that session jobs start from, one row per record."""
    return clean_views(read_records(spark, tables_dir))


def quarantine_rejects(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes every rejected record with its reason to a quarantine table and returns it."""
    path = output_dir or work_dir(spark, "quarantine")
    return write_quarantine(rejected_records(read_records(spark, tables_dir)), path)
