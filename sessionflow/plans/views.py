"""Session jobs over the landed topic: sessions, positions, time on page and outputs.

The flagship job, :func:`run_enriched_views`, reads the topic records once. One pass
decodes and checks them and writes a staged table holding the rejected records (raw, for
the quarantine) and the kept views (typed). Sessions are then built from the kept views
with the skew-safe ordered scan, which also drops re-landed copies, so the full rows are
shuffled once. The enriched views are written as Parquet and as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.time import iso_from_millis
from sessionflow.operators.enrich import (
    SESSION_GAP_MS,
    arrival_session_id,
    enriched_columns,
    event_time_session_id,
    sessions_by_arrival,
    sessions_by_event_time,
    time_on_page,
)
from sessionflow.plans.records import CLEAN_COLUMNS, clean_views, decoded_records, write_quarantine
from sessionflow.schema import RECORD_COLUMNS, RECORD_ID
from sessionflow.session import staged, work_dir
from sessionflow.sources.tables import read_records

ENRICHED_ID = ["kafka_partition", "kafka_offset", "group_key"]


def event_time_sessions(views: DataFrame, gap_ms: int = SESSION_GAP_MS, dedupe: bool = True) -> DataFrame:
    """Clean views with the scan columns of their event-time session."""
    return sessions_by_event_time(views, gap_ms=gap_ms, dedupe_on=RECORD_ID if dedupe else None)


def enrich_event_time(views: DataFrame, clock: Column | None = None, gap_ms: int = SESSION_GAP_MS, dedupe: bool = True) -> DataFrame:
    """One enriched row per clean view, sessions cut on event time."""
    scanned = event_time_sessions(views, gap_ms, dedupe)
    return scanned.select(*ENRICHED_ID, *enriched_columns(event_time_session_id(), clock))


def enrich_arrival_time(views: DataFrame, clock: Column | None = None, gap_ms: int = SESSION_GAP_MS, dedupe: bool = True) -> DataFrame:
    """One enriched row per clean view, sessions cut on arrival time and ordered by event time."""
    scanned = sessions_by_arrival(views, gap_ms=gap_ms, dedupe_on=RECORD_ID if dedupe else None)
    return scanned.select(*ENRICHED_ID, *enriched_columns(arrival_session_id(), clock))


def staged_clean_views(records: DataFrame) -> DataFrame:
    """Clean views written once, so a session scan does not decode the records twice."""
    return staged(clean_views(records, dedupe=False), "clean-views")


def enriched_views(records: DataFrame, clock: Column | None = None) -> DataFrame:
    """Enriched page views from topic records."""
    return enrich_event_time(staged_clean_views(records), clock)


# JSON output.

def view_json(dwell: str = "time_spent_on_page_seconds") -> Column:
    """One enriched view as a JSON object; null fields are left out, whole seconds print bare."""
    return F.to_json(
        F.struct(
            "event_name",
            "user_id",
            "page_id",
            "timestamp_iso",
            "processing_timestamp_iso",
            F.col(dwell).cast("decimal(38,3)").cast("variant").alias(dwell),
            "sequence_number",
            "session_id",
            "previous_timestamp_iso",
            "event_params",
        )
    )


def json_lines(views: DataFrame) -> DataFrame:
    return views.select("kafka_partition", "kafka_offset", view_json().alias("json"))


def write_json_lines(views: DataFrame, path: str) -> None:
    """Writes one JSON line per view as gzipped text files, since the lines repeat their field names."""
    views.select(view_json().alias("value")).write.mode("errorifexists").text(path, compression="gzip")


# Staged flagship job.

def stage_outcomes(records: DataFrame, path: str) -> DataFrame:
    """Decodes and checks every record once and writes a table split by outcome.

    Rejected rows keep their raw columns and reason; kept rows keep the typed view
    columns. Both land in one pass over the input, partitioned by ``stage``.
    """
    decoded = decoded_records(records)
    kept = F.col("reject_reason").isNull()
    staged = decoded.select(
        *RECORD_ID,
        F.when(~kept, F.col("record_key")).alias("record_key"),
        F.when(~kept, F.col("value")).alias("value"),
        "arrival_ts",
        "reject_reason",
        *[F.when(kept, F.col(c)).alias(c) for c in CLEAN_COLUMNS if c not in ("kafka_partition", "kafka_offset", "arrival_ts")],
        F.when(kept, "kept").otherwise("rejected").alias("stage"),
    )
    staged.write.mode("errorifexists").partitionBy("stage").parquet(path)
    return records.sparkSession.read.parquet(path)


def run_enriched_views(
    spark: SparkSession,
    records: DataFrame,
    output_dir: str,
    clock: Column | None = None,
) -> DataFrame:
    """The flagship batch job; returns the written enriched views.

    Writes under ``output_dir``: ``staged`` (outcomes), ``quarantine`` (rejected records
    with their reason), ``views`` (Parquet) and ``json`` (JSON lines).
    """
    staged = stage_outcomes(records, f"{output_dir}/staged")
    rejects = staged.where(F.col("stage") == "rejected").select(*RECORD_COLUMNS, "reject_reason").dropDuplicates(RECORD_ID)
    write_quarantine(rejects, f"{output_dir}/quarantine")
    views = enrich_event_time(staged.where(F.col("stage") == "kept").select(*CLEAN_COLUMNS), clock)
    views.write.mode("errorifexists").parquet(f"{output_dir}/views")
    written = spark.read.parquet(f"{output_dir}/views")
    write_json_lines(written, f"{output_dir}/json")
    return written


# Jobs taking (spark, tables_dir).

def enriched_page_views(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: topic records in, one enriched page view out per clean view.

    Sets rejected records aside in a quarantine table and writes the views as Parquet and
    JSON lines under ``output_dir`` (a new folder under the checkpoint root by default).
    """
    out = output_dir or work_dir(spark, "enriched-page-views")
    return run_enriched_views(spark, read_records(spark, tables_dir), out)


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigns every clean view to a per-key session by event time with a 60 s gap."""
    scanned = event_time_sessions(staged_clean_views(read_records(spark, tables_dir)))
    return scanned.select(
        "kafka_partition",
        "kafka_offset",
        "group_key",
        "timestamp_ms",
        event_time_session_id().alias("session_id"),
        F.col("_session_start").alias("session_start_ms"),
        F.col("_session_end").alias("session_end_ms"),
        F.col("_session_rows").alias("session_views"),
    )


def sessionize_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigns clean views to per-key sessions cut on arrival time (60 s gap)."""
    scanned = sessions_by_arrival(staged_clean_views(read_records(spark, tables_dir)), dedupe_on=RECORD_ID)
    return scanned.select(
        "kafka_partition",
        "kafka_offset",
        "group_key",
        "arrival_ts",
        arrival_session_id().alias("session_id"),
        F.timestamp_micros("_arrival_start").alias("session_first_arrival"),
        F.timestamp_micros("_arrival_end").alias("session_last_arrival"),
        F.col("_arrival_rows").alias("session_views"),
    )


def page_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view's position in its session and the time of the view before it."""
    scanned = event_time_sessions(staged_clean_views(read_records(spark, tables_dir)))
    return scanned.select(
        "kafka_partition",
        "kafka_offset",
        event_time_session_id().alias("session_id"),
        F.col("_seq").alias("sequence_number"),
        iso_from_millis(F.col("timestamp_ms")).alias("timestamp_iso"),
        iso_from_millis(F.col("_prev")).alias("previous_timestamp_iso"),
    )


def page_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time on page of every clean view and whether it is its session's last."""
    scanned = event_time_sessions(staged_clean_views(read_records(spark, tables_dir)))
    return scanned.select(
        "kafka_partition",
        "kafka_offset",
        time_on_page(F.col("timestamp_ms"), F.col("_next"), F.col("_is_last"), F.col("event_params.engaged_time")).alias(
            "time_spent_on_page_seconds"
        ),
        F.col("_is_last").alias("is_last"),
    )


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """Ids of the first delivery of each event: rows equal in record key and value text.

    The least (arrival_ts, kafka_partition, kafka_offset) of each group comes from an
    aggregate, which combines on the map side, so a much-repeated event does not load one
    task.
    """
    first = F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("_first")
    return decoded.groupBy("record_key", "value").agg(first).select("_first.kafka_partition", "_first.kafka_offset")


def without_retries(records: DataFrame) -> DataFrame:
    """Clean views of first deliveries.

    There are nearly as many first deliveries as views, which estimates of the aggregate's size
    miss, so the join is told to shuffle them and not to gather them for a broadcast.
    """
    clean = decoded_records(records).where(F.col("reject_reason").isNull())
    return clean.select(*CLEAN_COLUMNS).join(first_deliveries(clean).hint("merge"), on=RECORD_ID, how="left_semi")


def dedupe_retried_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched page views with producer retries removed (first delivery kept)."""
    return enrich_event_time(staged(without_retries(read_records(spark, tables_dir)), "first-deliveries"))


def json_lines_output(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Encodes each enriched view as one JSON line and writes them as gzipped text files."""
    out = output_dir or work_dir(spark, "json-lines")
    views = enriched_views(read_records(spark, tables_dir))
    lines = json_lines(views)
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    written = spark.read.parquet(f"{out}/lines")
    written.select(F.col("json").alias("value")).write.mode("errorifexists").text(f"{out}/text", compression="gzip")
    return written


def keyed_payload() -> Column:
    """A clean view as the JSON value of a keyed record; null fields are left out."""
    return F.to_json(F.struct("event_name", "user_id", "page_id", "timestamp_ms", "event_params"))


def keyed_records(views: DataFrame) -> DataFrame:
    return views.select("kafka_partition", "kafka_offset", F.col("group_key").alias("key"), keyed_payload().alias("value"))


def write_keyed_folder(keyed: DataFrame, path: str) -> None:
    """Writes (key, value) records as UTF-8 bytes to a folder laid out like a topic dump."""
    keyed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")).write.mode(
        "errorifexists"
    ).parquet(path)


def keyed_topic_publish(spark: SparkSession, tables_dir: str, sink=None, output_dir: str | None = None) -> DataFrame:
    """Clean views as keyed JSON records for a downstream topic, keyed by user.

    ``sink`` is a callable that writes the (key, value) DataFrame, such as
    :func:`sessionflow.sources.kafka.write_topic` bound to a broker and topic. Without one
    the records go, as UTF-8 key and value bytes, to a folder under ``output_dir`` (a new
    folder under the checkpoint root by default). Returns the published records.
    """
    out = keyed_records(clean_views(read_records(spark, tables_dir)))
    path = f"{output_dir or work_dir(spark, 'keyed-topic')}/records"
    out.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if sink is not None:
        sink(written.select("key", "value"))
    else:
        write_keyed_folder(written.select("key", "value"), f"{path}-topic")
    return written
