"""Jobs over the typed archive, and the backfill that joins archive, files and topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.enrich import enriched_columns, event_time_session_id, sessions_by_event_time
from sessionflow.operators.quality import reject_reason
from sessionflow.plans.files import LINE_TIES, clean_lines
from sessionflow.plans.records import clean_views
from sessionflow.schema import PAYLOAD_COLUMNS, RECORD_ID
from sessionflow.session import staged, work_dir
from sessionflow.sources.tables import read_archive, read_lines, read_records

# Tie order of archive rows with equal timestamp_ms, nulls first.
ARCHIVE_TIES = ["page_id", "event_name", "_engaged", "_title", "_source"]


def archive_outcomes(archive: DataFrame) -> DataFrame:
    """Archive rows with ``reject_reason`` under the archive rules (key: user_id)."""
    return archive.withColumn(
        "reject_reason",
        reject_reason(F.lit(True), F.col("event_params"), F.col("timestamp_ms"), F.col("user_id")),
    )


def _with_ties(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("_engaged", F.col("event_params.engaged_time"))
        .withColumn("_title", F.col("event_params.page_title"))
        .withColumn("_source", F.col("event_params.traffic_source"))
    )


def kept_archive(archive: DataFrame) -> DataFrame:
    return _with_ties(archive_outcomes(archive).where(F.col("reject_reason").isNull()).withColumn("group_key", F.col("user_id")))


def enrich_archive(kept: DataFrame, clock: Column | None = None) -> DataFrame:
    """Enriched views of kept archive rows. Equal rows are interchangeable and all stay."""
    scanned = sessions_by_event_time(kept, key="group_key", ties=ARCHIVE_TIES)
    return scanned.select(*enriched_columns(event_time_session_id(), clock))


# Jobs taking (spark, tables_dir).


def archive_enriched_views(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validates the archive, sets rejects aside, and enriches every kept row."""
    archive = read_archive(spark, tables_dir)
    out = output_dir or work_dir(spark, "archive-views")
    archive_outcomes(archive).where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejects")
    return enrich_archive(kept_archive(archive))


def archive_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows per outcome under the archive rules; equal rows all count."""
    return (
        archive_outcomes(read_archive(spark, tables_dir))
        .select(F.coalesce(F.col("reject_reason"), F.lit("kept")).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def backfill_views(archive: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Kept views of all three sources in one frame, ready for one session scan.

    Ties on timestamp_ms put the archive first, then files, then the topic, then each
    source's own order, encoded in three tie columns.
    """
    archive_order = F.struct(*[F.col(c) for c in ARCHIVE_TIES])
    arch = kept_archive(archive).select(
        F.lit("archive").alias("source"),
        F.lit(None).cast("string").alias("row_ref"),
        "group_key",
        *PAYLOAD_COLUMNS,
        F.lit(0).alias("_t1"),
        archive_order.alias("_a"),
    )
    files = clean_lines(lines).select(
        F.lit("files").alias("source"),
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("row_ref"),
        "group_key",
        *PAYLOAD_COLUMNS,
        F.lit(1).alias("_t1"),
        F.struct(*[F.col(c) for c in LINE_TIES]).alias("_f"),
    )
    topic = clean_views(records).select(
        F.lit("topic").alias("source"),
        F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string")).alias("row_ref"),
        "group_key",
        *PAYLOAD_COLUMNS,
        F.lit(2).alias("_t1"),
        F.struct(*[F.col(c) for c in RECORD_ID]).alias("_k"),
    )
    return arch.unionByName(files, allowMissingColumns=True).unionByName(topic, allowMissingColumns=True)


def backfill_enriched_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One session history from the archive, the landing files and the topic together."""
    views = backfill_views(read_archive(spark, tables_dir), read_lines(spark, tables_dir), read_records(spark, tables_dir))
    scanned = sessions_by_event_time(staged(views, "backfill-views"), key="group_key", ties=["_t1", "_a", "_f", "_k"])
    enriched = scanned.select("source", "row_ref", "group_key", *enriched_columns(event_time_session_id()))
    return enriched.select(
        "source",
        "row_ref",
        "group_key",
        "page_id",
        "timestamp_iso",
        "time_spent_on_page_seconds",
        "sequence_number",
        "session_id",
        "previous_timestamp_iso",
    )



# Expected archive outcome counts as DuckDB SQL.
ARCHIVE_REJECT_COUNTS_SQL = """
SELECT outcome, count(*) AS "rows" FROM (
  SELECT CASE
    WHEN event_params IS NULL THEN 'missing_event_params'
    WHEN event_params.test_event IS NULL THEN 'missing_test_event'
    WHEN event_params.page_title IS NULL OR length(event_params.page_title) = 0 THEN 'missing_page_title'
    WHEN event_params.test_event THEN 'test_event'
    WHEN timestamp_ms IS NULL THEN 'missing_timestamp'
    WHEN user_id IS NULL THEN 'missing_key'
    ELSE 'kept' END AS outcome
  FROM page_view_archive)
GROUP BY outcome
"""
