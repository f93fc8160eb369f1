"""Jobs about the topic itself: landing, keys, retries, offsets and consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.operators.sessions import ordered_scan
from sessionflow.plans.records import decoded_records
from sessionflow.schema import RECORD_COLUMNS, RECORD_ID
from sessionflow.session import path_exists, work_dir
from sessionflow.sources.tables import read_commits, read_records

# Offsets per bucket when scanning one partition's offsets in order.
OFFSET_BUCKET = 1_000_000


def distinct_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(RECORD_ID)


def resume_points(commits: DataFrame) -> DataFrame:
    """Per group and partition: the latest commit's offset (ties: largest) and its time."""
    latest = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    return commits.groupBy("group_id", "kafka_partition").agg(
        latest.alias("resume_offset"), F.max("commit_ts").alias("last_commit_ts")
    )


def records_from(records: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct records at or beyond each partition's resume point.

    The resume points hold one row per group and partition; adaptive execution broadcasts them
    by their measured size.
    """
    joined = records.join(points, on="kafka_partition", how="inner")
    return joined.where(F.col("kafka_offset") >= F.col("resume_offset"))


def land_records(records: DataFrame, landing_path: str, marks_path: str) -> DataFrame:
    """Appends records not landed before to a table partitioned by arrival_date.

    Offsets only grow within a partition, so the last landed offset of each partition marks
    what earlier runs landed; a re-run over the same input adds nothing. A run may have
    stopped before it wrote its marks, so records beyond the marks are also looked up in the
    landed table. Each run adds its own marks and never rewrites older ones.
    """
    spark = records.sparkSession
    batch = distinct_records(records).withColumn("arrival_date", F.to_date("arrival_ts"))

    def beyond_marks(rows: DataFrame) -> DataFrame:
        if not path_exists(spark, marks_path):
            return rows
        marks = spark.read.parquet(marks_path).groupBy("kafka_partition").agg(F.max("last_offset").alias("last_offset"))
        met = rows.join(marks, on="kafka_partition", how="left")
        return met.where(F.col("last_offset").isNull() | (F.col("kafka_offset") > F.col("last_offset"))).drop("last_offset")

    batch = beyond_marks(batch)
    if path_exists(spark, landing_path):
        landed = spark.read.schema(batch.schema).parquet(landing_path).select(*RECORD_ID)
        batch = batch.join(beyond_marks(landed), on=RECORD_ID, how="left_anti")
    batch.write.mode("append").partitionBy("arrival_date").parquet(landing_path)
    landed = spark.read.schema(batch.schema).parquet(landing_path)
    new_marks = beyond_marks(landed).groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last_offset"))
    new_marks.write.mode("append").parquet(marks_path)
    return landed.select(*RECORD_COLUMNS, "arrival_date")


# Jobs taking (spark, tables_dir).


def land_topic_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lands every topic record once, partitioned by arrival date; re-runs add nothing."""
    out = output_dir or work_dir(spark, "landing")
    return land_records(read_records(spark, tables_dir), f"{out}/records", f"{out}/last_offsets")


def hot_key_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` record keys by records, with their share of all distinct records."""
    records = distinct_records(read_records(spark, tables_dir).select(*RECORD_ID, "record_key"))
    per_key = records.groupBy("record_key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.agg(F.sum("records")).first()[0] or 0
    order = [F.col("records").desc(), F.col("record_key").asc_nulls_last()]
    ranked = per_key.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "record_key",
        "records",
        (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
    )


def key_user_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of record key and payload user id that differ, with how many records carry them."""
    decoded = decoded_records(read_records(spark, tables_dir)).where(
        F.col("decode_ok") & F.col("record_key").isNotNull() & F.col("user_id").isNotNull() & (F.col("record_key") != F.col("user_id"))
    )
    pairs = decoded.select(*RECORD_ID, "record_key", "user_id").dropDuplicates(RECORD_ID)

    def folded(c: str):
        return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    return pairs.groupBy("record_key", "user_id").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "same_when_folded", folded("record_key") == folded("user_id")
    )


def retried_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events sent more than once: equal record key and value under different offsets."""
    records = distinct_records(read_records(spark, tables_dir).where(F.col("value").isNotNull()))
    return (
        records.groupBy("record_key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: resume point, last commit, log end and records still to read."""
    records = read_records(spark, tables_dir).select(*RECORD_ID)
    points = resume_points(read_commits(spark, tables_dir))
    log_end = records.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("log_end_offset"))
    pending = (
        records_from(records, points)
        .select("group_id", *RECORD_ID)
        .dropDuplicates(["group_id", *RECORD_ID])
        .groupBy("group_id", "kafka_partition")
        .agg(F.count(F.lit(1)).alias("lag_records"))
    )
    return (
        points.join(log_end, on="kafka_partition", how="left")
        .join(pending, on=["group_id", "kafka_partition"], how="left")
        .select(
            "group_id",
            "kafka_partition",
            "resume_offset",
            "last_commit_ts",
            "log_end_offset",
            F.coalesce(F.col("lag_records"), F.lit(0).cast("long")).alias("lag_records"),
        )
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing between landed offsets of each partition.

    Offsets are scanned in order per partition with the bucketed scan, so a partition
    holding a large share of the topic is still spread over many tasks.
    """
    offsets = read_records(spark, tables_dir).select(*RECORD_ID)
    scanned = ordered_scan(offsets, ["kafka_partition"], "kafka_offset", gap=None, bucket_width=OFFSET_BUCKET, dedupe_on=["kafka_partition"])
    gaps = scanned.where(F.col("_next") - F.col("kafka_offset") > 1)
    return gaps.select(
        "kafka_partition",
        (F.col("kafka_offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("kafka_offset") - 1).alias("missing"),
    )


def commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's offset backwards, with how far."""
    commits = read_commits(spark, tables_dir).select("group_id", "kafka_partition", "commit_ts", "committed_offset").distinct()
    w = Window.partitionBy("group_id", "kafka_partition").orderBy("commit_ts", "committed_offset")
    with_prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id",
        "kafka_partition",
        "commit_ts",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
    )


def resume_from_commits(spark: SparkSession, tables_dir: str, group: str = "dwell-sessions") -> DataFrame:
    """Records a consumer group still has to process, from its resume point in each partition.

    Partitions without a commit of the group contribute nothing: a new consumer starts
    them at the latest offset.
    """
    points = resume_points(read_commits(spark, tables_dir).where(F.col("group_id") == group)).drop("group_id")
    records = read_records(spark, tables_dir)
    return distinct_records(records_from(records, points).select(*RECORD_COLUMNS))


def process_group(records: DataFrame, commits_path: str, group: str, output: str) -> DataFrame:
    """Writes the records a group still has to process to ``output``, then commits their offsets.

    ``output`` holds one part per resume point. A run that stopped before its commit starts
    again from the same resume point and overwrites its part, so a restart neither skips nor
    repeats records. Returns the records of this run.
    """
    spark = records.sparkSession
    points = resume_points(spark.read.parquet(commits_path).where(F.col("group_id") == group)).drop("group_id")
    offsets = F.array_sort(F.collect_list(F.struct("kafka_partition", "resume_offset")))
    part = f"{output}/from={points.agg(F.sha2(F.to_json(offsets), 256)).first()[0]}"
    pending = distinct_records(records_from(records, points).select(*RECORD_COLUMNS))
    pending.write.mode("overwrite").parquet(part)
    written = spark.read.schema(pending.schema).parquet(part)
    next_commits(written, group).write.mode("append").parquet(commits_path)
    return written


def next_commits(processed: DataFrame, group: str) -> DataFrame:
    """Commit rows to append after a batch: the next offset to read in each partition."""
    return processed.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"),
        "kafka_partition",
        "committed_offset",
        F.current_timestamp().alias("commit_ts"),
        F.lit(None).cast("string").alias("metadata"),
    )


# Expected results of the jobs above as DuckDB SQL, over tables registered under their names.

HOT_KEY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_key FROM page_view_records),
k AS (SELECT record_key, count(*) AS records FROM r GROUP BY record_key),
t AS (SELECT sum(records) AS total FROM k)
SELECT CAST(row_number() OVER (ORDER BY records DESC, record_key ASC NULLS LAST) AS INTEGER) AS rank,
       record_key, records, CAST(records AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM k, t
ORDER BY rank
LIMIT 20
"""

RETRIED_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, record_key, value, arrival_ts
           FROM page_view_records WHERE value IS NOT NULL)
SELECT record_key, value, count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM r GROUP BY record_key, value HAVING count(*) >= 2
"""

CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, kafka_partition ORDER BY commit_ts DESC, committed_offset DESC) AS rn,
         max(commit_ts) OVER (PARTITION BY group_id, kafka_partition) AS last_ts
  FROM offset_commits),
p AS (SELECT group_id, kafka_partition, committed_offset AS resume_offset, last_ts AS last_commit_ts FROM ranked WHERE rn = 1),
r AS (SELECT DISTINCT kafka_partition, kafka_offset FROM page_view_records),
e AS (SELECT kafka_partition, max(kafka_offset) + 1 AS log_end_offset FROM r GROUP BY kafka_partition),
l AS (SELECT p.group_id, p.kafka_partition, count(r.kafka_offset) AS lag_records
      FROM p LEFT JOIN r ON r.kafka_partition = p.kafka_partition AND r.kafka_offset >= p.resume_offset
      GROUP BY p.group_id, p.kafka_partition)
SELECT p.group_id, p.kafka_partition, p.resume_offset, p.last_commit_ts, e.log_end_offset, l.lag_records
FROM p LEFT JOIN e ON e.kafka_partition = p.kafka_partition
JOIN l ON l.group_id = p.group_id AND l.kafka_partition = p.kafka_partition
"""

OFFSET_GAPS_SQL = """
WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset FROM page_view_records),
n AS (SELECT kafka_partition, kafka_offset,
             lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS nxt FROM r)
SELECT kafka_partition, kafka_offset + 1 AS gap_start, nxt - 1 AS gap_end, nxt - kafka_offset - 1 AS missing
FROM n WHERE nxt - kafka_offset > 1
"""

COMMIT_RESETS_SQL = """
WITH c AS (SELECT DISTINCT group_id, kafka_partition, commit_ts, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, kafka_partition ORDER BY commit_ts, committed_offset) AS previous_offset
      FROM c)
SELECT group_id, kafka_partition, commit_ts, committed_offset, previous_offset, previous_offset - committed_offset AS rewind
FROM l WHERE committed_offset < previous_offset
"""

RESUME_FROM_COMMITS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition ORDER BY commit_ts DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE group_id = 'dwell-sessions'),
p AS (SELECT kafka_partition, committed_offset FROM ranked WHERE rn = 1)
SELECT DISTINCT r.kafka_partition, r.kafka_offset, r.record_key, r.value, r.arrival_ts
FROM page_view_records r JOIN p ON r.kafka_partition = p.kafka_partition AND r.kafka_offset >= p.committed_offset
"""

LAND_TOPIC_RECORDS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, record_key, value, arrival_ts,
       CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date
FROM page_view_records
"""
