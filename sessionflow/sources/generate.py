"""Synthetic page views for load tests, generated in parallel with ``spark.range``.

Every draw is a hash of the row id, the seed and a salt, so a row's values do not depend
on how the range is partitioned and a run can be repeated exactly at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default generator settings: nine users, fourteen pages, three traffic sources,
# engaged time from 0 to 300 seconds and one test event in five.
USERS = 9
PAGES = 14
SOURCES = ("organic", "referral", "direct")
MAX_ENGAGED = 300
TEST_SHARE = 0.2


def _draw(salt: int, seed: int) -> Column:
    return F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))


def _pick(salt: int, seed: int, n: int) -> Column:
    return F.pmod(_draw(salt, seed), F.lit(n))


def generate_page_views(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    users: int = USERS,
    pages: int = PAGES,
    sources: tuple[str, ...] = SOURCES,
    start_ms: int = 1_767_225_600_000,
    spacing_ms: int = 2_550,
    partitions: int | None = None,
) -> DataFrame:
    """Topic-record rows of synthetic page views, keyed by user.

    Views are ``spacing_ms`` apart on average across all users. Titles are drawn
    independently of the page.
    """
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    ts = F.lit(start_ms) + F.col("id") * F.lit(spacing_ms) + F.pmod(_draw(7, seed), F.lit(spacing_ms))
    user = F.concat(F.lit("user_"), (_pick(1, seed, users) + 1).cast("string"))
    page = F.concat(F.lit("page_"), (_pick(2, seed, pages) + 1).cast("string"))
    title = F.concat(F.lit("Title for page_"), (_pick(3, seed, pages) + 1).cast("string"))
    source = F.element_at(F.array(*[F.lit(s) for s in sources]), (_pick(4, seed, len(sources)) + 1).cast("int"))
    test = _pick(5, seed, 1_000_000) < F.lit(int(TEST_SHARE * 1_000_000))
    engaged = _pick(6, seed, MAX_ENGAGED + 1)
    events = base.select(
        "id",
        F.lit("page_view").alias("event_name"),
        user.alias("user_id"),
        page.alias("page_id"),
        ts.alias("timestamp_ms"),
        F.struct(
            engaged.alias("engaged_time"),
            title.alias("page_title"),
            source.alias("traffic_source"),
            test.alias("test_event"),
        ).alias("event_params"),
    )
    return events.select(
        F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"),
        F.col("user_id").alias("record_key"),
        F.to_json(F.struct("event_name", "user_id", "page_id", "timestamp_ms", "event_params")).alias("value"),
        F.timestamp_millis("timestamp_ms").alias("arrival_ts"),
    )
