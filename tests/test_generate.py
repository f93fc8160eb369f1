"""Synthetic page views: value ranges, repeatability and independence from partitioning."""

from pyspark.sql import functions as F

from sessionflow.plans.records import decoded_records
from sessionflow.sources.generate import generate_page_views


def test_generated_views_decode_within_ranges(spark):
    out = decoded_records(generate_page_views(spark, 5_000, seed=3))
    assert out.where(~F.col("decode_ok")).count() == 0
    stats = out.agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("page_id").alias("pages"),
        F.min("event_params.engaged_time").alias("lo"),
        F.max("event_params.engaged_time").alias("hi"),
        F.avg(F.col("event_params.test_event").cast("double")).alias("test_share"),
    ).first()
    assert stats["users"] == 9 and stats["pages"] == 14
    assert 0 <= stats["lo"] and stats["hi"] <= 300
    assert 0.17 < stats["test_share"] < 0.23


def test_generation_is_repeatable_and_partition_independent(spark):
    a = generate_page_views(spark, 2_000, seed=5, partitions=1).orderBy("kafka_offset").collect()
    b = generate_page_views(spark, 2_000, seed=5, partitions=7).orderBy("kafka_offset").collect()
    assert a == b
