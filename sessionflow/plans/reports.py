"""Reports over sessions and clean views: pages, sources, days, sessions and arrival lag.

Every report aggregates with Spark's partial (map-side) aggregation, so a page, day or
session that holds a large share of the views is combined before the shuffle. Sessions
come from the skew-safe ordered scan, and per-session figures are grouped by
(key, session start).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import iso_from_millis, millis_of, seconds_between, utc_date_of_millis
from sessionflow.operators.enrich import (
    SESSION_GAP_MS,
    event_time_session_id,
    sessions_by_arrival,
    sessions_by_event_time,
    time_on_page,
)
from sessionflow.operators.sessions import ordered_scan
from sessionflow.plans.records import clean_views
from sessionflow.plans.views import event_time_sessions, staged_clean_views
from sessionflow.schema import RECORD_ID
from sessionflow.session import staged
from sessionflow.sources.tables import read_records

GAP_SWEEP_SECONDS = (60, 1_800, 21_600)


def session_views(spark: SparkSession, tables_dir: str, neighbours: tuple[str, ...] = ()) -> DataFrame:
    """Clean views with their event-time session (60 s gap) and time on page."""
    views = staged_clean_views(read_records(spark, tables_dir))
    scanned = sessions_by_event_time(views, dedupe_on=RECORD_ID) if not neighbours else ordered_scan(
        views, ["group_key"], "timestamp_ms", ["kafka_partition", "kafka_offset"], gap=SESSION_GAP_MS,
        bucket_width=SESSION_GAP_MS, dedupe_on=RECORD_ID, neighbours=neighbours,
    )
    return scanned.select(
        "*",
        event_time_session_id().alias("session_id"),
        time_on_page(F.col("timestamp_ms"), F.col("_next"), F.col("_is_last"), F.col("event_params.engaged_time")).alias("dwell"),
        F.col("event_params.traffic_source").alias("traffic_source"),
    )


def sessions_table(viewed: DataFrame) -> DataFrame:
    """One row per session from rows of :func:`session_views`."""
    return viewed.groupBy("group_key", F.col("_session_start").alias("start_ms")).agg(
        F.max("_session_end").alias("end_ms"),
        F.count(F.lit(1)).alias("views"),
        F.sum("dwell").alias("total_dwell_seconds"),
        F.count_distinct("page_id").alias("distinct_pages"),
        F.min_by("traffic_source", "_seq").alias("first_source"),
    )


def _summary_columns() -> list:
    return [
        "group_key",
        iso_from_millis(F.col("start_ms")).alias("session_start_iso"),
        iso_from_millis(F.col("end_ms")).alias("session_end_iso"),
        "views",
        seconds_between(F.col("end_ms"), F.col("start_ms")).alias("duration_seconds"),
    ]


# Jobs taking (spark, tables_dir).


def page_dwell_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: views, sessions, and total, mean and largest time on page."""
    return session_views(spark, tables_dir).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("dwell").alias("total_dwell_seconds"),
        F.avg("dwell").alias("avg_dwell_seconds"),
        F.max("dwell").alias("max_dwell_seconds"),
    )


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a view of one page is followed by a view of another in the same session."""
    viewed = session_views(spark, tables_dir, neighbours=("page_id",))
    return (
        viewed.where(~F.col("_is_last"))
        .groupBy(F.col("page_id").alias("from_page"), F.col("_next_page_id").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def landing_and_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, exits and bounces per page from each session's first and last views."""
    viewed = session_views(spark, tables_dir)
    first = F.col("_seq") == 1
    return (
        viewed.where(first | F.col("_is_last"))
        .groupBy("page_id")
        .agg(
            F.count_if(first).alias("entries"),
            F.count_if(F.col("_is_last")).alias("exits"),
            F.count_if(first & (F.col("_session_rows") == 1)).alias("bounces"),
        )
    )


def traffic_source_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, views and time on page per traffic source of each session's first view."""
    sessions = sessions_table(session_views(spark, tables_dir))
    return sessions.groupBy(F.col("first_source").alias("traffic_source")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("views").alias("views"),
        F.sum("total_dwell_seconds").alias("total_dwell_seconds"),
    )


def session_source_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose views carry two or more traffic sources (null counts as a source)."""
    viewed = session_views(spark, tables_dir)
    per_session = viewed.groupBy("group_key", "_session_start").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct(F.struct("traffic_source")).alias("sources"),
    )
    return per_session.where(F.col("sources") >= 2).select(
        "group_key",
        iso_from_millis(F.col("_session_start")).alias("session_start_iso"),
        "views",
        "sources",
    )


def dwell_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on page per page."""
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], 10_000)
    return (
        session_views(spark, tables_dir)
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
        .select("page_id", "views", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def distinct_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per page and UTC day.

    Uses mergeable HLL sketches (2^14 buckets, about 0.8% standard error), which count
    small groups exactly and combine on the map side.
    """
    sketch = F.hll_sketch_agg("group_key", 14)
    return (
        session_views(spark, tables_dir)
        .groupBy("page_id", utc_date_of_millis(F.col("timestamp_ms")).alias("day"))
        .agg(F.hll_sketch_estimate(sketch).alias("visitors"))
    )


def _lagged_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    views = clean_views(read_records(spark, tables_dir))
    return views.select("arrival_ts", (millis_of(F.col("arrival_ts")) - F.col("timestamp_ms")).alias("lag_ms"))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per hour of arrival, to size watermarks."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10_000)
    return (
        _lagged_views(spark, tables_dir)
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("views"), q.alias("_q"))
        .select("hour_start", "views", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))
    )


def late_arrival_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of clean views arriving over a minute late, and of those arriving early."""
    lag = F.col("lag_ms")
    return (
        _lagged_views(spark, tables_dir)
        .groupBy(F.to_date("arrival_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(lag > 60_000).alias("late_views"),
            F.count_if(lag < 0).alias("early_views"),
        )
        .withColumn("late_share", F.col("late_views") / F.col("views"))
    )


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views, distinct keys, sessions started and time on page."""
    return (
        session_views(spark, tables_dir)
        .groupBy(utc_date_of_millis(F.col("timestamp_ms")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("group_key").alias("keys"),
            F.count_if(F.col("_seq") == 1).alias("sessions"),
            F.sum("dwell").alias("total_dwell_seconds"),
        )
    )


def page_title_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's most common title (ties to the least), its share and title variety."""
    views = clean_views(read_records(spark, tables_dir)).where(F.col("page_id").isNotNull())
    titles = views.groupBy("page_id", F.col("event_params.page_title").alias("title")).agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("title", "n"), F.struct((-F.col("n")).alias("neg"), F.col("title")))
    return titles.groupBy("page_id").agg(
        best.alias("_best"),
        F.sum("n").alias("views"),
        F.count(F.lit(1)).alias("distinct_titles"),
    ).select("page_id", F.col("_best.title").alias("title"), F.col("_best.n").alias("title_views"), "views", "distinct_titles")


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: bounds, views, length, total time on page and distinct pages."""
    sessions = sessions_table(session_views(spark, tables_dir))
    return sessions.select(*_summary_columns(), "total_dwell_seconds", "distinct_pages")


def longest_sessions(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` sessions by views, then length, key and start."""
    sessions = sessions_table(session_views(spark, tables_dir)).select(*_summary_columns(), "start_ms")
    ranked = sessions.orderBy(
        F.col("views").desc(), F.col("duration_seconds").desc(), F.col("group_key").asc(), F.col("start_ms").asc()
    ).limit(top)
    order = Window.orderBy(
        F.col("views").desc(), F.col("duration_seconds").desc(), F.col("group_key").asc(), F.col("start_ms").asc()
    )
    return ranked.select(F.row_number().over(order).alias("rank"), *[c for c in ranked.columns if c != "start_ms"])


def sessions_per_key_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and UTC day of session start: sessions, views and total time on page."""
    sessions = sessions_table(session_views(spark, tables_dir))
    return sessions.groupBy("group_key", utc_date_of_millis(F.col("start_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("views").alias("views"),
        F.sum("total_dwell_seconds").alias("total_dwell_seconds"),
    )


def session_gap_sweep(spark: SparkSession, tables_dir: str, gaps_seconds=GAP_SWEEP_SECONDS) -> DataFrame:
    """Session counts, single-view sessions and largest session under several gaps."""
    views = staged_clean_views(read_records(spark, tables_dir))
    results = None
    for gap in gaps_seconds:
        scanned = sessions_by_event_time(views, gap_ms=gap * 1000, dedupe_on=RECORD_ID)
        first = F.col("_seq") == 1
        one = scanned.agg(
            F.lit(gap).alias("gap_seconds"),
            F.count_if(first).alias("sessions"),
            F.count_if(first & (F.col("_session_rows") == 1)).alias("single_view_sessions"),
            F.max("_session_rows").cast("long").alias("max_views"),
            F.count(F.lit(1)).alias("views"),
        )
        results = one if results is None else results.unionByName(one)
    return results


def engagement_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of day: views, sessions started, and total and mean time on page.

    Shows when visits are longest, to schedule releases and to read dwell figures against
    the daily traffic cycle.
    """
    viewed = session_views(spark, tables_dir)
    hour = F.hour(F.timestamp_millis("timestamp_ms")).alias("hour_of_day")
    return viewed.groupBy(hour).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("_seq") == 1).alias("sessions_started"),
        F.sum("dwell").alias("total_dwell_seconds"),
        F.avg("dwell").alias("avg_dwell_seconds"),
    )


def session_basis_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, how far sessions cut on arrival time differ from those cut on event time."""
    return compare_bases(staged_clean_views(read_records(spark, tables_dir)))


def compare_bases(views: DataFrame) -> DataFrame:
    """Views, changed views, sessions and time on page per arrival date, for both kinds of sessions.

    The second scan carries the first one's figures along, so the two are never joined.
    """
    figures = ["sequence_number", "previous_timestamp_iso", "time_spent_on_page_seconds"]
    engaged = F.col("event_params.engaged_time")
    found = lambda kind: [
        F.col("_seq").alias(f"{kind}_{figures[0]}"),
        iso_from_millis(F.col("_prev")).alias(f"{kind}_{figures[1]}"),
        time_on_page(F.col("timestamp_ms"), F.col("_next"), F.col("_is_last"), engaged).alias(f"{kind}_{figures[2]}"),
    ]
    carried = [*RECORD_ID, "group_key", "arrival_ts", "timestamp_ms", "event_params"]
    by_event = staged(event_time_sessions(views).select(*carried, *found("event")), "event-figures")
    both = sessions_by_arrival(by_event).select("arrival_ts", *[f"event_{name}" for name in figures], *found("arrival"))
    same = reduce(Column.__and__, [F.col(f"event_{name}").eqNullSafe(F.col(f"arrival_{name}")) for name in figures])
    kinds = ("event", "arrival")
    return both.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count("*").alias("views"),
        F.count_if(~same).alias("changed_views"),
        *[F.count_if(F.col(f"{kind}_sequence_number") == 1).alias(f"{kind}_sessions") for kind in kinds],
        *[F.sum(f"{kind}_time_spent_on_page_seconds").alias(f"{kind}_dwell_seconds") for kind in kinds],
    )
