"""Jobs about visitors over time: how many are online at once, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.time import utc_date_of_millis
from sessionflow.operators.enrich import SESSION_GAP_MS, sessions_by_arrival
from sessionflow.plans.archive import backfill_views
from sessionflow.plans.views import staged_clean_views
from sessionflow.schema import RECORD_ID
from sessionflow.session import staged
from sessionflow.sources.tables import read_archive, read_lines, read_records

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
COUNTS = ("sessions", "views")


def open_session_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC minute the most sessions open at once and the most views they hold.

    Sizes the stream's state. A session is open from its first arrival until the gap after its
    last one has passed; it holds the views that have arrived, and drops them when it closes.
    """
    return session_load(staged_clean_views(read_records(spark, tables_dir)))


def session_load(views: DataFrame) -> DataFrame:
    """``minute_start, peak_sessions, peak_views`` from clean views.

    Openings, arrivals and closings are changes of two running totals. The totals before each
    minute come from sums per minute, those before each second from sums within the minute, so
    no task adds up more than one second's changes, and only one row per minute passes through
    a single task.
    """
    cut = sessions_by_arrival(views, dedupe_on=RECORD_ID).select("group_key", "_arrival_us", "_arrival_start", "_arrival_end", "_arrival_rows")
    cut = staged(cut, "arrival-times")
    arrived = cut.groupBy(F.col("_arrival_us").alias("at")).agg(F.lit(0).cast("long").alias("sessions"), F.count("*").alias("views"))
    bounds = cut.groupBy("group_key", "_arrival_start").agg(F.max("_arrival_end").alias("end"), F.count("*").alias("n"))
    change = lambda at, sessions, views: F.struct(at.alias("at"), F.lit(sessions).cast("long").alias("sessions"), views.cast("long").alias("views"))
    turns = F.array(change(F.col("_arrival_start"), 1, F.lit(0)), change(F.col("end") + SESSION_GAP_MS * 1000, -1, -F.col("n")))
    changes = arrived.unionByName(bounds.select(F.inline(turns))).groupBy("at").agg(*[F.sum(name).alias(name) for name in COUNTS])
    minute, second = (F.floor(F.col("at") / width) for width in (MINUTE_US, SECOND_US))
    changes = staged(changes.select("*", minute.alias("minute"), second.alias("second")), "load-changes")

    def before(sums: DataFrame, window, name: str) -> DataFrame:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return sums.select("*", *[F.coalesce(F.sum(count).over(earlier), F.lit(0)).alias(f"{name}_{count}") for count in COUNTS]).drop(*COUNTS)

    totals = [F.sum(name).alias(name) for name in COUNTS]
    by_minute = before(changes.groupBy("minute").agg(*totals), Window.orderBy("minute"), "minute")
    by_second = before(changes.groupBy("minute", "second").agg(*totals), Window.partitionBy("minute").orderBy("second"), "second")
    so_far = Window.partitionBy("minute", "second").orderBy("at")
    running = changes.join(by_second, ["minute", "second"]).join(by_minute, "minute")
    after = {name: F.col(f"minute_{name}") + F.col(f"second_{name}") + F.sum(name).over(so_far) for name in COUNTS}
    running = running.select("minute", "at", *[F.col(f"minute_{name}") for name in COUNTS], *[total.alias(name) for name, total in after.items()])
    # What was open before holds at the minute's start, unless it changes at that very instant.
    carried = F.min("at") > F.col("minute") * MINUTE_US
    peaks = [F.greatest(F.max(name), F.when(carried, F.first(f"minute_{name}")).otherwise(0)).alias(f"peak_{name}") for name in COUNTS]
    return running.groupBy("minute").agg(*peaks).where("peak_sessions > 0").select(
        F.timestamp_micros(F.col("minute") * MINUTE_US).alias("minute_start"), *[f"peak_{name}" for name in COUNTS]
    )


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, in any source, how many have a view so many days later."""
    views = backfill_views(read_archive(spark, tables_dir), read_lines(spark, tables_dir), read_records(spark, tables_dir))
    return retention(views.select("group_key", utc_date_of_millis(F.col("timestamp_ms")).alias("day")))


def retention(seen: DataFrame) -> DataFrame:
    """``first_day, days_since, visitors, cohort_visitors, share`` from ``group_key, day``.

    Views are reduced to days before they are shuffled, so busy visitors weigh no more than others.
    """
    days = seen.distinct().withColumn("first_day", F.min("day").over(Window.partitionBy("group_key")))
    counts = days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count("*").alias("visitors"))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_visitors", cohort).withColumn("share", F.col("visitors") / F.col("cohort_visitors"))
