"""Live alerts on clients that view pages at machine speed.

A view is fast if its key has made many views within the minute before it; fast views without a
slower one between them are one burst. :func:`find_bursts` is a step of the topic job. It looks
again at the minutes that new views fall into or come before, so its work follows the new views
and not the length of a burst, a busy key's minutes go to different tasks, and late views count
where they belong. A burst shows from its first fast view on and grows while it lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.schema import RECORD_ID
from sessionflow.streaming.topic import ARRIVAL, landed, landed_batch
from sessionflow.streaming.versions import current, put

SPAN_US = 60_000_000
FAST_RATE = 10
MINUTE = ["group_key", "minute"]
# Runs of fast views within a minute; ``first`` and ``last`` tell whether they hold the minute's first and last view.
RUNS = "group_key string, minute long, runs array<struct<start_us long, end_us long, fast_views long, peak_rate long, first boolean, last boolean>>"


def find_bursts(spark: SparkSession, work: str, batch_id: int) -> None:
    """Step that keeps the runs of fast views of every key and minute, for views landed by arrival day."""
    minute = F.floor(F.expr(ARRIVAL) / SPAN_US)
    new = landed_batch(spark, work, batch_id).where("stage = 'kept'").select("group_key", "arrival_ts", minute.alias("minute"))
    # Without new views both are null, and so is every comparison with them.
    span = new.agg(F.min("minute") - 1, F.max("minute") + 2).first()
    start, end = (F.timestamp_micros(F.lit(at).cast("long") * SPAN_US) for at in span)
    near = landed(spark, work).where((F.col("batch") <= batch_id) & (F.col("stage") == "kept") & F.col("day").between(F.to_date(start), F.to_date(end)))
    near = near.where(F.col("arrival_ts").between(start, end)).select("group_key", *RECORD_ID, F.expr(ARRIVAL).alias("at"), minute.alias("own"))
    touched = new.select("group_key", F.explode(F.array("minute", F.col("minute") + 1)).alias("minute")).distinct()
    views = near.withColumn("minute", F.explode(F.array("own", F.col("own") + 1))).join(touched, MINUTE, "left_semi")
    put(fast_runs(views), f"{work}/fast-runs", batch_id, RUNS, MINUTE)


def fast_runs(views: DataFrame) -> DataFrame:
    """``RUNS`` of the minutes of ``views``, which hold the minute before as well; ``own`` is a view's own minute.

    More views only make a rate greater, so a minute that has runs never loses them all.
    """
    in_minute = Window.partitionBy(*MINUTE)
    in_order = in_minute.orderBy("at", *RECORD_ID)
    outside = F.count("*").over(in_minute.orderBy("at").rangeBetween(Window.unboundedPreceding, -SPAN_US))
    rated = views.withColumn("rate", F.row_number().over(in_order) - outside).where("own = minute")
    slow = F.count_if(F.col("rate") < FAST_RATE)
    before = slow.over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    runs = rated.select(*MINUTE, "at", "rate", before.alias("before"), slow.over(in_minute).alias("slow")).where(F.col("rate") >= FAST_RATE)
    runs = runs.groupBy(*MINUTE, "before", "slow").agg(F.min("at").alias("start_us"), F.max("at").alias("end_us"), F.count("*").alias("fast_views"), F.max("rate").cast("long").alias("peak_rate"))
    run = F.struct("start_us", "end_us", "fast_views", "peak_rate", (F.col("before") == 0).alias("first"), (F.col("before") == F.col("slow")).alias("last"))
    return runs.groupBy(*MINUTE).agg(F.collect_list(run).alias("runs"))


def crawler_alerts(spark: SparkSession, work: str) -> DataFrame:
    """One row per burst of the views read so far, also of those that still last."""
    runs = current(spark, f"{work}/fast-runs", RUNS, MINUTE).select(*MINUTE, F.inline("runs"))
    in_order = Window.partitionBy("group_key").orderBy("start_us")
    goes_on = F.col("first") & F.lag("last").over(in_order) & (F.lag("minute").over(in_order) == F.col("minute") - 1)
    runs = runs.withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("burst", F.sum("opens").over(in_order))
    return runs.groupBy("group_key", "burst").agg(
        F.timestamp_micros(F.min("start_us")).alias("burst_start"), F.timestamp_micros(F.max("end_us")).alias("burst_end"),
        F.sum("fast_views").alias("fast_views"), F.max("peak_rate").alias("peak_rate"),
    ).drop("burst")
