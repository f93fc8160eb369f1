"""Pages that visitors view together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.plans.views import event_time_sessions, staged_clean_views
from sessionflow.session import staged
from sessionflow.sources.tables import read_records

SESSION = ["group_key", "_session_start"]
# Pages of a session that are paired at once.
BLOCK = 200


def related_pages(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """For every page the ``top`` other pages most strongly tied to it by being viewed in the same sessions."""
    sessions = event_time_sessions(staged_clean_views(read_records(spark, tables_dir)))
    return most_related(sessions.select(*SESSION, "page_id"), SESSION, top)


def pages_together(visits: DataFrame, session: list[str]) -> DataFrame:
    """``page_id, related_page, sessions_together`` for every pair with page_id before related_page.

    A session's pages are cut into blocks, in order, and pairs come from two blocks at a time.
    Equal pairs of blocks are counted before their pages are paired, so sessions with the same
    few pages cost as much as one, and a crawler's long session is spread over many tasks.
    """
    number = F.row_number().over(Window.partitionBy(*session).orderBy("page_id"))
    blocks = visits.withColumn("block", F.floor((number - 1) / BLOCK)).groupBy(*session, "block").agg(F.array_sort(F.collect_list("page_id")).alias("pages"))
    others = blocks.select(*session, F.col("block").alias("other_block"), F.col("pages").alias("others"))
    met = blocks.join(others, session).where("block <= other_block").groupBy("pages", "others").agg(F.count("*").alias("sessions"))
    pairs = met.select(F.explode("pages").alias("page_id"), "others", "sessions").select("page_id", F.explode("others").alias("related_page"), "sessions")
    return pairs.where("page_id < related_page").groupBy("page_id", "related_page").agg(F.sum("sessions").alias("sessions_together"))


def most_related(views: DataFrame, session: list[str], top: int) -> DataFrame:
    """``page_id, rank, related_page, sessions_together, similarity`` from the page views of sessions.

    Similarity is the share of the sessions with either page that have both. Ties go to the pair
    with more sessions, then to the smaller related page.
    """
    visits = staged(views.where("page_id is not null").select(*session, "page_id").distinct(), "session-pages")
    sessions = visits.groupBy("page_id").agg(F.count("*").alias("sessions"))
    pairs = pages_together(visits, session).join(sessions, "page_id")
    pairs = pairs.join(sessions.select(F.col("page_id").alias("related_page"), F.col("sessions").alias("related_sessions")), "related_page")
    similarity = F.col("sessions_together") / (F.col("sessions") + F.col("related_sessions") - F.col("sessions_together"))
    side = lambda page, related: F.struct(F.col(page).alias("page_id"), F.col(related).alias("related_page"))
    sides = pairs.select("sessions_together", similarity.alias("similarity"), F.inline(F.array(side("page_id", "related_page"), side("related_page", "page_id"))))
    best = Window.partitionBy("page_id").orderBy(F.desc("similarity"), F.desc("sessions_together"), "related_page")
    ranked = sides.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("page_id", "rank", "related_page", "sessions_together", "similarity")
