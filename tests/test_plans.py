"""Physical plans of the session scan: what is read and what is shuffled."""

import re

from sessionflow.plans.views import enrich_event_time, staged_clean_views, without_retries
from sessionflow.sources.tables import read_records


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_shuffles_full_rows_once_and_reads_pruned_columns(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        views = staged_clean_views(read_records(spark, small))
        plan = executed_plan(enrich_event_time(views))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_key_bucket = [e for e in exchanges if "_bucket" in e]
    by_key = [e for e in exchanges if "_bucket" not in e]
    # Full rows once by (key, bucket); the narrow summary input by (key, bucket), the
    # summary by key for its windows, and the summary back by (key, bucket) for the join.
    assert len(by_key_bucket) == 3 and len(by_key) == 1
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scans) == 2
    narrow = min(scans, key=len).split(",")
    assert len(narrow) == 4  # the summary reads key, time and record id only
    assert "SortMergeJoin" in plan
    # The joined rows are not shuffled again: one sort-merge join on (key, bucket).
    assert plan.count("SortMergeJoin") == 1


def test_first_deliveries_are_not_gathered_for_a_broadcast(spark, small):
    plan = executed_plan(without_retries(read_records(spark, small)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
