"""Sessions and enrichment: hand-derived cases and a window-function oracle."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from records import payload, records
from sessionflow.operators.sessions import ordered_scan
from sessionflow.plans.records import clean_views
from sessionflow.plans.views import enrich_event_time
from sessionflow.sources.tables import read_records

BASE = 1_700_000_000_000


def dwell_by_session(spark, events, key="u"):
    rows = [(0, i, key, payload(user=key, page=f"p{i}", ts=BASE + ms, engaged=e), BASE + ms) for i, (ms, e) in enumerate(events)]
    out = enrich_event_time(clean_views(records(spark, rows), dedupe=False)).orderBy("session_id", "sequence_number").collect()
    sessions = {}
    for r in out:
        sessions.setdefault(r["session_id"], []).append((r["timestamp_iso"], r["time_spent_on_page_seconds"]))
    return sorted([[d for _ts, d in v] for v in sessions.values()], key=lambda s: s[0] if s else 0)


@pytest.mark.parametrize(
    "events,expected",
    [
        ([(0, 5)], [[5.0]]),
        ([(0, None)], [[0.0]]),
        ([(0, -3)], [[-3.0]]),
        ([(0, 5), (59999, 7)], [[59.999, 7.0]]),
        ([(0, 5), (60000, 7)], [[5.0], [7.0]]),
        ([(0, 5), (50000, 7), (100000, 9)], [[50.0, 50.0, 9.0]]),
        ([(0, 5), (100000, 9), (50000, 7)], [[50.0, 50.0, 9.0]]),
        ([(0, 5), (0, 7)], [[0.0, 7.0]]),
    ],
)
def test_session_cases(spark, events, expected):
    assert sorted(dwell_by_session(spark, events)) == sorted(expected)


def test_two_keys_never_share_a_session(spark):
    rows = [
        (0, 0, "a", payload(user="a", ts=BASE), BASE),
        (0, 1, "b", payload(user="b", ts=BASE + 1), BASE + 1),
        (0, 2, "a", payload(user="x", ts=BASE + 2), BASE + 2),
    ]
    out = enrich_event_time(clean_views(records(spark, rows), dedupe=False)).collect()
    ids = {r["kafka_offset"]: r["session_id"] for r in out}
    assert ids[0] == ids[2] != ids[1]


def test_copies_of_a_record_count_once(spark):
    row = (0, 7, "a", payload(user="a", ts=BASE), BASE)
    out = enrich_event_time(clean_views(records(spark, [row, row, row]), dedupe=False)).collect()
    assert len(out) == 1


ORACLE = """
WITH marked AS (
  SELECT *, CASE WHEN timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY group_key ORDER BY timestamp_ms, kafka_partition, kafka_offset) < {gap}
                 THEN 0 ELSE 1 END AS is_new FROM clean),
s AS (
  SELECT *, max(CASE WHEN is_new = 1 THEN timestamp_ms END) OVER (
              PARTITION BY group_key ORDER BY timestamp_ms, kafka_partition, kafka_offset ROWS UNBOUNDED PRECEDING) AS ss FROM marked)
SELECT kafka_partition, kafka_offset, ss, max(timestamp_ms) OVER (PARTITION BY group_key, ss), count(*) OVER (PARTITION BY group_key, ss),
       row_number() OVER w, lag(timestamp_ms) OVER w, lead(timestamp_ms) OVER w
FROM s WINDOW w AS (PARTITION BY group_key, ss ORDER BY timestamp_ms, kafka_partition, kafka_offset)
"""


@pytest.mark.parametrize("gap", [60_000, 1_800_000, 21_600_000])
@pytest.mark.parametrize("bucket", [1_000, 60_000, 86_400_000])
def test_bucketed_scan_matches_window_sql(spark, data_dir, gap, bucket):
    folder = tempfile.mkdtemp(prefix="clean-")
    clean_views(read_records(spark, f"{data_dir}/sf0.01"), dedupe=False).write.mode("overwrite").parquet(folder)
    clean = spark.read.parquet(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW clean AS SELECT DISTINCT kafka_partition, kafka_offset, group_key, timestamp_ms FROM read_parquet('{folder}/*.parquet')")
    want = {(r[0], r[1]): tuple(r[2:]) for r in con.execute(ORACLE.format(gap=gap)).fetchall()}
    keys = ["kafka_partition", "kafka_offset"]
    got = ordered_scan(clean, ["group_key"], "timestamp_ms", keys, gap=gap, bucket_width=bucket, dedupe_on=keys).select(
        *keys, "_session_start", "_session_end", "_session_rows", "_seq", "_prev", "_next"
    ).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_non_last_dwell_sums_to_session_length(spark, small):
    from sessionflow.operators.enrich import time_on_page
    from sessionflow.plans.views import event_time_sessions

    scanned = event_time_sessions(clean_views(read_records(spark, small), dedupe=False))
    dwell = time_on_page(F.col("timestamp_ms"), F.col("_next"), F.col("_is_last"), F.col("event_params.engaged_time"))
    per = scanned.groupBy("group_key", "_session_start").agg(
        F.sum(F.when(~F.col("_is_last"), dwell).otherwise(0.0)).alias("inner"),
        F.max("_session_end").alias("end"),
        F.count(F.lit(1)).alias("n"),
        F.max("_seq").alias("m"),
    )
    bad = per.where(
        (F.abs(F.col("inner") - (F.col("end") - F.col("_session_start")) / 1000.0) > 1e-6) | (F.col("n") != F.col("m"))
    )
    assert bad.count() == 0
