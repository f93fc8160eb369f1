"""Landing and commits: re-runs add nothing, commits point past what was processed."""

import tempfile

from pyspark.sql import functions as F

from records import payload, records
from sessionflow.plans.topic import land_records, next_commits, process_group
from sessionflow.sources.tables import read_records


def test_landing_twice_adds_no_rows(spark, small):
    out = tempfile.mkdtemp(prefix="landing-")
    recs = read_records(spark, small)
    first = land_records(recs, f"{out}/records", f"{out}/marks").count()
    second = land_records(recs, f"{out}/records", f"{out}/marks").count()
    assert first == second == recs.select("kafka_partition", "kafka_offset").distinct().count()
    marks = spark.read.parquet(f"{out}/marks").groupBy("kafka_partition").agg(F.max("last_offset"))
    marks = {r[0]: r[1] for r in marks.collect()}
    want = {r[0]: r[1] for r in recs.groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()}
    assert marks == want


def test_landing_new_records_appends_only_them(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    base = [(0, i, "k", payload(ts=1_700_000_000_000 + i), 1_700_000_000_000 + i) for i in range(5)]
    land_records(records(spark, base), f"{out}/records", f"{out}/marks")
    more = base + [(0, 5, "k", payload(ts=1_700_000_000_005), 1_700_000_000_005), (1, 0, "k", "{}", 1_700_000_000_006)]
    landed = land_records(records(spark, more), f"{out}/records", f"{out}/marks")
    assert sorted((r["kafka_partition"], r["kafka_offset"]) for r in landed.collect()) == [(0, i) for i in range(6)] + [(1, 0)]


def test_next_commits_point_past_the_processed_offsets(spark):
    processed = records(spark, [(0, 7, "k", "{}", 0), (0, 9, "k", "{}", 0), (3, 2, "k", "{}", 0)])
    rows = {r["kafka_partition"]: (r["group_id"], r["committed_offset"]) for r in next_commits(processed, "g").collect()}
    assert rows == {0: ("g", 10), 3: ("g", 3)}


def test_landing_after_a_stop_before_the_marks_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="landing-")
    recs = records(spark, [(0, i, "k", "{}", 1_700_000_000_000 + i) for i in range(5)])
    land_records(recs.where("kafka_offset < 2"), f"{out}/records", f"{out}/marks")
    # A run that landed part of its rows and wrote no marks.
    land_records(recs.where("kafka_offset = 3"), f"{out}/records", f"{out}/other-marks")
    landed = land_records(recs, f"{out}/records", f"{out}/marks")
    assert sorted(r["kafka_offset"] for r in landed.collect()) == [0, 1, 2, 3, 4]


def test_a_group_goes_on_from_its_commits(spark):
    out = tempfile.mkdtemp(prefix="commits-")
    recs = records(spark, [(0, i, "k", "{}", i) for i in range(6)])
    start = records(spark, [(0, 1, "k", "{}", 0)])
    next_commits(start, "g").write.parquet(f"{out}/commits")
    first = process_group(recs.where("kafka_offset < 4"), f"{out}/commits", "g", f"{out}/done")
    assert sorted(r["kafka_offset"] for r in first.collect()) == [2, 3]
    second = process_group(recs, f"{out}/commits", "g", f"{out}/done")
    assert sorted(r["kafka_offset"] for r in second.collect()) == [4, 5]
    assert process_group(recs, f"{out}/commits", "g", f"{out}/done").count() == 0
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(f"{out}/done").collect()) == [2, 3, 4, 5]
