"""Load and retention against plain counts."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

from records import payload, records
from sessionflow.plans.archive import backfill_enriched_views
from sessionflow.plans.records import clean_views
from sessionflow.plans.visitors import open_session_load, session_load, visitor_retention
from sessionflow.plans.views import sessionize_by_arrival

MINUTE = 60_000_000


def plain_load(sessions):
    """Peaks per minute from each session's arrivals in microseconds."""
    changes = defaultdict(lambda: [0, 0])
    for arrivals in sessions:
        for at, opened, views in [(min(arrivals), 1, 0), *[(at, 0, 1) for at in arrivals], (max(arrivals) + MINUTE, -1, -len(arrivals))]:
            changes[at][0] += opened
            changes[at][1] += views
    peaks, now = defaultdict(lambda: (0, 0)), (0, 0)
    for at in sorted(changes):
        minute = at // MINUTE
        if at % MINUTE and minute not in peaks:
            peaks[minute] = now
        now = (now[0] + changes[at][0], now[1] + changes[at][1])
        peaks[minute] = tuple(map(max, peaks[minute], now))
    return {minute: peak for minute, peak in peaks.items() if peak[0]}


def found_load(rows):
    return {int(row["minute_start"].replace(tzinfo=timezone.utc).timestamp()) // 60: (row["peak_sessions"], row["peak_views"]) for row in rows.collect()}


def test_a_session_counts_until_its_gap_has_passed(spark):
    start = 1_700_000_040_000  # a full minute
    # Made-up arrivals: a closes as a minute begins, b and c overlap it.
    times = {"a": [0], "b": [30_000, 89_000], "c": [59_999]}
    rows = [(0, at + 1000 * len(user), user, payload(user=user, ts=start), start + at) for user, own in times.items() for at in own]
    found = found_load(session_load(clean_views(records(spark, rows))))
    assert found == plain_load([[(start + at) * 1000 for at in own] for own in times.values()])
    assert found[start // 60_000] == (3, 3) and found[start // 60_000 + 1] == (2, 3)


def test_load_equals_a_plain_sweep(spark, small):
    sessions = defaultdict(list)
    cut = sessionize_by_arrival(spark, small)
    arrivals = {(row[0], row[1]): row[2] for row in clean_views(spark.read.parquet(f"{small}/page_view_records.parquet")).selectExpr("kafka_partition", "kafka_offset", "unix_micros(arrival_ts)").collect()}
    for row in cut.collect():
        sessions[row["session_id"]].append(arrivals[row["kafka_partition"], row["kafka_offset"]])
    assert found_load(open_session_load(spark, small)) == plain_load(sessions.values())


def test_retention_equals_plain_counts(spark, small):
    days = defaultdict(set)
    for row in backfill_enriched_views(spark, small).collect():
        days[row["group_key"]].add(datetime.strptime(row["timestamp_iso"][:10], "%Y-%m-%d").date())
    expected = Counter((min(own), (day - min(own)).days) for own in days.values() for day in own)
    found = visitor_retention(spark, small).collect()
    assert {(row["first_day"], row["days_since"]): row["visitors"] for row in found} == expected
    assert all(row["cohort_visitors"] == expected[row["first_day"], 0] and row["share"] == row["visitors"] / row["cohort_visitors"] for row in found)
