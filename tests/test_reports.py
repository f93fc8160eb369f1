"""Reports checked by their laws and against exact answers computed from the same views."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.plans import reports
from sessionflow.plans.records import clean_views
from sessionflow.plans.views import enrich_arrival_time, enrich_event_time
from sessionflow.sources.tables import read_records


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = enrich_event_time(clean_views(read_records(spark, tables), dedupe=False)).collect()
    return tables, rows


def sessions_of(rows):
    by = defaultdict(list)
    for r in rows:
        by[r["session_id"]].append(r)
    return {k: sorted(v, key=lambda r: r["sequence_number"]) for k, v in by.items()}


def test_transitions_sum_to_views_minus_sessions(spark, enriched):
    tables, rows = enriched
    got = {(r["from_page"], r["to_page"]): r["transitions"] for r in reports.page_transitions(spark, tables).collect()}
    want = Counter()
    for views in sessions_of(rows).values():
        for a, b in zip(views, views[1:]):
            want[(a["page_id"], b["page_id"])] += 1
    assert got == dict(want)
    assert sum(got.values()) == len(rows) - len(sessions_of(rows))


def test_landing_and_exit_pages(spark, enriched):
    tables, rows = enriched
    got = {r["page_id"]: (r["entries"], r["exits"], r["bounces"]) for r in reports.landing_and_exit_pages(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for views in sessions_of(rows).values():
        want[views[0]["page_id"]][0] += 1
        want[views[-1]["page_id"]][1] += 1
        if len(views) == 1:
            want[views[0]["page_id"]][2] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_traffic_source_sessions(spark, enriched):
    tables, rows = enriched
    got = {r["traffic_source"]: (r["sessions"], r["views"], round(r["total_dwell_seconds"], 6)) for r in reports.traffic_source_sessions(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0, 0.0])
    for views in sessions_of(rows).values():
        w = want[views[0]["event_params"]["traffic_source"]]
        w[0] += 1
        w[1] += len(views)
        w[2] += sum(v["time_spent_on_page_seconds"] for v in views)
    assert got == {k: (a, b, round(c, 6)) for k, (a, b, c) in want.items()}


def test_dwell_quantiles_within_allowed_rank_error(spark, enriched):
    tables, rows = enriched
    values = defaultdict(list)
    for r in rows:
        values[r["page_id"]].append(r["time_spent_on_page_seconds"])
    for r in reports.dwell_quantiles_approx(spark, tables).collect():
        vals = sorted(values[r["page_id"]])
        n = len(vals)
        assert r["views"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_distinct_visitors_within_five_percent(spark, enriched):
    tables, rows = enriched
    exact = defaultdict(set)
    for r in rows:
        exact[(r["page_id"], r["timestamp_iso"][:10])].add(r["group_key"])
    got = reports.distinct_visitors_approx(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[(r["page_id"], r["day"].isoformat())])
        assert abs(r["visitors"] - n) <= 0.05 * n


def test_gap_sweep_law(spark, data_dir):
    out = sorted(reports.session_gap_sweep(spark, f"{data_dir}/sf0.001").collect(), key=lambda r: r["gap_seconds"])
    assert [r["gap_seconds"] for r in out] == [60, 1800, 21600]
    assert out[0]["sessions"] >= out[1]["sessions"] >= out[2]["sessions"]
    assert len({r["views"] for r in out}) == 1


def test_longest_sessions_are_ranked(spark, data_dir):
    out = reports.longest_sessions(spark, f"{data_dir}/sf0.01").orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    keys = [(-r["views"], -r["duration_seconds"], r["group_key"], r["session_start_iso"]) for r in out]
    assert keys == sorted(keys)


def test_page_title_catalog(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    views = clean_views(read_records(spark, tables)).where(F.col("page_id").isNotNull()).collect()
    titles = defaultdict(Counter)
    for v in views:
        titles[v["page_id"]][v["event_params"]["page_title"]] += 1
    got = {r["page_id"]: (r["title"], r["title_views"], r["views"], r["distinct_titles"]) for r in reports.page_title_catalog(spark, tables).collect()}
    for page, counts in titles.items():
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))
        assert got[page] == (best[0], best[1], sum(counts.values()), len(counts))


def test_engagement_by_hour_adds_up(spark, enriched):
    tables, rows = enriched
    out = reports.engagement_by_hour(spark, tables).collect()
    assert sum(r["views"] for r in out) == len(rows)
    assert sum(r["sessions_started"] for r in out) == len(sessions_of(rows))
    assert all(0 <= r["hour_of_day"] <= 23 for r in out)
    assert abs(sum(r["total_dwell_seconds"] for r in out) - sum(r["time_spent_on_page_seconds"] for r in rows)) < 1e-6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bases_are_compared_view_by_view(spark, data_dir, folder):
    records = read_records(spark, f"{data_dir}/{folder}")
    views = clean_views(records)
    figures = ["sequence_number", "previous_timestamp_iso", "time_spent_on_page_seconds"]
    by_view = lambda rows: {(r["kafka_partition"], r["kafka_offset"]): [r[name] for name in figures] for r in rows.collect()}
    event, arrival = by_view(enrich_event_time(views)), by_view(enrich_arrival_time(views))
    want = defaultdict(lambda: [0] * 6)
    for row in views.select("kafka_partition", "kafka_offset", F.to_date("arrival_ts")).collect():
        one, other = event[row[0], row[1]], arrival[row[0], row[1]]
        added = [1, one != other, one[0] == 1, other[0] == 1, one[2], other[2]]
        want[row[2]] = [a + b for a, b in zip(want[row[2]], added)]
    got = {row[0]: list(row)[1:] for row in reports.session_basis_reconciliation(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == want.keys() and all(got[day] == pytest.approx(want[day]) for day in want)
    assert sum(row[1] for row in got.values()) > 0
