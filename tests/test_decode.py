"""Decoding and validation rules, on literal records and against a plain-Python decoder."""

import os

import pytest
from pyspark.sql import functions as F

import plain_decoder
from records import payload, records
from sessionflow.operators.decode import decode_payload
from sessionflow.plans.records import decoded_records, outcome_counts, record_outcomes
from sessionflow.sources.tables import read_records

# Made-up records for the tests; many are corrupted on purpose.
BASE = '{"event_name": "page_view", "user_id": "visitor-31", "page_id": "checkout", "timestamp_ms": 1741003200450, "event_params": %s}'
PARAMS = '{"engaged_time": 12, "page_title": "Your basket", "traffic_source": "organic", "test_event": false}'


def outcome_of(spark, value, key="visitor-31"):
    rows = records(spark, [(0, 1, key, value, 1741003200450)])
    return decoded_records(rows).select("reject_reason", "decode_ok", "timestamp_ms", "event_params", "user_id").first()


@pytest.mark.parametrize(
    "value,reason",
    [
        ("{bad", "decode_error"),
        ("", "decode_error"),
        ("null", "decode_error"),
        ("[{}]", "decode_error"),
        (None, "decode_error"),
        (BASE.replace("1741003200450", '"abc"') % PARAMS, "decode_error"),
        (BASE.replace("1741003200450", '"1.9"') % PARAMS, "decode_error"),
        (BASE.replace("1741003200450", "99999999999999999") % PARAMS, "decode_error"),
        ('{"a": 1, "a": 2, "event_params": %s}' % PARAMS, "decode_error"),
        (BASE % '{"engaged_time": 1, "engaged_time": 2, "page_title": "t", "test_event": false}', "decode_error"),
        (BASE % "null", "missing_event_params"),
        (BASE % '"x"', "missing_event_params"),
        (BASE % "[1]", "missing_event_params"),
        (BASE % ('"' + PARAMS.replace('"', '\\"') + '"'), "missing_event_params"),
        (BASE % "{}", "missing_test_event"),
        (BASE % '{"page_title": "", "test_event": false}', "missing_page_title"),
        (BASE % '{"test_event": true}', "missing_page_title"),
        (BASE % '{"page_title": "t", "test_event": "TRUE"}', "test_event"),
        ('{"event_name": "page_view", "user_id": "u", "event_params": %s}' % PARAMS, "missing_timestamp"),
    ],
)
def test_reject_reasons(spark, value, reason):
    assert outcome_of(spark, value)["reject_reason"] == reason


def test_missing_key_needs_both_keys_null(spark):
    value = '{"event_name": "page_view", "page_id": "p", "timestamp_ms": 5, "event_params": %s}' % PARAMS
    assert outcome_of(spark, value, key=None)["reject_reason"] == "missing_key"
    assert outcome_of(spark, value, key="k")["reject_reason"] is None


@pytest.mark.parametrize(
    "params,expected",
    [
        ('{"engaged_time": "5.9", "page_title": " ", "test_event": 1}', (5, " ", None, False)),
        ('{"engaged_time": "abc", "page_title": 12, "test_event": "yes"}', (0, "12", None, False)),
        ('{"page_title": "t", "traffic_source": " Organic", "test_event": "True"}', (None, "t", " Organic", True)),
        ('{"engaged_time": -3.7, "page_title": "t", "test_event": false}', (-3, "t", None, False)),
    ],
)
def test_lenient_member_coercions(spark, params, expected):
    row = outcome_of(spark, BASE % params)
    assert tuple(row["event_params"]) == expected


@pytest.mark.parametrize("text,ms", [('"12"', 12), ("1.9", 1), ("-1.9", -1), ('"+7"', 7)])
def test_timestamp_coercions(spark, text, ms):
    row = outcome_of(spark, BASE.replace("1741003200450", text) % PARAMS)
    assert row["decode_ok"] and row["timestamp_ms"] == ms


def test_dialect_accepts_bare_names_and_trailing_commas(spark):
    # Made-up payload in the producers' lenient dialect.
    value = '{event_name: "page_view", user_id: "u", timestamp_ms: 5, event_params: {"page_title": "a, b: c", "test_event": false,},}'
    row = outcome_of(spark, value)
    assert row["decode_ok"] and row["event_params"]["page_title"] == "a, b: c"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoder_matches_plain_python_decoder(spark, data_dir, folder):
    recs = read_records(spark, os.path.join(data_dir, folder))
    rows = decode_payload(recs).select("value", "decode_ok", "event_name", "user_id", "page_id", "timestamp_ms", "event_params").collect()
    mismatches = 0
    for row in rows:
        want = plain_decoder.decode(row["value"])
        got = (row["decode_ok"], row["event_name"], row["user_id"], row["page_id"], row["timestamp_ms"],
               tuple(row["event_params"]) if row["event_params"] is not None else None)

        def same(a, b):
            return a == "<json>" or a == b

        ok = want[0] == got[0] and want[4] == got[4] and all(same(a, b) for a, b in zip(want[1:4], got[1:4]))
        ok = ok and (want[5] is None) == (got[5] is None)
        if ok and want[5] is not None:
            ok = want[5][0] == got[5][0] and want[5][3] == got[5][3] and all(same(a, b) for a, b in zip(want[5][1:3], got[5][1:3]))
        mismatches += not ok
    assert mismatches == 0


def test_outcome_counts_cover_every_distinct_record(spark, small):
    recs = read_records(spark, small)
    counts = {r["outcome"]: r["records"] for r in outcome_counts(record_outcomes(recs)).collect()}
    assert sum(counts.values()) == recs.select("kafka_partition", "kafka_offset").distinct().count()
    assert set(counts) <= {"kept", "decode_error", "missing_event_params", "missing_test_event", "missing_page_title", "test_event", "missing_timestamp", "missing_key"}


def test_decode_parses_each_record_once(spark, small):
    plan = decoded_records(read_records(spark, small)).where(F.col("reject_reason").isNull())._jdf.queryExecution().optimizedPlan().toString()
    # One strict parse and one fallback parse of the rewritten text (four regex passes).
    assert plan.count("parseJson") == 2
    assert plan.count("regexp_replace") == 4


def test_payload_builder_round_trips(spark):
    row = outcome_of(spark, payload(user="visitor-31", ts=1741003200450))
    assert row["decode_ok"] and row["user_id"] == "visitor-31"
