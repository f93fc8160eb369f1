"""Output encodings read back from the files they were written to."""

import json

from records import payload, records
from sessionflow.plans.records import clean_views
from sessionflow.plans.views import enrich_event_time, json_lines_output, keyed_records, keyed_topic_publish, write_json_lines, write_keyed_folder

BASE = 1_700_000_000_000


def views(spark):
    # Made-up views: text that JSON has to escape, a missing source, whole and broken seconds.
    rows = [
        (0, 0, "a", payload(user="a", page='p "1"\\', ts=BASE, engaged=4, title="Line\nbreak é"), BASE),
        (0, 1, "a", payload(user="a", ts=BASE + 12_000, engaged=7, source=None), BASE),
        (0, 2, "a", payload(user="a", ts=BASE + 13_500, engaged=None), BASE),
    ]
    return clean_views(records(spark, rows))


def test_json_lines_give_the_views_back(spark, tmp_path):
    enriched = enrich_event_time(views(spark))
    write_json_lines(enriched, str(tmp_path / "json"))
    lines = [row["value"] for row in spark.read.text(str(tmp_path / "json")).collect()]
    assert {name.suffix for name in (tmp_path / "json").glob("part-*")} == {".gz"}
    found = {row["sequence_number"]: row for row in map(json.loads, lines)}
    assert len(lines) == len(found) == 3
    assert (found[1]["page_id"], found[1]["event_params"]["page_title"]) == ('p "1"\\', "Line\nbreak é")
    # Null fields are left out, and whole seconds print bare.
    assert "previous_timestamp_iso" not in found[1] and "traffic_source" not in found[2]["event_params"]
    assert [found[at]["time_spent_on_page_seconds"] for at in (1, 2, 3)] == [12, 1.5, 0]
    assert any('"time_spent_on_page_seconds":12,' in line for line in lines)


def test_keyed_records_decode_to_the_same_views(spark, tmp_path):
    given = views(spark)
    write_keyed_folder(keyed_records(given), str(tmp_path / "topic"))
    stored = spark.read.parquet(str(tmp_path / "topic")).selectExpr("cast(key as string) key", "cast(value as string) value").collect()
    again = clean_views(records(spark, [(0, at, row["key"], row["value"], BASE) for at, row in enumerate(stored)]))
    payloads = lambda found: sorted(map(str, found.select("group_key", "event_name", "user_id", "page_id", "timestamp_ms", "event_params").collect()))
    assert payloads(again) == payloads(given)


def test_jobs_write_every_view_once(spark, small, tmp_path):
    clean = clean_views(spark.read.parquet(f"{small}/page_view_records.parquet")).count()
    assert json_lines_output(spark, small, str(tmp_path / "lines")).count() == clean
    assert spark.read.text(str(tmp_path / "lines" / "text")).count() == clean
    assert {name.suffix for name in (tmp_path / "lines" / "text").glob("part-*")} == {".gz"}
    published = []
    keyed_topic_publish(spark, small, sink=lambda rows: published.append((rows.columns, rows.count())), output_dir=str(tmp_path / "keyed"))
    assert published == [(["key", "value"], clean)]
