"""Erasure of a visitor and shareable copies of the topic. All ids and secrets are made up for the tests."""

import hashlib
import hmac
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionflow.functions.json import unescaped
from sessionflow.plans.privacy import erase_visitor, names_visitor, pseudonym, pseudonymised_topic_copy
from sessionflow.plans.records import decode_events, reject_reasons
from sessionflow.plans.views import page_dwell
from sessionflow.session import work_dir

NAMED = ["user_1001", " USER_1001", '{"user_id":"user_1001"', r'{"user_id":"user\u005f1001"}', r'"a\nuser_1001"', r'"\\user_1001\"', r'"\\\u0055SER_100\u0031"', r'\x \ud800 user_1001', 'é-user_1001\t\\/']
OTHERS = [None, "", "user_10010", "_user_1001", "éuser_1001", r'"user_1001\u0061"', r'"\\u0075ser_1001x"', r'"user\\u005f1001"', "user_1002", "user 1001"]


def test_a_text_names_a_visitor_as_a_whole_word(spark):
    texts = spark.createDataFrame([(text,) for text in NAMED + OTHERS], "text string")
    found = texts.where(names_visitor(unescaped(F.col("text")), "user_1001")).collect()
    assert [row["text"] for row in found] == NAMED
    special = spark.createDataFrame([("a.b\\Ec",), ("axb\\Ec",)], "text string")
    assert special.where(names_visitor(F.col("text"), "a.b\\Ec")).count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_removes_the_visitor_and_nothing_else(spark, data_dir, folder):
    tables, out = os.path.join(data_dir, folder), work_dir(spark, "erased")
    report = erase_visitor(spark, tables, output_dir=out).collect()
    word = re.compile(r"(?<!\w)user_1001(?!\w)", re.IGNORECASE)
    for source, table in [("topic", "page_view_records"), ("files", "page_view_lines"), ("archive", "page_view_archive")]:
        before, after = (Counter(map(repr, spark.read.parquet(f"{path}/{table}.parquet").collect())) for path in (tables, out))
        own = [row for row in report if row["source"] == source]
        assert sum(row["rows_before"] for row in own) == before.total()
        assert after <= before and sum(row["rows_erased"] for row in own) == (before - after).total() > 0
        assert all(word.search(row.replace("\\\\u005f", "_")) for row in before - after)
        assert not any(word.search(row) for row in after)
    assert all(row["rows_erased"] == 0 for row in erase_visitor(spark, out).collect())


def test_pseudonyms_are_keyed_hashes(spark):
    ids = ["user_1", "USER_1", "", "é", None]
    for secret in ("made-up", "long " * 30):
        found = spark.createDataFrame([(name,) for name in ids], "name string").select(pseudonym(F.col("name"), secret)).collect()
        assert [row[0] for row in found] == [name if name is None else hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest() for name in ids]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copy_keeps_everything_but_the_ids(spark, data_dir, folder):
    tables, out = os.path.join(data_dir, folder), work_dir(spark, "copy")
    copied = pseudonymised_topic_copy(spark, tables, "made-up", out)
    original = spark.read.parquet(f"{tables}/page_view_records.parquet")
    assert copied.columns == original.columns and copied.count() == original.select("kafka_partition", "kafka_offset").distinct().count()
    rows = lambda frame: sorted(map(repr, frame.collect()))
    assert rows(decode_events(spark, out).drop("user_id")) == rows(decode_events(spark, tables).drop("user_id"))
    assert rows(reject_reasons(spark, out)) == rows(reject_reasons(spark, tables))
    assert rows(page_dwell(spark, out)) == rows(page_dwell(spark, tables))
    users = decode_events(spark, tables).select(pseudonym(F.col("user_id"), "made-up"))
    assert rows(decode_events(spark, out).select("user_id").toDF("name")) == rows(users.toDF("name"))
