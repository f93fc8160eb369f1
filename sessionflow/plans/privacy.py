"""Jobs for visitors' privacy: erasing one visitor, and copies of the topic without visitor ids.

Both write tables under their usual names, so that other jobs can read the new folder.
"""

from __future__ import annotations

import os
import secrets
from functools import lru_cache, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.json import unescaped
from sessionflow.plans.records import decoded_records
from sessionflow.plans.views import keyed_payload
from sessionflow.schema import RECORD_COLUMNS, RECORD_ID
from sessionflow.session import work_dir
from sessionflow.sources.tables import read_archive, read_lines, read_records, table_path

# Bytes that HMAC-SHA256 fills up its key to.
HASH_BLOCK = 64


def names_visitor(text: Column, visitor: str) -> Column:
    """Whether ``text`` has the id in any letter case, not as a part of a longer word."""
    quoted = "\\Q" + visitor.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    return F.coalesce(F.regexp_like(text, F.lit(rf"(?iu)(?<![\p{{L}}\p{{Nd}}_]){quoted}(?![\p{{L}}\p{{Nd}}_])")), F.lit(False))


def erase_visitor(spark: SparkSession, tables_dir: str, visitor: str = "user_1001", output_dir: str | None = None) -> DataFrame:
    """Writes topic records, landing files and archive without the rows that name a visitor.

    Returns how many rows each source held per stored date, and how many of them are gone. Fails
    if a written row still names the visitor. The old tables stay; removing them is up to the caller.
    """
    if not visitor:
        raise ValueError("a visitor id is needed")
    out = output_dir or work_dir(spark, "erased")
    archived = ["user_id", "page_id", "event_name", "event_params.page_title", "event_params.traffic_source"]
    sources = [
        ("topic", "page_view_records", read_records, F.to_date("arrival_ts"), [F.col("record_key"), unescaped(F.col("value"))]),
        ("files", "page_view_lines", read_lines, F.to_date("file_mtime"), [unescaped(F.col("line"))]),
        ("archive", "page_view_archive", read_archive, F.col("landed_date"), [F.col(name) for name in archived]),
    ]
    reports = []
    for source, table, read, date, texts in sources:
        named = reduce(Column.__or__, [names_visitor(text, visitor) for text in texts])
        stored = read(spark, tables_dir)
        stored.where(~named).write.mode("errorifexists").parquet(table_path(out, table))
        left = read(spark, out)
        if not left.where(named).isEmpty():
            raise RuntimeError(f"{table} still names the visitor")
        count = lambda rows, name: rows.groupBy(date.alias("stored_date")).agg(F.count("*").alias(name))
        counts = count(stored, "rows_before").join(count(left, "rows_left"), "stored_date", "left")
        erased = F.col("rows_before") - F.coalesce("rows_left", F.lit(0))
        reports.append(counts.select(F.lit(source).alias("source"), "stored_date", "rows_before", erased.alias("rows_erased")))
    return reduce(DataFrame.unionByName, reports)


def pseudonym(visitor: Column, secret: str) -> Column:
    """HMAC-SHA256 of the id: equal for equal ids, and not to be traced back without the secret."""
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (bytearray(byte ^ mask for byte in key) for mask in (0x36, 0x5C))
    digest = lambda pad, message: F.sha2(F.concat(F.lit(pad), message), 256)
    return digest(outer, F.unhex(digest(inner, visitor.cast("binary"))))


@lru_cache
def own_secret() -> str:
    return os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)


def pseudonymised_records(records: DataFrame, secret: str) -> DataFrame:
    """Each record once, with pseudonyms in its key and payload and without fields the decoder doesn't know."""
    hidden = decoded_records(records).withColumns({name: pseudonym(F.col(name), secret) for name in ("record_key", "user_id")})
    return hidden.withColumn("value", F.when(F.col("decode_ok"), keyed_payload())).select(*RECORD_COLUMNS).dropDuplicates(RECORD_ID)


def pseudonymised_topic_copy(spark: SparkSession, tables_dir: str, secret: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Writes a copy of the topic that can be shared: other visitor ids, the same sessions and times on page.

    Copies made with the same secret have the same pseudonyms. Without one, the environment
    variable PSEUDONYM_SECRET counts, or else a secret that is drawn anew for each process.
    """
    out = output_dir or work_dir(spark, "pseudonymised")
    pseudonymised_records(read_records(spark, tables_dir), secret or own_secret()).write.mode("errorifexists").parquet(table_path(out, "page_view_records"))
    return read_records(spark, out)
