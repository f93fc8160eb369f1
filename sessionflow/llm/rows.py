"""Row identity shared by the corpus operators.

Documents are told apart by their id and a hash of their text, compared null-safe. Ids are
expected to be unique; where they are not, or are null, rows that differ in text stay apart
and rows that agree in both are repeated rows, which get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessionflow.session import staged

# The characters that count as white space: space and \t \n \v \f \r.
WHITE_SPACE = r"[\x20\x09-\x0D]"


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, Python workers take at most so many rows at a time, for work whose rows are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_column(name: str) -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def keyed(docs: DataFrame, id_col: str, text_col: str, **others: str) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``text_key``: the id and text_key tell rows apart.

    ``others`` adds columns, as new name = name in ``docs``.
    """
    more = [F.col(column).alias(name) for name, column in others.items()]
    return docs.select(F.col(id_col).alias("doc_id"), text_column(text_col).alias("text"), *more).withColumn(
        "text_key", F.xxhash64("text")
    )


def same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id and text_key are in ``chosen``.

    Rows that repeat both come out once, so a choice of one row stays one row.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), text_column(text_col).alias("text"))
    rows = rows.select("row", "doc_id", F.xxhash64("text").alias("text_key"))
    picked = chosen.select("doc_id", "text_key").distinct()
    found = rows.join(picked, same_row(rows, picked), "left_semi")
    return found.dropDuplicates(["doc_id", "text_key"]).select("row.*")


def text_keys(rows: DataFrame, label: str) -> DataFrame:
    """How many rows each text has with each value of ``label``: ``label, text_key, rows``."""
    return staged(rows.groupBy(label, "text_key").agg(F.count("*").alias("rows")), "text-keys")


def sample_texts(texts: DataFrame, keys: DataFrame, label: str, most: dict) -> list[Row]:
    """Up to ``most[value]`` distinct texts for each value of the column ``label`` of ``keys``.

    ``texts`` holds ``text``, and ``keys`` comes from ``text_keys``. The texts chosen are those
    with the smallest hashes, in that order, so reruns agree and copies of a text count once.
    Over all rows only hashes are compared; just the chosen texts move.
    """
    if not most:
        return []
    chosen = reduce(DataFrame.unionAll, [keys.where(F.col(label) == value).orderBy("text_key").limit(count).select(label, "text_key") for value, count in most.items()])
    rows = texts.select("text", F.xxhash64("text").alias("text_key")).join(F.broadcast(chosen), "text_key")
    found = sorted(rows.select(label, "text", "text_key").distinct().collect(), key=lambda row: (row["text_key"], row["text"]))
    return [row for value, count in most.items() for row in [row for row in found if row[label] == value][:count]]
