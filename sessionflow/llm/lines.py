"""Removal of lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from sessionflow.llm.rows import keyed, same_row
from sessionflow.session import staged


@F.pandas_udf(ArrayType(BinaryType()))
def line_keys(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A 128-bit key per line, null for lines of white space only.

    Lines are equal when they agree after white space at both ends is cut and A-Z become
    lower case; ``bytes.lower`` changes those letters alone.
    """
    digest = xxhash.xxh3_128_digest
    for batch in texts:
        yield pd.Series(
            [[digest(key) if (key := line.strip(b" \t\n\v\f\r")) else None for line in text.encode().lower().split(b"\n")] for text in batch],
            dtype=object,
        )


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The text without the lines at the given positions; the others keep their order."""
    kept = []
    for text, positions in zip(texts, dropped, strict=True):
        if positions is not None:
            gone = set(positions)
            text = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
        kept.append(text)
    return pd.Series(kept, dtype=object)


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drops every line that is found in at least ``min_documents`` documents.

    Returns ``doc_id, text, n_lines, n_dropped`` per row of ``docs``; other columns are not
    read. Null text counts as one empty line. Lines of white space only always stay. A line
    repeated within a document counts once for it, and each row counts as a document, also
    when it repeats another. A document whose lines all go has an empty text.

    Only keys are exploded and counted; the texts move once, to meet the positions of their
    dropped lines. A line that is in every document is counted before the shuffle, and the
    join back to it is one that adaptive execution can split.
    """
    rows = keyed(docs, id_col, text_col)
    lines = staged(rows.select("doc_id", "text_key", line_keys("text").alias("keys")), "line-keys")
    per_document = lines.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    shared = staged(
        per_document.groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents),
        "shared-lines",
    )
    placed = lines.select("doc_id", "text_key", F.posexplode("keys").alias("position", "key"))
    dropped = (
        placed.join(shared, "key", "left_semi")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("position").alias("dropped"))
    )
    return rows.join(dropped, same_row(rows, dropped), "left").select(
        rows["doc_id"],
        without_lines(rows["text"], "dropped").alias("text"),
        (F.length(rows["text"]) - F.length(F.replace(rows["text"], F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
