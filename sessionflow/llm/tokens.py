"""Token ids of whole texts, and compact files of them in document order.

A file row holds one document. Ids are written as frequency ranks in 1 to 4 bytes each, with
the byte counts apart: one control byte tells the lengths of four ids. Frequent ids take one
byte, and a table over the 256 control bytes decodes without branches.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionflow.llm.rows import keyed
from sessionflow.session import staged

# How a text falls into parts that a tokenizer treats apart, by what it does with white space.
# Its white space excludes the separators \x1c to \x1f, which Python's \s includes.
SPACE = r"[^\S\x1c-\x1f]"
LEADING_SPACE = re.compile(rf" ?[\S\x1c-\x1f]+|{SPACE}+(?![\S\x1c-\x1f])|{SPACE}+")
NO_SPACE = re.compile(r"[\S\x1c-\x1f]+")
CACHED_PARTS = 300_000


class Encoder:
    """Encodes texts with a tokenizer file, asking it once for each distinct part."""

    def __init__(self, path: str):
        # Spark already runs a task per core; threads of the tokenizer would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A tokenizer that drops white space gives nothing for a blank.
        self.parts = LEADING_SPACE if self.tokenizer.encode(" ", add_special_tokens=False).ids else NO_SPACE
        # Parts seen lately, and those seen before them: frequent parts move on, the others are forgotten.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            return self.whole([text])[0]
        parts = self.parts.findall(text)
        if len(self.known) > CACHED_PARTS:
            self.known, self.older = {}, self.known
        if missing := [part for part in set(parts) if part not in self.known]:
            self.known.update((part, self.older[part]) for part in missing if part in self.older)
            new = [part for part in missing if part not in self.older]
            self.known.update(zip(new, self.whole(new), strict=True))
        return b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that tasks share what it has seen."""
    return Encoder(path)


LENGTHS = np.array([[1 + (control >> 2 * k & 3) for k in range(4)] for control in range(256)])


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = ranks.astype("<u4")
    longer = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.pad(longer, (0, -len(longer) % 4)).reshape(-1, 4)
    control = codes @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) <= longer[:, None]
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    source = np.frombuffer(data, np.uint8)
    starts = np.cumsum(lengths) - lengths
    numbers = np.zeros(count, np.uint32)
    for k in range(4):
        has = lengths > k
        numbers[has] |= source[starts[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes whole texts and writes them to the new folder ``path`` in ascending id order.

    ``path/documents`` has one row per row of ``docs`` in ``shard`` order, and ``path/ranks``
    the id of each rank. Null text counts as empty; every document gets ``end_id`` appended.
    Rows without an id come first. Each text is encoded once; the ids are staged until their
    frequencies over all documents are known. The rank table has at most one row per
    vocabulary entry, so it is read by the driver and sent to the tasks.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([encoder(tokenizer).encode(text) + end for text in batch], dtype=object)

    def count_ids(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts = np.bincount(np.frombuffer(ids, "<u4"))
                if len(counts) > len(totals):
                    totals = np.pad(totals, (0, len(counts) - len(totals)))
                totals[: len(counts)] += counts
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"id": used, "times": totals[used]})

    encoded = staged(keyed(docs, id_col, text_col).select("doc_id", encode("text").alias("ids")), "token-ids", compression="zstd")
    counts = encoded.select("ids").mapInPandas(count_ids, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    by_rank = np.array([row["id"] for row in counts.orderBy(F.desc("times"), "id").collect()], np.int64)
    ranks = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("control binary, data binary")
    def packed(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pack(shared.value[np.frombuffer(ids, "<u4")]) for ids in batch], columns=["control", "data"])

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = start + batch["n_tokens"].cumsum()
            yield batch.assign(shard=shard, start=ends - batch["n_tokens"])
            start = int(ends.iloc[-1]) if len(ends) else start

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    # Packed ids are a third as long, so they are what moves.
    short = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), packed("ids").alias("ids")).select("doc_id", "n_tokens", "ids.*")
    ordered = short.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data", "control")
    ordered.mapInPandas(place, f"doc_id {id_type}, n_tokens long, control binary, data binary, shard int, start long").write.parquet(f"{path}/documents")
    spark = docs.sparkSession
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(by_rank)), "id": by_rank}), "rank long, id long").write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files of ``write_tokens``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    table = spark.read.parquet(f"{path}/ranks").collect()
    by_rank = np.zeros(len(table), "<u4")
    by_rank[[row["rank"] for row in table]] = [row["id"] for row in table]
    shared = spark.sparkContext.broadcast(by_rank)

    @F.pandas_udf("binary")
    def decode(control: pd.Series, data: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series([shared.value[unpack(*row)].tobytes() for row in zip(control, data, count, strict=True)], dtype=object)

    documents = spark.read.parquet(f"{path}/documents")
    # One row per shard; its ids start after those of the shards before.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = documents.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", decode("control", "data", "n_tokens").alias("ids")
    )
