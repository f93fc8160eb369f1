"""Exact duplicates, found by naming: equal texts get equal integer names, without trusting hashes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.rows import WHITE_SPACE, keyed
from sessionflow.session import staged

BLOCK = 4096


def route(block: Column, seed: int) -> Column:
    """A 128-bit address that leads each block to its name."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(-1 - seed), block).alias("b"))


def named(values: DataFrame, by: str | list[str]) -> DataFrame:
    """Distinct rows in sorted blocks, each with an integer ``name`` of its own."""
    return values.distinct().sortWithinPartitions(by).withColumn("name", F.monotonically_increasing_id())


def block_names(blocks: DataFrame, router=route) -> tuple[DataFrame, int]:
    """Names every distinct ``block``: a table (address, name), and the seed of its addresses.

    Names come from sorting the blocks themselves. Should two different blocks share an
    address, the next seed is taken, so an address stands for exactly one text.
    """
    for seed in count():
        names = staged(named(blocks.select(router(F.col("block"), seed).alias("address"), "block"), "block").drop("block"), "block-names")
        if names.groupBy("address").count().where("count > 1").isEmpty():
            return names, seed


def document_names(documents: DataFrame, names: DataFrame) -> DataFrame:
    """One identity per ``row``: ``level`` and ``name``, equal only for equal block sequences.

    ``documents`` has the addresses of each row's blocks. Adjacent names are paired and the
    pairs named anew until one name is left, so a row of n blocks takes log2(n) levels.
    """
    blocks = documents.select("row", F.size("addresses").alias("n"), F.posexplode("addresses").alias("at", "address"))
    parts = staged(blocks.join(names, "address").select("row", "n", "at", "name"), "named-blocks")
    done = []
    for level in count():
        done.append(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        open_parts = parts.where("n > 1")
        if open_parts.isEmpty():
            break
        pairs = open_parts.groupBy("row", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.min_by("name", "at").alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        pairs = staged(pairs, "name-pairs")
        pair_names = staged(named(pairs.select("first", "second"), ["first", "second"]), "pair-names")
        parts = staged(pairs.join(pair_names, ["first", "second"]).select("row", "n", "at", "name"), "named-pairs")
    identities = done[0]
    for more in done[1:]:
        identities = identities.union(more)
    return identities


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK, router=route) -> DataFrame:
    """Groups documents whose texts are equal once all white space is deleted.

    Returns per row of ``docs``: ``doc_id, text_key, keep_id, group_size, kept, text_sha256``.
    The row with the longest original text stays, then the one with the smallest id (null ids
    first), then one of the repeated rows. Null text counts as empty, so null, empty and blank
    texts form one group. Other columns are not read.

    The normalised text moves once, cut into blocks, and each map task sends a repeated block
    once; every later step handles names. No group of copies is gathered anywhere: its best
    row comes from a pre-aggregated minimum.
    """
    rows = keyed(docs, id_col, text_col).withColumn("plain", F.regexp_replace("text", WHITE_SPACE + "+", ""))
    # An empty text is one empty block.
    cut = F.when(F.col("plain") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("plain", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    )
    names, seed = block_names(rows.select(F.explode(cut).alias("block")), router)
    documents = staged(
        rows.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            F.length("text").alias("points"),
            F.sha2("plain", 256).alias("text_sha256"),
            F.transform(cut, lambda part: router(part, seed)).alias("addresses"),
        ),
        "document-blocks",
    )
    identified = staged(
        documents.drop("addresses").join(document_names(documents, names), "row"),
        "document-names",
    )
    best = F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id", "row"))
    groups = staged(identified.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size")), "copy-groups")
    return identified.join(groups, ["level", "name"]).select(
        "doc_id",
        "text_key",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
