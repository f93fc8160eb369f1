"""Near copies: documents whose word shingles have a high Jaccard similarity.

Signatures come from partitioning the feature domain: two sets that differ in few shingles
agree entirely on some partition of it, so the content of that partition is a signature both
have. Sets are compared within bands of similar size, which bounds how many shingles may
differ and so fixes the number of partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sessionflow.llm.components import smallest_reachable
from sessionflow.llm.rows import keyed, small_batches
from sessionflow.session import staged

WORDS = 5
SKETCH = 64
CACHED_WORDS = 100_000
# Sets, or pairs of them, that a Python worker takes at a time.
SETS_AT_ONCE = 500
ODD = np.random.default_rng(5).integers(1, 1 << 63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def word_hashes() -> dict[bytes, int]:
    """Hashes of the words a Python worker has seen."""
    return {}


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ (numbers >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in lower case.

    ``bytes.split`` cuts at space and \\t to \\r only, ``bytes.lower`` changes A-Z only.
    """
    known, words = word_hashes(), text.encode().lower().split()
    if len(known) > CACHED_WORDS:
        known.clear()
    for word in [word for word in set(words) if word not in known]:
        known[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    sums = np.full(len(words) - width + 1, width, np.uint64) * ODD[WORDS]
    for k in range(width):
        sums += hashes[k : len(hashes) - width + 1 + k] * ODD[k]
    return np.unique(mixed(sums))


def signatures(found: np.ndarray, similarity: float) -> list[np.ndarray]:
    """Signatures of one set, for the band below its size and for its own.

    Band b serves pairs with both sizes in [r^b, r^(b+2)), r = 1 / similarity, so any similar
    pair meets in one. Half as many partitions as the largest set has shingles are more than
    its pairs can spoil, empty partitions included. Small sets use single shingles.
    """
    own, bands = int(np.floor(np.log(len(found)) / -np.log(similarity) + 1e-9)), []
    for band in (own - 1, own):
        most = similarity ** -(band + 2)
        if most <= 64:
            bands.append(mixed(found + np.uint64(band + 2)))
            continue
        # Sorted hashes fall into equal ranges of the domain.
        partition = (found >> np.uint64(32)) * np.uint64(most / 2) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(partition, prepend=partition[:1] + np.uint64(1)))
        place = partition[starts] * ODD[0] + np.array([band], np.uint64) * ODD[1]
        bands.append(mixed(np.add.reduceat(mixed(found), starts) + place))
    return bands


def telling_signatures(signed: DataFrame) -> DataFrame:
    """``node, signature`` for the rarest signatures of each set, enough to meet every similar set.

    ``signed`` has ``node, band, signature``, how many signatures the set has in the band
    (``total``) and how many of them a similar set can lack at most (``spoilt``). In order of
    how many sets have a signature, the first one that two similar sets share has at most
    ``spoilt`` others before it on either side. So passages that many documents quote bring
    none of them together unless most of the text is quoted.
    """
    often = staged(signed.groupBy("signature").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-signatures")
    of_set = Window.partitionBy("node", "band")
    alone = F.col("total") - F.count("*").over(of_set)
    place = F.row_number().over(of_set.orderBy("sets", "signature"))
    ranked = signed.join(often, "signature").withColumn("place", alone + place)
    return ranked.where("place <= spoilt + 1").select("node", "signature")


@F.pandas_udf(ArrayType(LongType()))
def members_of(sets: pd.Series) -> pd.Series:
    """The shingles of each set as numbers."""
    return pd.Series([np.frombuffer(found, np.int64) for found in sets], dtype=object)


def unlinked_pairs(signed: DataFrame, components: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of sets that share a signature but no component yet, and can be similar.

    Members of a signature's largest component meet only those outside of it. Shingles that no
    other set here has can't be shared, and two similar sets share at least
    similarity / (1 + similarity) of their sizes' sum, so texts that merely quote the same
    passage don't meet.
    """
    members = signed.join(components, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    members = staged(members, "signature-members")
    parts = members.groupBy("signature", "component").agg(F.count("*").alias("sets"))
    main = parts.groupBy("signature").agg(F.count("*").alias("parts"), F.max(F.struct("sets", "component"))["component"].alias("main"))
    open_members = staged(members.join(main.where("parts > 1"), "signature").drop("parts"), "open-members")
    shingled = sets.join(open_members.select("node").distinct(), "node").select("node", F.explode(members_of("found")).alias("shingle"))
    single = shingled.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("node").alias("node")).where("sets = 1")
    own = single.groupBy("node").agg(F.count("*").alias("own"))
    size = F.length("found") / 8
    bounds = sets.join(own, "node", "left").select("node", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("common"))
    open_members = staged(open_members.join(bounds, "node"), "open-members")
    left, right = open_members.alias("left"), open_members.where("component <> main").alias("right")
    enough = (F.col("left.size") + F.col("right.size")) * similarity / (1 + similarity) - 1e-6
    met = (
        (F.col("left.signature") == F.col("right.signature"))
        & (F.col("left.component") != F.col("right.component"))
        & (F.least("left.common", "right.common") >= enough)
    )
    return left.join(right, met).select(F.greatest("left.node", "right.node").alias("a"), F.least("left.node", "right.node").alias("b")).distinct()


def near_copies(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``similarity``.

    Returns per row of ``docs``: ``doc_id, text_key, n_shingles, component_id``, the smallest
    id reachable by links. Sets hold distinct shingles of five words; a shorter text is one
    shingle, and a text without words (or null) links with nothing. Rows without an id keep a
    null component. Other columns are not read.

    Equal sets are one class from the start. Of the others only those go on whose 64 smallest
    shingles are shared with other sets to a quarter at least: a similar pair shares three
    quarters of them on average and less than a quarter with a chance below 1 in 10^13.
    Within a group of equal signatures sets are first compared with a few common centres. Only
    those that this leaves in different components are then compared with each other. Every
    link is verified on the whole sets.
    """

    @F.pandas_udf("n long, class binary, sketch array<long>, found binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingles(text)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:SKETCH].view(np.int64), found.tobytes()))
            yield pd.DataFrame(rows, columns=["n", "class", "sketch", "found"])

    @F.pandas_udf("array<array<long>>")
    def sign(sets: pd.Series) -> pd.Series:
        return pd.Series([[band.view(np.int64) for band in signatures(np.frombuffer(found, np.uint64), similarity)] for found in sets], dtype=object)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        linked = []
        for pair in zip(left, right, strict=True):
            a, b = (np.frombuffer(found, np.uint64) for found in pair)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(shared >= similarity * (len(a) + len(b) - shared) - 1e-9)
        return pd.Series(linked, dtype=bool)

    texts = keyed(docs, id_col, text_col)
    with small_batches(docs.sparkSession, SETS_AT_ONCE):
        rows = staged(texts.select("doc_id", "text_key", describe("text").alias("set")).select("doc_id", "text_key", "set.n", "set.class", "set.sketch"), "shingle-sets")
        classes = staged(rows.where("n > 0 and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "set-classes")
        marks = classes.select("node", F.explode("sketch").alias("mark"))
        common = staged(marks.groupBy("mark").count().where("count > 1").select("mark"), "shared-shingles")
        promising = staged(
            marks.join(common, "mark").groupBy("node").count().join(classes, "node").where(F.col("count") * 4 >= F.size("sketch")).select("node"), "promising-sets"
        )
        sets = staged(texts.join(promising, texts["doc_id"] == promising["node"]).select("node", describe("text")["found"].alias("found")).dropDuplicates(["node"]), "promising-shingles")
        # A similar set differs in at most this many shingles, and each spoils one signature.
        spoilt = F.floor(F.length("found") / 8 * (1 / similarity - 1) + 1e-9)
        bands = sets.select("node", spoilt.alias("spoilt"), F.posexplode(sign("found")).alias("band", "list"))
        signed = staged(bands.select("node", "band", "spoilt", F.size("list").alias("total"), F.explode("list").alias("signature")), "signatures")
        signed = staged(telling_signatures(signed), "telling-signatures")
        order = [F.min(F.struct(F.xxhash64("node", F.lit(seed)).alias("order"), "node"))["node"] for seed in range(3)]
        centres = signed.groupBy("signature").agg(F.count("*").alias("sets"), F.array_distinct(F.array(F.min("node"), *order)).alias("centres"))
        centres = staged(centres.where("sets > 1").drop("sets"), "signature-centres")
        pairs = signed.join(centres, "signature").select("node", F.explode("centres").alias("centre")).where("node <> centre")
        pairs = pairs.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()

        def links(pairs: DataFrame) -> DataFrame:
            first, second = sets.toDF("a", "found_a"), sets.toDF("b", "found_b")
            return staged(pairs, "candidate-pairs").join(first, "a").join(second, "b").where(similar("found_a", "found_b")).select("a", "b")

        linked = staged(smallest_reachable(links(pairs)), "near-components")
        more = staged(links(unlinked_pairs(signed, linked, sets, similarity)), "further-links")
        if not more.isEmpty():
            linked = staged(smallest_reachable(more.union(linked.select("node", "component"))), "near-components")
        component = classes.select("class", "node").join(linked, "node", "left").select("class", F.coalesce("component", "node").alias("component"))
        component = staged(component, "class-components")
    own = F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return rows.join(component, "class", "left").select("doc_id", "text_key", F.col("n").alias("n_shingles"), own.alias("component_id"))
