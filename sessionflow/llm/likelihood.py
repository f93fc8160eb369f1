"""How likely texts are, by a byte-level model of all training texts and by plain word counts."""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.bytemodel import SLOTS, Mixer, Scorer, count, familiarity, log_odds, windows
from sessionflow.llm.rows import text_column
from sessionflow.session import staged

# The table of contexts is summed up in so many parts.
PARTS = 64
# Windows that a task holds to add them up before they are shuffled.
WINDOWS = 1 << 21
# Texts whose words are counted together.
BLOCK = 2000


def window_counts(rows: DataFrame) -> DataFrame:
    """``window, times`` of every byte and the bytes before it in the training texts, in no order that tells rare ones."""

    def tally(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []
        add = lambda: pd.concat(parts).groupby("window", sort=False, as_index=False).sum()
        for batch in batches:
            for found, _ in windows([text.encode() for text in batch["text"]]):
                codes, distinct = pd.factorize(found)
                parts.append(pd.DataFrame({"window": distinct.astype(np.int64), "times": np.bincount(codes)}))
                if sum(map(len, parts)) > WINDOWS:
                    parts = [add()]
                    if len(parts[0]) > WINDOWS // 2:
                        yield parts.pop()
        if parts:
            yield add()

    return rows.where("learn").select("text").mapInPandas(tally, "window long, times long").groupBy("window").agg(F.sum("times").alias("times")).sortWithinPartitions(F.xxhash64("window"))


def context_table(counts: DataFrame) -> dict[int, bytes]:
    """How often either bit followed each hashed context, in compressed parts for ``unpacked``. The table's size is fixed."""

    def tally(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((SLOTS, 2), np.uint32)
        for batch in batches:
            count(batch["window"].to_numpy().astype(np.uint64), batch["times"].to_numpy(), table)
        for part, own in enumerate(np.split(table.ravel(), PARTS)):
            used = np.flatnonzero(own)
            yield pd.DataFrame({"part": [part], "at": [used.astype("<u4").tobytes()], "times": [own[used].tobytes()]})

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(2 * SLOTS // PARTS, np.uint32))
        for batch in batches:
            for part, at, times in batch.itertuples(index=False):
                sums[part][np.frombuffer(at, "<u4")] += np.frombuffer(times, np.uint32)
        yield pd.DataFrame({"part": list(sums), "times": [zlib.compress(own, 1) for own in sums.values()]})

    parts = counts.mapInPandas(tally, "part int, at binary, times binary").repartition("part")
    return {part: bytes(times) for part, times in parts.mapInPandas(add, "part int, times binary").collect()}


def unpacked(parts: dict[int, bytes]) -> np.ndarray:
    table = np.zeros((PARTS, 2 * SLOTS // PARTS), np.uint32)
    for part, times in parts.items():
        table[part] = np.frombuffer(zlib.decompress(times), np.uint32)
    return table.reshape(SLOTS, 2)


@lru_cache(maxsize=1)
def held() -> dict[str, Any]:
    """What a Python worker keeps between tasks, by name: one thing at a time."""
    return {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    if name not in held():
        held().clear()
        held()[name] = make()
    return held()[name]


def trained_mixer(counts: DataFrame, table: Broadcast) -> Mixer:
    """Weights learned on all windows, task by task, and averaged."""
    name = uuid.uuid4().hex

    def learn(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = Mixer.new()
        for batch in batches:
            mixer.learn(kept(name, lambda: unpacked(table.value)), batch["window"].to_numpy().astype(np.uint64), batch["times"].to_numpy())
        sums = mixer.sums()
        yield pd.DataFrame({"at": np.arange(len(sums)), "value": sums})

    sums = np.zeros_like(Mixer.new().sums())
    for at, value in counts.mapInPandas(learn, "at int, value double").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    return Mixer.merged(sums)


def word_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words of some texts, and owner, word and times of each word in each text.

    ``bytes.split`` cuts at space and \\t to \\r only, ``bytes.lower`` changes A-Z only. An
    empty word ends each text.
    """
    known: dict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    ids = [np.fromiter(map(known.__getitem__, [*text.lower().split(), b""]), np.int64) for text in texts]
    owners = np.repeat(np.arange(len(texts)), [len(own) for own in ids])
    pairs, times = np.unique(owners * len(known) + np.concatenate(ids), return_counts=True)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    return hashes, pairs // len(known), pairs % len(known), times


def likelihood(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows of ``docs`` for which ``learn`` is true.

    Returns per row: ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``. ``score`` is the byte model's probability of the text and its end.
    ``base_score`` multiplies (count + 1) / (train_tokens + distinct + 1) over the text's
    tokens: its words, parted by space and \\t to \\r, with A-Z in lower case, and one end.
    ``n_known`` tokens occur in training texts, which have ``train_tokens``. Null text counts as
    empty, and a null ``learn`` as false. Every row has its own result, and repeated rows count
    repeatedly; other columns are not read. Without training rows all bits are even.

    Contexts and words are counted over all training texts. The byte model is a table of fixed
    size; words, whose number has no bound, are looked up in shares by hash, where each block of
    texts sends a word once. ``spark.sql.shuffle.partitions`` sets the number of shares.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), text_column(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = staged(window_counts(rows), "byte-windows")
    table = spark.sparkContext.broadcast(context_table(counts))
    mixer = trained_mixer(counts, table)

    def scorer() -> Scorer:
        odds, known = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.uint8)
        # Part by part, since the counts take more room than what is made of them.
        for part, times in table.value.items():
            own = slice(part * SLOTS // PARTS, (part + 1) * SLOTS // PARTS)
            seen = np.frombuffer(zlib.decompress(times), np.uint32).reshape(-1, 2)
            odds[own], known[own] = log_odds(seen.astype(np.float32)), familiarity(seen)
        return Scorer(odds, known, mixer)

    name, shares = uuid.uuid4().hex, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per text, and a row per block and share with the words of the block's texts."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                own = batch.iloc[start : start + BLOCK]
                texts = [text.encode() for text in own["text"]]
                hashes, owners, words, times = word_counts(texts)
                tokens = np.bincount(owners, times, len(own)).astype(np.int64)
                yield pd.DataFrame({
                    "block": block, "place": np.arange(len(own)), "doc_id": own["doc_id"].to_numpy(), "learned": own["learn"].to_numpy(),
                    "n_tokens": tokens, "n_bytes": [len(text) for text in texts], "score": kept(name, scorer).score(texts),
                })
                learned = np.bincount(words, times * own["learn"].to_numpy(bool)[owners], len(hashes)).astype("<u4")
                # Words in order of their share, and each text's words likewise.
                share = (hashes % np.uint64(shares)).astype(np.int64)
                order = np.argsort(share, kind="stable")
                place = np.empty(len(order), np.int64)
                first = np.searchsorted(share[order], np.arange(shares + 1))
                place[order] = np.arange(len(order)) - first[share[order]]
                pairs = np.argsort(share[words], kind="stable")
                cuts = np.searchsorted(share[words][pairs], np.arange(shares + 1))
                found = []
                for at in np.flatnonzero(np.diff(first)):
                    mine, held = order[first[at] : first[at + 1]], pairs[cuts[at] : cuts[at + 1]]
                    arrays = (hashes[mine], learned[mine], owners[held].astype("<u2"), place[words[held]].astype("<u4"), times[held].astype("<u4"))
                    found.append((block, at, *(array.tobytes() for array in arrays)))
                yield pd.DataFrame(found, columns=["block", "share", "hashes", "learned_times", "owners", "words", "times"])
                block += 1

    def look_up(group: pd.DataFrame) -> pd.DataFrame:
        """For each block the texts' sums over the words of one share, and what the share adds to all tokens."""
        distinct, back = np.unique(np.frombuffer(b"".join(group["hashes"]), np.uint64), return_inverse=True)
        totals = np.bincount(back, np.frombuffer(b"".join(group["learned_times"]), "<u4"), len(distinct))
        found, first = [(None, None, None, None, int(totals.sum()), int((totals > 0).sum()))], 0
        for block, hashes, owners, words, times in group[["block", "hashes", "owners", "words", "times"]].itertuples(index=False):
            often = totals[back[first : first + len(hashes) // 8]][np.frombuffer(words, "<u4")]
            first += len(hashes) // 8
            owners, times = np.frombuffer(owners, "<u2"), np.frombuffer(times, "<u4").astype(float)
            starts = np.flatnonzero(np.diff(owners.astype(int), prepend=-1))
            logs, known = np.add.reduceat(times * np.log10(often + 1), starts), np.add.reduceat(times * (often > 0), starts)
            found.append((block, owners[starts].tobytes(), logs.tobytes(), known.astype("<u4").tobytes(), None, None))
        return pd.DataFrame(found, columns=["block", "owners", "logs", "known", "tokens", "distinct"], dtype=object)

    def add(group: pd.DataFrame) -> pd.DataFrame:
        owners = np.frombuffer(b"".join(group["owners"]), "<u2")
        logs, known = np.frombuffer(b"".join(group["logs"]), float), np.frombuffer(b"".join(group["known"]), "<u4")
        size = int(owners.max()) + 1
        return pd.DataFrame({"block": group["block"].iat[0], "place": np.arange(size), "logs": np.bincount(owners, logs, size), "n_known": np.bincount(owners, known, size).astype(np.int64)})

    texts = f"block long, place int, doc_id {rows.schema['doc_id'].dataType.simpleString()}, learned boolean, n_tokens long, n_bytes long, score double"
    words = "share int, hashes binary, learned_times binary, owners binary, words binary, times binary"
    columns = [part.split()[0] for part in f"{texts}, {words}".split(", ")]
    read_all = lambda batches: (frame.reindex(columns=columns).astype(object).where(lambda x: x.notna(), None) for frame in read(batches))
    seen = staged(rows.mapInPandas(read_all, f"{texts}, {words}"), "word-blocks", compression="zstd")
    shared = seen.where("share is not null").select("block", *[part.split()[0] for part in words.split(", ")])
    sums = staged(shared.groupBy("share").applyInPandas(look_up, "block long, owners binary, logs binary, known binary, tokens long, distinct long"), "word-sums")
    tokens, distinct = sums.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    by_text = sums.where("block is not null").groupBy("block").applyInPandas(add, "block long, place int, logs double, n_known long")
    return seen.where("share is null").join(by_text, ["block", "place"]).select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score", (F.col("score") / -np.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
