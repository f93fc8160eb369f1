"""Removal of long passages that occur more than once, within a document or across documents.

For every position the question is whether its longest match elsewhere has at least ``length``
bytes. Positions are compared only with those that can match: each window of ``length`` bytes
is filed under its anchor, the smallest 8-byte gram in it, which equal windows share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.nearcopies import mixed
from sessionflow.llm.rows import keyed, same_row
from sessionflow.session import staged

GRAM = 8
PLACE = np.uint64(0xFFFFFFFF)
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def anchored(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with the same anchor: first start, last start and anchor position."""
    if len(text) < length:
        return (np.zeros(0, int),) * 3
    grams = mixed(np.ndarray(len(text) - GRAM + 1, "<u8", text, strides=(1,)).astype(np.uint64))
    # The leftmost smallest gram, by the upper half of its hash and then its position.
    keys = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = length - GRAM + 1
    blocks = np.pad(keys, (0, -len(keys) % width), constant_values=~np.uint64(0)).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(text) - length + 1
    anchors = (np.minimum(right[:starts], left[width - 1 : width - 1 + starts]) & PLACE).astype(int)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return first, np.append(first[1:], starts) - 1, anchors[first]


def side_keys(text: bytes, first: int, last: int, anchor: int, length: int) -> tuple[int | None, int | None]:
    """Hashes of the half window before and after the anchor; equal windows share one of them."""
    half = length // 2
    before = xxhash.xxh3_64_intdigest(text[anchor - half : anchor], 1) - (1 << 63) if anchor - half >= first else None
    after = xxhash.xxh3_64_intdigest(text[anchor : anchor + half], 2) - (1 << 63) if anchor + half <= last + length else None
    return before, after


def window_hashes(strings: list[bytes], leads: list[int], length: int) -> list[np.ndarray]:
    """A hash per window of each string; equal windows around one anchor have equal hashes."""
    most = max(map(len, strings)) + 1
    powers, back = (np.cumprod(np.array([1] + [base] * (most - 1), np.uint64)) for base in (BASE, INVERSE))
    windows = []
    for string, lead in zip(strings, leads, strict=True):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[np.frombuffer(string, np.uint8)] * powers[: len(string)], dtype=np.uint64)])
        starts = np.arange(len(string) - length + 1)
        # Equal windows have their anchor at the same distance.
        windows.append(mixed((sums[length:] - sums[:-length]) * back[starts] + (lead - starts).astype(np.uint64)))
    return windows


def counted(windows: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, how often each occurs with ``counts`` per array, and each hash's place among them."""
    hashes, places = np.unique(np.concatenate(windows), return_inverse=True)
    return hashes, np.bincount(places, np.repeat(counts, [len(found) for found in windows])), places


def runs(flags: np.ndarray) -> np.ndarray:
    """First and one past the last index of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def drop_repeated_passages(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", chunk: int = 1000
) -> DataFrame:
    """Removes every byte covered by a string of ``length`` UTF-8 bytes that also starts elsewhere.

    Returns per row of ``docs``: ``doc_id, kept, n_bytes, n_removed, n_spans``, with ``kept``
    the remaining bytes (a cut can fall within a character) and ``n_spans`` the number of
    maximal removed runs. All copies go, the first too, judged on the input; matches never
    cross documents. Null text counts as empty; rows that repeat others are copies of them.

    Only hashes of the text around each anchor are counted for all documents, about two per
    ``length`` / 2 bytes. The text of a stretch moves only where such a hash occurs twice, and
    equal stretches are counted before they meet others. Where more than ``chunk`` distinct
    stretches share a hash, as at the ends of a passage that many documents quote, they are dealt
    out in chunks of about that size, and only hashes of their windows meet, dealt out as well.
    """

    @F.pandas_udf("array<struct<first int, before long, after long>>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                data = text.encode()
                out.append([{"first": a, **dict(zip(("before", "after"), side_keys(data, a, b, c, length), strict=True))} for a, b, c in zip(*map(np.ndarray.tolist, anchored(data, length)), strict=True)])
            yield pd.Series(out, dtype=object)

    @F.pandas_udf("array<struct<first int, before long, after long, lead int, string binary, stretch binary>>")
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for text, chosen in zip(texts, wanted, strict=True):
            data, chosen, rows = text.encode(), set(chosen), []
            for a, b, c in zip(*map(np.ndarray.tolist, anchored(data, length)), strict=True):
                if a in chosen:
                    string = data[a : b + length]
                    before, after = side_keys(data, a, b, c, length)
                    rows.append({"first": a, "before": before, "after": after, "lead": c - a, "string": string, "stretch": xxhash.xxh3_128_digest(string, c - a)})
            out.append(rows)
        return pd.Series(out, dtype=object)

    def repeated(group: pd.DataFrame, windows: list[np.ndarray], often: np.ndarray) -> pd.DataFrame:
        flags = np.split(often, np.cumsum([len(found) for found in windows])[:-1])
        rows = [(stretch, a, b) for stretch, found in zip(group["stretch"], flags, strict=True) for a, b in runs(found).tolist()]
        return pd.DataFrame(rows, columns=["stretch", "from", "to"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        windows = window_hashes(list(group["string"]), list(group["lead"]), length)
        _, times, places = counted(windows, group["times"].to_numpy())
        return repeated(group, windows, times[places] >= 2)

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        """A chunk's window hashes in as many shares as its side has chunks; equal hashes go to the same share."""
        side, part, parts = group[["side", "part", "parts"]].iloc[0].tolist()
        hashes, times, _ = counted(window_hashes(list(group["string"]), list(group["lead"]), length), group["times"].to_numpy())
        shares = hashes % np.uint64(parts)
        order = np.argsort(shares, kind="stable")
        found, first = np.unique(shares[order], return_index=True)
        rows = [(side, int(share), part, hashes[own].tobytes(), (times[own] >= 2).tobytes()) for share, own in zip(found, np.split(order, first[1:]), strict=True)]
        return pd.DataFrame(rows, columns=["side", "share", "part", "hashes", "twice"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        """Which of each chunk's hashes occur twice or more in all chunks."""
        windows = [np.frombuffer(found, np.uint64) for found in group["hashes"]]
        hashes, places = np.unique(np.concatenate(windows), return_inverse=True)
        twice = np.concatenate([np.frombuffer(found, bool) for found in group["twice"]])
        often = np.bincount(places, 1 + twice, len(hashes))[places] >= 2
        flags = np.split(often, np.cumsum([len(found) for found in windows])[:-1])
        return pd.DataFrame({"side": group["side"], "part": group["part"], "hashes": [found[own].tobytes() for found, own in zip(windows, flags, strict=True)]})

    def look_up(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        windows = window_hashes(list(group["string"]), list(group["lead"]), length)
        often = np.frombuffer(b"".join(answers["hashes"]), np.uint64)
        return repeated(group, windows, np.isin(np.concatenate(windows), often))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            edges = np.zeros(len(data) + 1, int)
            for span in found if found is not None else ():
                edges[span["from"]] += 1
                edges[span["to"]] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), len(runs(gone))))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = keyed(docs, id_col, text_col)
    sides = F.array("part.before", "part.after")
    anchors = staged(rows.select("doc_id", "text_key", F.explode(describe("text")).alias("part")).select("doc_id", "text_key", "part.first", F.explode(sides).alias("side")).where("side is not null"), "anchors")
    shared = staged(anchors.groupBy("side").count().where("count > 1").select("side"), "shared-anchors")
    chosen = anchors.join(shared, "side", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("first").alias("wanted"))
    pieces = rows.join(chosen, same_row(rows, chosen)).select(rows["doc_id"], rows["text_key"], F.explode(cut("text", "wanted")).alias("part")).select("doc_id", "text_key", "part.*")
    pieces = staged(pieces, "stretches", compression="zstd")
    distinct = staged(
        pieces.groupBy("stretch").agg(F.count("*").alias("times"), F.min(F.struct("lead", "string", "before", "after")).alias("part")).select("stretch", "times", "part.*"),
        "distinct-stretches",
        compression="zstd",
    )
    # A stretch found twice is repeated throughout; the others look for partners on either side.
    sided = distinct.select("*", F.explode(F.array("before", "after")).alias("side")).where("side is not null")
    open_sides = sided.groupBy("side").agg(F.count("*").alias("n"), F.min("times").alias("least")).where("n > 1 and least = 1")
    open_sides = staged(open_sides.select("side", F.ceil(F.col("n") / chunk).cast("int").alias("parts")), "open-sides")
    spans_type = "stretch binary, from int, to int"
    partial = sided.join(open_sides.where("parts = 1"), "side", "left_semi").groupBy("side").applyInPandas(compare, spans_type)
    large = sided.join(open_sides.where("parts > 1"), "side").withColumn("part", F.expr("cast(pmod(xxhash64(stretch), parts) as int)"))
    large = staged(large.select("side", "part", "parts", "stretch", "times", "lead", "string"), "large-sides", compression="zstd")
    hashes = large.groupBy("side", "part").applyInPandas(deal, "side long, share int, part int, hashes binary, twice binary")
    answers = hashes.groupBy("side", "share").applyInPandas(meet, "side long, part int, hashes binary")
    partial = partial.union(large.groupBy("side", "part").cogroup(answers.groupBy("side", "part")).applyInPandas(look_up, spans_type))
    whole = distinct.where("times > 1").select("stretch", F.lit(0).alias("from"), (F.length("string") - length + 1).alias("to"))
    found = staged(partial.union(whole).distinct(), "repeated-windows")
    start = F.col("first") + F.col("from")
    spans = pieces.select("doc_id", "text_key", "first", "stretch").join(found, "stretch").select(
        "doc_id", "text_key", F.struct(start.alias("from"), (F.col("first") + F.col("to") - 1 + length).alias("to")).alias("span")
    )
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))
    return rows.join(spans, same_row(rows, spans), "left").select(rows["doc_id"], remove("text", "spans").alias("found")).select("doc_id", "found.*")
