"""Packing of documents into training sequences by a configuration linear program.

A configuration is a set of lengths that fit one sequence. The program looks for the fewest
sequences whose configurations cover the histogram of lengths, so its size depends on the
sequence length alone. Multiplicative weights price the lengths, a knapsack over these prices
finds the next configurations, and best fit packs what rounding leaves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.rows import keyed
from sessionflow.llm.tokens import encoder
from sessionflow.session import staged

Configuration = tuple[int, ...]


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best total price within each capacity, and the length to take first (0: leave a token free)."""
    capacity = len(prices) - 1
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1]
        at = int(values.argmax())
        best[room], first[room] = (values[at], at + 1) if values[at] > best[room - 1] else (best[room - 1], 0)
    return best, first


def fill(room: int, first: np.ndarray) -> list[int]:
    lengths = []
    while room > 0:
        lengths.append(int(first[room]))
        room -= lengths[-1] or 1
    return [length for length in lengths if length]


def cover(demand: np.ndarray, rounds: int, rate: float = 0.5) -> dict[Configuration, float]:
    """How often to use which configuration, as fractions, to cover ``demand`` (count by length)."""
    used: dict[Configuration, float] = defaultdict(float)
    needed = np.flatnonzero(demand)
    covered, capacity = np.zeros(len(demand)), len(demand) - 1
    if not len(needed):
        return {}
    for _ in range(rounds):
        # Prices fall exponentially with how far a length is covered.
        prices = np.zeros(len(demand))
        ratio = covered[needed] / demand[needed]
        prices[needed] = np.exp(-rounds * rate * (ratio - ratio.min()) / 10) * (needed / capacity)
        best, first = knapsack(prices)
        # The best configurations around each length, most valuable first.
        worth = prices[needed] + best[capacity - needed]
        for length in needed[np.argsort(-worth, kind="stable")][:64]:
            lengths = Counter([int(length), *fill(capacity - int(length), first)])
            times = min(demand[part] / often for part, often in lengths.items()) / rounds
            used[tuple(sorted(lengths.elements(), reverse=True))] += times
            for part, often in lengths.items():
                covered[part] += times * often
    scale = max(1.0, float((covered[needed] / demand[needed]).max()))
    return {configuration: times / scale for configuration, times in used.items()}


def best_fit(left: np.ndarray) -> Iterator[tuple[Configuration, int]]:
    """Packs counts by length, longest first, each into the fullest sequences with room."""
    capacity = len(left) - 1
    open_by_room: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = min((room for room, groups in open_by_room.items() if groups and room >= length), default=capacity)
            configuration, times = open_by_room[room].pop() if open_by_room[room] else ((), -(-count * length // capacity) if length * 2 <= capacity else count)
            take = min(times, count)
            if configuration and times > take:
                open_by_room[room].append((configuration, times - take))
            open_by_room[room - length].append(((*configuration, length), take))
            count -= take
    for groups in open_by_room.values():
        yield from groups


def plan_sequences(demand: np.ndarray, rounds: int = 60) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences take each, for ``demand[length]`` pieces."""
    left, capacity = demand.astype(np.int64).copy(), len(demand) - 1
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    for configuration, times in sorted(cover(left, rounds).items(), key=lambda x: (-sum(x[0]), x[0])):
        lengths = Counter(configuration)
        whole = min(int(times), *(int(left[part]) // often for part, often in lengths.items()))
        if whole:
            plan.append((configuration, whole))
            for part, often in lengths.items():
                left[part] -= whole * often
    return plan + list(best_fit(left))


def places(plan: list[tuple[Configuration, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length, runs of equal places: first rank, first sequence and offset in the sequence."""
    runs, sequence, ranks = defaultdict(list), 0, Counter()
    for configuration, times in plan:
        offset = 0
        for length in configuration:
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(found).T) for length, found in runs.items()}


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encodes whole texts and places them in as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``, with
    ``ids`` the piece's tokens as little-endian unsigned 32-bit integers. A sequence is the
    ``ids`` of its pieces joined by ``offset``. Every document ends with ``end_id``; null text
    counts as empty. Only documents over ``capacity`` are cut. Repeated rows are packed one by
    one. Sequences are filled from offset 0 without gaps.

    The driver sees the histogram of lengths only. Pieces of one length are interchangeable:
    a piece's rank among them, from its task's count and those of the tasks before, gives its
    place, so no length is gathered or sorted in one task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder(tokenizer).encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start // 4, length, part, task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "task", "rank"])

    rows = keyed(docs, id_col, text_col).select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    pieces = staged(
        rows.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary, task int, rank long"), "token-pieces", compression="zstd"
    )
    counts = staged(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    demand = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        demand[row["length"]] = row["pieces"]
    shared = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(demand)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(lengths), 2), np.int64)
        for length in lengths.unique():
            mine = np.flatnonzero(lengths == length)
            first, sequence, offset = shared.value[length]
            run = np.searchsorted(first, ranks.to_numpy()[mine], "right") - 1
            found[mine, 0] = sequence[run] + ranks.to_numpy()[mine] - first[run]
            found[mine, 1] = offset[run]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    placed = pieces.join(bases, ["task", "length"]).withColumn("place", place("length", F.col("base") + F.col("rank")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
