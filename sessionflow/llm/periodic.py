"""Periodic runs of words: stretches that repeat a short sequence, as stuck generators write.

Suffixes of each document are sorted, and neighbours in that order share prefixes. Where two
suffixes ``depth`` words apart share exactly ``depth`` words, a square ends there: the sequence
of that length, twice. Every run's last square is of this kind, so turning it to the left, word by
word, gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.rows import keyed

# Words of several short texts that are sorted at once.
WORDS_AT_ONCE = 30_000


def ranked(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and ranks by their first 1, 2, 4, ... words until all differ.

    Suffixes with equal ranks on a level agree in that many words. A last rank of -1 stands
    for the end. Only suffixes that still tie are sorted again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    levels, tied, keys = [np.full(n + 1, -1)], np.arange(n), words[order]
    while True:
        opens = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        sizes = np.diff(opens, append=len(keys))
        levels[-1][order[tied]] = np.repeat(tied[opens], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if not len(tied):
            return order, levels
        rank, at = levels[-1], order[tied]
        keys = rank[at] * (n + 1) + rank[np.minimum(at + (1 << len(levels) - 1), n)]
        inner = np.argsort(keys, kind="stable")
        order[tied], keys = at[inner], keys[inner]
        levels.append(rank.copy())


def agreeing(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, forward: bool = True) -> np.ndarray:
    """How many words from ``left`` and ``right`` on, or before them, are equal."""
    end, shared = len(levels[0]) - 1, np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        if forward:
            a, b = np.minimum(left + shared, end), np.minimum(right + shared, end)
            equal = levels[level][a] == levels[level][b]
        else:
            a, b = left - shared - step, right - shared - step
            inside = np.minimum(a, b) >= 0
            equal = inside & (levels[level][a * inside] == levels[level][b * inside])
        shared += step * equal
    return shared


def bounds(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest one before with a depth at most as large, and after with a smaller one."""

    def nearest(values: np.ndarray, ties: bool) -> np.ndarray:
        found, open_ = np.arange(len(values)) - 1, np.arange(len(values))
        while len(open_):
            ahead = found[open_]
            higher = (ahead >= 0) & ((values[ahead] > values[open_]) if ties else (values[ahead] >= values[open_]))
            open_ = open_[higher]
            found[open_] = found[found[open_]]
        return found

    return nearest(depths, True), len(depths) - 1 - nearest(depths[::-1], False)[::-1]


def word_runs(words: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``words``, by start and period."""
    order, levels = ranked(words)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    # depths[k]: words shared by the suffixes at places k - 1 and k.
    depths = np.zeros(len(words), np.int64)
    sharing = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    depths[sharing] = agreeing(levels, order[sharing - 1], order[sharing])
    low, high = bounds(depths)
    # Each boundary parts the suffixes that share ``depth`` words: those of the smaller part look for partners in the other.
    left, right = sharing - low[sharing], high[sharing] - sharing
    smaller_left = left <= right
    sizes = np.where(smaller_left, left, right)
    boundary = np.repeat(sharing, sizes)
    first = np.repeat(np.where(smaller_left, low[sharing], sharing), sizes)
    at = order[first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    depth, on_left = depths[boundary], np.repeat(smaller_left, sizes)
    squares = []
    for step in (depth, -depth):
        other = at + step
        inside = np.flatnonzero((other >= 0) & (other < len(words)))
        where = place[other[inside]]
        edge = boundary[inside]
        met = np.where(on_left[inside], (where >= edge) & (where < high[edge]), (where >= low[edge]) & (where < edge))
        found = inside[met]
        squares.append(np.stack([np.minimum(at[found], other[found]), depth[found]], 1))
    start, period = np.concatenate(squares).T
    turned = agreeing(levels, start, start + period, forward=False)
    length = turned + 2 * period
    long = length >= np.maximum(least, repeats * period)
    runs = np.stack([start - turned, length, period], 1)[long]
    # A run also appears with multiples of its period.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    runs = runs[np.flatnonzero((np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], least: int, repeats: int) -> Iterator[np.ndarray]:
    """The runs of each text, from one sorting of all; no run crosses texts."""
    numbers, base = [], 0
    for words in texts:
        known: dict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)) + base)
        base += len(known)
    starts = np.cumsum([0, *map(len, texts)])
    runs = word_runs(np.concatenate(numbers), least, repeats) if base else np.zeros((0, 3), np.int64)
    for start, part in zip(starts, np.split(runs, np.searchsorted(runs[:, 0], starts[1:-1])), strict=False):
        yield part - [start, 0, 0]


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words but for those that a run repeats, joined by a space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(edges)[:-1] == 0)
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, least: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Finds every run of words with a short period, and each text without the repetitions.

    Returns per row of ``docs``: ``doc_id, runs, collapsed``. A run is a stretch of at least
    ``least`` words and ``repeats`` times its smallest period that can't be extended; ``runs``
    lists ``start`` (word number from 0), ``length`` and ``period`` by start and period.
    ``collapsed`` has all words, joined by a space, but for those in any run after its first
    period. Words are parted by space and \\t to \\r. Null and empty texts have no runs and an
    empty ``collapsed``. Every row has its own result, repeated rows and rows without an id
    too; other columns are not read. Rows don't meet, so nothing is shuffled.
    """

    @F.pandas_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts, size = [], [], 0
            for at, text in enumerate(batch, 1):
                texts.append(text.encode().split())
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE or at == len(batch):
                    for words, runs in zip(texts, runs_of_texts(texts, least, repeats), strict=True):
                        listed = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()]
                        rows.append((listed, collapsed(words, runs)))
                    texts, size = [], 0
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return keyed(docs, id_col, text_col).select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
