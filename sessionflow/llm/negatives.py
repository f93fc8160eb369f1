"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Each vector is summed up by the mean and the deviation of its segments. For a segment of n
components the inner product is n times (product of means, plus or minus product of
deviations) at most, so the summaries bound every score. Segments are refined step by step,
and only rows that may still count are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.session import staged

# Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16)
# Rows and anchors that meet in one task, and anchors scored at once.
ROWS, ANCHORS, STRIP = 4096, 8192, 128


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation per segment, both times the root of its length."""
    starts = np.unique(np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int))[:-1]
    length = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / length
    apart = vectors - np.repeat(means, length, axis=1)
    return means * np.sqrt(length), np.sqrt(np.add.reduceat(apart**2, starts, axis=1))


def whole_scores(anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray, error: np.ndarray) -> list[int]:
    """The inner products of pairs of whole vectors: ``scores`` rounded, or summed as integers where these may be off."""
    found = [int(score) for score in np.rint(scores)]
    for at in np.flatnonzero(~(error < 0.25)):
        found[at] = sum(int(x) * int(y) for x, y in zip(anchors[at].tolist(), rows[at].tolist(), strict=True))
    return found


def best_between(anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> Iterator[tuple[int, int, int]]:
    """``(anchor, row, score)`` of the allowed rows scoring from ``low`` to ``high``: the best ``most`` and ties of the last.

    ``allowed`` has a line for each anchor and a column for each row. Scores are exact; rows whose
    double-precision score is too close to a limit to tell are among the result.
    """

    def worth(allowed: np.ndarray, least: np.ndarray, largest: np.ndarray) -> np.ndarray:
        """Which rows may be among the best, given bounds of their scores."""
        allowed = allowed & (largest >= low[:, None]) & (least <= high[:, None])
        if most < least.shape[1]:
            sure = np.where(allowed & (least >= low[:, None]) & (largest <= high[:, None]), least, -np.inf)
            allowed &= largest >= np.partition(sure, -most, axis=1)[:, -most, None]
        return allowed

    # Rounding errors of sums of products stay below this.
    error = (anchors.shape[1] + 16) * 2.0**-50 * np.outer(np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1))
    columns = np.flatnonzero(allowed.any(0))
    for segments in SEGMENTS:
        (means, apart), (others, others_apart) = summaries(anchors, segments), summaries(rows[columns], segments)
        middle, reach = means @ others.T, apart @ others_apart.T + error[:, columns]
        still = worth(allowed[:, columns], middle - reach, middle + reach)
        allowed = np.zeros_like(allowed)
        allowed[:, columns] = still
        columns = columns[still.any(0)]
    scores, error = anchors @ rows[columns].T, error[:, columns]
    i, j = np.nonzero(worth(allowed[:, columns], scores - error, scores + error))
    yield from zip(i.tolist(), columns[j].tolist(), whole_scores(anchors[i], rows[columns[j]], scores[i, j], error[i, j]), strict=True)


def met(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """Applies ``compare(anchors, rows)`` to every block of anchors and every block of rows."""
    anchor_blocks, row_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((anchors, ANCHORS), (rows, ROWS)))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(anchors, "anchors", anchor_blocks, "rows", row_blocks).groupBy("anchors", "rows")
    right = dealt(rows, "rows", row_blocks, "anchors", anchor_blocks).groupBy("anchors", "rows")
    return left.cogroup(right).applyInPandas(compare, schema)


def strips(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, pd.DataFrame, np.ndarray]]:
    """A few anchors at a time with all rows whose vectors are as long, as frames and matrices."""
    lengths = rows["vector"].map(len)
    for length, own in anchors.groupby(anchors["vector"].map(len)):
        others = rows[lengths == length]
        if len(others):
            matrix = np.stack(others["vector"])
            for start in range(0, len(own), STRIP):
                strip = own.iloc[start : start + STRIP]
                yield strip, np.stack(strip["vector"]), others, matrix


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little lower.

    Anchors are the rows of ``vectors`` for which ``anchor`` is true. A score is the inner
    product of vectors whose components became ``floor(scale * x)``, a whole number. It is
    exact however large; one that a long can't hold is an error. The positives are the first
    ``positives`` other rows of the anchor's label; the negatives of each are the first
    ``negatives`` rows of other labels whose score is at least ``least_percent`` of the
    positive's and not above it. Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with
    no row where nothing qualifies. Ids must be unique. Rows with a null id or label, or a
    vector that is null, empty or has null or non-finite components take no part; vectors of
    different lengths don't meet. Other columns are not read.

    Rows and anchors meet in blocks, and a block returns only its best, so no label or anchor is
    gathered in one task, and work is spread evenly however large a label is.
    """
    components = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), components.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
    rows = staged(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))), "whole-vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def best_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, vectors, others, matrix in strips(anchors, rows):
            allowed = (own["label"].to_numpy()[:, None] == others["label"].to_numpy()) & (own["id"].to_numpy()[:, None] != others["id"].to_numpy())
            anywhere = np.full(len(own), np.inf)
            for i, j, score in best_between(vectors, matrix, allowed, -anywhere, anywhere, positives):
                found.append((own["id"].iat[i], others["id"].iat[j], score))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    def best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, vectors, others, matrix in strips(anchors, rows):
            scores = own["positive_score"].tolist()
            high = np.array(scores, float)
            allowed = own["label"].to_numpy()[:, None] != others["label"].to_numpy()
            for i, j, negative in best_between(vectors, matrix, allowed, high * least_percent / 100, high, negatives):
                if least_percent * scores[i] <= 100 * negative <= 100 * scores[i]:
                    found.append((own["id"].iat[i], own["positive_id"].iat[i], scores[i], others["id"].iat[j], negative))
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    id_type = rows.schema["id"].dataType.simpleString()
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = met(anchors, rows, best_positives, f"anchor_id {id_type}, positive_id {id_type}, positive_score long")
    pairs = pairs.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place")
    queries = staged(anchors.join(pairs, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchor-positives")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score long, negative_id {id_type}, negative_score long"
    found = met(queries, rows, best_negatives, schema).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
