"""Toxicity scores from subword embeddings, so misspelt and inflected insults are seen as well."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.rows import sample_texts, text_column, text_keys

WORDS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
DIMENSIONS = 4
# The share of a text's words that decides its score.
TOP_SHARE = 0.02
# Words whose scores a task remembers before it starts afresh, about 60 MB.
CACHED_WORDS = 400_000


def subwords(word: str) -> list[int]:
    """Buckets of the word and of its 3 to 5 character n-grams, with word ends marked."""
    marked = f"<{word}>"
    grams = [marked] + [marked[at : at + n] for n in (3, 4, 5) for at in range(len(marked) - n + 1)]
    return [crc32(gram.encode("utf-8", "surrogatepass")) % BUCKETS for gram in grams]


@dataclass
class ToxicityModel:
    """Log odds of toxicity per subword, and how a text's words become its score.

    A word's odds are the softmax layer's answer to the average of its subword vectors, so the
    layer is folded into one number per subword. A text is judged by the most toxic share of
    its words: an insult counts alike in a short text and, if repeated at that rate, a long one.
    """

    subword_odds: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_odds(self, word: str) -> float:
        return self.bias + float(self.subword_odds[subwords(word)].mean())

    def evidence(self, texts: Iterable[str]) -> Iterator[float]:
        """Mean log odds of each text's most toxic words; 0 without words."""
        known: dict[str, float] = {}
        for text in texts:
            counts = Counter(WORDS.findall(text.lower()))
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in [word for word in counts if word not in known]:
                known[word] = self.word_odds(word)
            odds = np.repeat([known[word] for word in counts], list(counts.values())) if counts else np.zeros(1)
            most = max(1, int(len(odds) * TOP_SHARE))
            yield float(np.partition(odds, -most)[-most:].mean())

    def score(self, texts: Iterable[str]) -> Iterator[float]:
        """Probability of toxicity per text."""
        for evidence in self.evidence(texts):
            yield float(sigmoid(self.slope * evidence + self.offset))


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def train(texts: list[str], toxic: list[int], steps: int = 30, seed: int = 0) -> ToxicityModel:
    """Trains subword vectors and the softmax over their average jointly, then the text's score.

    Every distinct word is an example, weighted by the toxic and the clean texts it is in. A
    quarter of the texts is kept from that to fit how words make up a text's score. Where either
    part lacks a label, nothing tells toxic texts from others, and every text scores about 0.
    """
    neutral = ToxicityModel(np.zeros(BUCKETS), 0.0, 0.0, -50.0)
    learn, held = ([at for at in range(len(texts)) if bool(at % 4) == part] for part in (True, False))
    number = Counter(toxic[at] for at in learn)
    if len(number) < 2 or len({toxic[at] for at in held}) < 2:
        return neutral
    found = {0: Counter(), 1: Counter()}
    for at in learn:
        found[toxic[at]].update(set(WORDS.findall(texts[at].lower())))
    words = sorted(found[0].keys() | found[1].keys())
    if not words:
        return neutral
    grams = [subwords(word) for word in words]
    sizes = np.array([len(part) for part in grams], np.int32)
    buckets = np.concatenate(grams)
    starts, owners = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(words)), sizes)
    order = np.argsort(buckets, kind="stable")
    used, first = np.unique(buckets[order], return_index=True)
    by_bucket = owners[order]
    even = (1 / sizes[:, None]).astype(np.float32)
    # Both labels weigh alike in total.
    seen = np.array([[found[0][word], found[1][word] * number[0] / number[1]] for word in words], np.float32)
    draws = np.random.default_rng(seed)
    vectors = draws.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = draws.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    sums = [np.full(part.shape, 1e-8, np.float32) for part in (vectors, layer, bias)]
    for _ in range(steps):
        means = np.add.reduceat(vectors[buckets], starts) * even
        odds = means @ layer + bias
        chance = np.exp(odds - odds.max(1, keepdims=True))
        error = chance / chance.sum(1, keepdims=True) * seen.sum(1, keepdims=True) - seen
        slope = np.add.reduceat((error @ layer.T * even)[by_bucket], first)
        sums[0][used] += slope**2
        vectors[used] -= slope / np.sqrt(sums[0][used])
        for part, total, change in ((layer, sums[1], means.T @ error), (bias, sums[2], error.sum(0))):
            total += change**2
            part -= 0.1 * change / np.sqrt(total)
    toward = layer[:, 1] - layer[:, 0]
    model = ToxicityModel(vectors @ toward, float(bias[1] - bias[0]), 1.0, 0.0)
    model.slope, model.offset = logistic(np.array(list(model.evidence(texts[at] for at in held))), np.array([toxic[at] for at in held]))
    return model


def logistic(values: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Slope and offset of the log odds of ``labels`` by ``values``, lightly held back, by Newton's method."""
    columns, fitted = np.stack([values, np.ones(len(values))], 1), np.zeros(2, np.float32)
    for _ in range(steps):
        chance = sigmoid(columns @ fitted)
        pull = columns.T @ (chance - labels) + 0.1 * fitted
        fitted -= np.linalg.solve((columns * (chance * (1 - chance))[:, None]).T @ columns + 0.1 * np.eye(2), pull)
    return float(fitted[0]), float(fitted[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, max_rows: int = 800, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Trains on up to ``max_rows`` distinct toxic and twice as many clean texts of ``docs``.

    Their labels are a column of ``docs``, or of ``labels``, which has the same ids. The texts are those with the smallest hashes, so reruns agree. Rows without a label
    are left out; null text counts as empty. Without rows of both labels every
    text scores about 0, so none is taken for toxic. Training runs on the driver: its time and
    memory follow ``max_rows``, not the corpus.

    All labelled rows are counted, and scores follow their share of toxic rows, not the sample's.
    """
    key, toxic = F.xxhash64(text_column(text_col)).alias("text_key"), F.col(label_col).cast("int").alias("toxic")
    # Texts are hashed before they meet their labels, so they don't move.
    rows = docs.select(key, toxic) if labels is None else docs.select(id_col, key).join(labels.select(id_col, toxic), id_col)
    keys = text_keys(rows.where("toxic is not null"), "toxic")
    chosen = sample_texts(docs.select(text_column(text_col).alias("text")), keys, "toxic", {1: max_rows, 0: 2 * max_rows})
    model = train([row["text"] for row in chosen], [row["toxic"] for row in chosen])
    rows_of = {row["toxic"]: row["count"] for row in keys.groupBy("toxic").agg(F.sum("rows").alias("count")).collect()}
    sampled = Counter(row["toxic"] for row in chosen)
    if len(sampled) == 2:
        model.offset += float(np.log(rows_of[1] / rows_of[0]) - np.log(sampled[1] / sampled[0]))
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """The probability that the whole text of a row of ``docs`` is toxic.

    Null and empty texts are judged as texts without a sign of toxicity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(shared.value.score(batch)), dtype=float)

    return score(text_column(text_col))
