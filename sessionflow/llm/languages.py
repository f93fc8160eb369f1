"""Language identification: known words first, then shorter and shorter character n-grams."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.rows import keyed, sample_texts, text_column, text_keys

WORDS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
LONGEST = 5
# Words and n-grams a model keeps per language and length, by count.
KEPT = 30_000
CACHED_WORDS = 400_000


@dataclass
class LanguageModel:
    """``logs[n]`` maps an n-gram (n = 0: a word) to its log frequency in each language."""

    languages: list[str]
    logs: list[dict[str, np.ndarray]]

    def word(self, word: str) -> np.ndarray:
        """A known word's log frequencies, else those of its longest known n-grams."""
        if word in self.logs[0]:
            return self.logs[0][word]
        marked = f"<{word}>"
        for n in range(LONGEST, 0, -1):
            found = [logs for at in range(len(marked) - n + 1) if (logs := self.logs[n].get(marked[at : at + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: Iterator[str]) -> Iterator[tuple[str, float]]:
        """The likeliest language per text and its probability; texts without a letter are undetermined."""
        known: dict[str, np.ndarray] = {}
        for text in texts:
            # Digits such as "½" pass for letters in the pattern alone.
            counts = Counter(word for word in WORDS.findall(text.lower()) if word.isalpha() or any(map(str.isalpha, word)))
            if not counts or not self.languages:
                yield UNDETERMINED, 0.0
                continue
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in counts:
                if word not in known:
                    known[word] = self.word(word)
            total = np.array([known[word] for word in counts]).T @ np.fromiter(counts.values(), float)
            best = int(total.argmax())
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Counts words and n-grams per language and keeps their smoothed log frequencies."""
    languages = sorted(set(langs))
    words = {language: Counter() for language in languages}
    for text, language in zip(texts, langs, strict=True):
        words[language].update(WORDS.findall(text.lower()))
    logs = []
    for n in range(LONGEST + 1):
        counts = {language: Counter() for language in languages}
        for language in languages:
            if n == 0:
                counts[language] = words[language]
                continue
            for word, times in words[language].items():
                marked = f"<{word}>"
                for at in range(len(marked) - n + 1):
                    counts[language][marked[at : at + n]] += times
        table: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
        for k, language in enumerate(languages):
            for gram, times in sorted(counts[language].items(), key=lambda x: (-x[1], x[0]))[:KEPT]:
                if times > 1 or n:
                    table[gram][k] = times
        totals = np.array([counts[language].total() for language in languages], float)
        # Half a count for what a language lacks.
        logs.append({gram: np.log((times + 0.5) / (totals + 1)) for gram, times in table.items()})
    return LanguageModel(languages, logs)


def fit_languages(labelled: DataFrame, max_rows: int = 1000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Trains on up to ``max_rows`` distinct texts a language, those with the smallest hashes.

    Rows without a language are left out. Training runs on the driver; its time and memory
    follow ``max_rows`` and the number of languages.
    """
    rows = labelled.select(text_column(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    keys = text_keys(rows.select("lang", F.xxhash64("text").alias("text_key")), "lang")
    languages = [row["lang"] for row in keys.select("lang").distinct().collect()]
    chosen = sample_texts(rows, keys, "lang", dict.fromkeys(sorted(languages), max_rows))
    return train([row["text"] for row in chosen], [row["lang"] for row in chosen])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_key, lang_pred, score`` per row of ``docs``, from its whole text.

    Null, empty and letterless texts are ``und`` with score 0, and so is every text when the
    model has learned no language. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(shared.value.predict(batch)), columns=["lang", "score"])

    return keyed(docs, id_col, text_col).select("doc_id", "text_key", predict("text").alias("found")).select(
        "doc_id", "text_key", F.col("found.lang").alias("lang_pred"), "found.score"
    )
