import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sessionflow.llm import likelihood as module
from sessionflow.llm.bytemodel import END, ORDER, Mixer, Scorer, count, familiarity, log_odds, windows
from sessionflow.llm.likelihood import likelihood


def test_windows_hold_each_byte_and_those_before_it(monkeypatch):
    monkeypatch.setattr("sessionflow.llm.bytemodel.PIECE", 7)
    texts = [b"", b"some longer text", b"", b"ab"]
    seen = [(int(owner), int(window).to_bytes(ORDER + 1)) for found, owners in windows(texts) for window, owner in zip(found, owners, strict=True)]
    padded = [END * ORDER + text + END for text in texts]
    assert seen == [(at, text[end - ORDER : end + 1]) for at, text in enumerate(padded) for end in range(ORDER, len(text))]


def test_next_bytes_are_a_distribution():
    """The chances of all bytes after a context add up to one, whatever was learned."""
    draws = np.random.default_rng(1)
    table, found, times = np.zeros((module.SLOTS, 2), np.uint32), draws.integers(0, 1 << 40, 3000).astype(np.uint64), draws.integers(1, 9, 3000)
    count(found, times, table)
    mixer = Mixer.new()
    mixer.learn(table, found, times)
    model = Scorer(log_odds(table.astype(np.float32)), familiarity(table), mixer)
    context = np.uint64(0x6162632064 << 8)
    assert abs((10 ** model.last_bytes(context + np.arange(256, dtype=np.uint64))).sum() - 1) < 1e-5


def test_word_counts_and_order_of_texts(documents, odd_rows, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 7)
    draws = random.Random(5)
    vocabulary = ["The", "the", "river", "runs", "slowly", "é", "to", "sea"]
    rows = [(at, " ".join(draws.choices(vocabulary, k=30))) for at in range(10, 60)] + odd_rows
    rows.append((63, "".join(draws.choices("qxzjkvw ", k=150))))
    found = likelihood(documents(rows), learn=F.col("doc_id") % 3 != 0).collect()
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in text or "").split(), ""] for _, text in rows]
    counts = Counter(word for (doc_id, _), words in zip(rows, tokens, strict=True) if doc_id and doc_id % 3 for word in words)
    total = counts.total()
    expected = sorted((len(words), sum(word in counts for word in words), round(sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words), 5)) for words in tokens)
    assert sorted((row["n_tokens"], row["n_known"], round(row["base_score"], 5)) for row in found) == expected
    assert {row["train_tokens"] for row in found} == {total}
    bits = {row["doc_id"]: row["bits_per_byte"] for row in found}
    assert max(bits[at] for at in range(12, 60, 3)) < 3 < bits[63]
    assert all(row["score"] < 0 for row in found)


def test_without_training_texts_all_bits_are_even(documents):
    row = likelihood(documents([(1, "four")]), learn=F.lit(False)).first()
    assert round(row["score"], 3) == round(40 * math.log10(0.5), 3) and row["base_score"] == 0
    assert likelihood(documents([]), learn=F.lit(True)).count() == 0
