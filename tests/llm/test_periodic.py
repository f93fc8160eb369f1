import random

from sessionflow.llm.periodic import periodic_runs
from sessionflow.llm.queries import periodic_word_runs


def plain_runs(words, least=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(documents, odd_rows):
    draws = random.Random(4)
    texts = []
    for _ in range(300):
        words = draws.choices("ab" if draws.random() < 0.5 else "abcd", k=draws.choice([3, 20, 80]))
        period = draws.randint(1, 9)
        texts.append(words[:10] + [words[10 + (at - 10) % period] if 10 + period < len(words) else words[at] for at in range(10, len(words))])
    rows = periodic_runs(documents([(100 + at, " ".join(words)) for at, words in enumerate(texts)] + odd_rows)).collect()
    assert len(rows) == len(texts) + len(odd_rows)
    for row in rows:
        if row["doc_id"] is not None and row["doc_id"] >= 100:
            words = texts[row["doc_id"] - 100]
            runs = plain_runs(words)
            dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
            assert [tuple(run) for run in row["runs"]] == runs
            assert row["collapsed"].split() == [word for at, word in enumerate(words) if at not in dropped]


def test_odd_texts(documents, odd_rows):
    found = {row["doc_id"]: row for row in periodic_runs(documents(odd_rows)).collect()}
    assert all(found[at]["runs"] == [] and found[at]["collapsed"] == "" for at in (1, 2, 3))
    assert [tuple(run) for run in found[6]["runs"]] == [(0, 9000, 1)] and found[6]["collapsed"] == "é"
    assert found[7]["collapsed"] == "One line"
    assert periodic_runs(documents([])).count() == 0


def test_the_longest_run_is_reported(documents):
    row = periodic_word_runs(documents([(1, "q " + "a " * 7 + "b c " * 5 + "x " * 10), (2, "no runs")])).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 8, 10, 2, 5000)
    assert row[1][:6] == (2, 0, None, None, None, None)
