import random

from sessionflow.llm.passages import drop_repeated_passages


def expected(texts, length):
    """Bytes left of each text, by comparing all windows."""
    windows = [text[at : at + length] for text in texts for at in range(len(text) - length + 1)]
    repeated = {window for window in set(windows) if windows.count(window) > 1}
    kept = []
    for text in texts:
        gone = {at + k for at in range(len(text) - length + 1) if text[at : at + length] in repeated for k in range(length)}
        kept.append(bytes(value for at, value in enumerate(text) if at not in gone))
    return kept


def test_equals_brute_force(documents):
    draws = random.Random(1)
    word = lambda n: "".join(draws.choice("abcdeé") for _ in range(n))
    shared, other = word(90), word(45)
    texts = [word(50) + shared + word(9), shared[10:80] + word(30), word(20) + shared[:60] + other, other + word(5) + other, "ab" * 60, word(39), shared, ""]
    result = {row["doc_id"]: row for row in drop_repeated_passages(documents(list(enumerate(texts))), length=40).collect()}
    for at, kept in enumerate(expected([text.encode() for text in texts], 40)):
        assert bytes(result[at]["kept"]) == kept
        assert result[at]["n_removed"] == len(texts[at].encode()) - len(kept)


def test_odd_rows_and_empty_tables(documents, odd_rows):
    result = drop_repeated_passages(documents(odd_rows), length=400).collect()
    assert len(result) == len(odd_rows)
    assert {row["doc_id"]: row["n_bytes"] - row["n_removed"] for row in result if row["doc_id"] in (1, 5, 6)} == {1: 0, 5: 0, 6: 0}
    assert drop_repeated_passages(documents([])).count() == 0


def test_many_surroundings_of_one_passage_are_compared_in_chunks(documents):
    draws = random.Random(5)
    word = lambda n: "".join(draws.choice("abcdefgh") for _ in range(n))
    passage = word(100)
    texts = [word(30) + passage[draws.randint(0, 9) :] + word(30) for _ in range(60)]
    docs = documents(list(enumerate(texts)))
    result = {row["doc_id"]: bytes(row["kept"]) for row in drop_repeated_passages(docs, length=40, chunk=7).collect()}
    assert result == dict(enumerate(expected([text.encode() for text in texts], 40)))
