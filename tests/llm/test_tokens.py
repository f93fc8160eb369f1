import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from sessionflow.llm import tokens
from sessionflow.llm.tokens import Encoder, read_tokens, write_tokens


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """Bytes as tokens, with a few merges."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("t", "h"), ("th", "e"), ("\u0120", "the")]
    words = alphabet + ["".join(pair) for pair in merges]
    made = Tokenizer(models.BPE({word: at for at, word in enumerate(words)}, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    path = str(tmp_path_factory.mktemp("tokenizer") / "bytes.json")
    made.save(path)
    return path


def test_files_hold_all_ids_in_document_order(spark, documents, odd_rows, tokenizer, tmp_path):
    rows = [(100 - at, f"the {at} weathers\n" * (at % 7)) for at in range(40)] + odd_rows
    write_tokens(documents(rows).repartition(5), str(tmp_path / "files"), tokenizer, end_id=2)
    found = sorted(read_tokens(spark, str(tmp_path / "files")).collect(), key=lambda row: row["start"])
    plain = Tokenizer.from_file(tokenizer)
    expected = [(doc_id, [*plain.encode(text or "").ids, 2]) for doc_id, text in rows]
    got = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in found]
    in_order = lambda pairs: sorted(pairs, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))
    assert in_order(got) == in_order(expected)
    assert [doc_id is not None and doc_id for doc_id, _ in got] == sorted(doc_id is not None and doc_id for doc_id, _ in got)
    assert [row["start"] for row in found] == np.cumsum([0] + [row["n_tokens"] for row in found])[:-1].tolist()


def test_an_empty_table_gives_empty_files(spark, documents, tokenizer, tmp_path):
    write_tokens(documents([]), str(tmp_path / "files"), tokenizer, end_id=2)
    assert read_tokens(spark, str(tmp_path / "files")).count() == 0


def test_forgotten_parts_are_encoded_again(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PARTS", 5)
    encoder, plain = Encoder(tokenizer), Tokenizer.from_file(tokenizer)
    for text in ["the a b c", "d e f the", "g h i j the", "a b the", "k l m n o p the"] * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text).ids
