from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from sessionflow.llm.packing import pack_documents


def test_sequences_hold_the_tokens_of_all_documents(documents, tmp_path):
    words = {f"w{at}": at for at in range(1, 30)}
    tokenizer = Tokenizer(models.WordLevel({"end": 0} | words, unk_token="end"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    texts = {at: [1 + (at * k) % 29 for k in range(at)] for at in range(25)}
    docs = documents([(at, " ".join(f"w{number}" for number in ids)) for at, ids in texts.items()])
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, str(tmp_path / "words.json"), end_id=0, capacity=10).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"]
        sequences[row["sequence_id"]].append((row["offset"], ids))
        pieces[row["doc_id"]].append((row["start"], ids))
    assert {at: sum((ids for _, ids in sorted(found)), []) for at, found in pieces.items()} == {at: [*ids, 0] for at, ids in texts.items()}
    for found in sequences.values():
        filled = 0
        for offset, ids in sorted(found):
            assert offset == filled
            filled += len(ids)
        assert filled <= 10
