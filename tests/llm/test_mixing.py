import random
from collections import Counter

import pytest

from sessionflow.llm.mixing import mix_sources, mixed_documents


@pytest.fixture(scope="module")
def mixed(documents):
    draws = random.Random(3)
    rows = [(at, "w " * draws.randint(0, 60), source) for at, source in enumerate(["a"] * 400 + ["b"] * 300 + ["c"] * 20 + [None] * 50)]
    return rows, documents(rows), mix_sources(documents(rows)).collect()


def test_sources_meet_their_targets(mixed):
    rows, _, result = mixed
    source = {row[0]: row[2] for row in rows}
    sizes, taken, targets = Counter(), Counter(), {}
    for row in result:
        name = source[row["doc_id"]]
        sizes[name] += row["size"]
        taken[name] += row["taken"]
        targets[name] = row["target"]
        assert row["taken"] <= 3 * row["size"]
    total = sum(sizes.values())
    # c and null stop at three times their size; a and b share the rest as 1 to 2.
    rest = total - 3 * sizes["c"] - 3 * sizes[None]
    assert targets == pytest.approx({"a": rest / 3, "b": rest * 2 / 3, "c": 3 * sizes["c"], None: 3 * sizes[None]})
    assert all(abs(taken[name] - targets[name]) <= 10 for name in targets)


def test_reruns_agree_and_documents_repeat_as_taken(mixed):
    _, docs, result = mixed
    mix = mix_sources(docs)
    assert sorted(map(str, mix.collect())) == sorted(map(str, result))
    repeated = mixed_documents(docs, mix)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(row["copies"] for row in result)


def test_odd_rows_and_empty_tables(documents, odd_rows):
    assert mix_sources(documents(odd_rows)).count() == len(odd_rows)
    assert mix_sources(documents([])).count() == 0


def test_the_mix_does_not_depend_on_how_the_input_is_dealt_out(mixed):
    _, docs, result = mixed
    for dealt in (docs.repartition(3, "text"), docs.repartition(7)):
        assert sorted(map(str, mix_sources(dealt).collect())) == sorted(map(str, result))
