import random

import numpy as np

from sessionflow.llm import vectors as vector_groups
from sessionflow.llm.nearcopies import near_copies
from sessionflow.llm.packing import plan_sequences
from sessionflow.llm.tokens import pack, unpack
from sessionflow.llm.vectors import near_vectors
from sessionflow.session import staged


def test_near_copies_link_through_others_and_odd_rows_stay_alone(documents, odd_rows):
    words = [f"w{at}" for at in range(200)]
    near, further = words.copy(), words.copy()
    near[50] = "changed"
    further[50], further[150] = "changed", "too"
    docs = documents([(21, " ".join(words)), (22, " ".join(near).upper()), (23, " ".join(further)), (24, " ".join(words[:90])), *odd_rows])
    found = {row["doc_id"]: row["component_id"] for row in near_copies(docs).collect()}
    assert [found[at] for at in (21, 22, 23, 24)] == [21, 21, 21, 24]
    assert (found[1], found[2], found[3]) == (1, 2, 3)
    assert near_copies(documents([])).count() == 0


def test_near_copies_equal_brute_force(documents):
    """Texts that quote one passage and differ by up to half, so many sit near the limit."""
    draws = random.Random(3)
    passage, texts = [f"p{at}" for at in range(120)], []
    for base in range(12):
        own = [f"b{base}w{at}" for at in range(draws.choice([0, 15, 40, 120]))]
        for _ in range(10):
            words = passage + own
            for _ in range(draws.randint(0, 7)):
                words[draws.randrange(len(words))] = f"n{draws.random()}"
            texts.append(words)
    sets = [{tuple(words[at : at + 5]) for at in range(len(words) - 4)} for words in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                high, low = max(component[a], component[b]), min(component[a], component[b])
                component = [low if at == high else at for at in component]
    assert 12 < len(set(component)) < len(texts)
    found = near_copies(documents([(at, " ".join(words)) for at, words in enumerate(texts)])).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(component))


def test_vectors_equal_brute_force(spark):
    draws = np.random.default_rng(2)
    centres = draws.normal(size=(6, 16))
    vectors = np.concatenate([centres[at % 6][None] + draws.normal(scale=0.2, size=(1, 16)) for at in range(60)])
    rows = [(at, vector.tolist(), at % 2) for at, vector in enumerate(vectors)] + [(60, vectors[0].tolist(), 0), (61, None, 0), (62, [0.0] * 16, 0), (63, vectors[0].tolist(), None), (64, [float("nan")] * 16, 0)]
    result = {row["vec_id"]: row["n_links"] for row in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(at, np.array(vector) / np.linalg.norm(vector), label) for at, vector, label in rows[:61]]
    for at, vector, label in usable:
        assert result[at] == sum(other != at and label == own and vector @ found >= 0.93 for other, found, own in usable)
    assert [result[at] for at in (61, 62, 63, 64)] == [0, 0, 0, 0]


def test_vectors_meet_once_for_two_neighbouring_cells(spark, monkeypatch):
    """Made-up vectors of floats: each is sent to at most five cells of a block besides its own, as floats."""
    written = {}

    def keep(df, name, **options):
        written[name] = staged(df, name, **options)
        return written[name]

    monkeypatch.setattr(vector_groups, "staged", keep)
    draws = np.random.default_rng(5)
    base = draws.normal(size=(8, 16))
    made = np.repeat(base, 12, axis=0) + draws.normal(scale=0.2, size=(96, 16))
    made = made.astype(np.float32)
    rows = spark.createDataFrame([(at, vector.tolist(), 1) for at, vector in enumerate(made)], "vec_id long, embedding array<float>, label int")
    result = {row["vec_id"]: row["n_links"] for row in near_vectors(rows).collect()}
    turned = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    assert [result[at] for at in range(96)] == ((turned @ turned.T >= 0.93).sum(1) - 1).tolist()
    assert sum(result.values()) > 96
    assert written["vector-cells"].count() == 96 * 8 * 6
    assert written["vector-classes"].schema["vector"].dataType.simpleString() == "array<float>"


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert (unpack(*pack(numbers), len(numbers)) == numbers).all()
    assert len(unpack(*pack(numbers[:0]), 0)) == 0


def test_plans_cover_the_demand_near_the_bound():
    demand = np.random.default_rng(4).integers(0, 50, 129)
    plan = plan_sequences(demand)
    packed = np.zeros(129, int)
    for lengths, times in plan:
        assert sum(lengths) <= 128
        for length in lengths:
            packed[length] += times
    assert (packed[1:] == demand[1:]).all()
    assert sum(times for _, times in plan) <= 1.02 * (demand @ np.arange(129)) / 128 + 1
    assert plan_sequences(np.zeros(9, int)) == []


def test_rows_that_share_an_id_all_stay(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.01], 0), (2, [0.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted((row["vec_id"], row["n_links"]) for row in near_vectors(vectors).collect()) == [(1, 0), (1, 1), (2, 0), (2, 1)]
    assert near_vectors(vectors.limit(0)).count() == 0
