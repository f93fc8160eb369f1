import numpy as np
from pyspark.sql import functions as F

from sessionflow.llm import negatives
from sessionflow.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, anchor string"


def plain_negatives(rows, is_anchor):
    rows = [(vec_id, np.array([int(x) for x in np.floor(256 * np.array(vector))], object), label) for vec_id, vector, label in rows]
    found = []
    for anchor, own, label in rows:
        if is_anchor(anchor):
            scores = sorted((-int(own @ vector), other, kind) for other, vector, kind in rows if len(vector) == len(own))
            for positive, positive_id, _ in [row for row in scores if row[2] == label and row[1] != anchor][:5]:
                near = [row for row in scores if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive]
                found += [(anchor, positive_id, rank, row[1], -positive, -row[0]) for rank, row in enumerate(near[:5], 1)]
    return sorted(found)


def test_negatives_equal_brute_force_in_several_blocks(spark, monkeypatch):
    for name, size in (("ROWS", 90), ("ANCHORS", 20), ("STRIP", 7)):
        monkeypatch.setattr(negatives, name, size)
    draws = np.random.default_rng(6)
    centres = draws.normal(size=(8, 20))
    # Repeated vectors give ties, and half of the rows carry one label.
    rows = [(at, (centres[at % 8] + draws.normal(scale=0.3 * (at % 5), size=20)).tolist(), int(draws.choice([0, 0, 1, 2]))) for at in range(300)]
    rows += [(300 + at, [0.5] * 3, at % 2) for at in range(12)]
    odd = [(400, None, 0), (405, [1.0] * 20, None), (410, [float("nan")] * 20, 1), (415, [], 1), (420, [None] + [1.0] * 19, 0), (None, [1.0] * 20, 0)]
    vectors = spark.createDataFrame([(*row, "x", None) for row in rows + odd], SCHEMA)
    found = hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    assert len(found) > 100


def test_scores_of_large_components_are_exact(spark):
    """Scores beyond 2^53 that differ by a few units, or sit at the limits."""
    draws = np.random.default_rng(8)
    centre = draws.integers(10**5, 10**6, 12) * 1.0
    rows = [(at, (centre + draws.integers(0, 3, 12) / 256).tolist(), at % 3) for at in range(120)]
    rows += [(120 + at, (centre * 0.8 + draws.integers(-2, 3, 12) / 256).tolist(), 3) for at in range(40)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert min(row["negative_score"] for row in found) > 2**53


def test_without_anchors_or_rows_there_are_no_negatives(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 0, "x", None)], SCHEMA)
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors, F.lit(True)).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
