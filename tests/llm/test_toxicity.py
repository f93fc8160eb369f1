import numpy as np
import pytest

from corpus_pipeline import drop_toxic
from sessionflow.llm.toxicity import fit_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts for the tests: one in eleven is toxic, and a third of either kind can't be told apart."""
    rows = [(f"plain{at % 7} text{at} " + ("unclear" if at % 3 == 0 else "friendly"), 0) for at in range(1000)]
    rows += [(f"plain{at % 7} text{at} " + ("unclear" if at % 3 == 0 else "idiot"), 1) for at in range(100)]
    return spark.createDataFrame(rows, "text string, toxic int")


def test_scores_follow_the_share_of_all_labelled_rows(labelled):
    texts = [row["text"] for row in labelled.collect()]
    for max_rows in (1000, 40):
        scores = list(fit_toxicity(labelled, max_rows=max_rows).score(texts))
        assert sum(scores) / len(scores) == pytest.approx(100 / 1100, abs=0.04)


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(at, 1) for at in range(20)]])
def test_nothing_is_dropped_without_labels_of_both_kinds(spark, documents, tmp_path, labels):
    docs = documents([(at, f"some text {at}") for at in range(20)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).count() == 20


def test_copies_of_a_text_do_not_crowd_out_others(spark, labelled):
    copied = labelled.crossJoin(spark.range(30)).drop("id")
    assert np.array_equal(fit_toxicity(copied, max_rows=40).subword_odds, fit_toxicity(labelled, max_rows=40).subword_odds)
