from sessionflow.llm.languages import fit_languages, identify_languages


def test_copies_of_a_text_do_not_crowd_out_others(spark):
    words = [a + b for a in "abcde" for b in "vwxyz"]
    rows = [(f"{word} {word}", lang) for word in words for lang in ("aa", "bb", None) for _ in range(30)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_rows=25)
    assert model.languages == ["aa", "bb"]
    assert sorted(model.logs[0]) == sorted(words)


def test_odd_texts_and_those_without_letters(spark, documents, odd_rows):
    train = [(f"the house and the garden {at}", "en") for at in range(30)] + [(f"das haus und der garten {at}", "de") for at in range(30)]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string"))
    docs = documents([(31, "\u00bd \u00b2 \u2460"), (32, "1234 _ !"), (33, "The gardens"), (34, "der Haushund"), *odd_rows])
    found = identify_languages(docs, model).collect()
    by_id = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in found}
    assert len(found) == len(odd_rows) + 4
    assert all(by_id[at] == ("und", 0.0) for at in (1, 2, 3, 31, 32))
    assert (by_id[33][0], by_id[34][0]) == ("en", "de")
    assert identify_languages(documents([]), model).count() == 0
