from sessionflow.llm.lines import drop_shared_lines


def dropped(docs, **options):
    return {(row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in drop_shared_lines(docs, **options).collect()}


def test_shared_lines_go_everywhere_and_others_keep_their_order(documents):
    docs = documents([(1, "Menu\na\nMENU  "), (2, "b\n\tmenu\nc"), (3, "\n\nb2")])
    assert dropped(docs, min_documents=2) == {(1, "a", 3, 2), (2, "b\nc", 3, 1), (3, "\n\nb2", 3, 0)}


def test_only_a_to_z_are_folded_and_a_document_counts_once(documents):
    docs = documents([(1, "É\nx\nx"), (2, "é\ny")])
    assert dropped(docs, min_documents=2) == {(1, "É\nx\nx", 3, 0), (2, "é\ny", 2, 0)}


def test_odd_rows_and_empty_tables(documents, odd_rows):
    result = drop_shared_lines(documents(odd_rows), min_documents=3).collect()
    assert len(result) == len(odd_rows)
    assert [row["text"] for row in result if row["doc_id"] == 4] == ["", ""]
    assert next(row for row in result if row["doc_id"] == 1)["n_lines"] == 1
    assert drop_shared_lines(documents([])).count() == 0
