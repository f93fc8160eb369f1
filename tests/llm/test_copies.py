import re
from collections import defaultdict

from pyspark.sql import functions as F

from sessionflow.llm.copies import exact_copies, route
from sessionflow.llm.rows import keep_rows


def groups(rows):
    found = defaultdict(list)
    for doc_id, text in rows:
        found[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(members)[1], len(members)) for members in found.values() for _, doc_id in members}


ROWS = [(1, "ab cd"), (2, "abcd"), (3, "a b c d"), (4, "abce"), (5, "abcdabcd"), (6, "abcd abcd"), (7, None), (8, " "), (9, "abcdabcdab"), (10, "x" * 1000), (11, "x" * 1001)]


def test_groups_equal_brute_force_with_blocks_of_two(documents):
    result = exact_copies(documents(ROWS), block=2).collect()
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in result} == groups(ROWS)
    assert all(row["kept"] == (row["keep_id"] == row["doc_id"]) for row in result)


def test_colliding_addresses_are_noticed(documents):
    seeds = []

    def weak(block, seed):
        seeds.append(seed)
        return route(F.substring(block, 1, 1) if seed == 0 else block, seed)

    result = exact_copies(documents(ROWS), block=2, router=weak).collect()
    assert max(seeds) == 1
    assert {row["doc_id"]: (row["keep_id"], row["group_size"]) for row in result} == groups(ROWS)


def test_one_of_repeated_rows_stays(documents, odd_rows):
    docs = documents(odd_rows)
    result = exact_copies(docs)
    assert result.count() == len(odd_rows)
    kept = keep_rows(docs, result.where("kept"))
    assert kept.columns == docs.columns
    assert kept.count() == result.where("kept").count() == 4
    assert exact_copies(documents([])).count() == 0
