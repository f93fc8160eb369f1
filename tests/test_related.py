"""Related pages against plain pair counts."""

from collections import Counter, defaultdict
from itertools import combinations

from sessionflow.plans import related
from sessionflow.plans.views import enriched_page_views


def plain_related(visits, top):
    """{page: [(related, together, similarity), ...]} from (session, page) pairs."""
    pages = defaultdict(set)
    for session, page in visits:
        if page is not None:
            pages[session].add(page)
    alone = Counter(page for own in pages.values() for page in own)
    together = Counter(pair for own in pages.values() for pair in combinations(sorted(own), 2))
    ties = defaultdict(list)
    for (a, b), sessions in together.items():
        similarity = sessions / (alone[a] + alone[b] - sessions)
        ties[a].append((b, sessions, similarity))
        ties[b].append((a, sessions, similarity))
    return {page: sorted(own, key=lambda tie: (-tie[2], -tie[1], tie[0]))[:top] for page, own in ties.items()}


def found_related(rows):
    found = defaultdict(list)
    for row in sorted(rows.collect(), key=lambda row: (row["page_id"], row["rank"])):
        found[row["page_id"]].append((row["related_page"], row["sessions_together"], row["similarity"]))
        assert row["rank"] == len(found[row["page_id"]])
    return found


def test_job_equals_plain_counts(spark, small):
    visits = [(row["session_id"], row["page_id"]) for row in enriched_page_views(spark, small).collect()]
    assert found_related(related.related_pages(spark, small)) == plain_related(visits, 10)


def test_long_sessions_are_paired_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK", 3)
    visits = [("long", f"p{page}") for page in range(11)] + [("twice", "p1"), ("twice", "p1"), ("twice", "p9"), ("alone", "p2"), ("null", None), ("null", "p3")]
    views = spark.createDataFrame(visits, "session string, page_id string")
    assert found_related(related.most_related(views, ["session"], 4)) == plain_related(visits, 4)
    assert related.most_related(views.limit(0), ["session"], 4).count() == 0
