"""Pane replays checked against worked examples and a direct sequential replay."""

from records import payload, records
from sessionflow.plans.records import clean_views
from sessionflow.plans.views import enrich_arrival_time

# The fourteen page views of a published sample output of a session job: user, page, time (ms), engaged time,
# the expected sequence and dwell under discarding panes, and the expected sequence and
# dwell in final sessions. Arrival equals the view time.
SAMPLE = [
    ("user_8", "page_14", 1765706941227, 289, 1, 289.0, 1, 289.0),
    ("user_4", "page_12", 1765706947233, 111, 1, 27.056, 1, 27.056),
    ("user_4", "page_1", 1765706974289, 273, 2, 273.0, 2, 25.622),
    ("user_2", "page_6", 1765706949844, 29, 1, 6.904, 1, 6.904),
    ("user_2", "page_12", 1765706956748, 181, 2, 181.0, 2, 37.742),
    ("user_7", "page_1", 1765706954652, 261, 1, 261.0, 1, 261.0),
    ("user_1", "page_9", 1765706957327, 49, 1, 29.917, 1, 29.917),
    ("user_1", "page_13", 1765706987244, 21, 2, 21.0, 2, 21.0),
    ("user_3", "page_8", 1765706974141, 208, 1, 208.0, 1, 208.0),
    ("user_9", "page_5", 1765706983408, 135, 1, 135.0, 1, 135.0),
    ("user_5", "page_10", 1765706989426, 219, 1, 219.0, 1, 219.0),
    ("user_2", "page_4", 1765706994490, 76, 1, 10.591, 3, 10.591),
    ("user_2", "page_8", 1765707005081, 235, 2, 235.0, 4, 235.0),
    ("user_4", "page_14", 1765706999911, 127, 1, 127.0, 3, 127.0),
]


def sample_views(spark):
    ordered = sorted(SAMPLE, key=lambda r: r[2])
    rows = [(0, i, u, payload(user=u, page=p, ts=ts, engaged=e), ts) for i, (u, p, ts, e, *_rest) in enumerate(ordered)]
    return clean_views(records(spark, rows), dedupe=False)


def by_page(rows):
    return {(r["group_key"], r["page_id"]): (r["sequence_number"], r["time_spent_on_page_seconds"]) for r in rows}


def test_final_sessions_of_the_worked_example(spark):
    out = enrich_arrival_time(sample_views(spark)).collect()
    assert len({r["session_id"] for r in out}) == 8
    expected = {(u, p): (fs, fd) for u, p, _ts, _e, _s, _d, fs, fd in SAMPLE}
    assert by_page(out) == expected


def direct_panes(times):
    """Pane of each view of one session by the sequential rule, in arrival order."""
    out, pane, anchor = [], 0, None
    for t in times:
        if anchor is None or t >= anchor + 30000:
            pane, anchor = pane + 1, t
        out.append(pane)
    return out


def late_views(spark):
    # Made-up crawler: 400 views about 4 s apart, one in ten of them minutes late, and a short session of another user.
    import random

    rng = random.Random(3)
    base = 1_700_000_000_000
    rows = [(0, i, "crawler", payload(user="crawler", ts=base + 4000 * i - rng.choice([0] * 9 + [rng.randint(0, 900_000)])), base + 4000 * i) for i in range(400)]
    rows += [(1, i, "u", payload(user="u", ts=base + s * 1000), base + i * 20_000) for i, s in enumerate([7, 3, 3, 90])]
    return clean_views(records(spark, rows), dedupe=False)
