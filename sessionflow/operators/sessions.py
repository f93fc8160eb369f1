"""Gap-based sessions and ordered neighbours, without putting a whole key in one task.

A key's views must be scanned in order to find gaps, positions and neighbours. Partitioning
by key alone would send a crawler that makes a third of all views to a single task, and
its sessions can last for hours. The scan therefore splits every key into fixed time
buckets:

1. Rows are hash-partitioned by (key, bucket) and ordered inside each bucket; this is the
   only shuffle of the full rows. Row number, previous and next value inside the bucket
   and the in-bucket session starts come from one window over that partitioning.
2. A summary with one row per (key, bucket) holds the bucket's count, bounds and session
   starts (at most bucket width / gap + 1 of them). Windows over the summary, partitioned
   by key, carry the row count before each bucket, the neighbouring buckets' bounds, the
   last session start before the bucket and the first one after it. A key's summary has
   one row per non-empty bucket, so its size is bounded by time span over bucket width,
   not by the key's view count.
3. The summary is joined back on (key, bucket). The full rows are already partitioned and
   ordered by those columns, so only the summary moves.

Every row then knows its rank in the key, its session's first and last rank, and its
neighbours' values, which give the position, session bounds, view count and neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Output columns added by :func:`ordered_scan`.
SCAN_COLUMNS = [
    "_seq",
    "_session_rows",
    "_session_start",
    "_session_end",
    "_prev",
    "_next",
    "_is_last",
]

DEFAULT_BUCKET = 60_000


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    ties: Sequence[str] = (),
    gap: int | None = None,
    bucket_width: int = DEFAULT_BUCKET,
    dedupe_on: Sequence[str] | None = None,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Orders each key's rows by ``order`` then ``ties`` and cuts sessions at gaps.

    ``order`` is a non-null long (such as epoch milliseconds). A row opens a session when it
    is its key's first row or when its order value is at least ``gap`` above the previous
    row's; with ``gap=None`` each key is one session. ``bucket_width`` is in units of
    ``order``. With ``dedupe_on``, rows equal on those columns and on ``order`` are copies
    of one row and only one is kept.

    Adds: ``_seq`` (position in the session from 1), ``_session_rows``, ``_session_start``
    and ``_session_end`` (least and greatest order value of the session), ``_prev`` and
    ``_next`` (neighbours' order values within the session, null at its ends) and
    ``_is_last``. For every column ``c`` in ``neighbours`` it also adds ``_prev_c`` and
    ``_next_c``, that column's value on the previous and next row of the session.
    """
    keys = list(keys)
    ties = list(ties)
    bucket = "_bucket"
    part = keys + [bucket]
    t = F.col(order)
    rows = df.withColumn(bucket, F.floor(t / F.lit(int(bucket_width))))
    in_bucket = Window.partitionBy(*part).orderBy(order, *ties)

    if dedupe_on:
        same = [F.col(c).eqNullSafe(F.lag(c).over(in_bucket)) for c in dedupe_on]
        copy = same[0]
        for cond in same[1:]:
            copy = copy & cond
        rows = rows.withColumn("_copy", F.coalesce(copy & (t == F.lag(order).over(in_bucket)), F.lit(False)))
        rows = rows.where(~F.col("_copy")).drop("_copy")

    neighbours = list(neighbours)
    rows = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("_rn"),
        F.lag(order).over(in_bucket).alias("_prev_in"),
        F.lead(order).over(in_bucket).alias("_next_in"),
        *[F.lag(c).over(in_bucket).alias(f"_prev_in_{c}") for c in neighbours],
        *[F.lead(c).over(in_bucket).alias(f"_next_in_{c}") for c in neighbours],
    )
    if gap is None:
        in_start = F.lit(False)
    else:
        in_start = (F.col("_rn") > 1) & (t - F.col("_prev_in") >= F.lit(gap))
    start_entry = F.struct(F.col("_rn").alias("rn"), t.alias("t"), F.col("_prev_in").alias("prev"))

    summary = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min(order).alias("_bmin"),
        F.max(order).alias("_bmax"),
        F.array_sort(F.collect_list(F.when(in_start, start_entry))).alias("_in_starts"),
        *[F.min_by(c, "_rn").alias(f"_bfirst_{c}") for c in neighbours],
        *[F.max_by(c, "_rn").alias(f"_blast_{c}") for c in neighbours],
    )

    by_key = Window.partitionBy(*keys).orderBy(bucket)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(*keys)
    summary = summary.select(
        *part,
        "_bmin",
        "_in_starts",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
        F.lag("_bmax").over(by_key).alias("_prev_bmax"),
        F.lead("_bmin").over(by_key).alias("_next_bmin"),
        F.sum("_cnt").over(whole_key).alias("_key_rows"),
        F.max("_bmax").over(whole_key).alias("_key_max"),
        "_cnt",
        *[F.lag(f"_blast_{c}").over(by_key).alias(f"_prev_b_{c}") for c in neighbours],
        *[F.lead(f"_bfirst_{c}").over(by_key).alias(f"_next_b_{c}") for c in neighbours],
    )

    prev_bmax = F.col("_prev_bmax")
    if gap is None:
        first_new = prev_bmax.isNull()
    else:
        first_new = prev_bmax.isNull() | (F.col("_bmin") - prev_bmax >= F.lit(gap))
    first_entry = F.struct(F.lit(1).alias("rn"), F.col("_bmin").alias("t"), prev_bmax.alias("prev"))
    starts = F.when(first_new, F.concat(F.array(first_entry), F.col("_in_starts"))).otherwise(F.col("_in_starts"))
    summary = summary.withColumn("_starts", starts)
    n_starts = F.size("_starts")
    last = F.get("_starts", n_starts - 1)
    first = F.get("_starts", F.lit(0))
    summary = summary.withColumn(
        "_last_start",
        F.when(n_starts > 0, F.struct((F.col("_before") + last["rn"]).alias("grank"), last["t"].alias("t"))),
    ).withColumn(
        "_first_start",
        F.when(n_starts > 0, F.struct((F.col("_before") + first["rn"]).alias("grank"), first["prev"].alias("prev"))),
    )
    later = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        "_starts",
        "_before",
        "_prev_bmax",
        "_next_bmin",
        "_key_rows",
        "_key_max",
        "_cnt",
        *[f"_prev_b_{c}" for c in neighbours],
        *[f"_next_b_{c}" for c in neighbours],
        F.max("_last_start").over(before).alias("_carry_start"),
        F.min("_first_start").over(later).alias("_later_start"),
    )

    joined = rows.join(summary, on=part, how="inner")

    rn = F.col("_rn")
    grank = F.col("_before") + rn
    own_list = F.filter("_starts", lambda s: s["rn"] <= rn)
    own = F.get(own_list, F.size(own_list) - 1)
    nxt = F.get(F.filter("_starts", lambda s: s["rn"] > rn), F.lit(0))
    carry = F.col("_carry_start")
    later_start = F.col("_later_start")

    start_rank = F.coalesce(F.col("_before") + own["rn"], carry["grank"])
    start_value = F.coalesce(own["t"], carry["t"])
    following_rank = F.coalesce(F.col("_before") + nxt["rn"], later_start["grank"])
    end_rank = F.coalesce(following_rank - 1, F.col("_key_rows"))
    end_value = F.when(nxt.isNotNull(), nxt["prev"]).when(later_start.isNotNull(), later_start["prev"]).otherwise(F.col("_key_max"))

    out = joined.select(
        *[c for c in df.columns],
        (grank - start_rank + 1).cast("int").alias("_seq"),
        (end_rank - start_rank + 1).cast("int").alias("_session_rows"),
        start_value.alias("_session_start"),
        end_value.alias("_session_end"),
        F.when(grank > start_rank, F.coalesce(F.col("_prev_in"), prev_bmax)).alias("_prev"),
        F.when(grank < end_rank, F.coalesce(F.col("_next_in"), F.col("_next_bmin"))).alias("_next"),
        (grank == end_rank).alias("_is_last"),
        *[
            F.when(grank > start_rank, F.when(rn > 1, F.col(f"_prev_in_{c}")).otherwise(F.col(f"_prev_b_{c}"))).alias(f"_prev_{c}")
            for c in neighbours
        ],
        *[
            F.when(grank < end_rank, F.when(rn < F.col("_cnt"), F.col(f"_next_in_{c}")).otherwise(F.col(f"_next_b_{c}"))).alias(f"_next_{c}")
            for c in neighbours
        ],
    )
    return out


def session_id(keys: Sequence[Column], start: Column, *extra: Column) -> Column:
    """A stable id for a session: a hash of its key and its start (plus any extra parts)."""
    parts = [F.coalesce(k.cast("string"), F.lit("\u0001")) for k in keys] + [start.cast("string")]
    parts += [e.cast("string") for e in extra]
    return F.md5(F.concat_ws("|", *parts))
