"""Mixing of sources to target weights by weighted pivotal sampling, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.rows import WHITE_SPACE, keyed, same_row, text_column
from sessionflow.session import staged

MAX_COPIES = 3
BLOCK = 128


def words(text: Column) -> Column:
    """Number of runs of characters that are not white space."""
    return F.regexp_count(text, F.lit(WHITE_SPACE.replace("[", "[^") + "+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: ``source_size`` and its ``target``, both in words.

    Sources take ``weights`` in turn, ordered by code point with null last, and share the
    total by weight. A target stops at ``max_copies`` times its source's size and what is
    over goes to the others by weight. Sources fill up in order of that limit over weight,
    so the common share per weight follows from running sums. The windows run over one row
    per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = (
        per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_copies)))
    )
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    shared = weighed.withColumn("share", left / open_weight)
    # The first source that its limit doesn't stop sets the share of all after it.
    fits = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))
    level = F.first(fits, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return shared.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def transfer(state: Column, unit: Column) -> Column:
    """One pivotal step: ``unit`` and the open unit trade words until one of them is settled.

    The trade keeps the expected words of both together and each unit's expected share.
    ``state`` has the open unit and the settled ones, whose share is 0 or 1.
    """
    held = state["open"]
    total = held["share"] * held["size"] + unit["share"] * unit["size"]
    most = F.least(F.lit(1.0), total / held["size"])
    least = F.greatest(F.lit(0.0), (total - unit["size"]) / held["size"])
    rises = unit["draw"] * (most - least) < held["share"] - least
    share = F.when(rises, most).otherwise(least)
    other = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (total - share * held["size"]) / unit["size"]))
    settles = (share == 0) | (share == 1)
    return F.struct(
        F.when(settles, unit.withField("share", other)).otherwise(held.withField("share", share)).alias("open"),
        F.concat(
            state["settled"],
            F.array(F.when(settles, held.withField("share", share)).otherwise(unit.withField("share", F.round(other)))),
        ).alias("settled"),
    )


def settle(units: DataFrame, seed: int) -> DataFrame:
    """Settles the fractional ``share`` of each row to 0 or 1, keeping each source's words.

    ``units`` has ``row, source, size, share`` with size over 0. Blocks of a source settle all
    but one of their units; the open ones meet in BLOCK times fewer blocks, level by level.
    Large documents trade first, so that the one left at the end, which decides how far a
    source misses its target, is mostly a small one.
    """
    counts = staged(units.groupBy("source").agg(F.count("*").alias("units")), "source-units")
    most = counts.agg(F.max("units")).first()[0] or 0
    fields = ("order", "row", "size", "share", "draw")
    open_units, settled, blocks, level = units.select("source", "row", "size", "share"), [], BLOCK, 0
    while True:
        draw = F.pmod(F.xxhash64("row", F.lit(seed), F.lit(level)), F.lit(1 << 30)) / float(1 << 30)
        dealt = open_units.join(counts, open_units["source"].eqNullSafe(counts["source"])).select(
            open_units["source"],
            F.pmod(F.xxhash64("row", F.lit(seed)), F.ceil(F.col("units") / blocks)).alias("block"),
            F.struct((-F.col("size")).alias("order"), "row", F.col("size").cast("double").alias("size"), "share", draw.alias("draw")).alias("unit"),
        )
        gathered = dealt.groupBy("source", "block").agg(F.array_sort(F.collect_list("unit")).alias("units"))
        start = F.struct(F.element_at("units", 1).alias("open"), F.slice("units", 1, 0).alias("settled"))
        state = F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, transfer)
        states = staged(gathered.select("source", state.alias("state")), "pivotal-blocks")
        settled.append(states.select("source", F.explode("state.settled").alias("unit")))
        open_units = states.select("source", *[f"state.open.{field}" for field in fields[1:4]])
        if blocks >= most:
            break
        blocks, level = blocks * BLOCK, level + 1
    # One unit per source is left, rounded to the nearer side.
    last = states.select("source", F.col("state.open").alias("unit")).withColumn("unit", F.col("unit").withField("share", F.round("unit.share")))
    for part in settled:
        last = last.unionByName(part)
    rounded = last.select("source", "unit.row", "unit.size", F.col("unit.share").cast("long").alias("extra"))
    return balance(staged(rounded, "pivotal-choices"), units)


def balance(chosen: DataFrame, units: DataFrame, rounds: int = 3) -> DataFrame:
    """Turns the choice of up to ``rounds`` documents a source, each of about the words still missing or over."""
    wanted = units.groupBy("source").agg(F.sum(F.col("size") * F.col("share")).alias("wanted"))
    for _ in range(rounds):
        taken = chosen.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("taken"))
        over = staged(
            taken.join(wanted, taken["source"].eqNullSafe(wanted["source"])).select(taken["source"], (F.col("taken") - F.col("wanted")).alias("over")),
            "source-gaps",
        )
        # Dropping a taken document lowers the excess by its size, taking another one raises it.
        after = F.abs(F.col("over") + F.when(F.col("extra") == 1, -F.col("size")).otherwise(F.col("size")))
        turned = staged(
            chosen.join(over, chosen["source"].eqNullSafe(over["source"]))
            .where(after < F.abs("over"))
            .groupBy(chosen["source"])
            .agg(F.min(F.struct(after.alias("after"), "row")).alias("best"))
            .select(F.col("best.row").alias("row"), F.lit(True).alias("turned")),
            "turned-choices",
        )
        extra = F.when(F.col("turned"), 1 - F.col("extra")).otherwise(F.col("extra"))
        chosen = staged(chosen.join(turned, "row", "left").select("source", "row", "size", extra.alias("extra")), "pivotal-choices")
    return chosen.select("row", "extra")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Chooses how often each document enters the mix so that sources meet their targets.

    Returns per row of ``docs``: ``doc_id, text_key, size, source_size, target, copies,
    taken``, with sizes in words. Every document of a source is taken target / source_size
    times on average. The whole part is certain; the fraction is settled by pivotal steps
    within blocks of about 128 documents, whose open units meet again in fewer blocks until
    one is left per source. What that one's rounding adds or leaves out is made up by documents
    of about that size.

    Null text has size 0; null is a source of its own. Documents of size 0 take the whole
    part, or 1 where their source has no words at all. Draws are hashes of the row's id, text,
    source and number among repeated rows, and of ``seed``, so reruns agree however the input is
    dealt out; repeated rows are drawn one by one.
    """
    rows = keyed(docs, id_col, text_col, source=source_col).select("doc_id", "text_key", "source", words(F.col("text")).alias("size"))
    repeats = rows.groupBy(*rows.columns).count().select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("count"))).alias("number"))
    name = F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text_key", "number", "source")
    sizes = staged(repeats.withColumn("row", name).drop("number"), "document-sizes")
    targets = staged(source_targets(sizes, weights, max_copies), "source-targets")
    rate = F.when(F.col("source_size") == 0, 1.0).otherwise(F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))))
    planned = staged(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
            "row", "doc_id", "text_key", sizes["source"], "size", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("share")
        ),
        "planned-copies",
    )
    extras = settle(planned.where("size > 0 and share > 0"), seed)
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return planned.join(extras, "row", "left").select(
        "doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, each as often as ``mix`` takes it."""
    rows = docs.select(F.struct(*docs.columns).alias("whole_row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_column(text_col)).alias("text_key"))
    # Repeated rows can't be told apart, so each gets their mean, rounded up.
    copies = mix.groupBy("doc_id", "text_key").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    even = rows.join(copies, same_row(rows, copies))
    share = F.floor((F.col("copies") + F.col("rows") - 1) / F.col("rows")).cast("int")
    return even.where("copies > 0").select("whole_row", F.explode(F.sequence(F.lit(1), share))).select("whole_row.*")
