"""Near copies among embeddings, by a range join in low-dimensional subspaces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.components import smallest_reachable
from sessionflow.session import staged

BLOCKS = 8
# Dimensions of a block that form its grid.
GRID = 2
# Rows of a grid cell, or of its neighbourhood, that one comparison takes. Fuller cells are sent out once for every chunk.
CHUNK = 8000


def rotation(dimensions: int, seed: int = 0) -> np.ndarray:
    """A fixed random rotation, which spreads distances evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def block_starts(dimensions: int) -> np.ndarray:
    return np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


# Distances of one comparison that are held at once.
DISTANCES = 4_000_000
# Candidate pairs of one comparison whose vectors are held at once.
PAIRS = 20_000


def linked_pairs(left: np.ndarray, right: np.ndarray, block: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``similarity`` whose first near block is ``block``.

    A pair's squared distance is at most 2 - 2 * similarity, so in some block it is at most
    that block's share of it. Each pair is reported in the first such block alone.
    """
    starts = block_starts(left.shape[1])
    turn = rotation(left.shape[1])
    a, b = unit(left) @ turn, unit(right) @ turn
    budget = (2 - 2 * similarity) * np.diff(starts) / left.shape[1] + 1e-9

    part = slice(starts[block], starts[block + 1])
    lengths, reached = (a[:, part] ** 2).sum(1), (b[:, part] ** 2).sum(1)
    sizes, others = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    found = [np.zeros((2, 0), int)]
    rows = max(1, DISTANCES // len(right))
    for top in range(0, len(left), rows):
        apart = lengths[top : top + rows, None] + reached - 2 * a[top : top + rows, part] @ b[:, part].T
        candidates = np.flatnonzero(apart.ravel() <= budget[block]) + top * len(right)
        for at in range(0, len(candidates), PAIRS):
            i, j = np.divmod(candidates[at : at + PAIRS], len(right))
            near = (left[i] * right[j]).sum(1) / (sizes[i] * others[j]) >= similarity
            i, j = i[near], j[near]
            if len(i):
                first = (np.add.reduceat((a[i] - b[j]) ** 2, starts[:-1], axis=1) <= budget).argmax(1) == block
                found.append(np.stack([i[first], j[first]]))
    return tuple(np.concatenate(found, axis=1))


def near_vectors(vectors: DataFrame, similarity: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links vectors of one label whose cosine is at least ``similarity``, in double precision.

    Returns per row: ``vec_id, n_links, component_id, kept``: how many other rows it is linked
    with, the smallest id reachable by links, and whether that is its own. Rows with a null
    label or id, and vectors that are null, empty, zero or have null or non-finite components,
    link with nothing; vectors of different lengths don't either. Other columns are not read.

    Equal vectors are compared once. The others are rotated and cut into blocks; in each, a
    grid brings together what lies within the block's share of the distance. Two neighbouring
    cells meet once, in one of them, and vectors of floats travel as floats. Full cells are
    dealt out in chunks of about CHUNK rows a side. Tasks return counts and one link per vector
    and comparison, not all pairs.
    """
    floats = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col) if floats else F.col(vector_col).cast("array<double>")
    rows = staged(vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), F.col(label_col).alias("label")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    links = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable = rows.where(links)
    classes = staged(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")

    @F.pandas_udf("array<struct<block int, home boolean, inside boolean, cell array<int>>>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for vector in batch:
                turned = (unit(vector[None, :].astype(float)) @ rotation(len(vector)))[0]
                found, starts = [], block_starts(len(vector))
                for block, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
                    reach = np.sqrt((2 - 2 * similarity) * (end - start) / len(vector)) + 1e-9
                    own = np.floor(turned[start : min(end, start + GRID)] / reach).astype(int)
                    found.append((block, True, True, own.tolist()))
                    # Of two opposite steps one is enough for two cells to meet.
                    still = (0,) * len(own)
                    found += [(block, False, step == still, (own + step).tolist()) for step in product((-1, 0, 1), repeat=len(own)) if step >= still]
                out.append([{"block": block, "home": home, "inside": inside, "cell": cell} for block, home, inside, cell in found])
            yield pd.Series(out, dtype=object)

    placed = staged(classes.select("label", "node", F.size("vector").alias("length"), F.explode(cells("vector")).alias("at")).select("label", "node", "length", "at.*"), "vector-cells")
    cell = ["label", "length", "block", "cell"]
    filled = placed.groupBy(cell).agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests"))
    parts = staged(
        filled.where("homes > 0 and guests > 1").select(*cell, F.ceil(F.col("homes") / CHUNK).cast("int").alias("homes"), F.ceil(F.col("guests") / CHUNK).cast("int").alias("guests")),
        "filled-cells",
    )
    # A home row meets every chunk of guests and the other way round.
    own_part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    dealt = placed.join(parts, cell).select(
        *cell, "node", "home", "inside",
        F.explode(F.when(F.col("home"), F.transform(every("guests"), lambda g: F.struct(own_part("homes").alias("h"), g.alias("g")))).otherwise(
            F.transform(every("homes"), lambda h: F.struct(h.alias("h"), own_part("guests").alias("g")))
        )).alias("part"),
    )
    compared = dealt.join(classes.select("node", "vector", "copies"), "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        homes, guests = group[group["home"]], group[~group["home"]]
        if homes.empty or guests.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        a, b = homes["node"].to_numpy(), guests["node"].to_numpy()
        i, j = linked_pairs(np.stack(homes["vector"]).astype(float), np.stack(guests["vector"]).astype(float), int(group["block"].iloc[0]), similarity)
        i, j = i[a[i] != b[j]], j[a[i] != b[j]]
        links = np.bincount(i, guests["copies"].to_numpy()[j], len(a)).astype(int)
        # Pairs within a cell are found from both ends, those across cells here alone.
        across = ~guests["inside"].to_numpy(bool)[j]
        back = np.bincount(j[across], homes["copies"].to_numpy()[i[across]], len(b)).astype(int)
        # The links of this comparison as trees: every row points to the smallest one it reaches.
        names, ends = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
        left, right = np.split(ends, 2)
        least = np.arange(len(names))
        while True:
            low = np.minimum(least[left], least[right])
            new = least.copy()
            np.minimum.at(new, left, low)
            np.minimum.at(new, right, low)
            if (new == least).all():
                break
            least = new[new]
        counts = pd.DataFrame({"node": np.concatenate([a, b]), "links": np.concatenate([links, back]), "other": np.concatenate([a, b])})
        return pd.concat([counts[counts["links"] > 0], pd.DataFrame({"node": names, "links": 0, "other": names[least]})])

    found = compared.groupBy(*cell, "part").applyInPandas(compare, "node long, links long, other long")
    found = staged(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = smallest_reachable(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    summary = staged(
        classes.join(counts, "node", "left").join(components, "node", "left").select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
        ),
        "linked-classes",
    )
    members = usable.join(summary, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~links).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
