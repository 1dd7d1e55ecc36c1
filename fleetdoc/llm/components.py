"""Connected components of a graph given as pairs of 64-bit ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.storage import stored

# Pairs that one task links up by itself.
TASK_PAIRS = 2_000_000


def link(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in the pairs, and the smallest id that each is connected to."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = place[:len(a)], place[len(a):]
    root = np.arange(len(ids))
    while True:
        x, y = root[u], root[v]
        open_pairs = x != y
        if not open_pairs.any():
            return ids, ids[root]
        u, v, x, y = (z[open_pairs] for z in (u, v, x, y))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _forest(batches):
    """Replace a partition's pairs by (id, smallest connected id)."""
    rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if rows:
        ids, roots = link(*(np.concatenate(x) for x in zip(*rows, strict=True)))
        keep = ids != roots
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(roots[keep])], ["a", "b"])


def connected(pairs: DataFrame) -> DataFrame:
    """The component of every id that occurs in ``pairs`` with another id.

    ``pairs`` has two bigint columns without nulls. Returns ``id`` and
    ``component``, the smallest id reachable from it (itself included).
    Partitions first reduce their own pairs to stars; a graph that one task
    holds is then finished. A larger one takes alternating rounds in which all
    neighbours of an id move to its smallest neighbour, until nothing changes.
    """
    a, b = pairs.columns
    pairs = stored(pairs.select(F.col(a).alias("a"), F.col(b).alias("b"))
                   .where("a <> b").mapInArrow(_forest, "a bigint, b bigint"), "pairs")
    count = pairs.count()
    parts = -(-count // TASK_PAIRS) or 1
    stars = stored(pairs.repartition(parts).mapInArrow(_forest, "a bigint, b bigint"), "stars")
    state = None
    while parts > 1:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct(), "stars")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a")
        stars = stored(moved.select("a", F.col("m").alias("b"))
                       .union(moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
