"""Near-duplicate vectors: an exact range join in the angle's metric.

Pivots taken from the data divide the vectors into cells. Two unit vectors
with cosine c lie sqrt(2 - 2c) apart, so a link is a pair within a fixed
distance r. By the triangle inequality, a partner of x in another cell is at
most r from x, so x must reach within r of the plane between the two cells'
pivots; x visits exactly those cells. Each cell then compares its own vectors
with its visitors, apart from all others. Large cells are cut into blocks.

Vectors that are null, empty, zero, or hold null or non-finite components link
with nothing; so do vectors of different lengths. Equal vectors are compared
once and counted as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetdoc.llm.components import connected, link
from fleetdoc.llm.storage import stored

THRESHOLD = 0.9
# Vectors of a cell, and visitors, that one task compares.
HOME_ROWS, VISITOR_ROWS = 8192, 32768
MAX_PIVOTS = 1024


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    values = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _cells(batches, pivots: dict[int, np.ndarray], reach: float):
    """Every vector in its own cell and in each that it visits."""
    for batch in batches:
        sizes = batch.column("v").value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            units, centres = _units(rows.column("v")), pivots[int(size)]
            near = units @ centres.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
            # Distance to the plane between two pivots, from cosines to both.
            gap = (near[np.arange(len(home)), home][:, None] - near) / apart[home]
            row, cell = np.nonzero(gap <= reach + 1e-9)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), size, dtype=np.int32)), pa.array(cell.astype(np.int32)),
                 pa.array(home[row] == cell), rows.column("id").take(pa.array(row)),
                 rows.column("copies").take(pa.array(row)),
                 pa.array([x.tobytes() for x in units[row]], pa.binary())],
                ["size", "cell", "home", "id", "copies", "unit"])


def _links(table: pa.Table, threshold: float) -> pa.Table:
    """Count links of visitors to a block's own vectors; link up connected ids."""
    home = table.filter(table["home"])
    visitors = table.filter(table["visits"])
    ids, copies = home["id"].to_numpy(), home["copies"].to_numpy()
    out_ids, out_links, a, b = [], [], [], []
    if home.num_rows and visitors.num_rows:
        own = np.frombuffer(b"".join(home["unit"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        own32 = own.astype(np.float32)
        for batch in visitors.to_batches(max_chunksize=2048):
            other = batch.column(batch.schema.get_field_index("id")).to_numpy()
            units = np.frombuffer(b"".join(batch.column(batch.schema.get_field_index("unit")).to_pylist()),
                                  dtype=np.float64).reshape(len(other), -1)
            # Single precision decides all but the pairs close to the threshold.
            near = units.astype(np.float32) @ own32.T
            x, y = np.nonzero(near >= threshold - 1e-4)
            close = np.flatnonzero(np.abs(near[x, y] - threshold) < 2e-4)
            linked = np.ones(len(x), dtype=bool)
            for at in np.array_split(close, len(close) // 100_000 + 1):
                linked[at] = (units[x[at]] * own[y[at]]).sum(axis=1) >= threshold
            linked &= other[x] != ids[y]
            x, y = x[linked], y[linked]
            out_ids.append(other)
            out_links.append(np.bincount(x, weights=copies[y], minlength=len(other)).astype(np.int64))
            if len(x):
                nodes, roots = link(other[x], ids[y])
                a.append(nodes)
                b.append(roots)
    nodes, roots = link(np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2
    counted = np.concatenate(out_ids) if out_ids else np.zeros(0, np.int64)
    counts = np.concatenate(out_links) if out_links else np.zeros(0, np.int64)
    some = counts > 0
    return pa.table({"id": np.concatenate([counted[some], nodes]),
                     "links": np.concatenate([counts[some], np.zeros(len(nodes), np.int64)]),
                     "root": pa.array(np.concatenate([counted[some], roots]), pa.int64())})


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold`` (above 0).

    Returns one row per input row: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether it is that one). Rows with equal ids are
    separate vectors. A row without an id is in no group and counted by none.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec"),
                          F.col(embedding).cast("array<double>").alias("v"))
    usable = (F.col("vec").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    # Equal vectors stand for each other. Numbers name them, as ids may repeat.
    distinct = stored(rows.where("v IS NOT NULL").groupBy("v").agg(
        F.min("vec").alias("vec"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors")
    cells = min(MAX_PIVOTS, -(-distinct.count() // HOME_ROWS) or 1)
    by_size = Window.partitionBy(F.size("v")).orderBy(F.xxhash64("v"))
    pivots: dict[int, list[list[float]]] = {}
    for (vector,) in distinct.select("v", F.row_number().over(by_size).alias("n")).where(
            F.col("n") <= cells).select("v").collect():
        pivots.setdefault(len(vector), []).append(vector)
    centres = {size: _units(pa.array(v, pa.list_(pa.float64()))) for size, v in pivots.items()}
    reach = float(np.sqrt(2 - 2 * threshold))
    placed = stored(distinct.mapInArrow(
        lambda batches: _cells(batches, centres, reach),
        "size int, cell int, home boolean, id bigint, copies bigint, unit binary"), "cells")
    counts = placed.groupBy("size", "cell").agg(
        F.ceil(F.count_if("home") / HOME_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count("*") / VISITOR_ROWS).cast("int").alias("shares")).where("blocks > 0")
    placed = placed.join(counts, ["size", "cell"]).withColumn("h", F.xxhash64("id"))
    own = placed.where("home").select(
        "size", "cell", F.expr("pmod(h, blocks)").alias("block"),
        F.explode(F.expr("sequence(0L, shares - 1L)")).alias("share"), "id", "copies", "unit",
        F.lit(True).alias("home"), F.lit(False).alias("visits"))
    visits = placed.select(
        "size", "cell", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"),
        F.expr("pmod(h, shares)").alias("share"), "id", "copies", "unit",
        F.lit(False).alias("home"), F.lit(True).alias("visits"))
    found = stored(own.union(visits).groupBy("size", "cell", "block", "share").applyInArrow(
        lambda table: _links(table, threshold), "id bigint, links bigint, root bigint"), "links")
    groups = connected(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "v", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    least = named.groupBy("component").agg(F.min("vec").alias("component_id"))
    named = named.join(least, "component").select("v", "n_links", "component_id")
    return rows.join(named, "v", "left").select(
        F.col("vec").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec").alias("component_id"),
        (F.col("vec") == F.coalesce("component_id", "vec")).alias("kept"))
