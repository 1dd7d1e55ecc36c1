"""Rank all documents for each item of a query set by shared terms, with whole-number scores.

Items are taken in blocks. The distinct terms of a block are its vocabulary, cut into
tiles. A first pass over the documents counts how often each vocabulary term occurs in
each of them. From that table, tiles of documents become dense matrices of term
impacts, and one matrix product with the weights of the items gives the scores of a tile.
The products are of doubles; a vocabulary tile has so few terms that no partial sum
reaches 2**53, so all scores are exact. Every task keeps its best documents for each item,
those with equal scores by ascending id, and so does the final ranking.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with only
A-Z lower-cased. Null or empty texts have none: such documents are in no result and in no
count, and such items get no rows. Each row of the items is a search of its own, also if
its id occurs twice. Repeated documents all take places; those without an id come last
among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdoc.llm.storage import stored
from fleetdoc.llm.words import ALPHANUMERIC, WordTable, pieces, utf8

TOP = 50
# A block of items ends with the item that reaches one of these.
BLOCK_ITEMS, BLOCK_BYTES = 4096, 16 << 20
# Terms and documents of a tile, and finds that a task holds before it drops all but the best.
TILE_TERMS, TILE_DOCS, HELD_FINDS = 1024, 1024, 1_000_000
SCALE = 10**9
# A document's length counts for half of what keeps repeated terms from piling up.
LENGTH_PERCENT = 50
# Parts in which an item's finds are ranked before the last ranking.
RANK_PARTS = 64
_NO_ID = (1 << 63) - 1


# Ids of some items, their distinct terms (sorted hashes), and the (term, item) pairs by term.
ItemBlock = tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]


def item_block(ids: list[str | None], texts: list[str | None]) -> ItemBlock:
    """Index the terms of some items."""
    table = WordTable(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
    terms, place = np.unique(table.hashes, return_inverse=True)
    pairs = np.unique(place * len(ids) + table.owner())
    return ids, terms, pairs // len(ids), pairs % len(ids)


def count_terms(table: WordTable, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the vocabulary terms of each text: where the text's begin, the terms, and how often they occur."""
    if len(terms) == 0:
        return np.zeros(len(table.first), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(terms, table.hashes), len(terms) - 1)
    known = terms[place] == table.hashes
    keys, counts = np.unique(table.owner()[known] * len(terms) + place[known], return_counts=True)
    return np.searchsorted(keys // len(terms), np.arange(len(table.first))), keys % len(terms), counts


def blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemBlock]:
    """All items in blocks of limited size."""
    ids, texts, held = [], [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if len(ids) >= BLOCK_ITEMS or held >= BLOCK_BYTES:
            yield item_block(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield item_block(ids, texts)


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that so many of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Best:
    """The best documents found for each item so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, dtype=np.int64)
        self.found, self.held = [np.zeros((3, 0), dtype=np.int64)], 0

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take the scores of a tile, one row per document."""
        row, item = np.nonzero(scores >= self.least)
        self.found.append(np.stack([item, scores[row, item], docs[row]]))
        self.held += len(row)
        if self.held > HELD_FINDS:
            self.result()

    def result(self) -> np.ndarray:
        """Items, scores and documents of all finds that still count."""
        found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        last = found[:, rank == self.top - 1]
        self.least[last[0]] = last[1]
        self.found = [found[:, rank < self.top]]
        self.held = self.found[0].shape[1]
        return self.found[0]


def tile_scores(block: ItemBlock, weights: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray,
                rows: int) -> np.ndarray:
    """Scores of a tile of documents (rows) for all items, from the impact of each document's terms."""
    ids, _, item_term, item = block
    out = np.zeros((rows, len(ids)), dtype=np.int64)
    # An impact is at most SCALE / 1000.
    width = min(TILE_TERMS, (1 << 53) // (int(weights.max(initial=1)) * SCALE // 1000))
    order = np.argsort(term, kind="stable")
    row, term, impact = row[order], term[order], impact[order]
    for start in range(0, len(weights), width):
        a, b = np.searchsorted(term, [start, start + width])
        c, d = np.searchsorted(item_term, [start, start + width])
        left, right = np.zeros((rows, width)), np.zeros((width, len(ids)))
        left[row[a:b], term[a:b] - start] = impact[a:b]
        right[item_term[c:d] - start, item[c:d]] = weights[item_term[c:d]]
        out += (left @ right).astype(np.int64)
    return out


def _search(docs: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    shared, size = docs.sparkSession.sparkContext.broadcast(block), len(block[1])

    def count(batches):
        for rows, data, bounds in pieces(batches, "text"):
            table = WordTable(data, bounds, ALPHANUMERIC)
            first, terms, counts = count_terms(table, shared.value[1])
            offsets = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(table.counts, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], ["doc", "n", "terms", "counts"])

    counted = stored(docs.mapInArrow(count, "doc bigint, n bigint, terms array<int>, counts array<bigint>").where("n > 0"),
                     "term-counts")

    def hold(batches):
        holders = np.zeros(size, dtype=np.int64)
        for batch in batches:
            holders += np.bincount(batch.column(0).flatten(), minlength=size)
        at = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(holders[at])], ["term", "holders"])

    documents, words = counted.agg(F.count("*"), F.sum("n")).first()
    # One number for each term of the block.
    holders = counted.select("terms").mapInArrow(hold, "term bigint, holders bigint").groupBy("term").agg(F.sum("holders")).collect()
    weights = np.zeros(size, dtype=np.int64)
    for term, number in holders:
        weights[term] = term_weight(documents, number)

    def score(batches):
        ids = pa.array(shared.value[0], pa.string())
        best = Best(len(ids), top)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                doc, n, terms, counts = batch.slice(at, TILE_DOCS).columns
                # Whole numbers of any size: the product may pass 64 bits.
                lengths = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * x * documents // words for x in n.to_pylist()])
                row = np.repeat(np.arange(len(doc)), terms.value_lengths())
                often = counts.flatten().to_numpy()
                impact = SCALE * often // (1000 * often + 20 * lengths[row])
                best.add(tile_scores(shared.value, weights, row, terms.flatten().to_numpy(), impact, len(doc)), doc.to_numpy())
        item, scores, found = best.result()
        yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(item)), pa.array(found), pa.array(scores)],
                                         ["item", "name", "doc", "score"])

    found = counted.mapInArrow(score, "item bigint, name string, doc bigint, score bigint")
    # Each task gives up to ``top`` documents an item, so parts of them are ranked first.
    part = F.pmod(F.xxhash64("doc"), F.lit(RANK_PARTS))
    for keys in (["item", part], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("name", "rank", F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item with a score above 0, ranked from 1.

    Returns the item's id, ``rank``, the document's id and ``score``.
    """
    plain = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc"), F.col(text).alias("text"))
    found = [_search(plain, block, top) for block in blocks(items, item_id, item_text)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "name string, rank int, doc bigint, score bigint")]
    return reduce(DataFrame.union, found).select(F.col("name").cast(items.schema[item_id].dataType).alias(item_id), "rank",
                                                 F.col("doc").alias(doc_id), "score")
