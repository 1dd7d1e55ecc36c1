"""Groups of documents with similar sets of word shingles: an exact join.

Two documents link when their sets' Jaccard similarity is at least 0.8, which
also means that they differ in at most (|x| + |y|) / 9 shingles. Equal sets
stand for each other throughout. How two others meet depends on their size:

* Small sets list all subsets of the size that a partner must share with them.
* Large sets are cut into more parts, by ranges of the shingles' hashes, than
  can differ between partners, so that partners agree on several whole parts. Inverted
  lists over the parts' contents bring them together. As one common part is enough, each
  set leaves as many of its most frequent parts out as it can spare; all sets leave out by
  one order, so partners keep a part in common. What many unrelated documents share
  thus brings few together. A set with so many empty parts that a common one is not
  certain is cut again with other hashes.

The boundary is where listing subsets costs more than the lists. Sets that meet
form cells, and each cell finds its links from the full sets. It takes one set
after another, compares it with all, and joins those linked; it is done when all
sets not yet taken are in one group, as links inside a group change nothing.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased. A text of fewer than five words has one shingle of all its words;
one without words has none and links with nothing.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdoc.llm.components import connected
from fleetdoc.llm.packing import packed, packed_schema, unpacked
from fleetdoc.llm.storage import on_batches, on_table, stored, text_bytes
from fleetdoc.llm.words import SPACED, WordTable, gather, mix, pieces

SHINGLE = 5
# Work of one list entry, with the comparisons it leads to, in subsets listed.
LIST_COST = 3
# Sets of a cell that one task compares with each other.
CELL_ROWS = 8192
# Stored bytes whose signatures meet in one task, and signatures that a task sends at a time.
BUCKET_BYTES, SENT_SIGNATURES = 2 << 20, 600_000
# Documents from which very frequent signatures are learned, and their least number there.
SAMPLE_DOCS, OFTEN = 10_000, 20
# Sets of cells that every task may receive a list of, to pick their texts without a shuffle.
BROADCAST_SETS = 500_000


def shared(a: int, b: int) -> int:
    """Shingles that linked sets of these sizes have in common at least."""
    return -(-4 * (a + b) // 9)


def _partners(size: int) -> range:
    return range(-(-4 * size // 5), 5 * size // 4 + 1)


def _classes() -> list[int]:
    """Least sizes of the classes; a partner is in the same class or the next."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(max(out[-1] + 1, out[-1] * 25 // 16))
    return out


_CLASSES = np.array(_classes())


def _parts(least: np.ndarray) -> np.ndarray:
    """Parts for sets of a class: just over the most that can differ."""
    return (least * 0.365).astype(np.int64) + 4


def small_boundary() -> int:
    """The size up to which listing subsets costs less than the inverted lists."""
    size = 1
    while True:
        subsets = sum(comb(size + 1, shared(size + 1, other)) for other in _partners(size + 1))
        parts = int(_parts(_CLASSES[np.searchsorted(_CLASSES, size + 1, "right") - 1]))
        if subsets > LIST_COST * min(parts, size + 1) * 2:
            return size
        size += 1


SMALL = small_boundary()


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and where each text's start."""
    texts, hashes = WordTable(data, bounds, SPACED).shingles(SHINGLE)
    order = np.argsort(hashes)
    order = order[np.argsort(texts[order], kind="stable")]
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), dtype=bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(bounds)))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One even number per set, equal for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(77)))])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64) & ~1


def _cut(hashes: np.ndarray, first: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sorted sets into the parts of a size class.

    Returns the sets and signatures of all parts that are not empty, and how many parts each
    set can spare: one more is still common to it and any partner. Below 0, it may miss one.
    """
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    parts = _parts(_CLASSES[level])
    part = ((hashes >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part.view(np.int64), prepend=-1) != 0))
    held = owner[starts]
    signatures = mix(np.add.reduceat(mix(hashes), starts) ^ mix(part[starts] + (level[held] << 40).astype(np.uint64)))
    largest = np.minimum(sizes * 5 // 4, _CLASSES[level + 1] - 1)
    differ = (sizes + np.maximum(largest, sizes)) // 9
    return held, signatures, np.bincount(held, minlength=len(sizes)) - differ - 1


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sets and signatures such that linked sets have some in common.

    Also returns for which of two size classes each is (0 or 1), and how many signatures of
    its set and class can be spared.
    """
    sizes = np.diff(first)
    own = np.searchsorted(_CLASSES, sizes, "right") - 1
    out = []
    for step in (0, 1):
        # A set joins the next class too if it may have a partner there.
        use = np.flatnonzero((sizes * 5 // 4 >= _CLASSES[own + step]) & (sizes * 5 // 4 > SMALL) & (sizes > 0))
        if len(use) == 0:
            continue
        rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in use])
        own_hashes, starts = hashes[rows], np.concatenate([[0], np.cumsum(sizes[use])])
        held, found, spare = _cut(own_hashes, starts, own[use] + step)
        out.append((use[held], found, step, np.maximum(spare, 0)[held]))
        for i in np.flatnonzero(spare < 0):
            one = own_hashes[starts[i]:starts[i + 1]]
            for turn in range(1, 40):
                other = np.sort(mix(one + np.uint64(turn)))
                _, found, still = _cut(other, np.array([0, len(one)]), own[use[i:i + 1]] + step)
                out.append((np.full(len(found), use[i]), found ^ mix(np.uint64([turn])), step, np.zeros(len(found), np.int64)))
                if still[0] >= 0:
                    break
            else:  # single shingles are always enough
                out.append((np.full(len(one), use[i]), mix(one), step, np.zeros(len(one), np.int64)))
    for i in np.flatnonzero((sizes > 0) & (sizes <= SMALL)):
        one, size = hashes[first[i]:first[i + 1]], int(sizes[i])
        for other in _partners(size):
            if other <= SMALL and shared(size, other) <= min(size, other):
                subsets = np.array(list(combinations(one, shared(size, other))), dtype=np.uint64)
                tag = np.uint64(min(size, other) * 1000 + max(size, other))
                out.append((np.full(len(subsets), i), mix(mix(subsets).sum(axis=1) ^ mix(tag + np.uint64([0]))), 0,
                            np.zeros(len(subsets), np.int64)))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = np.repeat([step for _, _, step, _ in out], [len(rows) for rows, *_ in out])
    return np.concatenate([x[0] for x in out]), np.concatenate([x[1] for x in out]), steps, np.concatenate([x[3] for x in out])


_SENT = [("signature", "u4"), ("set", "i8"), ("spare", "u2")]
_LISTED = "set bigint, signature bigint, sets int, spare int"


def _own_signatures(batches):
    """Signatures of each piece of text with their sets (an odd number for the second class) and what can be spared."""
    for _, data, bounds in pieces(batches, "text"):
        hashes, first = shingle_sets(data, bounds)
        rows, found, step, spare = signatures(hashes, first)
        yield found, set_keys(hashes, first)[rows] + step, np.minimum(spare, 65535)


def _often(docs: DataFrame) -> np.ndarray:
    """Signatures that many documents of a bounded sample share, sorted."""
    share = docs.count() // SAMPLE_DOCS + 1

    def sample(batches):
        for found, sets, _ in _own_signatures(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(sets)], ["signature", "set"])

    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(share))
    chosen = docs.select("text", number.alias("number")).where("number = 0").select("text")
    common = chosen.mapInArrow(sample, "signature bigint, set bigint").distinct().groupBy("signature").count().where(
        F.col("count") >= OFTEN).select("signature").toArrow()
    return np.sort(common["signature"].to_numpy().view(np.uint64))


def _meetings(docs: DataFrame) -> DataFrame:
    """Pairs of sets that hold all sets with a common signature together.

    Each set keeps just so many of its signatures, the rarest ones, that a partner has one of them.
    """
    buckets = 1 << (text_bytes(docs, "text") // BUCKET_BYTES).bit_length()
    shift = np.uint64(65 - buckets.bit_length())
    often = docs.sparkSession.sparkContext.broadcast(_often(docs))

    def emit(batches):
        held, size = [], 0
        for part in _own_signatures(batches):
            held.append(part)
            size += len(part[0])
            if size > SENT_SIGNATURES:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)

    def flush(held):
        signature, sets, spare = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((sets, signature))
        signature, sets, spare = signature[order], sets[order], spare[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (signature[1:] != signature[:-1]) | (sets[1:] != sets[:-1])
        signature, found = signature[new], np.empty(new.sum(), dtype=_SENT)
        found["signature"], found["set"], found["spare"] = signature, sets[new], spare[new]
        # Beside the bucket, 32 bits of a signature do: the cells sort out the few sets that meet by chance.
        bucket = (signature >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(signature), np.int64)
        known = often.value[np.minimum(np.searchsorted(often.value, signature), len(often.value) - 1)] == signature if len(
            often.value) else np.zeros(len(signature), dtype=bool)
        # The list of a very frequent one is long; its number is not needed to leave it out first.
        yield packed(found[~known], bucket[~known])
        yield packed(found[known], -1 - bucket[known])

    def meet(table):
        found, bucket = unpacked(table, _SENT), table["bucket"][0].as_py()
        if bucket >= 0:
            found = found[np.lexsort((found["set"], found["signature"]))]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found["signature"][1:] != found["signature"][:-1]) | (found["set"][1:] != found["set"][:-1])
            found = found[new]
            begins = np.flatnonzero(np.diff(found["signature"].astype(np.int64), prepend=-1))
            sets = np.repeat(np.diff(np.append(begins, len(found))), np.diff(np.append(begins, len(found))))
            found, sets = found[sets > 1], sets[sets > 1]
        else:
            sets = np.full(len(found), (1 << 31) - 1)
        place = bucket if bucket >= 0 else -1 - bucket
        name = mix(found["signature"].astype(np.uint64) + np.uint64(place << 32)).view(np.int64)
        return pa.table({"set": found["set"], "signature": name, "sets": sets.astype(np.int32), "spare": found["spare"].astype(np.int32)})

    lists = docs.select("text").mapInArrow(on_batches(emit), packed_schema(_SENT)).groupBy("bucket").applyInArrow(
        on_table(meet), _LISTED)
    order = Window.partitionBy("set").orderBy(F.desc("sets"), "signature")
    kept = lists.withColumn("place", F.row_number().over(order)).where("place > spare")
    # The last bit told the size classes of a set apart.
    kept = stored(kept.select(F.col("set").bitwiseAND(F.lit(~1)).alias("set"), "signature"), "signatures")
    first = kept.groupBy("signature").agg(F.min("set").alias("first"))
    return kept.join(first, "signature").where("set <> first").select("set", "first").distinct()


def _cell_links(table: pa.Table) -> pa.Table:
    """Links that connect the linked sets of one cell (keys of both sets)."""
    sizes = np.array([len(x) // 8 for x in table["shingles"].to_pylist()])
    keys, owner = table["key"].to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    names, shingles = np.unique(np.frombuffer(b"".join(table["shingles"].to_pylist()), dtype=np.uint64),
                                return_inverse=True)
    ends = np.cumsum(sizes)
    # Inverted lists: the sets that hold each shingle.
    holders = owner[np.argsort(shingles, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(shingles, minlength=len(names)))])
    group, waiting = np.arange(len(keys)), np.ones(len(keys), dtype=bool)
    while True:
        left = np.flatnonzero(waiting)
        counts = np.bincount(group[left], minlength=len(keys))
        outside = left[group[left] != counts.argmax()]
        if len(outside) == 0:
            return pa.table({"a": keys, "b": keys[group]})
        one = outside[len(outside) // 2]
        waiting[one] = False
        found, _ = gather(holders, lists, shingles[ends[one] - sizes[one]:ends[one]])
        common = np.bincount(found, minlength=len(keys))
        groups = np.unique(group[100 * common >= 80 * (sizes + sizes[one] - common)])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of each document under links of similarity 0.8 or more.

    Returns one row per input row: its id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included. A
    row without an id is in no group. Rows with one id are separate documents.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))

    def measure(batches):
        for rows, data, bounds in pieces(batches, "text"):
            hashes, first = shingle_sets(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(np.diff(first)), pa.array(set_keys(hashes, first))], ["doc", "n", "key"])

    sets = stored(docs.mapInArrow(on_batches(measure), "doc bigint, n bigint, key bigint"), "shingle-sets")
    cells = connected(_meetings(docs))
    # One document of each distinct set brings the set to its cell, if others are there.
    chosen = sets.where("doc IS NOT NULL AND n > 0").groupBy("key").agg(F.min("doc").alias("doc")).join(
        cells, F.col("key") == F.col("id")).select("doc", "key", F.col("component").alias("cell"))
    several = chosen.groupBy("cell").count().where("count > 1").select("cell")
    chosen = stored(chosen.join(several, "cell").select("doc", "key", "cell"), "chosen-sets")
    if chosen.count() <= BROADCAST_SETS:
        chosen = F.broadcast(chosen)

    def collect(batches):
        for rows, data, bounds in pieces(batches, "text"):
            hashes, first = shingle_sets(data, bounds)
            same = pa.array(set_keys(hashes, first) == rows.column("key").to_numpy())
            packed = pa.array([x.tobytes() for x in np.split(hashes, first[1:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("cell"), rows.column("key"), packed],
                                             ["cell", "key", "shingles"]).filter(same)

    members = stored(docs.join(chosen, "doc").select("text", "key", "cell").mapInArrow(
        on_batches(collect), "cell bigint, key bigint, shingles binary"), "cells")
    # A large cell is divided; each pair of its blocks is a task.
    blocks = members.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    spread = members.join(blocks, "cell").withColumn("own", F.expr("cast(pmod(xxhash64(key), blocks) AS int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)")))
    links = spread.groupBy("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInArrow(
        _cell_links, "a bigint, b bigint")
    groups = connected(links)
    named = sets.join(groups, (F.col("key") == F.col("id")) & (F.col("n") > 0), "left").withColumn(
        "grouping", F.coalesce("component", "key"))
    least = named.where("n > 0").groupBy("grouping").agg(F.min("doc").alias("least"))
    return named.join(least, "grouping", "left").select(
        F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc"))).alias("component_id"))
