"""Remove passages that occur earlier in the corpus, by exact byte matches.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. Matches never
cross documents; overlaps count; strings are judged on the input.

A suffix array of the whole corpus fits no task, so equal strings are first
brought together. Each window of ``length`` bytes picks an anchor, the short
string in it with the lowest hash, as equal windows do. Neighbouring windows with
one anchor form a stretch. Equal stretches (128 bits of their hashes agree) are
settled by their order alone. The distinct stretches of an anchor go to one task,
whose suffix array puts equal windows next to each other. A passage of many documents borders on other text in
each, so its anchors may have more distinct stretches than an array may cover; those
are split by longer anchors, and at last into single windows, which their order settles.

Ids in no order to each other (repeated or null ones, nulls last) follow the
rows' positions in the input, which must be a stored table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.llm.packing import aside, packed, packed_schema, unpacked
from fleetdoc.llm.storage import on_batches, on_table, stored, text_bytes
from fleetdoc.llm.suffixes import suffix_array
from fleetdoc.llm.words import byte_hashes, mix, pieces, running_hashes, slice_hashes

LENGTH, ANCHOR = 100, 32
# Most text that one suffix array covers, in which all stretches of an anchor must lie;
# text of several anchors that share an array, which stays in cache; and text that one task receives.
ARRAY_BYTES, SHARED_BYTES, TASK_BYTES = 1 << 20, 1 << 16, 1 << 20
# Stored bytes whose stretches meet in one task.
BUCKET_BYTES = 2 << 20
# Stretches that a task sends at a time.
SENT_STRETCHES = 150_000
_NO_ID = (1 << 63) - 1
_FIELDS = [("anchor", "u8"), ("stretch", "u8"), ("doc", "i8"), ("row", "i8"), ("start", "i4"), ("count", "i4")]


def stretches(data: np.ndarray, bounds: np.ndarray, length: int, size: int = ANCHOR) -> np.ndarray:
    """All stretches of several texts: anchor, content, text (as ``row``), start, and number of windows.

    Anchors have ``size`` bytes.
    """
    width = length - size + 1
    grams = len(data) - size + 1
    if len(data) < length:
        return np.zeros(0, dtype=_FIELDS)
    total = byte_hashes(data)
    hashes = running_hashes(total, size)
    bits = np.uint64(int(grams).bit_length())
    low = (hashes >> bits << bits) | np.arange(grams, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    low = (np.minimum(low[:len(low) - rest], low[rest:]) if rest else low) & ((np.uint64(1) << bits) - np.uint64(1))
    inside = np.zeros(len(low) + 1, dtype=np.int8)
    sizes = np.diff(bounds)
    fits = sizes >= length
    np.add.at(inside, bounds[:-1][fits], 1)
    np.add.at(inside, np.minimum(bounds[1:][fits] - length + 1, len(low)), -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = np.ones(len(low), dtype=bool)
    new[1:] = (low[1:] != low[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]])) + 1
    out = np.zeros(len(starts), dtype=_FIELDS)
    out["anchor"], out["stretch"] = hashes[low[starts]], slice_hashes(total, starts, stops + length - 1)
    out["row"] = np.searchsorted(bounds, starts, "right") - 1
    out["start"], out["count"] = starts - bounds[out["row"]], stops - starts
    return out


def anchor_buckets(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor, for a power of two of them.

    Anchors are the lowest hashes of their windows, so their own first bits are nearly all zero.
    """
    return (mix(anchors) & np.uint64(buckets - 1)).astype(np.int64)


def _settle(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that repeat an earlier one, and the first of each content, sorted by anchor."""
    found = found[np.lexsort((found["start"], found["row"], found["doc"], found["stretch"], found["anchor"]))]
    again = np.zeros(len(found), dtype=bool)
    again[1:] = (found["stretch"][1:] == found["stretch"][:-1]) & (found["anchor"][1:] == found["anchor"][:-1])
    return found[again], found[~again]


def _joined(found: np.ndarray) -> np.ndarray:
    """Stretches of one text that follow each other, as one."""
    found = found[np.lexsort((found["start"], found["row"]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found["row"][1:] != found["row"][:-1]) | (found["start"][1:] != found["start"][:-1] + found["count"][:-1])
    out = found[new]
    if len(found):
        out["count"] = np.add.reduceat(found["count"], np.flatnonzero(new))
    return out


_FOUND = "row bigint, start int, count int, anchor bigint, often boolean"


def _rows(found: np.ndarray, anchors: bool, often: np.ndarray | None = None) -> pa.RecordBatch:
    """Stretches as rows; ``anchor`` is null for those known to repeat.

    ``often`` marks stretches whose anchor has too much text for one suffix array.
    """
    often = np.zeros(len(found), dtype=bool) if often is None else often
    anchor = pa.array(found["anchor"].view(np.int64) if anchors else [None] * len(found), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(found["row"]), pa.array(found["start"]), pa.array(found["count"]), anchor,
                                       pa.array(often)], ["row", "start", "count", "anchor", "often"])


def _compare(docs: DataFrame, length: int, size: int, buckets: int) -> DataFrame:
    """Stretches that repeat an earlier one, and those whose anchor has other stretches too.

    Texts may be parts of a document, each with its ``start`` there.
    """
    parts = "start" in docs.columns

    def emit(batches):
        held, waiting = [], 0
        for rows, data, bounds in pieces(batches, "text"):
            found = stretches(data, bounds, length, size)
            at = found["row"]
            if parts:
                found["start"] += rows.column("start").to_numpy()[at]
            found["doc"], found["row"] = (rows.column(x).to_numpy()[at] for x in ("doc", "row"))
            held.append(found)
            waiting += len(found)
            if waiting > SENT_STRETCHES:
                yield from flush(held)
                held, waiting = [], 0
        if waiting:
            yield from flush(held)

    def flush(held):
        again, first = _settle(np.concatenate(held))
        yield packed(again, aside(again["row"], buckets))
        yield packed(first, anchor_buckets(first["anchor"], buckets))

    def meet(table):
        found = unpacked(table, _FIELDS)
        if table["bucket"][0].as_py() < 0:
            return pa.Table.from_batches([_rows(_joined(found), False)])
        again, first = _settle(found)
        mixed = np.zeros(len(first) + 1, dtype=bool)
        mixed[1:-1] = first["anchor"][1:] == first["anchor"][:-1]
        group = np.cumsum(~mixed[:-1]) - 1
        often = np.bincount(group, first["count"] + length - 1.0)[group] > ARRAY_BYTES if len(first) else mixed[1:]
        several = mixed[1:] | mixed[:-1]
        return pa.Table.from_batches([_rows(_joined(again), False), _rows(first[several], True, often[several])])

    return docs.mapInArrow(on_batches(emit), packed_schema(_FIELDS)).groupBy("bucket").applyInArrow(on_table(meet), _FOUND)


def _earlier(texts: list[bytes], order: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For the windows of all stretches in turn, whether an equal one comes earlier.

    ``order`` ranks the stretches by where they start in the corpus.
    """
    sizes = np.array([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    first = np.cumsum(sizes) - sizes
    window = np.full(len(data), -1)
    begins = np.cumsum(counts) - counts
    offset = np.arange(counts.sum()) - np.repeat(begins, counts)
    window[np.repeat(first, counts) + offset] = np.arange(len(offset))
    ranked = suffix_array(data)
    ranked = ranked[window[ranked] >= 0]
    # Suffixes with equal first bytes are neighbours; compare those bytes, some at a time.
    views, same = np.lib.stride_tricks.sliding_window_view(data, length), np.zeros(len(ranked), dtype=bool)
    for at in range(1, len(ranked), 1 << 14):
        end = min(at + (1 << 14), len(ranked))
        near = views[ranked[at - 1:end]]
        same[at:end] = (near[1:] == near[:-1]).all(axis=1)
    kind = np.cumsum(~same) - 1
    windows = window[ranked]
    rank = np.repeat(order, counts)[windows]
    least = np.full(kind[-1] + 1, len(texts))
    np.minimum.at(least, kind, rank)
    out = np.zeros(len(offset), dtype=bool)
    out[windows] = rank > least[kind]
    return out


def _search(table: pa.Table, length: int) -> pa.Table:
    """Ranges of repeated windows among stretches, one suffix array per run of anchors."""
    table = table.sort_by([("anchor", "ascending"), ("doc", "ascending"), ("row", "ascending"), ("start", "ascending")])
    anchor, texts = table["anchor"].to_numpy(), table["text"].to_pylist()
    row, start, counts = (table[x].to_numpy() for x in ("row", "start", "count"))
    ends = np.cumsum([len(x) for x in texts])
    groups = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1 if anchor[0] > 0 else anchor[0] + 1))
    out, at = [], 0
    while at < len(texts):
        # As many whole anchors as fit, or one larger one.
        limit = np.searchsorted(ends, (ends[at - 1] if at else 0) + SHARED_BYTES, "right")
        later = groups[groups > at]
        fitting = later[later <= limit]
        end = int(fitting[-1] if len(fitting) else later[0] if len(later) else len(texts))
        if limit >= len(texts):
            end = len(texts)
        hit = _earlier(texts[at:end], np.arange(end - at), counts[at:end], length)
        owner = np.repeat(np.arange(at, end), counts[at:end])
        place = np.arange(len(hit)) - np.repeat(np.cumsum(counts[at:end]) - counts[at:end], counts[at:end])
        edge = hit & ~(np.concatenate([[False], hit[:-1]]) & (place > 0))
        stop = hit & ~(np.concatenate([hit[1:], [False]]) & np.concatenate([place[1:] > 0, [False]]))
        a, b = np.flatnonzero(edge), np.flatnonzero(stop)
        out.append((row[owner[a]], start[owner[a]] + place[a], place[b] - place[a] + 1))
        at = end
    row, start, count = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"row": row, "start": start.astype(np.int32), "count": count.astype(np.int32)})


def _cut(data: np.ndarray, spans: list[tuple[int, int]]) -> tuple[bytes, list[dict[str, int]]]:
    """Bytes outside the ranges, and the ranges merged."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    kept, at = [], 0
    for start, end in merged:
        kept.append(data[at:start].tobytes())
        at = end
    kept.append(data[at:].tobytes())
    return b"".join(kept), [{"start": a, "end": b} for a, b in merged]


_TEXTS = "anchor bigint, doc bigint, row bigint, start int, count int, often boolean, text binary"


def _texts(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """The given stretches with their texts."""
    def fetch(batches):
        for rows, data, bounds in pieces(batches, "text"):
            wanted = rows.column("wanted")
            sizes = wanted.value_lengths().to_numpy()
            start, count, anchor, often = wanted.flatten().flatten()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            begin = bounds[owner] + start.to_numpy()
            ends = begin + count.to_numpy() + length - 1
            cuts = [data[a:b].tobytes() for a, b in zip(begin.tolist(), ends.tolist(), strict=True)]
            doc, row = (rows.column(x).take(pa.array(owner)) for x in ("doc", "row"))
            yield pa.RecordBatch.from_arrays([anchor, doc, row, start, count, often, pa.array(cuts, pa.binary())],
                                             ["anchor", "doc", "row", "start", "count", "often", "text"])

    wanted = found.groupBy("row").agg(F.collect_list(F.struct("start", "count", "anchor", "often")).alias("wanted"))
    return docs.join(wanted, "row").select("doc", "row", "text", "wanted").mapInArrow(on_batches(fetch), _TEXTS)


def _found(docs: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Stretches that repeat an earlier one, and the texts of others by anchors that one suffix array can cover.

    An anchor with too much text is split by longer ones. Anchors as long as a window have one content each.
    """
    buckets = 1 << (text_bytes(docs, "text") // BUCKET_BYTES).bit_length()
    found = stored(_compare(docs, length, ANCHOR, buckets), "stretches")
    repeated = found.where("anchor IS NULL")
    texts = stored(_texts(docs, found.where("anchor IS NOT NULL"), length), "texts")
    for size in ((ANCHOR + length) // 2, length):
        often = texts.where("often")
        if often.isEmpty():
            break
        found = stored(_compare(often.select("doc", "row", "start", "text"), length, size, buckets), "stretches")
        repeated = repeated.union(found.where("anchor IS NULL"))
        # Each new stretch lies in one of the old ones.
        inside = (F.col("old.row") == F.col("new.row")) & F.col("new.start").between(
            F.col("old.start"), F.col("old.start") + F.col("old.count") - 1)
        shorter = often.alias("old").join(found.where("anchor IS NOT NULL").alias("new"), inside).select(
            "new.anchor", "old.doc", "new.row", "new.start", "new.count", "new.often", F.substring(
                "old.text", F.col("new.start") - F.col("old.start") + 1, F.col("new.count") + length - 1).alias("text"))
        texts = texts.where("NOT often").union(stored(shorter, "texts"))
    return repeated.select("row", "start", "count"), texts


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed`` (byte ranges that occur earlier) and ``kept`` (the other bytes).

    All rows and columns stay, except that input columns of these two names are
    replaced. A null text counts as an empty one.
    """
    docs = docs.drop("removed", "kept")
    names = [f"c{i}" for i in range(len(docs.columns))]
    numbered = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    ids, texts = (names[docs.columns.index(x)] for x in (doc_id, text))
    plain = numbered.select(F.coalesce(F.col(ids).cast("long"), F.lit(_NO_ID)).alias("doc"), "row",
                            F.col(texts).alias("text"))
    known, others = _found(plain, length)
    tasks = (others.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES + 1
    repeated = others.drop("often").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks))).applyInArrow(
        on_table(lambda table: _search(table, length)), "row bigint, start int, count int")
    spans = known.union(repeated).groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def remove(batches):
        for rows, data, bounds in pieces(batches, texts):
            kept, removed = [], []
            for i, spans in enumerate(rows.column("spans")):
                spans = [] if spans.as_py() is None else [
                    (a, a + n + length - 1) for a, n in zip(*(x.to_pylist() for x in spans.values.flatten()), strict=True)]
                rest, merged = _cut(data[bounds[i]:bounds[i + 1]], spans)
                kept.append(rest)
                removed.append(merged)
            columns = [rows.column(x) for x in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(removed, _RANGES), pa.array(kept, pa.binary())], [*names, "removed", "kept"])

    schema = T.StructType([*numbered.drop("row").schema,
                           *T.StructType.fromDDL("removed array<struct<start:bigint,end:bigint>>, kept binary")])
    return numbered.join(spans, "row", "left").select(*names, "spans").mapInArrow(on_batches(remove), schema).toDF(
        *docs.columns, "removed", "kept")


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay.

    A character of which a cut leaves only some bytes goes as a whole.
    """
    # Columns go by number, as the input may have any names.
    columns = [f"column{i}" for i in range(len(docs.columns))]
    ids, text = (columns[docs.columns.index(x)] for x in (doc_id, text))
    found = remove_repeats(docs.toDF(*columns), ids, text, length)

    def decode(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = [old if not spans else kept.decode(errors="ignore") for old, spans, kept in zip(
                batch.column(at).to_pylist(), batch.column("removed").to_pylist(), batch.column("kept").to_pylist(),
                strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(
                columns)

    return found.mapInArrow(decode, docs.toDF(*columns).schema).toDF(*docs.columns)


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
