"""Remove passages of words that occur earlier in the corpus, by anchors on a difference cover.

A window is ``window`` consecutive words of one document, taken as they stand.
Every word of a window whose words also start earlier goes: earlier in a document
with a smaller id, or further up in the same one. Windows are judged on the input.

Only some places are compared. The places of a document whose number modulo 13 is
0, 1, 3 or 9 form a difference cover: for any two places there is a step of 0 to 12
words that leads both to covered places. Two equal windows therefore hold an equal
run of ``window - 12`` words, an anchor, that starts at a covered place in both. Anchors
that occur once are dropped. Those that recur extend to the windows around them, and of
equal windows only the earliest stays.

Anchors meet by 32 bits of their hashes and more by the task; chance finds are
sorted out by the windows, which are told apart by 96 bits. A task sends each anchor
and window once, so one that most documents share weighs on no other task.

Null or empty texts have no words. Ids in no order to each other (repeated or null
ones, nulls last) follow the rows' positions in the input, which must be a stored table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.llm.packing import aside, packed, packed_schema, unpacked
from fleetdoc.llm.storage import stored, text_bytes
from fleetdoc.llm.words import SPACED, WordTable, mix, pieces

WINDOW = 20
PERIOD = 13
_COVERED = np.isin(np.arange(PERIOD), [0, 1, 3, 9])
# Text that a task compares at a time, and stored bytes whose anchors meet in one task.
PIECE_BYTES, BUCKET_BYTES = 4 << 20, 4 << 20
_NO_ID = (1 << 63) - 1
_ANCHORS = [("hash", "u4"), ("row", "i8"), ("place", "i4")]
_WINDOWS = [("hash", "u8"), ("check", "u4"), ("doc", "i8"), ("row", "i8"), ("place", "i4")]


_RUNS = "row bigint, start int, count int"


def _runs(found: np.ndarray) -> pa.Table:
    """Runs of places that follow each other."""
    found = found[np.lexsort((found["place"], found["row"]))]
    new = (np.diff(found["row"], prepend=-1) != 0) | (np.diff(found["place"], prepend=-2) != 1)
    begins = np.flatnonzero(new)
    return pa.table({"row": found["row"][begins], "start": found["place"][begins],
                     "count": np.diff(np.append(begins, len(found))).astype(np.int32)})


def _by_row(found: DataFrame) -> DataFrame:
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("runs"))


def recurring_anchors(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Covered places of each row whose anchor occurs more than once."""
    size = window - PERIOD + 1

    def emit(batches):
        for rows, data, bounds in pieces(batches, "text", PIECE_BYTES):
            table = WordTable(data, bounds, SPACED, fold=False)
            at, hashes = table.windows(size)
            owner = table.owner()[at]
            place = at - table.first[owner]
            use = _COVERED[place % PERIOD]
            hashes, owner, place = hashes[use], owner[use], place[use]
            found = np.empty(len(place), dtype=_ANCHORS)
            found["hash"], found["row"], found["place"] = hashes, rows.column("row").to_numpy()[owner], place
            order = np.argsort(hashes, kind="stable")
            again = np.concatenate([hashes[order][1:] == hashes[order][:-1], [False]])[:len(order)]
            several = again | np.concatenate([[False], again[:-1]])[:len(order)]
            known, first = np.sort(order[several]), np.sort(order[~again])
            yield packed(found[known], aside(found["row"][known], buckets))
            yield packed(found[first], ((hashes[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64))

    def meet(table):
        found = unpacked(table, _ANCHORS)
        if table["bucket"][0].as_py() >= 0:
            found = found[np.argsort(found["hash"], kind="stable")]
            again = np.concatenate([[False], found["hash"][1:] == found["hash"][:-1], [False]])
            found = found[again[1:] | again[:-1]]
        return _runs(found)

    sent = docs.select("row", "text").mapInArrow(emit, packed_schema(_ANCHORS))
    return _by_row(sent.groupBy("bucket").applyInArrow(meet, _RUNS))


def _covered(runs: pa.ListArray, table: WordTable, more: int) -> np.ndarray:
    """Which words of the texts lie in a run, or up to ``more`` words after it."""
    sizes = runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    start, count = (x.to_numpy() for x in runs.flatten().flatten())
    begins = np.repeat(table.first[:-1], sizes) + start
    edges = np.bincount(begins, minlength=len(table.hashes) + 1) - np.bincount(begins + count + more, minlength=len(table.hashes) + 1)
    return np.cumsum(edges[:-1]) > 0


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - width + span], values[width - span:])


def repeated_windows(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """First words of the windows of each row that also start earlier.

    ``docs`` has ``runs``: the recurring anchors of each text. Windows meet by the run of
    words in them with the lowest hash, which neighbours mostly share, so that finds stay together.
    """
    size = window - PERIOD + 1

    def emit(batches):
        for rows, data, bounds in pieces(batches, "text", PIECE_BYTES):
            table = WordTable(data, bounds, SPACED, fold=False)
            at, hashes = table.windows(window)
            before = np.concatenate([[0], np.cumsum(_covered(rows.column("runs"), table, 0))])
            use = before[at + PERIOD] > before[at]
            at, hashes = at[use], hashes[use]
            meeting = _lowest(table.window_hashes(size), PERIOD)[at] if len(at) else hashes
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(table.hashes))])
            owner = table.owner()[at]
            doc, row = rows.column("doc").to_numpy(), rows.column("row").to_numpy()
            found = np.empty(len(at), dtype=_WINDOWS)
            found["hash"], found["check"] = hashes, (sums[at + window] - sums[at]) >> np.uint64(32)
            found["doc"], found["row"], found["place"] = doc[owner], row[owner], at - table.first[owner]
            again = _later(found)
            later, first = found[again], found[~again]
            yield packed(later, aside(later["row"], buckets))
            yield packed(first, (mix(meeting[~again]) % np.uint64(buckets)).astype(np.int64))

    def meet(table):
        found = unpacked(table, _WINDOWS)
        return _runs(found if table["bucket"][0].as_py() < 0 else found[_later(found)])

    sent = docs.mapInArrow(emit, packed_schema(_WINDOWS))
    return _by_row(sent.groupBy("bucket").applyInArrow(meet, _RUNS))


def _later(found: np.ndarray) -> np.ndarray:
    """Which windows repeat an earlier one of the same words."""
    order = np.lexsort([found[x] for x in ("place", "row", "doc", "check", "hash")])
    ranked, out = found[order], np.zeros(len(found), dtype=bool)
    out[order[1:]] = (ranked["hash"][1:] == ranked["hash"][:-1]) & (ranked["check"][1:] == ranked["check"][:-1])
    return out


def _joined(table: WordTable, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    words = np.flatnonzero(keep)
    starts, sizes, owner = table.starts[words], (table.ends - table.starts)[words], table.owner()[words]
    ends = np.cumsum(sizes + (owner == np.append(owner[1:], -1)))
    begins = np.concatenate([[0], ends])
    out = np.full(begins[-1], 32, dtype=np.uint8)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(begins[:-1], sizes) + inner] = table.data[np.repeat(starts, sizes) + inner]
    offsets = begins[np.searchsorted(owner, np.arange(len(table.first)))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(
        pa.string())


def _ranges(table: WordTable, gone: np.ndarray) -> pa.Array:
    """Runs of removed words in each text, as numbers of their first word and the one after."""
    edge = np.zeros(len(gone) + 1, dtype=bool)
    edge[table.first] = True
    begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
    stops = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
    base = table.first[table.owner()[begins]]
    spans = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(stops - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, table.first), pa.int32()), spans)


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``removed`` (ranges of words that occur earlier) and ``kept``.

    ``kept`` is the text of all other words, joined by one space. All rows and columns
    stay, except that input columns of these three names are replaced. ``window`` is 13 at least.
    """
    if window < PERIOD:
        raise ValueError(f"a window has at least {PERIOD} words")
    docs = docs.drop("n_words", "removed", "kept")
    names = [f"c{i}" for i in range(len(docs.columns))]
    ids, texts = (names[docs.columns.index(x)] for x in (doc_id, text))
    numbered = docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())
    buckets = text_bytes(docs, text) // BUCKET_BYTES + 1
    anchors = stored(recurring_anchors(numbered.select("row", F.col(texts).alias("text")), window, buckets), "anchors")
    # Both joins take the texts from one shuffle.
    around = numbered.join(anchors, "row").select(
        F.coalesce(F.col(ids).cast("long"), F.lit(_NO_ID)).alias("doc"), "row", F.col(texts).alias("text"), "runs")
    repeated = repeated_windows(around, window, buckets)

    def remove(batches):
        for rows, data, bounds in pieces(batches, texts):
            table = WordTable(data, bounds, SPACED, fold=False)
            gone = _covered(rows.column("runs"), table, window - 1)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(x) for x in names), pa.array(table.counts, pa.int64()), _ranges(table, gone),
                 _joined(table, ~gone)], [*names, "n_words", "removed", "kept"])

    schema = T.StructType([*numbered.drop("row").schema, *T.StructType.fromDDL(
        "n_words bigint, removed array<struct<start:bigint,end:bigint>>, kept string")])
    return numbered.join(repeated, "row", "left").select(*names, "runs").mapInArrow(remove, schema).toDF(
        *docs.columns, "n_words", "removed", "kept")
