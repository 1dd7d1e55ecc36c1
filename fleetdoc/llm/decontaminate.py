"""Find and remove benchmark passages in documents.

Every run of ``window`` words of the benchmark items goes into a hash index
that each task receives; document windows that hit it are compared word by
word, so a hash collision marks nothing. Words are runs of ASCII letters and
digits and of all characters beyond ASCII, with A-Z lower-cased, so case,
punctuation and spacing do not hide a passage.

Null or empty texts have no words: as documents they are clean, as items they
match nothing. An item with fewer words than ``window`` is one window of all
its words. Repeated documents are judged row by row; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.llm.storage import on_batches
from fleetdoc.llm.words import ALPHANUMERIC, WordTable, pieces, utf8

WINDOW = 10
# Item text that one index may hold. Larger item sets are searched in blocks.
INDEX_TEXT_BYTES = 32 << 20


# Windows of some items, by their number of words: sorted distinct hashes, the
# words of each window, and the items that hold it.
PassageIndex = dict[int, tuple[np.ndarray, list[bytes], list[tuple[str, ...]]]]


def build_index(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> PassageIndex:
    """Index (id, text) pairs. An item without an id still marks its passages."""
    data, bounds = utf8(pa.array([text for _, text in items], pa.string()))
    table = WordTable(data, bounds, ALPHANUMERIC)
    text, at = table.joined()
    found: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
    for row, (item, _) in enumerate(items):
        first, end = table.first[row], table.first[row + 1]
        size = min(window, end - first)
        if size == 0:
            continue
        hashes = table.window_hashes(int(size))[first:end - size + 1]
        for k, value in enumerate(hashes.tolist()):
            words = text[at[first + k]:at[first + k + size] - 1]
            entry = found.setdefault(int(size), {}).setdefault(value, (words, set()))
            if item is not None:
                entry[1].add(item)
    tables = {}
    for size, entries in found.items():
        hashes = sorted(entries)
        tables[size] = (np.array(hashes, dtype=np.uint64), [entries[h][0] for h in hashes],
                        [tuple(sorted(entries[h][1])) for h in hashes])
    return tables


def _hits(table: WordTable, index: PassageIndex) -> tuple[np.ndarray, list[set[str]]]:
    """Which words lie in a passage, and the items found in each text."""
    covered = np.zeros(len(table.hashes) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in table.counts]
    text, at = None, None
    for size, (known, words, holders) in index.items():
        first, hashes = table.windows(size)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        same = np.flatnonzero(known[place] == hashes)
        if len(same) and text is None:
            text, at = table.joined()
            owner = table.owner()
        for word, entry in zip(first[same].tolist(), place[same].tolist(), strict=True):
            if text[at[word]:at[word + size] - 1] == words[entry]:
                covered[word] += 1
                covered[word + size] -= 1
                items[owner[word]].update(holders[entry])
    return np.cumsum(covered[:-1]) > 0, items


def _spans(table: WordTable, hit: np.ndarray, bounds: np.ndarray) -> list[list[dict[str, int]]]:
    """Byte ranges, per text, from the first to the last word of each run of hit words."""
    out: list[list[dict[str, int]]] = [[] for _ in table.counts]
    edge = np.zeros(len(hit) + 1, dtype=bool)
    edge[table.first] = True
    begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
    stops = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
    owner = table.owner()
    for a, b in zip(begins.tolist(), stops.tolist(), strict=True):
        row = owner[a]
        out[row].append({"start": int(table.starts[a] - bounds[row]),
                         "end": int(table.ends[b] - bounds[row]), "words": b - a + 1})
    return out


SPANS = "array<struct<start:bigint,end:bigint,words:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64())]))


def _indexes(items: DataFrame, item_id: str, text: str, window: int) -> Iterator[PassageIndex]:
    """Indexes over all items, each within the size limit."""
    block, held = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "")
        if held >= INDEX_TEXT_BYTES:
            yield build_index(block, window)
            block, held = [], 0
    yield build_index(block, window)


def _marked(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int) -> DataFrame:
    """``docs`` with the ``n_words``, ``spans`` and ``items`` of each text as last columns.

    Items beyond one index are searched block by block on the same text, and each
    further block merges its finds into the rows.
    """
    context, width = docs.sparkSession.sparkContext, len(docs.columns)
    # Columns go by number, as the input may have any names.
    names = [f"c{i}" for i in range(width)]
    at = names[docs.columns.index(text)]
    found = docs.toDF(*names).withColumns({
        "n_words": F.lit(0).cast("long"), "spans": F.lit(None).cast(SPANS), "items": F.lit(None).cast("array<string>")})
    schema = T.StructType([*found.schema.fields[:width],
                           *T.StructType.fromDDL(f"n_words bigint, spans {SPANS}, items array<string>")])
    for index in _indexes(items, item_id, item_text, window):
        shared = context.broadcast(index)

        def scan(batches, shared=shared):
            for rows, data, bounds in pieces(batches, at):
                table = WordTable(data, bounds, ALPHANUMERIC)
                hit, holders = _hits(table, shared.value)
                for row, spans in enumerate(rows.column("spans").to_pylist()):
                    for span in spans or ():
                        first = np.searchsorted(table.starts, span["start"] + bounds[row])
                        hit[first:first + span["words"]] = True
                    holders[row].update(rows.column("items")[row].as_py() or ())
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:width], pa.array(table.counts, pa.int64()),
                     pa.array(_spans(table, hit, bounds), _ARROW_SPANS),
                     pa.array([sorted(x) for x in holders], pa.list_(pa.string()))],
                    names=[*names, "n_words", "spans", "items"])

        found = found.mapInArrow(on_batches(scan), schema)
    return found


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Passages of ``items`` in each document.

    Returns one row per document: its id, ``n_words``, ``spans`` (byte ranges
    of the UTF-8 text with their number of words) and ``items`` (ids as text,
    sorted).
    """
    pairs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return _marked(pairs, items, "text", item_id, item_text, window).toDF(doc_id, "text", "n_words", "spans", "items")


def cut(text: str | None, spans: list[dict[str, int]]) -> str | None:
    """``text`` without the given byte ranges."""
    if not spans:
        return text
    data, out, at = text.encode(), [], 0
    for span in spans:
        out.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*out, data[at:]]).decode()


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all columns and rows stay."""
    marked, columns = _marked(docs, items, text, item_id, item_text, window), docs.columns
    at = columns.index(text)

    def clean(batches):
        for rows in batches:
            texts = [cut(a, b) for a, b in zip(rows.column(at).to_pylist(), rows.column("spans").to_pylist(), strict=True)]
            kept = list(rows.columns[:len(columns)])
            kept[at] = pa.array(texts, rows.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(kept, names=columns)

    return marked.mapInArrow(on_batches(clean), docs.schema)
