"""Group spelling variants: words one edit apart, found with k-d trees over letter counts.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.
Those with enough letters and occurrences take part. Two words are near if they differ by
one inserted, deleted or replaced letter. A word's form is its most frequent near word
(of equals, the first in code-point order), if that is ``ratio`` times as frequent at least.
Forms of forms lead to the root of a word.

One edit changes a word's length by one at most, and its letter counts by two at most (by one,
if the length changes). So words are compared by pairs of lengths. For each length, a tree
over the letter counts of a sample cuts the words into cells; a word is looked up in all cells
whose box is so close, whatever the sample was. Within a cell, finer trees leave out most
pairs by their boxes. Those left are compared by letter counts, then letter by letter.

Null or empty texts have no words.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.storage import stored
from fleetdoc.llm.words import WordTable, pieces

LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
# Words counted at a time in a task; words of a cell; words of a leaf within it; words that the cells are made from.
PIECE_BYTES, CELL_WORDS, LEAF_WORDS, SAMPLE_WORDS = 8 << 20, 100_000, 64, 200_000
# Letters are counted by their last five bits; letters that fall together only bring words closer.
DIMENSIONS = 32

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x61, 0x7B), *range(0xC0, 0x100)]] = True

# Nodes (first and last word, children, split letter and its highest count on the left),
# order of the words, and the least and greatest letter counts of each node.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def one_byte_letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes with U+00C0 to U+00FF as one byte each and other such characters as zeros.

    Also returns where the texts begin then, and where each byte came from.
    """
    lead = data == 0xC3
    after = np.concatenate([[False], lead[:-1]])[:len(data)]
    codes = np.where(after, data + np.uint8(0x40), np.where(data < 0x80, data, np.uint8(0)))
    kept = np.flatnonzero(~lead)
    return codes[kept], np.searchsorted(kept, bounds), kept


def count_words(docs: DataFrame, text: str, least_letters: int, least_count: int) -> DataFrame:
    """Distinct words (one byte a letter) with how often they occur (``n``)."""

    def count(batches):
        for _, data, bounds in pieces(batches, "text", PIECE_BYTES):
            codes, starts, _ = one_byte_letters(data, bounds)
            table = WordTable(codes, starts, LETTERS)
            sizes = table.ends - table.starts
            use = sizes >= least_letters
            begins, sizes = table.starts[use], sizes[use]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            letters = table.data[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
            words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            values, counts = pc.value_counts(words).flatten()
            yield pa.RecordBatch.from_arrays([values.cast(pa.binary()), counts], ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_matrix(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * DIMENSIONS + letters % DIMENSIONS
    counts = np.bincount(cells.ravel(), minlength=len(letters) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.minimum(counts, 1 << 14).astype(np.int16)


def build_tree(counts: np.ndarray, leaf: int) -> Tree:
    """Halve the words by the letter that varies most, until ``leaf`` words are left or all counts agree."""
    order, nodes, low, high = np.arange(len(counts)), [[0, len(counts), -1, -1, 0, 0]], [], []
    for node in nodes:
        start, end = node[:2]
        own = counts[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        if end - start <= leaf or (low[-1] == high[-1]).all():
            continue
        letter = int(own.var(axis=0, dtype=np.float32).argmax())
        column = own[:, letter]
        middle = int(np.median(column))
        sides = [(abs(int((column <= at).sum()) * 2 - len(own)), at) for at in (middle - 1, middle)]
        at = min(s for s in sides if s[0] < len(own))[1]
        left = column <= at
        order[start:end] = np.concatenate([order[start:end][left], order[start:end][~left]])
        cut = start + int(left.sum())
        node[2:] = len(nodes), len(nodes) + 1, letter, at
        nodes += [[start, cut, -1, -1, 0, 0], [cut, end, -1, -1, 0, 0]]
    return np.array(nodes), order, np.array(low), np.array(high)


def open_boxes(tree: Tree) -> Tree:
    """The tree with boxes that hold all words on their side of the splits, not just its own."""
    nodes = tree[0]
    low = np.zeros((len(nodes), DIMENSIONS), dtype=np.int16)
    high = np.full((len(nodes), DIMENSIONS), 1 << 14, dtype=np.int16)
    for node, (_, _, left, right, letter, at) in enumerate(nodes):
        if left >= 0:
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, letter], low[right, letter] = at, at + 1
    return nodes, tree[1], low, high


def close_leaves(low: np.ndarray, high: np.ndarray, tree: Tree, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All (box, leaf) pairs that are within ``reach`` letters of each other."""
    nodes, _, least, most = tree
    box, node, out = np.arange(len(low)), np.zeros(len(low), dtype=np.int64), []
    while len(box):
        gap = np.maximum(np.maximum(least[node] - high[box], low[box] - most[node]), 0).sum(axis=1)
        box, node = box[gap <= reach], node[gap <= reach]
        leaf = nodes[node, 2] < 0
        out.append((box[leaf], node[leaf]))
        box, node = np.repeat(box[~leaf], 2), nodes[node[~leaf], 2:4].ravel()
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (box, node)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words (rows) differ by one letter; those of ``b`` have as many or one more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    before = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
    after = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= a.shape[1]


def near_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all near words in two tables of letters, of one length or with one more in ``b``."""
    reach = 2 if a.shape[1] == b.shape[1] else 1
    trees = [build_tree(letter_counts(x), LEAF_WORDS) for x in (a, b)]
    # Letters held once and twice, as bits: the number that differ is no more than the distance.
    bits = []
    for letters, (_, order, _, _) in zip((a, b), trees, strict=True):
        counts = letter_counts(letters[order])
        bits.append(np.packbits(np.concatenate([counts >= 1, counts >= 2], axis=1), axis=1).view(np.uint64).ravel())
    (nodes, order, low, high), (other_nodes, other_order, _, _) = trees
    leaves = np.flatnonzero(nodes[:, 2] < 0)
    box, found = close_leaves(low[leaves], high[leaves], trees[1], reach)
    by_box = np.argsort(box, kind="stable")
    found, cuts = found[by_box], np.searchsorted(box[by_box], np.arange(len(leaves) + 1))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, leaf in enumerate(leaves):
        start, end = nodes[leaf, :2]
        spans = other_nodes[found[cuts[i]:cuts[i + 1]], :2]
        sizes = spans[:, 1] - spans[:, 0]
        there = np.arange(sizes.sum()) + np.repeat(spans[:, 0] - np.cumsum(sizes) + sizes, sizes)
        # A leaf may hold many words with equal counts.
        for at in range(start, end, LEAF_WORDS):
            x, y = np.nonzero(np.bitwise_count(bits[0][at:min(at + LEAF_WORDS, end), None] ^ bits[1][there]) <= reach)
            x, y = order[at + x], other_order[there[y]]
            same = one_edit(a[x], b[y])
            left.append(x[same])
            right.append(y[same])
    return np.concatenate(left), np.concatenate(right)


def _nearest(words: np.ndarray, own: np.ndarray, other_words: np.ndarray, other_n: np.ndarray, other: np.ndarray) -> pa.Table:
    """Near words of each word by number, with the most frequent of them."""
    rank = np.empty(len(other_n), dtype=np.int64)
    ranked = np.lexsort((other_words, -other_n))
    rank[ranked] = np.arange(len(ranked))
    best = np.full(len(words), len(ranked))
    np.minimum.at(best, own, rank[other])
    number = np.bincount(own, minlength=len(words))
    at = np.flatnonzero(number)
    form = ranked[best[at]]
    return pa.table({"word": pa.array(words[at].tolist(), pa.binary()), "n_near": number[at], "form_n": other_n[form],
                     "form": pa.array(other_words[form].tolist(), pa.binary())})


def _look_up(table: pa.Table) -> pa.Table:
    """Near words in a cell: of its queries, and, with words of two lengths, also of its own words."""
    words, n = np.array(table["word"].to_pylist(), dtype=object), table["n"].to_numpy()
    asked, held = table["asked"].to_numpy(zero_copy_only=False), table["held"].to_numpy(zero_copy_only=False)
    a, b = np.flatnonzero(asked), np.flatnonzero(held)
    if len(a) == 0 or len(b) == 0:
        return _NONE
    left, right = near_pairs(letter_matrix(words[a].tolist()), letter_matrix(words[b].tolist()))
    out = [_nearest(words[a], left, words[b], n[b], right)]
    if table["short"][0].as_py() != table["long"][0].as_py():
        out.append(_nearest(words[b], right, words[a], n[a], left))
    return pa.concat_tables(out)


_NEAR = "word binary, n_near bigint, form_n bigint, form binary"
_NONE = pa.table({"word": pa.array([], pa.binary()), "n_near": pa.array([], pa.int64()), "form_n": pa.array([], pa.int64()),
                  "form": pa.array([], pa.binary())})
_CELL = ["short", "long", "leaf", "query_part", "word_part"]


def _cells(words: DataFrame) -> dict[int, tuple[Tree, np.ndarray, np.ndarray, np.ndarray]]:
    """By length of the words: a tree of cells, and into how many parts the words of each leaf,
    their queries of the same length and those one letter shorter are dealt."""
    sizes = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    share = sum(sizes.values()) // SAMPLE_WORDS + 1
    sample: dict[int, list[bytes]] = {}
    for row in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toLocalIterator():
        sample.setdefault(len(row[0]), []).append(bytes(row[0]))
    counts = {size: letter_counts(letter_matrix(x)) for size, x in sample.items()}
    nothing = np.zeros((0, DIMENSIONS), dtype=np.int16)
    out = {}
    for size in sizes:
        own = counts.get(size, nothing)
        tree = open_boxes(build_tree(own, max(1, CELL_WORDS // share))) if len(own) else (
            np.array([[0, 0, -1, -1, 0, 0]]), own, np.zeros((1, DIMENSIONS)), np.full((1, DIMENSIONS), 1 << 14))
        parts = []
        for asking, reach in ((own, 0), (own, 2), (counts.get(size - 1, nothing), 1)):
            leaf = close_leaves(asking, asking, tree, reach)[1]
            parts.append(np.bincount(leaf, minlength=len(tree[0])) * share // (4 * CELL_WORDS) + 1)
        out[size] = (tree, *parts)
    return out


def near_words(words: DataFrame) -> DataFrame:
    """The number of near words of each word that has any, and the most frequent one with its ``n``."""
    shared = words.sparkSession.sparkContext.broadcast(_cells(words))

    def deal(batches):
        """Send each word to its own cells, and as a query to all that may hold near words."""
        for batch in batches:
            lengths = pc.binary_length(batch.column("word")).to_numpy()
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                own = batch.take(pa.array(rows))
                counts = letter_counts(letter_matrix(own.column("word").to_pylist()))
                number = np.random.default_rng(size).integers(0, 1 << 30, len(rows))
                for short, long in ((size, size), (size, size + 1), (size - 1, size)):
                    if short not in shared.value or long not in shared.value:
                        continue
                    tree, word_parts, *query_parts = shared.value[long]
                    parts = query_parts[long - short]
                    home = close_leaves(counts, counts, tree, 0) if long == size else None
                    if short == size:
                        row, leaf = close_leaves(counts, counts, tree, 2 - long + short)
                        yield from _sent(own, row, leaf, (short, long), number[row] % parts[leaf], None, word_parts[leaf], True)
                    if home:
                        row, leaf = home
                        yield from _sent(own, row, leaf, (short, long), None, number[row] % word_parts[leaf], parts[leaf], False)

    dealt = words.mapInArrow(deal, ", ".join(f"{x} int" for x in _CELL) + ", asked boolean, held boolean, word binary, n bigint")
    found = dealt.groupBy(*_CELL).applyInArrow(_look_up, _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def _sent(rows: pa.RecordBatch, row: np.ndarray, leaf: np.ndarray, lengths: tuple[int, int], query_part: np.ndarray | None,
          word_part: np.ndarray | None, copies: np.ndarray, asked: bool):
    """Rows for their cells: queries go to all parts of a leaf's words, and words to all parts of its queries."""
    each = np.repeat(np.arange(len(row)), copies)
    copy = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
    columns = [np.full(len(each), lengths[0]), np.full(len(each), lengths[1]), leaf[each],
               copy if query_part is None else query_part[each], copy if word_part is None else word_part[each]]
    taken = rows.take(pa.array(row[each]))
    flags = [pa.array(np.full(len(each), x)) for x in (asked, not asked)]
    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in columns), *flags, taken.column("word"), taken.column("n")],
                                     [*_CELL, "asked", "held", "word", "n"])


def _roots(forms: DataFrame, ratio: float, most: int) -> DataFrame:
    """The last form that each word leads to. Forms grow by ``ratio``, so chains are short."""
    steps, largest = 0, float(LEAST_COUNT)
    while largest * ratio <= most:
        steps, largest = steps + 1, largest * ratio
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def group_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: float = FORM_RATIO) -> DataFrame:
    """All words of the documents with their near words and forms.

    Returns ``word``, ``form`` (null if no near word is frequent enough), ``root`` (the last form;
    the word itself if it has none), ``n``, ``n_near`` (number of near words) and ``form_n`` (the form's ``n``).
    """
    words = stored(count_words(docs, text, least_letters, least_count), "words")
    near = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    near = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
                              F.when(frequent, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL"), ratio, words.agg(F.max("n")).first()[0] or 0)
    plain = [F.decode(x, "ISO-8859-1").alias(x) for x in ("word", "form", "root")]
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word")).select(*plain, "n", "n_near", "form_n")
