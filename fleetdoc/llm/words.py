"""Words of whole texts, found and hashed with numpy over Arrow batches.

A ``WordTable`` holds the words of several texts at once: where each starts
and ends in the joined bytes, and a 64-bit hash of each lower-cased word.
Texts are taken as UTF-8 bytes; only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked through in pieces of about this many bytes (a longer text
# is a piece by itself), which bounds a task's memory and stays in cache.
PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _class(chars: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[chars] = False
    return table


# Bytes that words consist of: all but white space ...
SPACED = _class([0x20, *range(0x09, 0x0E)])
# ... or ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = _class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _power_blocks(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0-1023 of ``base`` modulo 2**64, and those of ``base ** 1024``."""
    low, high = np.ones(1024, dtype=np.uint64), np.ones(count // 1024 + 1, dtype=np.uint64)
    low[1:], high[1:] = base, pow(base, 1024, 1 << 64)
    return np.multiply.accumulate(low), np.multiply.accumulate(high)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``: entry i covers its first i bytes."""
    low, high = _power_blocks(_BASE, len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * np.multiply.outer(high, low).ravel()[:len(data)], out=total[1:])
    return total


def slice_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    low, high = _power_blocks(_BASE_INVERSE, len(total))
    return mix((total[ends] - total[starts]) * low[starts & 1023] * high[starts >> 10]
               + (ends - starts).astype(np.uint64))


def gather(values: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the given rows of a ragged array; also return where each starts."""
    sizes = first[rows + 1] - first[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(first[rows] - ends[:-1], sizes)], ends


def running_hashes(total: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes, from their running hash."""
    low, high = _power_blocks(_BASE_INVERSE, len(total))
    out = total[size:] - total[:-size]
    out *= np.multiply.outer(high, low).ravel()[:len(out)]
    return mix(out + np.uint64(size))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, joined, and where each text starts (and the end).

    A null text counts as an empty one.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(bounds) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        data, bounds = utf8(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
            yield (batch.slice(row, end - row), data[bounds[row]:bounds[end]],
                   bounds[row:end + 1] - bounds[row])
            row = end


class WordTable:
    """Words of several texts.

    ``starts``/``ends``: byte range of each word; ``first``: index of each
    text's first word, and the number of words at the end; ``hashes``: one per
    word; ``data``: the joined bytes, lower-cased unless ``fold`` is false.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, kind: np.ndarray, fold: bool = True):
        self.data = _LOWER[data] if fold else data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = kind[self.data]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        # A word never runs on into the next text.
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[1:-1][edges]
        stops[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = slice_hashes(byte_hashes(self.data), self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        owner = self.owner()
        at = np.flatnonzero(owner[:count] == owner[size - 1:])
        return at, self.window_hashes(size)[at]

    def window_hashes(self, size: int) -> np.ndarray:
        """A hash at each word for it and the ``size - 1`` words after it."""
        count = len(self.hashes) - size + 1
        total = self.hashes[:count].copy()
        for k in range(1, size):
            total *= np.uint64(_BASE)
            total += self.hashes[k:k + count]
        return mix(total + np.uint64(size))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and hashes of all shingles of ``size`` words.

        A text with fewer words has one shingle of all its words; one without
        words has none.
        """
        at, hashes = self.windows(size)
        texts = self.owner()[at] if len(at) else at
        for short in np.unique(self.counts[(self.counts > 0) & (self.counts < size)]):
            rows = np.flatnonzero(self.counts == short)
            texts = np.concatenate([texts, rows])
            hashes = np.concatenate([hashes, self.window_hashes(int(short))[self.first[rows]]])
        return texts, hashes

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and where each starts there."""
        lengths = self.ends - self.starts
        at = np.concatenate([[0], np.cumsum(lengths + 1)])
        out = np.full(at[-1], 32, dtype=np.uint8)
        shift = np.repeat(at[:-1] - self.starts, lengths)
        source = np.arange(len(shift)) + np.repeat(
            self.starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths)
        out[source + shift] = self.data[source]
        return out.tobytes(), at
