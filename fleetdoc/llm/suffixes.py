"""Suffix arrays by growing prefixes, as whole-array sorts.

Suffixes are first sorted by their first few bytes. A suffix's rank then stands for
those bytes, so the ranks at a few places further on stand for a prefix several
times as long. Each round sorts only the suffixes that others still tie with.
"""

from __future__ import annotations

import numpy as np


def _sorted(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and the keys in that order."""
    if int(keys.max()).bit_length() + bits > 64:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting values is much faster than sorting places, so each key carries its own.
    both = np.sort(keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64))
    return (both & np.uint64((1 << bits) - 1)).astype(np.int64), both >> np.uint64(bits)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes) in lexicographic order."""
    count = len(data)
    if count == 0:
        return np.zeros(0, dtype=np.int64)
    bits = count.bit_length()
    # Nine bits a byte, as the end of the data comes before any byte.
    known = max(1, (64 - bits) // 9)
    padded = np.zeros(count + known, dtype=np.uint64)
    padded[:count] = data
    padded[:count] += np.uint64(1)
    keys = np.zeros(count, dtype=np.uint64)
    for k in range(known):
        keys = keys << np.uint64(9) | padded[k:k + count]
    parts = max(2, 64 // bits - 1)
    # Ranks count from one; the last cell stands for all places past the end.
    ranks, order, open_ones = np.zeros(count + 1, dtype=np.uint64), np.arange(count), np.arange(count)
    while True:
        place, keys = _sorted(keys, bits)
        order[open_ones] = members = order[open_ones][place]
        new = np.ones(len(keys) + 1, dtype=bool)
        new[1:-1] = keys[1:] != keys[:-1]
        first = np.maximum.accumulate(np.where(new[:-1], np.arange(len(keys)), 0))
        ranks[members] = open_ones[first] + 1
        tied = ~(new[:-1] & new[1:])
        open_ones, members = open_ones[tied], members[tied]
        if len(open_ones) == 0:
            return order
        keys = ranks[members]
        for k in range(1, parts):
            keys = keys << np.uint64(bits) | ranks[np.minimum(members + k * known, count)]
        known *= parts
