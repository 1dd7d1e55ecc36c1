"""Plain-Python versions of jobs, for checking the Spark jobs row by row."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple((c, tuple(v) if isinstance(v, list) else v) for c, v in r.items())
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def group(rows, key):
    g = defaultdict(list)
    for r in rows:
        g[tuple(r[k] for k in key)].append(r)
    return g


def tdiv(a, b):
    """Integer division truncated toward zero; None for a zero divisor."""
    if a is None or not b:
        return None
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def series_deltas(rows, key, counters, start_col):
    out = []
    for k, rs in group(distinct(rows), key).items():
        rs = sorted(rs, key=lambda r: r["captured_at"])
        for prev, cur in zip(rs, rs[1:]):
            reset = any(cur[c] < prev[c] for c in counters)
            if start_col:
                reset = reset or cur[start_col] != prev[start_col]
            d = {c: cur[c] if reset else cur[c] - prev[c] for c in counters}
            out.append({**{c: cur[c] for c in key}, **{"prev": prev, "cur": cur},
                        "interval_start": prev["captured_at"],
                        "interval_end": cur["captured_at"], "deltas": d, "reset": reset})
    return out
