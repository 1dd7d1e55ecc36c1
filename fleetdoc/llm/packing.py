"""Many small entries sent to the tasks that compare them, packed by bucket.

A task sends one row for each bucket that it has entries for, with all values of a field in
one binary column. There are never more rows than entries, however many buckets there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Fields = list[tuple[str, str]]


def packed_schema(fields: Fields) -> str:
    return "bucket bigint, " + ", ".join(f"{name} binary" for name, _ in fields)


def packed(found: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Entries (a structured array) as one row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    found, bucket = found[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = np.split(found, cuts) if len(found) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[np.concatenate([[0], cuts])] if parts else [], pa.int64()),
         *(pa.array([x[name].tobytes() for x in parts], pa.binary()) for name in found.dtype.names)],
        ["bucket", *found.dtype.names])


def unpacked(table: pa.Table, fields: Fields) -> np.ndarray:
    """All entries of some rows."""
    columns = {name: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in fields}
    out = np.empty(len(columns[fields[0][0]]), dtype=fields)
    for name, values in columns.items():
        out[name] = values
    return out


def aside(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Negative buckets, for entries that need no comparison any more."""
    return -1 - ids % buckets
