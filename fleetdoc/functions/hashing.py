"""Seeded, partition-independent pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, tag: str, ident: Column) -> Column:
    """``h(tag, id)``: the first 8 hex digits of ``md5("<seed>:<tag>:<id>")``
    as a non-negative integer. The value depends only on its inputs, never on
    how the rows are partitioned."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def seeded_guid(seed: int, tag: str, ident: Column) -> Column:
    """A GUID-shaped string (8-4-4-4-12 hex digits) from the seeded md5."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{tag}:"), ident.cast("string")))
    return F.concat_ws("-", *[F.substring(digest, start, length) for start, length in
                              ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
