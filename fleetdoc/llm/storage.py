"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.session import scratch_path


BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that read the
    table, not the work that made it. Unlike a checkpoint, the table has
    sizes that the optimizer can plan with. Meanwhile tasks exchange texts in small
    batches, which both the JVM and its Python workers hold in memory.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(BATCH_SETTING, None)
    conf.set(BATCH_SETTING, BATCH_SIZE)
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(BATCH_SETTING)
        else:
            conf.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text: str) -> int:
    """Bytes of the stored table that ``df`` reads, or of its texts if it is not stored."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # The optimizer gives what it cannot know the largest size there is.
    return size if size < 1 << 60 else df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def give_back() -> None:
    """Return free memory to the system, which allocators otherwise keep for later."""
    pa.default_memory_pool().release_unused()
    # Only some C libraries have this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def on_batches(task: Callable) -> Callable:
    """``task`` for ``mapInArrow``, leaving no memory behind.

    Python workers outlive their tasks, and those of several stages wait side by side.
    """
    def run(batches):
        yield from task(batches)
        give_back()

    return run


def on_table(task: Callable) -> Callable:
    """``task`` for ``applyInArrow``, leaving no memory behind."""
    def run(table):
        try:
            return task(table)
        finally:
            give_back()

    return run
