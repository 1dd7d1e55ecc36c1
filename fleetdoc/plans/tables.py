"""Upkeep jobs over stored Parquet tables.

Each job reads a stored table in place (only reads), writes any new copy to
a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) unless a destination is given, and returns a
DataFrame describing the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.operators import ingest, layout, statistics
from fleetdoc.plans.databases import latest_capture_time
from fleetdoc.session import scratch_path
from fleetdoc.sources import tables
from fleetdoc.sources.telemetry import read_relation

# Statement counters are appended capture by capture, so the natural order
# of the stored table is by instance and capture time.
COUNTER_KEY = ("instance_id", "captured_at")


def _table(tables_dir: str, relation: str) -> str:
    return f"{tables_dir.rstrip('/')}/{relation}.parquet"


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum per statement-counter column."""
    return layout.table_statistics(spark.read.parquet(_table(tables_dir, "query_stats")))


def layout_fragmentation(spark: SparkSession, tables_dir: str,
                         key: Sequence[str] = COUNTER_KEY) -> DataFrame:
    """How far the stored statement-counter files are from (instance, capture) order."""
    return layout.layout_fragmentation(spark, _table(tables_dir, "query_stats"), key)


def table_reorganize(spark: SparkSession, tables_dir: str, dst: str | None = None,
                     key: Sequence[str] = COUNTER_KEY) -> DataFrame:
    """Sorted-within-file copy of the statement counters."""
    return layout.table_reorganize(spark, _table(tables_dir, "query_stats"),
                                   dst or scratch_path(spark, "table_reorganize"), key)


def table_rebuild(spark: SparkSession, tables_dir: str, dst: str | None = None,
                  key: Sequence[str] = COUNTER_KEY, num_files: int | None = None) -> DataFrame:
    """Range-sorted copy of the statement counters with disjoint file key ranges."""
    return layout.table_rebuild(spark, _table(tables_dir, "query_stats"),
                                dst or scratch_path(spark, "table_rebuild"), key, num_files)


def table_compact(spark: SparkSession, tables_dir: str, dst: str | None = None,
                  target_mb: float = layout.DEFAULT_TARGET_MB) -> DataFrame:
    """Copy of the statement counters in files near ``target_mb``."""
    return layout.table_compact(spark, _table(tables_dir, "query_stats"),
                                dst or scratch_path(spark, "table_compact"), target_mb)


def table_maintain(spark: SparkSession, tables_dir: str, dst: str | None = None,
                   key: Sequence[str] = COUNTER_KEY, backup_base: str | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Snapshot, repair, verify and snapshot the statement-counter table."""
    src = _table(tables_dir, "query_stats")
    stamp = as_of or latest_capture_time(read_relation(spark, tables_dir, "server_databases"))
    return layout.table_maintain(spark, src, dst or scratch_path(spark, "table_maintain"), key,
                                 backup_base or scratch_path(spark, "table_maintain_backups"),
                                 stamp, name="query_stats")


def table_snapshot(spark: SparkSession, tables_dir: str, base: str | None = None,
                   label: str = "BeforeChange", as_of: dt.datetime | None = None) -> DataFrame:
    """Compressed, labelled and time-stamped copy of the database inventory."""
    sdb = read_relation(spark, tables_dir, "server_databases")
    stamp = as_of or latest_capture_time(sdb)
    return tables.table_snapshot(sdb, base or scratch_path(spark, "table_snapshot"),
                                 "server_databases", label, stamp)


def table_load(spark: SparkSession, tables_dir: str, path: str | None = None,
               mode: str = "create") -> DataFrame:
    """Create (or append to) a typed wait-counter table and read it back."""
    return tables.table_load(read_relation(spark, tables_dir, "wait_stats"),
                             path or scratch_path(spark, "table_load"), mode)


def statistics_refresh(spark: SparkSession, tables_dir: str, store: str | None = None, batches: int = 4) -> DataFrame:
    """Column statistics of the counter tables, updated from each batch of exports as it arrives."""
    folder = store or scratch_path(spark, "statistics_refresh")

    def refresh(name: str, df: DataFrame) -> DataFrame:
        bounds = ingest.batch_bounds(df, batches)
        for i in range(len(bounds) - 1):
            statistics.add_batch(df.where(ingest.batch_number(bounds) == i), f"{folder}/{name}")
        return statistics.merged_statistics(spark, f"{folder}/{name}", df.schema).select(F.lit(name).alias("table_name"), "*")

    counters = {r: read_relation(spark, tables_dir, r) for r in ingest.CAPTURE_KEYS}
    return reduce(DataFrame.unionByName, ingest.concurrently(refresh, counters))
