"""One-row-per-instance health summary of the fleet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.functions.waits import is_significant
from fleetdoc.operators.databases import instance_latest_rows
from fleetdoc.operators.deltas import file_io_deltas, query_stats_deltas, wait_stats_deltas
from fleetdoc.operators.files import PAGES_PER_MB, pages_to_units


def fleet_health_summary(server_databases: DataFrame, master_files: DataFrame,
                         file_io_stats: DataFrame, wait_stats: DataFrame,
                         query_stats: DataFrame) -> DataFrame:
    """Per instance: databases at the latest inventory capture, allocated MB,
    restarts, the wait type and plan with the most summed interval wait and
    CPU, and the largest interval write latency.

    Every figure is a small per-instance aggregate; they are stacked into one
    table and combined with a single grouping, not a chain of joins.
    """
    dbs = (instance_latest_rows(server_databases).groupBy("instance_id")
           .agg(F.count_distinct("database_id").alias("databases")))
    size = master_files.groupBy("instance_id").agg(F.sum(F.col("size").cast("long")).alias("pages"))
    # One restart per distinct server start time after the first; 0 for an
    # instance whose counters show a single start time.
    restarts = (wait_stats.select("instance_id", "sqlserver_start_time")
                .unionByName(file_io_stats.select("instance_id", "sqlserver_start_time"))
                .groupBy("instance_id")
                .agg((F.count_distinct("sqlserver_start_time") - 1).alias("restarts")))
    waits = wait_stats_deltas(wait_stats).filter(is_significant(F.col("wait_type")))
    top_wait = _top_wait(waits)
    latency = (file_io_deltas(file_io_stats).groupBy("instance_id")
               .agg(F.max("write_latency_ms").alias("max_write_latency_ms")))
    top_plan = _top_plan(query_stats_deltas(query_stats))
    fields = {"databases": "long", "pages": "long", "restarts": "long",
              "top_wait_type": "string", "max_write_latency_ms": "long",
              "top_cpu_plan_handle": "string"}
    parts = [dbs, size, restarts, top_wait, latency, top_plan]
    stacked = reduce(DataFrame.unionByName, [
        p.select("instance_id", *[(F.col(f) if f in p.columns else F.lit(None))
                                  .cast(t).alias(f) for f, t in fields.items()])
        for p in parts])
    merged = stacked.groupBy("instance_id").agg(*[F.max(f).alias(f) for f in fields])
    return merged.select(
        "instance_id", "databases",
        pages_to_units(F.col("pages"), PAGES_PER_MB, 20).alias("size_mb"),
        "restarts",
        "top_wait_type", "max_write_latency_ms", "top_cpu_plan_handle")


def _pick_top(df: DataFrame, item: str, amount: str, alias: str) -> DataFrame:
    """Per instance, the ``item`` with the largest summed ``amount``; ties go
    to the lowest item."""
    sums = (df.groupBy("instance_id", item).agg(F.sum(amount).alias("__total"))
            .filter(F.col(item).isNotNull()))
    best = sums.groupBy("instance_id").agg(F.max("__total").alias("__best"))
    return (sums.join(best, "instance_id").filter(F.col("__total") == F.col("__best"))
            .groupBy("instance_id").agg(F.min(item).alias(alias)))


def _top_wait(deltas: DataFrame) -> DataFrame:
    return _pick_top(deltas, "wait_type", "wait_time_delta_ms", "top_wait_type")


def _top_plan(deltas: DataFrame) -> DataFrame:
    return _pick_top(deltas, "plan_handle", "worker_time", "top_cpu_plan_handle")
