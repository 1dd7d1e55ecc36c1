"""Audits of the telemetry feed itself: restarts, completeness, lateness,
repeated exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPTURE = ("instance_id", "captured_at")


def instance_restarts(wait_stats: DataFrame, file_io_stats: DataFrame) -> DataFrame:
    """Each distinct server start time of an instance after its earliest,
    with the capture that first carried it and the start time before it."""
    starts = (wait_stats.select("instance_id", "sqlserver_start_time", "captured_at")
              .unionByName(file_io_stats.select("instance_id", "sqlserver_start_time",
                                                "captured_at"))
              .groupBy("instance_id", F.col("sqlserver_start_time").alias("start_time"))
              .agg(F.min("captured_at").alias("first_seen_capture")))
    w = Window.partitionBy("instance_id").orderBy("start_time")
    return (starts.withColumn("previous_start_time", F.lag("start_time").over(w))
            .filter(F.col("previous_start_time").isNotNull())
            .select("instance_id", "start_time", "previous_start_time", "first_seen_capture"))


def _rows_per_capture(df: DataFrame, alike: tuple[str, ...] | None, name: str) -> DataFrame:
    """Distinct rows per capture. When rows equal in ``alike`` are known to be
    copies, counting distinct ``alike`` values is the same and cheaper."""
    if alike is None:
        counted = df.distinct().groupBy(*CAPTURE).count()
    elif alike == ():
        counted = df.groupBy(*CAPTURE).count()
    else:
        counted = df.groupBy(*CAPTURE).agg(F.count_distinct(*alike).alias("count"))
    return counted.select(*CAPTURE, F.col("count").alias(name))


def capture_completeness(wait_stats: DataFrame, file_io_stats: DataFrame,
                         query_stats: DataFrame, index_physical_stats: DataFrame) -> DataFrame:
    """Per instance capture, distinct rows of each counter table (0 if none)
    and whether wait, file and statement counters all arrived.

    The four counts are stacked and summed in one aggregation instead of
    three full outer joins."""
    parts = {
        "wait_rows": _rows_per_capture(wait_stats, None, "n"),
        "file_rows": _rows_per_capture(file_io_stats, ("database_id", "file_id"), "n"),
        "query_rows": _rows_per_capture(query_stats, ("plan_handle", "statement_start_offset",
                                                      "statement_end_offset"), "n"),
        "fragmentation_rows": _rows_per_capture(index_physical_stats, (), "n"),
    }
    names = list(parts)
    stacked = reduce(DataFrame.unionByName, [
        df.select(*CAPTURE, *[(F.col("n") if c == name else F.lit(0)).cast("long").alias(c)
                              for c in names])
        for name, df in parts.items()])
    return (stacked.groupBy(*CAPTURE).agg(*[F.sum(c).alias(c) for c in names])
            .withColumn("complete", (F.col("wait_rows") > 0) & (F.col("file_rows") > 0)
                        & (F.col("query_rows") > 0)))


def late_export_audit(tables: dict[str, DataFrame], lateness_seconds: int = 86400) -> DataFrame:
    """Per counter table and instance: rows, rows exported more than
    ``lateness_seconds`` after capture, and the largest delay in seconds."""
    delay = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("exported_at"))
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "instance_id", delay.alias("delay"))
        for name, df in tables.items()])
    return stacked.groupBy("table_name", "instance_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("delay") > lateness_seconds * 1_000_000).alias("late_rows"),
        F.call_function("div", F.max("delay"), F.lit(1_000_000)).alias("max_delay_seconds"))


def duplicate_export_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each set of exactly equal rows that occurs more than once,
    with its number of copies."""
    parts = [df.groupBy(*df.columns).count().filter(F.col("count") > 1)
             .select(F.lit(name).alias("table_name"), "instance_id",
                     F.col("count").alias("copies"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
