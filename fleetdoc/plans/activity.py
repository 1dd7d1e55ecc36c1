"""Jobs that bring the wait, file and statement counters together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import activity
from fleetdoc.sources.telemetry import read_relation


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait, I/O and CPU per instance and calendar day."""
    return activity.daily_activity(*(read_relation(spark, tables_dir, r) for r in ("wait_stats", "file_io_stats", "query_stats")))


def bottleneck_culprits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file or statement most likely behind each diagnosed wait."""
    return activity.bottleneck_culprits(*(read_relation(spark, tables_dir, r) for r in (
        "wait_stats", "file_io_stats", "master_files", "query_stats")))
