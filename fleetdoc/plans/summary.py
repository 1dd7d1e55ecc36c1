"""Fleet-wide summary job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import summary
from fleetdoc.sources.telemetry import read_relation


def fleet_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per instance: databases, size, restarts, top wait, slowest
    file write and costliest plan."""
    return summary.fleet_health_summary(
        *[read_relation(spark, tables_dir, r) for r in
          ("server_databases", "master_files", "file_io_stats", "wait_stats", "query_stats")])
