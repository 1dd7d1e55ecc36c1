"""Jobs auditing the telemetry feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import audits
from fleetdoc.sources.telemetry import read_relation


def instance_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server restarts seen in the wait and file counters."""
    return audits.instance_restarts(read_relation(spark, tables_dir, "wait_stats"),
                                    read_relation(spark, tables_dir, "file_io_stats"))


def capture_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture, which counter tables arrived and their distinct rows."""
    return audits.capture_completeness(
        *[read_relation(spark, tables_dir, r) for r in
          ("wait_stats", "file_io_stats", "query_stats", "index_physical_stats")])


def late_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter table and instance, rows exported over a day late."""
    return audits.late_export_audit(
        {r: read_relation(spark, tables_dir, r)
         for r in ("wait_stats", "file_io_stats", "query_stats")})


def duplicate_export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, sets of rows exported more than once."""
    return audits.duplicate_export_audit(
        {r: read_relation(spark, tables_dir, r)
         for r in ("server_databases", "file_io_stats", "wait_stats", "query_stats",
                   "sql_texts")})
