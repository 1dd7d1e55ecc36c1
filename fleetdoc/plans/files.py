"""Jobs over the file catalog and file I/O counters.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet export per telemetry relation, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import deltas, files
from fleetdoc.sources.telemetry import read_relation


def disk_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean read/write stall per database file at each capture, slowest writes first."""
    return files.disk_latency_report(read_relation(spark, tables_dir, "file_io_stats"),
                                     read_relation(spark, tables_dir, "master_files"),
                                     read_relation(spark, tables_dir, "server_databases"))


def file_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every database file in MB and GB from its page count."""
    return files.file_size_report(read_relation(spark, tables_dir, "master_files"),
                                  read_relation(spark, tables_dir, "server_databases"))


def file_io_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, writes, bytes and stalls per file per interval, with latencies."""
    return deltas.file_io_deltas(read_relation(spark, tables_dir, "file_io_stats"))


def slow_file_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File intervals with mean read or write latency above 20 ms."""
    return files.slow_file_intervals(read_relation(spark, tables_dir, "file_io_stats"),
                                     read_relation(spark, tables_dir, "master_files"))


def fleet_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 interval latency per file type and measure."""
    return files.fleet_latency_quantiles(read_relation(spark, tables_dir, "file_io_stats"),
                                         read_relation(spark, tables_dir, "master_files"))


def database_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data and log MB by database, by instance and over the fleet."""
    return files.database_size_rollup(read_relation(spark, tables_dir, "master_files"),
                                      read_relation(spark, tables_dir, "server_databases"))


def file_growth_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares growth rate of on-disk size per database file."""
    return files.file_growth_trend(read_relation(spark, tables_dir, "file_io_stats"))


def days_until_file_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files expected to reach their maximum size within 90 days."""
    return files.days_until_file_full(read_relation(spark, tables_dir, "file_io_stats"),
                                      read_relation(spark, tables_dir, "master_files"))


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases with no log file or more than one."""
    return files.log_file_audit(read_relation(spark, tables_dir, "server_databases"),
                                read_relation(spark, tables_dir, "master_files"))


def autogrowth_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with risky growth settings."""
    return files.autogrowth_risk(read_relation(spark, tables_dir, "master_files"))


def orphan_file_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I/O rows of uncatalogued files and catalog files of unknown databases."""
    return files.orphan_file_io(read_relation(spark, tables_dir, "file_io_stats"),
                                read_relation(spark, tables_dir, "master_files"),
                                read_relation(spark, tables_dir, "server_databases"))


def folder_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File latency by the folder that holds the files, to find a slow disk or mount."""
    return files.folder_latency(read_relation(spark, tables_dir, "file_io_stats"),
                                read_relation(spark, tables_dir, "master_files"))


def recovery_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log size and write latency before and after each change of a recovery model."""
    return files.recovery_change_effect(*[read_relation(spark, tables_dir, r)
                                          for r in ("server_databases", "master_files", "file_io_stats")])
