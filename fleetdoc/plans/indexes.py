"""Jobs over the index catalog, fragmentation captures and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.operators import indexes
from fleetdoc.sources.tables import write_table
from fleetdoc.sources.telemetry import read_relation
from fleetdoc.session import scratch_path


def _cat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_relation(spark, tables_dir, "index_catalog")


def _ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_relation(spark, tables_dir, "index_physical_stats")


def missing_index_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank the suggested indexes of every instance."""
    return indexes.missing_index_ranking(read_relation(spark, tables_dir, "missing_index_details"),
                                         read_relation(spark, tables_dir, "missing_index_stats"))


def busiest_table(index_catalog: DataFrame) -> str:
    """The table name (case-insensitive) with the most indexes in the fleet,
    ties broken by the lowest name; one summary value for the driver."""
    row = (index_catalog.groupBy(F.lower("table_name").alias("t")).count()
           .orderBy(F.desc("count"), "t").first())
    return row["t"] if row else ""


def table_index_columns(spark: SparkSession, tables_dir: str, table: str | None = None,
                        schema: str | None = None) -> DataFrame:
    """Key and included columns of every index on one table across the fleet
    (by default the table with the most indexes)."""
    cat = _cat(spark, tables_dir)
    return indexes.table_index_columns(cat, table if table is not None else busiest_table(cat),
                                       schema)


def fragmented_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index statistics rows more than 10 percent fragmented, with names."""
    return indexes.fragmented_indexes(_ips(spark, tables_dir), _cat(spark, tables_dir))


def index_maintenance_worklist(spark: SparkSession, tables_dir: str, out: str | None = None,
                               rebuild_pct: float | None = None) -> DataFrame:
    """Write the reorganize/rebuild worklist as a table and return it; no
    command is executed."""
    worklist = indexes.index_maintenance_worklist(_ips(spark, tables_dir),
                                                  _cat(spark, tables_dir),
                                                  rebuild_pct=rebuild_pct)
    path = out or scratch_path(spark, "index_maintenance_worklist")
    return write_table(worklist, path)


def fragmentation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per index, weighted fragmentation movement between captures."""
    return indexes.fragmentation_trend(_ips(spark, tables_dir))


def maintenance_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed index captures and whether the next capture was repaired."""
    return indexes.maintenance_effect(_ips(spark, tables_dir), _cat(spark, tables_dir))


def duplicate_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes of one table with the same keys in the same order."""
    return indexes.duplicate_indexes(_cat(spark, tables_dir))


def redundant_prefix_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexes whose keys are a strict leading prefix of another index."""
    return indexes.redundant_prefix_indexes(_cat(spark, tables_dir))


def missing_index_already_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index suggestions that an existing enabled index already serves."""
    return indexes.missing_index_already_covered(
        read_relation(spark, tables_dir, "missing_index_details"), _cat(spark, tables_dir))


def heap_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables without a clustered index, with their latest heap pages."""
    return indexes.heap_tables(_cat(spark, tables_dir), _ips(spark, tables_dir))


def disabled_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disabled indexes across the fleet."""
    return indexes.disabled_indexes(_cat(spark, tables_dir))


def indexes_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables with more than eight indexes."""
    return indexes.indexes_per_table(_cat(spark, tables_dir))


def fleet_missing_index_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index suggestions recurring across instances."""
    return indexes.fleet_missing_index_patterns(
        read_relation(spark, tables_dir, "missing_index_details"),
        read_relation(spark, tables_dir, "missing_index_stats"))


def index_creation_plan(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the CREATE INDEX worklist as a table and return it; no command is executed."""
    plan = indexes.index_creation_plan(*(read_relation(spark, tables_dir, r) for r in (
        "missing_index_details", "missing_index_stats", "index_catalog")))
    return write_table(plan, out or scratch_path(spark, "index_creation_plan"))
