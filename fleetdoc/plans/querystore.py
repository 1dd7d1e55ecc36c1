"""Jobs over the recorded queries and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import querystore
from fleetdoc.sources.telemetry import read_relation


def _q(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_relation(spark, tables_dir, "store_queries")


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_relation(spark, tables_dir, "store_plans")


def query_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recorded plan with its query and query text."""
    return querystore.query_plan_history(_q(spark, tables_dir), _p(spark, tables_dir))


def plan_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries whose slowest plan is over twice as slow as their fastest."""
    return querystore.plan_regressions(_q(spark, tables_dir), _p(spark, tables_dir))


def plan_count_per_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans per query with their spread of executions and duration."""
    return querystore.plan_count_per_query(_p(spark, tables_dir))


def forced_plan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forced plans that are not the fastest plan of their query."""
    return querystore.forced_plan_audit(_p(spark, tables_dir))


def orphan_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded plans whose query is no longer in the query store."""
    return querystore.orphan_plans(_p(spark, tables_dir), _q(spark, tables_dir))


def query_hash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query hashes shared by several recorded queries of one database."""
    return querystore.query_hash_groups(_q(spark, tables_dir))
