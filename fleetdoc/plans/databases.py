"""Jobs over the database inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.operators import archive, databases, generate
from fleetdoc.session import scratch_path
from fleetdoc.sources.tables import write_table
from fleetdoc.sources.telemetry import read_relation

DEFAULT_BACKUP_BASE = "/backups/"


def latest_capture_time(server_databases: DataFrame) -> dt.datetime:
    """The fleet's latest inventory capture, whole seconds: the default
    as-of time of plans built from the inventory."""
    ts = server_databases.agg(F.max("captured_at")).first()[0]
    return (ts or dt.datetime(1970, 1, 1)).replace(microsecond=0)


def recovery_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online user databases whose recovery model is not SIMPLE."""
    return databases.recovery_model_drift(read_relation(spark, tables_dir, "server_databases"))


def recovery_model_change_plan(spark: SparkSession, tables_dir: str,
                               base: str = DEFAULT_BACKUP_BASE,
                               as_of: dt.datetime | None = None,
                               out: str | None = None) -> DataFrame:
    """Per online user database: recovery-model drift from SIMPLE, first log
    file and backup paths. Written as a table; no model is changed."""
    sdb = read_relation(spark, tables_dir, "server_databases")
    stamp = as_of or latest_capture_time(sdb)
    plan = databases.recovery_model_change_plan(
        sdb, read_relation(spark, tables_dir, "master_files"), base, stamp)
    return write_table(plan, out or scratch_path(spark, "recovery_model_change_plan"))


def database_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of state, recovery model or name between captures."""
    return databases.database_state_changes(read_relation(spark, tables_dir, "server_databases"))


def random_database_drill(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42,
                          instance_id: int | None = None) -> DataFrame:
    """Draw ``n`` names from the spelling-alphabet pool and mark each as
    created or skipped against the database names of one instance (by
    default the lowest instance id)."""
    sdb = read_relation(spark, tables_dir, "server_databases")
    if instance_id is None:
        instance_id = sdb.agg(F.min("instance_id")).first()[0]
    existing = sdb.filter(F.col("instance_id") == F.lit(instance_id)).select("name")
    pool = spark.createDataFrame([(w,) for w in generate.SPELLING_ALPHABET], "word string")
    draws = generate.random_draws(pool, "word", n, seed)
    return generate.classify_new_names(draws, existing)


def synthetic_rows(spark: SparkSession, tables_dir: str, path: str | None = None, n: int = 10000, seed: int = 42) -> DataFrame:
    """A new test table with ``n`` reproducible random rows for every instance."""
    inventory = read_relation(spark, tables_dir, "server_databases")
    instances = inventory.select("instance_id").distinct().count()
    return generate.fill_test_table(generate.instance_rows(inventory, n, seed), path or scratch_path(spark, "synthetic_rows"),
                                    instances * n)


def database_archive(spark: SparkSession, tables_dir: str, base: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """A compressed copy of every online user database, compared with the exports."""
    relations = {r: read_relation(spark, tables_dir, r) for r in archive.DATABASE_COLUMN}
    return archive.database_archive(relations, base or scratch_path(spark, "database_archive"),
                                    as_of or latest_capture_time(relations["server_databases"]))
