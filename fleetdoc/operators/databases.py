"""Database inventory: names, recovery models, state changes, backup plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DB_KEY = ("instance_id", "database_id")
SYSTEM_DATABASE_MAX_ID = 4  # ids 1-4: master, tempdb, model, msdb
BACKUP_LABELS = ("BeforeChange", "Final")
STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def latest_names(server_databases: DataFrame) -> DataFrame:
    """``(instance_id, database_id, database_name)``: each database's name at
    its latest capture. Rows at one capture of a database are copies, so the
    pick is deterministic; partial aggregation keeps the shuffle small."""
    return (server_databases.groupBy(*DB_KEY)
            .agg(F.max_by("name", "captured_at").alias("database_name")))


def latest_rows(server_databases: DataFrame) -> DataFrame:
    """Each database's row at its own latest capture."""
    cols = [c for c in server_databases.columns if c not in DB_KEY]
    latest = F.max_by(F.struct(*cols), "captured_at").alias("row")
    return server_databases.groupBy(*DB_KEY).agg(latest).select(*DB_KEY, "row.*")


def instance_latest_rows(server_databases: DataFrame) -> DataFrame:
    """The rows of each instance's latest capture, one per database there."""
    last = server_databases.groupBy("instance_id").agg(
        F.max("captured_at").alias("captured_at"))
    return (server_databases.join(last, ["instance_id", "captured_at"], "left_semi")
            .dropDuplicates(["instance_id", "database_id"]))


def online_user(dbs: DataFrame) -> DataFrame:
    """User databases (id above 4) whose state is exactly ONLINE."""
    return dbs.filter((F.col("database_id") > SYSTEM_DATABASE_MAX_ID)
                      & (F.col("state_desc") == "ONLINE"))


def recovery_model_drift(server_databases: DataFrame, target: str = "SIMPLE") -> DataFrame:
    """Online user databases, at their latest capture, whose recovery model is
    known and differs from ``target``."""
    dbs = online_user(latest_rows(server_databases))
    return (dbs.filter(F.col("recovery_model_desc").isNotNull()
                       & (F.col("recovery_model_desc") != target))
            .select(*DB_KEY, F.col("name").alias("database_name"),
                    "recovery_model_desc", F.lit(target).alias("target_model")))


def first_log_files(master_files: DataFrame) -> DataFrame:
    """``(instance_id, database_id, log_file_name)``: the LOG file with the
    lowest file id of each database."""
    return (master_files.filter(F.col("type_desc") == "LOG").groupBy(*DB_KEY)
            .agg(F.min_by("name", "file_id").alias("log_file_name")))


def backup_path(base: str, name_col, label_col, as_of: dt.datetime):
    """``<base><name>_<label>_<yyyy-MM-dd_HH-mm-ss>.bak``; ``base`` carries its
    own trailing separator and the stamp is fixed for the whole run."""
    stamp = as_of.strftime("%Y-%m-%d_%H-%M-%S")
    return F.concat(F.lit(base), name_col, F.lit("_"), label_col,
                    F.lit(f"_{stamp}.bak"))


def recovery_model_change_plan(server_databases: DataFrame, master_files: DataFrame,
                               base: str, as_of: dt.datetime,
                               target: str = "SIMPLE") -> DataFrame:
    """Per online user database at its instance's latest capture: whether its
    recovery model must change, its first log file, and the before and after
    backup paths. Only a plan; nothing is changed."""
    dbs = online_user(instance_latest_rows(server_databases))
    logs = first_log_files(master_files)
    labels = F.explode(F.array(*[F.lit(x) for x in BACKUP_LABELS])).alias("label")
    return (dbs.join(logs, list(DB_KEY), "left")
            .select(*DB_KEY, F.col("name").alias("database_name"), "recovery_model_desc",
                    F.lit(target).alias("target_model"),
                    (F.col("recovery_model_desc").isNotNull()
                     & (F.col("recovery_model_desc") != target)).alias("needs_change"),
                    "log_file_name", labels)
            .withColumn("backup_path",
                        backup_path(base, F.col("database_name"), F.col("label"), as_of)))


STATE_ATTRIBUTES = ("state_desc", "recovery_model_desc", "name")


def database_state_changes(server_databases: DataFrame) -> DataFrame:
    """Per database and capture, each attribute whose value differs from the
    previous capture's (NULL compared as a value)."""
    rows = server_databases.select(*DB_KEY, "captured_at", *STATE_ATTRIBUTES).distinct()
    w = Window.partitionBy(*DB_KEY).orderBy("captured_at")
    with_prev = rows.select(*DB_KEY, "captured_at", *STATE_ATTRIBUTES,
                            F.row_number().over(w).alias("seq"),
                            *[F.lag(a).over(w).alias(f"prev_{a}") for a in STATE_ATTRIBUTES])
    changes = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"prev_{a}").alias("old_value"),
                 F.col(a).alias("new_value"),
                 (~F.col(a).eqNullSafe(F.col(f"prev_{a}"))).alias("changed"))
        for a in STATE_ATTRIBUTES])
    return (with_prev.filter(F.col("seq") > 1)
            .select(*DB_KEY, "captured_at", F.inline(changes))
            .filter(F.col("changed"))
            .select(*DB_KEY, "captured_at", "attribute", "old_value", "new_value"))
