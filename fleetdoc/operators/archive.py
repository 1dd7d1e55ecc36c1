"""Backups of the fleet's databases: one compressed copy per database, compared before it counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.operators.databases import DB_KEY, latest_rows, online_user
from fleetdoc.operators.layout import ContentMismatchError, multiset_difference
from fleetdoc.session import checkpoint_root, run_stamp
from fleetdoc.sources import tables

# Relations with rows of a single database, and their column with its id.
DATABASE_COLUMN = {"server_databases": "database_id", "master_files": "database_id", "file_io_stats": "database_id",
                   "store_queries": "database_id", "store_plans": "database_id", "index_catalog": "database_id",
                   "index_physical_stats": "database_id", "missing_index_details": "database_id", "sql_texts": "dbid"}


def copy_name(instance: Column, database: Column, as_of: dt.datetime) -> Column:
    """Names go by ids, as database names may be equal or hold path separators."""
    return F.concat(F.lit("instance_"), instance.cast("string"), F.lit("_database_"), database.cast("string"),
                    F.lit("_" + tables.snapshot_stamp(as_of)))


def read_copy(spark: SparkSession, base: str, name: str, relation: str, schema: T.StructType) -> DataFrame:
    """The rows of one relation in one database's copy; none if the copy has nothing about it."""
    path = f"{base.rstrip('/')}/{name}"
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([T.StructField(relation, schema)])).parquet(path).where(
        F.col(relation).isNotNull()).select(f"{relation}.*")


def _rows_by_copy(relations: dict[str, DataFrame], databases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows of every database in all relations, each in the column named after its relation."""
    parts = []
    for relation, ident in DATABASE_COLUMN.items():
        df = relations[relation]
        wanted = databases.select("instance_id", F.col("database_id").alias(ident))
        parts.append(df.join(wanted, ["instance_id", ident], "left_semi").select(
            copy_name(F.col("instance_id"), F.col(ident), as_of).alias("copy_name"),
            *[F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(r) if r == relation else F.lit(None).cast(relations[r].schema).alias(r)
              for r in DATABASE_COLUMN]))
    return reduce(DataFrame.union, parts)


def database_archive(relations: dict[str, DataFrame], base: str, as_of: dt.datetime) -> DataFrame:
    """Copy every online user database to ``<base>/<copy_name>``.

    A copy holds all rows of the database in the relations of ``DATABASE_COLUMN``, as a rule in one
    file with a column per relation; ``read_copy`` gives them back. All copies are
    written beside their place by one job, read back and compared with the
    source row by row; a difference stops the job and leaves earlier copies as they were.
    Then each takes its place, and an earlier copy of the same name moves to ``_replaced``.

    Returns a row per database and relation with the number of rows read back.
    """
    spark = relations["server_databases"].sparkSession
    base = base.rstrip("/")
    for df in relations.values():
        tables.check_destination(df, base)
    checkpoint_root(spark)
    databases = online_user(latest_rows(relations["server_databases"])).select(
        *DB_KEY, F.col("name").alias("database_name")).checkpoint()
    incoming = f"{base}/_incoming/{run_stamp()}"
    rows = _rows_by_copy(relations, databases, as_of)
    # Rows of a small database meet in one file, and those of a large one are split over several.
    # Tasks move their files themselves, as there are many; the comparison finds what a failed one may leave.
    (rows.hint("rebalance", F.col("copy_name")).write.option("compression", "zstd")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("copy_name").parquet(incoming))
    stored = spark.read.schema(T.StructType([*rows.drop("copy_name").schema, T.StructField("copy_name", T.StringType())])).parquet(incoming)
    if not multiset_difference(rows, stored).isEmpty():
        raise ContentMismatchError(f"{incoming} does not hold exactly the rows of the databases")
    held = stored.groupBy("copy_name").agg(*[F.count(r).alias(r) for r in DATABASE_COLUMN])
    counts = F.explode(F.array(*[F.struct(F.lit(r).alias("relation"), F.coalesce(r, F.lit(0)).alias("row_count")) for r in DATABASE_COLUMN]))
    result = (databases.withColumn("copy_name", copy_name(*map(F.col, DB_KEY), as_of)).join(held, "copy_name", "left")
              .select(*DB_KEY, "database_name", "copy_name", counts.alias("held"))
              .select(*DB_KEY, "database_name", "held.relation", "held.row_count", "copy_name").checkpoint())
    written = {name: f"{incoming}/copy_name={name}" for name in tables.partition_values(spark, incoming, "copy_name")}
    tables.put_all_in_place(spark, written, base)
    return result
