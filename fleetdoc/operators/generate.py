"""Reproducible test-data generators and name drills.

All randomness comes from ``seeded_hash(seed, tag, id)``, so a generator
gives the same rows at any partition count and on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.functions.hashing import seeded_guid, seeded_hash
from fleetdoc.session import checkpoint_root
from fleetdoc.sources.tables import table_load

# The 26 words of the spelling alphabet, lower case, as used for drill names.
SPELLING_ALPHABET = (
    "alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel", "india",
    "juliet", "kilo", "lima", "mike", "november", "oscar", "papa", "quebec", "romeo",
    "sierra", "tango", "uniform", "victor", "whiskey", "xray", "yankee", "zulu",
)

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def synthetic_rows(spark: SparkSession, as_of: dt.datetime, n: int = 10000,
                   seed: int = 42) -> DataFrame:
    """``n`` rows of id (1..n), GUID, integer 0-9999, three letters A-Z and a
    date 0-999 whole days before ``as_of`` (time of day kept)."""
    return spark.range(1, n + 1).select("id", *_random_columns(seed, F.col("id"), F.lit(as_of).cast("timestamp_ntz")))


def _random_columns(seed: int, ident: Column, latest: Column) -> list[Column]:
    letters = [F.char(F.lit(65) + seeded_hash(seed, f"c{i}", ident) % 26) for i in (1, 2, 3)]
    return [
        seeded_guid(seed, "guid", ident).alias("random_guid"),
        (seeded_hash(seed, "int", ident) % 10000).cast("int").alias("random_int"),
        F.concat(*letters).alias("random_string"),
        F.timestamp_add("DAY", -(seeded_hash(seed, "day", ident) % 1000), latest).alias("random_date")]


# Rows that one task generates at a time.
BLOCK_ROWS = 1_000_000


class RowCountError(RuntimeError):
    """A written table does not hold as many rows as were generated."""


def instance_rows(server_databases: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """``n`` rows like those of ``synthetic_rows`` for every instance, each with values of its own.

    Dates lie 0-999 whole days before the instance's latest capture. Each instance's ids
    are cut into blocks that tasks fill independently; values follow from the seed, the
    instance and the id alone.
    """
    latest = server_databases.groupBy("instance_id").agg(F.max("captured_at").alias("latest"))
    blocks = latest.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n).cast("long"), F.lit(BLOCK_ROWS))))
    last = F.least(F.col("first") + BLOCK_ROWS - 1, F.lit(n))
    rows = blocks.repartition("instance_id", "first").select("instance_id", "latest", F.explode(F.sequence("first", last)).alias("id"))
    ident = F.concat_ws(":", "instance_id", "id")
    return rows.select("instance_id", "id", *_random_columns(seed, ident, F.col("latest")))


def fill_test_table(rows: DataFrame, path: str, expected: int) -> DataFrame:
    """Write generated rows as a new table, check how many it holds and return it."""
    table = table_load(rows, path)
    found = row_count(table).first()[0]
    if found != expected:
        raise RowCountError(f"{path} holds {found} rows instead of {expected}")
    return table


def row_count(df: DataFrame) -> DataFrame:
    """The row count as a one-row table."""
    return df.agg(F.count("*").alias("row_count"))


def number_sorted(df: DataFrame, column: str, name: str = "pos") -> DataFrame:
    """Number the rows of ``df`` 0, 1, ... in ascending ``column`` order.

    The rows are range-partitioned and sorted, each partition counts its
    rows, and a partition's numbers start after the rows of all earlier
    partitions. No single task ever holds the whole table; the offsets table
    has one row per partition. The sorted data is checkpointed so that the
    counts and the numbering see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(column)
               .withColumn("__id", F.monotonically_increasing_id())
               .checkpoint())
    part = F.shiftright("__id", _LOCAL_BITS)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    offsets = counts.selectExpr(
        "__part", "sum(__n) over (order by __part) - __n as __offset")
    local = F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(name, F.col("__offset") + local)
            .drop("__id", "__part", "__offset"))


def random_draws(pool: DataFrame, column: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement from ``pool[column]``.

    Draw i (1..n) takes position ``h('draw', i) % pool size`` of the pool
    sorted ascending, counted from 0. An empty pool gives no rows.
    """
    spark = pool.sparkSession
    numbered = number_sorted(pool.select(F.col(column).alias("name")), "name")
    size = numbered.count()
    if size == 0:
        return numbered.select(F.lit(0).cast("long").alias("draw_no"), "name").limit(0)
    draws = (spark.range(1, n + 1).withColumnRenamed("id", "draw_no")
             .select("draw_no", (seeded_hash(seed, "draw", F.col("draw_no")) % size)
                     .alias("pos")))
    return draws.join(numbered, "pos").select("draw_no", "name")


def classify_new_names(draws: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark each draw ``created`` when it is the first draw of a name that
    does not exist yet (compared case-insensitively), else ``skipped``.
    Skipped draws are not retried."""
    names = existing.select(F.lower("name").alias("key")).distinct() \
        .withColumn("exists", F.lit(True))
    keyed = draws.withColumn("key", F.lower("name"))
    first = keyed.groupBy("key").agg(F.min("draw_no").alias("first_draw"))
    return (keyed.join(first, "key").join(names, "key", "left")
            .select("draw_no", "name",
                    F.when((F.col("draw_no") == F.col("first_draw"))
                           & F.col("exists").isNull(), "created")
                    .otherwise("skipped").alias("status")))
