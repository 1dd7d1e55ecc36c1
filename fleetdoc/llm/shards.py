"""Divide rows into shards of a limited size by extendible hashing.

A row's key hash is a string of bits. The directory maps bit prefixes to
shards: a prefix whose rows exceed the limit is split on its next bit, and only
there, until each shard fits. Shards follow the hash, so rows keep their shard
when others are added to shards with room.

The key's 64 bits are followed by 64 bits of the row's position in the input,
so many rows with one key, or repeated rows, are split like any others. Only a
single row larger than the limit makes a shard above it. Null keys hash like a
value of their own; null texts have 0 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdoc.llm.storage import stored

SHARD_BYTES = 16 << 20
# Bits looked at together beyond those that equal shares would need.
_MORE_BITS = 4


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """The shard of each bit prefix, from rows of ``bits`` and ``bytes``.

    Returns tables of ``prefix``, ``shard`` (the bits that decide it) and
    ``shard_bytes``, each with its length of prefix. A row's bits start with
    one prefix of one table. The second and later tables hold what exceeded
    the limit at the prefixes of the one before.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth, top, tables = min(128, (total // limit).bit_length() + _MORE_BITS), 0, []
    while True:
        # Sizes at the longest prefixes give those of all shorter ones.
        fine = sizes.groupBy(F.substring("bits", 1, depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = fine.withColumn("level", F.explode(F.sequence(F.lit(top), F.lit(depth)))).withColumn(
            "shard", F.expr("substring(prefix, 1, level)"))
        whole = levels.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
        fits = whole.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1)).drop("rows")
        leaves = stored(levels.join(fits, "shard", "left").groupBy("prefix").agg(
            F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("level", "shard", "shard_bytes")))
            .alias("leaf")), "shard-directory")
        tables.append((depth, leaves.where("leaf IS NOT NULL").select("prefix", "leaf.shard", "leaf.shard_bytes")))
        large = leaves.where("leaf IS NULL").select("prefix")
        if depth == 128 or large.isEmpty():
            return tables
        sizes = sizes.join(large, F.substring("bits", 1, depth) == F.col("prefix"), "left_semi")
        top, depth = depth + 1, min(128, depth + 8)


def assign_shards(rows: DataFrame, key: str, text: str, limit: int = SHARD_BYTES) -> DataFrame:
    """``rows`` with their ``shard`` and its ``shard_bytes`` (of ``text`` in UTF-8).

    Input columns of those names are replaced. ``rows`` must be a stored table,
    whose row positions are the same each time it is read.
    """
    rows = rows.drop("shard", "shard_bytes")
    bits = "_".join(["bits", *rows.columns])
    rows = rows.withColumn(bits, F.concat(_bits(F.xxhash64(key)), _bits(F.xxhash64(F.monotonically_increasing_id()))))
    sizes = rows.select(F.col(bits).alias("bits"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    found = []
    for turn, (depth, leaves) in enumerate(directory(sizes, limit)):
        names = [f"{name}_{turn}_{bits}" for name in ("prefix", "shard", "size")]
        rows = rows.join(leaves.toDF(*names), F.substring(bits, 1, depth) == F.col(names[0]), "left")
        found.append(names)
    return rows.withColumns({
        "shard": F.concat(F.lit("b"), F.coalesce(*(F.col(x[1]) for x in found))),
        "shard_bytes": F.coalesce(*(F.col(x[2]) for x in found))}).drop(bits, *(x for names in found for x in names))


def write_shards(rows: DataFrame, path: str, key: str, text: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write one folder per shard under the new folder ``path`` and read the table back."""
    placed = assign_shards(rows, key, text, limit)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)
