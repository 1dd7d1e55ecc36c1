"""Upkeep of stored Parquet tables: profile, measure key order, re-sort, compact.

These are the Spark counterparts of index statistics, fragmentation checks,
REORGANIZE, REBUILD and file shrinking. Every rewrite goes to a new
destination; the source stays readable and unchanged.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.session import checkpoint_root
from fleetdoc.sources.tables import check_destination, table_snapshot

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
REBUILD_ABOVE_PCT = 30.0
REORGANIZE_ABOVE_PCT = 10.0
DEFAULT_TARGET_MB = 128
# Rows of a file that one task compares.
BLOCK_ROWS = 1_000_000


def as_text(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, TIMESTAMP_TEXT)
    return col.cast("string")


def distinct_key(col: Column, dtype: T.DataType) -> Column:
    """Text that is equal for two values exactly when grouping takes them as equal."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Grouping takes -0.0 as 0.0 (and every NaN as one value, which the
        # text form already does).
        col = F.when(col == 0, F.lit(0).cast(dtype)).otherwise(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        # Quoted, so that elements stay apart and a null differs from its name.
        return F.when(col.isNotNull(), F.to_json(F.struct(col), {"ignoreNullFields": "false"}))
    return col.cast("string")


def table_statistics(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, and the
    smallest and largest value in the column's own order, as text.

    Counts, minima and maxima come from one aggregation that combines
    map-side. Distinct values are counted from a narrow (column, value)
    unpivot: each task first drops its own repeats, so a value held by a
    third of all rows still reaches the shuffle once per task, and no row is
    copied with all its other columns as a multi-column distinct count
    would.
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"{f.name}__nn"),
                 F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
    agg = df.agg(F.count("*").alias("__rows"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(i).alias("column_index"),
                 F.lit(f.name).alias("column_name"),
                 F.col("__rows").alias("row_count"),
                 (F.col("__rows") - F.col(f"`{f.name}__nn`")).alias("null_count"),
                 as_text(F.col(f"`{f.name}__min`"), f.dataType).alias("min_value"),
                 as_text(F.col(f"`{f.name}__max`"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)])
    figures = agg.select(F.inline(rows))
    values = F.array(*[
        F.struct(F.lit(i).alias("column_index"),
                 distinct_key(F.col(f"`{f.name}`"), f.dataType).alias("value"))
        for i, f in enumerate(fields)])
    distinct = (df.select(F.inline(values)).filter(F.col("value").isNotNull())
                .distinct().groupBy("column_index")
                .agg(F.count("*").alias("distinct_count")))
    # Both sides hold one row per column of the table.
    return (figures.join(F.broadcast(distinct), "column_index", "left")
            .orderBy("column_index")
            .select("column_name", "row_count", "null_count",
                    F.coalesce("distinct_count", F.lit(0).cast("long")).alias("distinct_count"),
                    "min_value", "max_value"))


def _key(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols]) if len(cols) > 1 else F.col(cols[0])


def _key_present(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _overlapping_files(per_file: DataFrame) -> DataFrame:
    """Flag each file whose minimum key is below the greatest maximum of the
    files before it, in (min key, max key) order.

    The file list is range-sorted across tasks. Each sorted partition takes
    its running maximum locally; the greatest maximum of all earlier
    partitions comes from a table with one row per partition, so no task
    ever holds the whole file list.
    """
    spark = per_file.sparkSession
    checkpoint_root(spark)
    ordered = (per_file.orderBy("lo", "hi")
               .withColumn("__part", F.spark_partition_id()).checkpoint())
    in_part = Window.partitionBy("__part").orderBy("lo", "hi").rowsBetween(
        Window.unboundedPreceding, -1)
    part_max = ordered.groupBy("__part").agg(F.max("hi").alias("__part_hi"))
    earlier = part_max.select(
        "__part", F.max("__part_hi").over(
            Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__before"))
    flagged = ordered.join(F.broadcast(earlier), "__part").select(
        "lo", F.max("hi").over(in_part).alias("__local"), "__before")
    prior = F.when(F.col("__local").isNull(), F.col("__before")) \
        .when(F.col("__before").isNull(), F.col("__local")) \
        .otherwise(F.greatest("__local", "__before"))
    return flagged.select((F.col("lo") < prior).alias("over"))


def layout_fragmentation(spark: SparkSession, path: str, key: Sequence[str],
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How far the stored files at ``path`` are from ``key`` order.

    ``disorder_pct``: share of adjacent row pairs within a file, in file order,
    where the key decreases. ``overlap_pct``: with files ordered by (min key,
    max key), share of files after the first whose minimum is below the
    greatest earlier maximum. Rows with a NULL key are left out; a zero
    denominator gives 0. Only the key columns and file metadata are read.

    Files are cut into blocks of ``block_rows`` rows, which tasks compare
    independently. A table of block edges, one row per block, adds the pairs
    that lie on both sides of a cut. The partial figures are stacked as rows
    and summed in one final aggregation.
    """
    key = list(key)
    rows = (spark.read.parquet(path)
            .select(*key, F.col("_metadata.file_path").alias("__file"),
                    F.col("_metadata.row_index").alias("__row")))
    block = F.call_function("div", F.col("__row"), F.lit(block_rows))
    kept = rows.filter(_key_present(key)).select("__file", "__row", block.alias("__block"), _key(key).alias("k"))
    in_block = Window.partitionBy("__file", "__block").orderBy("__row")
    falls = kept.select((F.col("k") < F.lag("k").over(in_block)).alias("fell"))
    blocks = kept.groupBy("__file", "__block").agg(
        F.min_by("k", "__row").alias("first"), F.max_by("k", "__row").alias("last"), F.min("k").alias("lo"), F.max("k").alias("hi"))
    in_file = Window.partitionBy("__file").orderBy("__block")
    edge_falls = blocks.select((F.col("first") < F.lag("last").over(in_file)).alias("fell"))
    per_file = blocks.groupBy("__file").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    figures = ("file_count", "row_count", "pairs", "falls", "keyed_files", "overlapping")

    def part(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(*[values.get(f, F.lit(0)).cast("long").alias(f) for f in figures])

    stacked = reduce(DataFrame.unionByName, [
        part(rows.groupBy("__file").agg(F.count("*").alias("n")),
             file_count=F.lit(1), row_count=F.col("n")),
        part(falls.union(edge_falls), pairs=F.col("fell").isNotNull().cast("long"),
             falls=F.coalesce(F.col("fell"), F.lit(False)).cast("long")),
        part(_overlapping_files(per_file), keyed_files=F.lit(1),
             overlapping=F.col("over").cast("long")),
    ])
    totals = stacked.agg(*[F.sum(f).alias(f) for f in figures])

    def pct(num, den):
        return F.when(den > 0, 100.0 * num / den).otherwise(F.lit(0.0))

    out = totals.select(
        F.coalesce("file_count", F.lit(0)).alias("file_count"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        pct(F.col("falls"), F.col("pairs")).alias("disorder_pct"),
        pct(F.col("overlapping"), F.col("keyed_files") - 1).alias("overlap_pct"))
    return out.withColumn("fragmentation_pct", F.greatest("disorder_pct", "overlap_pct"))


def stored_files(spark: SparkSession, src: str, small: float = math.inf) -> tuple[int, int, int]:
    """Number and bytes of the files of a stored table, and the bytes of those up to ``small`` bytes.

    The files are listed; their contents are not read.
    """
    size = F.col("length")
    row = spark.read.format("binaryFile").load(src).agg(
        F.count("*"), F.sum(size), F.sum(F.when(size <= float(small), size))).first()
    return int(row[0]), int(row[1] or 0), int(row[2] or 0)


def files_for(total_bytes: int, target_mb: float) -> int:
    return max(1, math.ceil(total_bytes / (target_mb * 1024 * 1024)))


def table_reorganize(spark: SparkSession, src: str, dst: str,
                     key: Sequence[str]) -> DataFrame:
    """Cheap repair: sort the rows inside each partition by ``key`` and write
    one file per partition, without a shuffle. Disorder becomes 0; overlap
    between files is not repaired."""
    df = spark.read.parquet(src)
    check_destination(df, dst, (src,))
    df.sortWithinPartitions(*key).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def table_rebuild(spark: SparkSession, src: str, dst: str, key: Sequence[str],
                  num_files: int | None = None, target_mb: float = DEFAULT_TARGET_MB
                  ) -> DataFrame:
    """Full repair: range-partition by ``key`` and sort each range, so files
    are internally sorted and their key ranges do not overlap. Each row's
    source file and position break ties in the range key, so rows of one
    very common key (or many copies of one row) are spread over several
    files instead of one task; such files share only that boundary key. The
    tie-break is fixed by the stored table, so a retried task places every
    row as before. The file count defaults to the table size over
    ``target_mb``. ``src`` is only read."""
    df = spark.read.parquet(src)
    check_destination(df, dst, (src,))
    n = num_files or files_for(stored_files(spark, src)[1], target_mb)
    cols = df.columns
    placed = df.select(*cols, F.xxhash64("_metadata.file_path").alias("__file"),
                       F.col("_metadata.row_index").alias("__row"))
    (placed.repartitionByRange(n, *key, "__file", "__row").sortWithinPartitions(*key)
     .select(*cols).write.mode("errorifexists").parquet(dst))
    return spark.read.parquet(dst)


def table_compact(spark: SparkSession, src: str, dst: str,
                  target_mb: float = DEFAULT_TARGET_MB) -> DataFrame:
    """Rewrite the table into ceil(bytes / target) files, keeping every row.

    Files up to the target size are packed into tasks whole, from their listed sizes, and
    each task writes one file; their rows are not shuffled. Only the rows of larger files are
    dealt anew. Returns one row: files_before, files_after, row_count.
    """
    target = int(target_mb * 1024 * 1024)
    files_before, total, small = stored_files(spark, src, target)
    n = files_for(total, target_mb)
    # A session of its own, so that the packing of files holds for this table only.
    packing = spark.newSession()
    for name, value in (("maxPartitionBytes", target), ("openCostInBytes", 0), ("minPartitionNum", 1)):
        packing.conf.set(f"spark.sql.files.{name}", str(value))
    df = packing.read.parquet(src)
    check_destination(df, dst, (src,))
    whole = files_for(small, target_mb) if small else 0
    if whole == n:
        packed = df.coalesce(n)
    elif whole == 0:
        packed = df.repartition(n)
    else:
        size = F.col("_metadata.file_size")
        packed = df.where(size <= target).coalesce(whole).union(df.where(size > target).repartition(n - whole))
    packed.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst).agg(F.count("*").alias("row_count")).select(
        F.lit(files_before).cast("long").alias("files_before"),
        F.lit(stored_files(spark, dst)[0]).cast("long").alias("files_after"), "row_count")


class ContentMismatchError(RuntimeError):
    """A rewritten table does not hold exactly the source's rows."""


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b``, with the
    difference; empty when the two hold the same multiset. One shuffle
    checks both directions."""
    cols = a.columns
    tagged = (a.select(*cols, F.lit(1).alias("__d"))
              .unionByName(b.select(*cols, F.lit(-1).alias("__d"))))
    return tagged.groupBy(*cols).agg(F.sum("__d").alias("__d")).filter(F.col("__d") != 0)


def table_maintain(spark: SparkSession, src: str, dst: str, key: Sequence[str],
                   backup_base: str, as_of: dt.datetime, name: str = "table") -> DataFrame:
    """Snapshot, repair key order as fragmentation requires, verify, snapshot.

    REBUILD when fragmentation is above 30 percent, else REORGANIZE when
    disorder is above 10 percent (a reorganize cannot repair overlap), else
    NONE and ``dst`` is not written. The repaired copy must hold exactly the
    source's rows, checked both ways; a mismatch stops the job before the
    second snapshot.
    """
    source = spark.read.parquet(src)
    check_destination(source, dst, (src,))
    check_destination(source, backup_base, (src,))
    table_snapshot(source, backup_base, name, "BeforeChange", as_of).collect()
    before = layout_fragmentation(spark, src, key).first()
    if before["fragmentation_pct"] > REBUILD_ABOVE_PCT:
        action = "REBUILD"
        result = table_rebuild(spark, src, dst, key)
    elif before["disorder_pct"] > REORGANIZE_ABOVE_PCT:
        action = "REORGANIZE"
        result = table_reorganize(spark, src, dst, key)
    else:
        action, result = "NONE", None
    final_path = src
    if result is not None:
        if not multiset_difference(source, result).isEmpty():
            raise ContentMismatchError(f"{dst} does not hold exactly the rows of {src}")
        final_path = dst
    after = layout_fragmentation(spark, final_path, key).first()
    table_snapshot(spark.read.parquet(final_path), backup_base, name, "Final", as_of).collect()
    return spark.createDataFrame(
        [(action, int(before["row_count"]), float(before["fragmentation_pct"]),
          float(after["fragmentation_pct"]))],
        "action string, row_count bigint, fragmentation_before double, "
        "fragmentation_after double")
