"""Column statistics that grow batch by batch, without reading earlier rows again.

Each batch leaves one stored row with its counts, extremes and a distinct-count sketch for
every column. The statistics of the table are these rows merged. Sketches of 2**14 cells
count distinct values over all batches with a standard error below one percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.operators.layout import as_text, distinct_key
from fleetdoc.sources import tables

SKETCH_BITS = 14


def batch_figures(df: DataFrame) -> DataFrame:
    """One row with the figures of all columns, which can be merged with those of other rows."""
    figures = [F.count("*").alias("rows")]
    for i, field in enumerate(df.schema):
        column = F.col(f"`{field.name}`")
        figures += [F.count(column).alias(f"filled_{i}"), F.min(column).alias(f"min_{i}"), F.max(column).alias(f"max_{i}"),
                    F.hll_sketch_agg(distinct_key(column, field.dataType), SKETCH_BITS).alias(f"sketch_{i}")]
    return df.agg(*figures)


def add_batch(df: DataFrame, store: str) -> bool:
    """Add the figures of a batch of rows to ``store``, a folder; only the batch is read.

    A batch is known by its contents, so one that was stored before changes nothing, also
    after a stop. Returns whether it was new.
    """
    count, digest = df.agg(F.count("*"), F.sum(F.xxhash64(*[f"`{c}`" for c in df.columns]).cast("decimal(38,0)"))).first()
    folder = f"{store.rstrip('/')}/{count}_{int(digest or 0) % (1 << 64):016x}"
    if count == 0 or tables.latest_version(df.sparkSession, folder):
        return False
    tables.write_version(batch_figures(df), folder)
    return True


def merged_statistics(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Statistics over all stored batches of a table with the given schema, one row per column.

    Figures are those of ``table_statistics``, but ``distinct_count`` is an estimate. Without
    any batch, there are no rows.
    """
    columns = "column_name string, row_count bigint, null_count bigint, distinct_count bigint, min_value string, max_value string"
    fs, path = tables.hadoop_fs(spark, store)
    found = [tables.latest_version(spark, x.getPath().toString()) for x in fs.listStatus(path)] if fs.exists(path) else []
    batches = [x for x in found if x]
    if not batches:
        return spark.createDataFrame([], columns)
    merged = spark.read.parquet(*batches).agg(F.sum("rows").alias("rows"), *[
        how(f"{what}_{i}").alias(f"{what}_{i}") for i in range(len(schema))
        for what, how in (("filled", F.sum), ("min", F.min), ("max", F.max), ("sketch", F.hll_union_agg))])
    rows = [F.struct(
        F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"filled_{i}")).alias("null_count"), F.hll_sketch_estimate(f"sketch_{i}").alias("distinct_count"),
        as_text(F.col(f"min_{i}"), field.dataType).alias("min_value"), as_text(F.col(f"max_{i}"), field.dataType).alias("max_value"))
        for i, field in enumerate(schema)]
    return merged.select(F.inline(F.array(*rows)))
