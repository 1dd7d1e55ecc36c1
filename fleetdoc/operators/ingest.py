"""Loading telemetry exports into stored tables.

``ingest_relation`` types one raw export, sets aside rows that cannot be
placed (a NULL in an identifying column) and loads every distinct good row
once. ``upsert_captures`` merges arriving counter rows into a stored table
so that each capture key is held once, by the latest export.

Stored tables are folders of versions (see ``fleetdoc.sources.tables``):
a write never replaces files in place, so a job stopped part way leaves at
most an uncommitted version that readers ignore, and a rerun continues from
the last committed one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.operators.layout import table_statistics
from fleetdoc.session import run_stamp
from fleetdoc.sources import tables
from fleetdoc.sources.schemas import KEYS
from fleetdoc.sources.telemetry import conform


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def ingest_relation(raw: DataFrame, relation: str, out: str) -> DataFrame:
    """Load one export into ``<out>/<relation>`` and ``<out>/quarantine/<relation>``.

    Returns a one-row summary: relation, rows_read, rows_loaded,
    rows_quarantined, duplicates_dropped. Each export has a folder of its own,
    named by its contents, in both places. A rerun of an export finds its
    folders and gives the same counts; another export adds the rows that no
    earlier one loaded.
    """
    spark = raw.sparkSession
    typed = conform(raw, relation)
    bad = _any_null(KEYS[relation])
    rows_read, digest = typed.agg(
        F.count("*"), F.sum(F.xxhash64(*typed.columns).cast("decimal(38,0)"))).first()
    part = f"export={rows_read}_{int(digest or 0):x}".replace("-", "m")
    loaded_dir = f"{out.rstrip('/')}/{relation}/{part}"
    quarantine_dir = f"{out.rstrip('/')}/quarantine/{relation}/{part}"
    if tables.latest_version(spark, quarantine_dir) is None:
        tables.write_version(typed.filter(bad), quarantine_dir)
    if tables.latest_version(spark, loaded_dir) is None:
        good = typed.filter(~bad).distinct()
        earlier = ingested(spark, relation, out)
        if earlier is not None:
            good = good.subtract(earlier.select(*good.columns))
        tables.write_version(good, loaded_dir)
    loaded = tables.read_latest(spark, loaded_dir).agg(F.count("*").alias("rows_loaded"))
    quarantined = tables.read_latest(spark, quarantine_dir).agg(F.count("*").alias("rows_quarantined"))
    return loaded.join(quarantined).select(
        F.lit(relation).alias("relation"), F.lit(rows_read).cast("long").alias("rows_read"),
        "rows_loaded", "rows_quarantined",
        (F.lit(rows_read) - F.col("rows_loaded") - F.col("rows_quarantined")).cast("long")
        .alias("duplicates_dropped"))


def ingested(spark: SparkSession, relation: str, out: str) -> DataFrame | None:
    """All rows of ``relation`` loaded under ``out``; None before the first load."""
    folder = f"{out.rstrip('/')}/{relation}"
    fs, path = tables.hadoop_fs(spark, folder)
    if not fs.exists(path):
        return None
    versions = [tables.latest_version(spark, st.getPath().toString()) for st in fs.listStatus(path)]
    loaded = [v for v in versions if v is not None]
    return spark.read.parquet(*loaded) if loaded else None


def concurrently(fn: Callable[[str, DataFrame], DataFrame],
                 inputs: dict[str, DataFrame]) -> list[DataFrame]:
    """``fn(name, df)`` for every input, the independent Spark jobs of each
    submitted from their own thread so the cluster runs them side by side."""
    with ThreadPoolExecutor(max_workers=max(1, len(inputs))) as pool:
        return list(pool.map(lambda item: fn(*item), inputs.items()))


def telemetry_ingest(raw: dict[str, DataFrame], out: str) -> DataFrame:
    """Ingest every export in ``raw`` (relation name to DataFrame)."""
    return reduce(DataFrame.unionByName,
                  concurrently(lambda name, df: ingest_relation(df, name, out), raw))


def export_profile(exports: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Column figures of several scanned exports, given by (relation, format).

    Counts are those of ``table_statistics``; the smallest and largest value are
    left out for lists, booleans and doubles, whose text differs between systems.
    """
    parts = []
    for (relation, fmt), df in exports.items():
        plain = [f.name for f in df.schema if not isinstance(f.dataType, (T.ArrayType, T.BooleanType, T.DoubleType))]
        ordered = F.col("column_name").isin(plain)
        parts.append(table_statistics(df).select(
            F.lit(relation).alias("relation"), F.lit(fmt).alias("format"), "column_name", "row_count", "null_count",
            "distinct_count", F.when(ordered, F.col("min_value")).alias("min_value"),
            F.when(ordered, F.col("max_value")).alias("max_value")))
    return reduce(DataFrame.unionByName, parts)


# Natural keys of the counter tables: one stored row per capture key.
CAPTURE_KEYS = {
    "file_io_stats": ("instance_id", "captured_at", "database_id", "file_id"),
    "wait_stats": ("instance_id", "captured_at", "wait_type"),
    "query_stats": ("instance_id", "captured_at", "plan_handle",
                    "statement_start_offset", "statement_end_offset"),
}


def merge_latest(stored: DataFrame | None, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``exported_at``; on a tie a stored
    row stays, and among tied new rows the choice is fixed by the row's
    values. Partitioned by the natural key, which no single key dominates."""
    cols = batch.columns
    rows = batch.select(*cols, F.lit(1).alias("__new"))
    if stored is not None:
        rows = stored.select(*cols, F.lit(0).alias("__new")).unionByName(rows)
    w = Window.partitionBy(*key).orderBy(
        F.desc_nulls_last("exported_at"), "__new",
        *[F.asc_nulls_first(c) for c in cols if c not in key and c != "exported_at"])
    return rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1) \
        .select(*cols)


def batch_bounds(df: DataFrame, batches: int) -> list:
    """``batches`` + 1 boundaries splitting the span of ``exported_at`` into
    equal time ranges; fixed by the data, so a restart sees the same batches."""
    lo, hi = df.agg(F.min("exported_at"), F.max("exported_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * i for i in range(batches)] + [hi]


def batch_number(bounds: list) -> Column:
    """Batch of a row: i for ``exported_at`` in (bound i, bound i+1], the
    first batch also taking the lowest bound."""
    ts = F.col("exported_at")
    last = len(bounds) - 2
    expr = F.lit(last)
    for i in range(last - 1, -1, -1):
        expr = F.when(ts <= bounds[i + 1], F.lit(i)).otherwise(expr)
    return expr


# Stored counter tables are partitioned by the day of the capture, so a
# batch of exports rewrites only the days it holds captures of.
CAPTURE_DAY = "capture_day"


def stored_day_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Current copy of each capture day of the stored table in ``folder``:
    ``capture_day=<date>`` to the folder of its files, from the newest
    committed batch that wrote the day."""
    fs, jpath = tables.hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return {}
    batch_dirs = sorted((st.getPath().getName() for st in fs.listStatus(jpath)
                         if st.isDirectory() and st.getPath().getName().startswith("b=")),
                        key=lambda name: int(name[2:]))
    current: dict[str, str] = {}
    for name in batch_dirs:
        version = tables.latest_version(spark, f"{folder.rstrip('/')}/{name}")
        if version is None:
            continue
        vfs, vpath = tables.hadoop_fs(spark, version)
        for st in vfs.listStatus(vpath):
            part = st.getPath().getName()
            if st.isDirectory() and part.startswith(CAPTURE_DAY + "="):
                current[part] = st.getPath().toString()
    return current


def read_stored(spark: SparkSession, folder: str, schema: T.StructType,
                days: Sequence[dt.date] | None = None) -> DataFrame | None:
    """The stored table (or only the given capture days of it); None if empty."""
    current = stored_day_paths(spark, folder)
    if days is not None:
        current = {d: current[d] for d in (f"{CAPTURE_DAY}={day.isoformat()}" for day in days)
                   if d in current}
    if not current:
        return None
    return spark.read.schema(schema).parquet(*sorted(current.values()))


def upsert_captures(spark: SparkSession, name: str, rows: DataFrame, store: str,
                    batches: int = 4) -> DataFrame:
    """Merge ``rows`` into the stored table ``<store>/<name>`` batch by batch,
    in ``exported_at`` order, and return the stored table.

    Batch i reads back only the capture days it touches, merges them with
    its rows and writes them as a version inside ``b=<i>``, partitioned by
    capture day; days it does not touch keep their earlier copy. Batches are
    numbered after those already stored. Merging rows again changes nothing,
    so a restarted call simply merges all of its rows. The result does not
    depend on the number of batches.
    """
    key = CAPTURE_KEYS[name]
    rows = rows.filter(~_any_null(key))
    schema = rows.schema
    folder = f"{store.rstrip('/')}/{name}"
    bounds = batch_bounds(rows, batches)
    if not bounds:
        return rows.limit(0)
    number = batch_number(bounds)
    # Which capture days each batch touches: one row per (batch, day).
    touched: dict[int, list] = {}
    for r in rows.select(number.alias("b"), F.to_date("captured_at").alias("d")) \
            .distinct().collect():
        touched.setdefault(r.b, []).append(r.d)
    fs, path = tables.hadoop_fs(spark, folder)
    stored_batches = [int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
                      if st.getPath().getName().startswith("b=")] if fs.exists(path) else []
    first = max(stored_batches, default=-1) + 1
    for i in sorted(touched):
        batch_dir = f"{folder}/b={first + i:05d}"
        stored = read_stored(spark, folder, schema, touched[i])
        merged = merge_latest(stored, rows.filter(number == i), key) \
            .withColumn(CAPTURE_DAY, F.to_date("captured_at"))
        path = f"{batch_dir}/{tables.VERSION_PREFIX}{run_stamp()}"
        tables.check_destination(merged, path)
        merged.write.partitionBy(CAPTURE_DAY).parquet(path)
    stored = read_stored(spark, folder, schema)
    return stored if stored is not None else rows.limit(0)


def capture_upsert(spark: SparkSession, counters: dict[str, DataFrame], store: str,
                   batches: int = 4) -> DataFrame:
    """Upsert each counter table; one row per table: table_name,
    stored_rows and max_captured_at."""
    stored = concurrently(lambda name, df: upsert_captures(spark, name, df, store, batches),
                          counters)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("stored_rows"), F.max("captured_at").alias("max_captured_at"))
        .select(F.lit(name).alias("table_name"), "stored_rows", "max_captured_at")
        for name, df in zip(counters, stored)])
