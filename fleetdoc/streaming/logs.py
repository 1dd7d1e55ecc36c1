"""Append-only batch logs: the storage behind the streaming monitors.

A log is a folder with one sub-folder per micro-batch, ``batch=<id>``, each
holding committed attempts ``attempt=<stamp>``. A batch is applied at most
once: if a committed attempt exists, a replayed batch (after a restart) is
skipped. Files are never rewritten or removed, so a stop at any point
leaves at most an uncommitted attempt, which readers ignore.

Output logs carry ``__batch`` and ``__active`` columns; the current table
is the latest row per key, with retracted keys (``__active`` false) left
out.

Every batch is stored in parts, a fixed number of groups of instances, so a
reader that needs only some instances lists every batch but reads only their
parts, and a batch has few files however many instances it covers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.session import run_stamp
from fleetdoc.sources.tables import hadoop_fs


def committed_attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    fs, root = hadoop_fs(spark, folder)
    if not fs.exists(root):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not (b.isDirectory() and name.startswith("batch=")):
            continue
        for a in fs.listStatus(b.getPath()):
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(),
                                                                             "_SUCCESS")):
                found[int(name.split("=", 1)[1])] = a.getPath().toString()
                break
    return found


def batch_done(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return batch_id in committed_attempts(spark, folder)


PARTITION = "instance_id"
# Folder-name column of the parts; ``instance_id`` itself stays in the files.
PART_DIR = "instance_part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
PARTS = 31


def part() -> Column:
    """The part of the log that holds a row."""
    return F.pmod(F.col(PARTITION), F.lit(PARTS))


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the log unless already committed."""
    spark = df.sparkSession
    if batch_done(spark, folder, batch_id):
        return
    _record_schema(spark, folder, df.schema)
    path = f"{folder.rstrip('/')}/batch={batch_id:09d}/attempt={run_stamp()}"
    # Rows of a part meet before they are written, so that it has few files.
    (df.withColumn(PART_DIR, part()).repartition(PART_DIR).write.mode("errorifexists")
     .partitionBy(PART_DIR).parquet(path))


SCHEMA_FILE = "_schema.json"


def _record_schema(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Keep the log's row schema beside its batches, so that a log whose
    batches hold no rows still reads as an empty table of the right shape."""
    fs, path = hadoop_fs(spark, f"{folder.rstrip('/')}/{SCHEMA_FILE}")
    if fs.exists(path):
        return
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(schema.json().encode("utf-8")))
    finally:
        stream.close()


def recorded_schema(spark: SparkSession, folder: str) -> T.StructType | None:
    fs, path = hadoop_fs(spark, f"{folder.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return T.StructType.fromJson(json.loads(text))


def _part_folders(spark: SparkSession, folder: str, parts: Iterable[int | None] | None) -> list[str]:
    wanted = None if parts is None else {f"{PART_DIR}={NULL_PART if i is None else i}" for i in parts}
    jvm = spark.sparkContext._jvm
    fs, _ = hadoop_fs(spark, folder)
    found = []
    for attempt in committed_attempts(spark, folder).values():
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(attempt)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(PART_DIR + "=") and \
                    (wanted is None or name in wanted):
                found.append(st.getPath().toString())
    return found


def _parts_of(instances: Sequence[int | None] | None) -> set[int | None] | None:
    return None if instances is None else {None if i is None else i % PARTS for i in instances}


def log_folders(spark: SparkSession, folder: str,
                instances: Sequence[int | None] | None = None) -> list[str]:
    """Part folders of every committed batch, or only those that may hold the
    given instances."""
    return _part_folders(spark, folder, _parts_of(instances))


def read_parts(spark: SparkSession, folder: str, schema: T.StructType,
               parts: Iterable[int | None] | None) -> DataFrame:
    """All rows of the given parts in the committed batches; of every part if
    ``None``, and empty with ``schema`` if there are none."""
    paths = _part_folders(spark, folder, parts)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_log(spark: SparkSession, folder: str, schema: T.StructType,
             instances: Sequence[int | None] | None = None) -> DataFrame:
    """All committed batches of the log, or only their rows of the given
    instances (read from the parts that hold them); empty with ``schema`` if
    none."""
    rows = read_parts(spark, folder, schema, _parts_of(instances))
    if instances is None:
        return rows
    named = F.col(PARTITION).isin([i for i in instances if i is not None])
    return rows.filter(named | F.col(PARTITION).isNull() if None in instances else named)


def current(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """The latest row per ``key`` of an output log, retracted keys left out."""
    w = Window.partitionBy(*key).orderBy(F.desc("__batch"))
    return (log.withColumn("__rn", F.row_number().over(w))
            .filter((F.col("__rn") == 1) & F.col("__active"))
            .drop("__rn", "__batch", "__active"))


def changes(new: DataFrame, old: DataFrame, key: Sequence[str], batch_id: int) -> DataFrame:
    """Rows to append so that the log's current table for the recomputed
    series equals ``new``: rows that are new or changed, and retractions of
    keys that ``new`` no longer holds. Unchanged rows are not emitted again."""
    cols = new.columns
    fresh = new.exceptAll(old.select(*cols))
    gone = old.select(*cols).join(new.select(*key), list(key), "left_anti")
    return (fresh.withColumn("__active", F.lit(True))
            .unionByName(gone.withColumn("__active", F.lit(False)))
            .withColumn("__batch", F.lit(batch_id).cast("long")))
