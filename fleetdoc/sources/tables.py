"""Writers for tables stored as Parquet folders.

Writers never delete: a destination must be new (or, for ``append``, an
existing table of the same shape). A copy that replaces an earlier one takes its
path, and the earlier one moves aside. Stores that grow by versions keep them side
by side; their readers take the newest committed one.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.session import run_stamp

VERSION_PREFIX = "v="


class UnsafeDestinationError(ValueError):
    """The destination equals, contains or lies inside a source of the data."""


def _norm(path: str) -> str:
    parsed = urlparse(path)
    p = parsed.path if parsed.scheme in ("", "file") else parsed.scheme + "://" + \
        parsed.netloc + parsed.path
    return posixpath.normpath(p)


def check_destination(df: DataFrame, dst: str, roots: tuple[str, ...] = ()) -> None:
    """Refuse to write where the input is read from: rewriting a folder that
    is being read deletes the rows before they are read.

    The destination may not equal, contain or lie inside any folder holding
    an input file of ``df``, nor any of the source ``roots``.
    """
    target = _norm(dst)
    folders = {posixpath.dirname(_norm(f)) for f in df.inputFiles()}
    # A partitioned table starts above the folders of its partition columns.
    columns = set(df.columns)
    while nested := {f for f in folders if posixpath.basename(f).partition("=")[::2] != (posixpath.basename(f), "")
                     and posixpath.basename(f).partition("=")[0] in columns}:
        folders = (folders - nested) | {posixpath.dirname(f) for f in nested}
    folders |= {_norm(r) for r in roots}
    for src in folders:
        if target == src or src.startswith(target + "/") or target.startswith(src + "/"):
            raise UnsafeDestinationError(f"destination {dst} overlaps source {src}")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return fs.exists(jpath)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    check_destination(df, path)
    df.write.mode(mode).option("compression", compression).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_load(df: DataFrame, path: str, mode: str = "create") -> DataFrame:
    """Create a typed table from ``df`` (failing if one exists at ``path``) or
    append ``df`` to it; returns the table's whole contents read back."""
    if mode not in ("create", "append"):
        raise ValueError("mode must be 'create' or 'append'")
    return write_table(df, path, "errorifexists" if mode == "create" else "append")


def write_version(df: DataFrame, folder: str, compression: str = "snappy") -> str:
    """Write ``df`` as a new version inside ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/{VERSION_PREFIX}{run_stamp()}"
    write_table(df, path, compression=compression)
    return path


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed version inside ``folder``, if any."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return None
    committed = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                committed.append(status.getPath().toString())
    return max(committed) if committed else None


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no committed version in {folder}")
    return spark.read.parquet(path)


def snapshot_stamp(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d_%H-%M-%S")


def snapshot_name(name: str, label: str, as_of: dt.datetime) -> str:
    """``<name>_<label>_<yyyy-MM-dd_HH-mm-ss>``."""
    return f"{name}_{label}_{snapshot_stamp(as_of)}"


def _rename(fs, source, target) -> None:
    fs.mkdirs(target.getParent())
    # An existing target would take the source in as a subfolder.
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def _beside(path: str, kind: str) -> str:
    """A folder for copies of ``path`` that plain readers of its parent ignore."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{kind}/{name}"


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Put the newest whole copy at ``path`` if a stop between two renames left none there."""
    waiting = latest_version(spark, _beside(path, "incoming"))
    if waiting is not None and not path_exists(spark, path):
        fs, target = hadoop_fs(spark, path)
        _rename(fs, hadoop_fs(spark, waiting)[1], target)


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Move the folder ``written`` to ``path``; what was there moves to ``_replaced`` beside it."""
    fs, target = hadoop_fs(spark, path)
    if fs.exists(target):
        _rename(fs, target, hadoop_fs(spark, f"{_beside(path, 'replaced')}/{run_stamp()}")[1])
    _rename(fs, hadoop_fs(spark, written)[1], target)


def _children(fs, folder) -> list[str]:
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def put_all_in_place(spark: SparkSession, written: dict[str, str], base: str) -> None:
    """Move many folders to ``<base>/<name>``, given by name, as ``put_in_place`` does with one."""
    fs, root = hadoop_fs(spark, base)
    path, earlier = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, set(_children(fs, root))

    def put(name: str) -> None:
        target = f"{base.rstrip('/')}/{name}"
        if name in earlier:
            put_in_place(spark, written[name], target)
        elif not fs.rename(path(written[name]), path(target)):
            raise OSError(f"cannot rename {written[name]} to {target}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(put, written))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """The values of ``column`` that a table partitioned by it first has folders for."""
    fs, jpath = hadoop_fs(spark, folder)
    return [name.partition("=")[2] for name in _children(fs, jpath) if name.startswith(f"{column}=")]


def replace_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Make ``path`` hold exactly ``df`` and return the table read back.

    The rows are first written to a folder beside it. Only when they are complete does that
    folder take the place of an earlier copy, which moves to ``_replaced`` beside it and is not
    deleted. Until then ``path`` reads as before. A stop between the two renames is mended
    by the next call, or by ``finish_replacing``.
    """
    spark = df.sparkSession
    finish_replacing(spark, path)
    check_destination(df, path)
    put_in_place(spark, write_version(df, _beside(path, "incoming"), compression), path)
    return spark.read.parquet(path)


def table_snapshot(df: DataFrame, base: str, name: str, label: str,
                   as_of: dt.datetime) -> DataFrame:
    """Full zstd-compressed copy of ``df`` at ``<base>/<snapshot name>``, in place of an earlier one.

    Returns one row: ``snapshot_name`` and the ``row_count`` of the copy.
    """
    snap = snapshot_name(name, label, as_of)
    copy = replace_table(df, f"{base.rstrip('/')}/{snap}", compression="zstd")
    return copy.agg(F.count("*").alias("row_count")).select(
        F.lit(snap).alias("snapshot_name"), "row_count")
