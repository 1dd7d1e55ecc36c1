"""Typed scans of telemetry exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.sources.schemas import SCHEMAS


# Quotes are doubled; only a line feed ends a row, so all others stay in values.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Stands for empty text while a CSV file is read, as the reader takes "" for NULL.
EMPTY_TEXT = "\x01empty\x01"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class MissingColumnsError(ValueError):
    """An export lacks a column its relation requires."""


def check_columns(columns: Iterable[str], relation: str) -> None:
    """Fail if a declared column of ``relation`` is not among ``columns``."""
    missing = sorted(set(SCHEMAS[relation].names) - set(columns))
    if missing:
        raise MissingColumnsError(f"{relation}: missing columns {missing}")


def conform(df: DataFrame, relation: str) -> DataFrame:
    """Check and cast ``df`` to the declared schema of ``relation``.

    Declared columns come first, in declared order and type; any extra
    columns of the export pass through after them. A missing declared column
    fails the job.
    """
    schema = SCHEMAS[relation]
    check_columns(df.columns, relation)
    declared = {f.name for f in schema.fields}
    typed = [(F.from_json(f.name, f.dataType) if isinstance(f.dataType, T.ArrayType)
              and isinstance(df.schema[f.name].dataType, T.StringType)
              else F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*typed, *extra)


def _without_marker(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f"`{c}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def _json_columns(spark: SparkSession, path: str) -> list[str]:
    """Field names of the first readable record; none for an empty export."""
    names = F.json_object_keys("value").alias("names")
    first = spark.read.text(path).select(names).where("names IS NOT NULL").first()
    return list(first[0]) if first else []


def telemetry_scan(spark: SparkSession, path: str, relation: str, fmt: str = "parquet",
                   multi_line: bool = True, all_fields: bool = True) -> DataFrame:
    """Scan an export of ``relation`` stored at ``path``.

    Parquet is read as stored. The columns of text formats are read as text and
    cast to their declared types: a value that does not fit becomes NULL, and its
    row and the row's other values stay.

    * ``csv``: a header row, comma-separated, values quoted where needed and quotes
      doubled. Nothing between two commas is NULL and a pair of quotes is empty
      text. White space and line breaks inside values stay. Lists are JSON arrays.
      A file whose values may hold line breaks is read by one task; without any,
      ``multi_line=False`` lets several tasks share a file.
    * ``json``: one record a line. Each record has all columns, also those that are
      NULL. For exports that leave NULL fields out, ``all_fields=False`` takes
      columns that no record holds as NULL instead of missing.
    """
    if fmt == "csv":
        reader = spark.read.options(**CSV_FORMAT).option("emptyValue", EMPTY_TEXT)
        return conform(_without_marker(reader.option("multiLine", multi_line).csv(path)), relation)
    if fmt == "json":
        found = _json_columns(spark, path)
        declared = SCHEMAS[relation].names
        if found and all_fields:
            check_columns(found, relation)
        names = [*declared, *(c for c in found if c not in declared)]
        text = T.StructType([T.StructField(c, T.StringType()) for c in names])
        return conform(spark.read.schema(text).json(path), relation)
    return conform(spark.read.format(fmt).load(path), relation)


def write_export(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` as gzipped text files at ``path``, a new folder, so that ``telemetry_scan`` gets every value back."""
    if fmt == "csv":
        lists = {f.name: F.to_json(f.name) for f in df.schema if isinstance(f.dataType, T.ArrayType)}
        df.withColumns(lists).write.options(**CSV_FORMAT, timestampNTZFormat=TIMESTAMP_TEXT, compression="gzip").csv(path)
    elif fmt == "json":
        df.write.options(ignoreNullFields=False, timestampNTZFormat=TIMESTAMP_TEXT, compression="gzip").json(path)
    else:
        raise ValueError("fmt must be 'csv' or 'json'")


def read_relation(spark: SparkSession, tables_dir: str, relation: str) -> DataFrame:
    """Scan ``<tables_dir>/<relation>.parquet``."""
    return telemetry_scan(spark, f"{tables_dir.rstrip('/')}/{relation}.parquet", relation)
