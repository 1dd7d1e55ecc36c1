"""Database file reports: latency, sizes, growth, settings and orphans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdoc.operators.databases import DB_KEY, latest_names
from fleetdoc.operators.deltas import file_io_deltas, safe_div

FILE_KEY = ("instance_id", "database_id", "file_id")
PAGES_PER_MB = 128
PAGES_PER_GB = 131072
PAGE_BYTES = 8192


def disk_latency_report(file_io_stats: DataFrame, master_files: DataFrame,
                        server_databases: DataFrame) -> DataFrame:
    """Mean read and write stall per file at each capture, slowest writes first.

    Rows for files missing from the file catalog are dropped; an unknown
    database keeps its rows with a NULL name. Repeated export rows are kept.
    """
    files = master_files.select(*FILE_KEY, "physical_name")
    names = latest_names(server_databases)
    return (file_io_stats.join(files, list(FILE_KEY))
            .join(names, list(DB_KEY), "left")
            .select("instance_id", "captured_at", "database_name", "database_id", "file_id",
                    "num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms",
                    safe_div(F.col("io_stall_read_ms"), F.col("num_of_reads"))
                    .alias("avg_read_latency_ms"),
                    safe_div(F.col("io_stall_write_ms"), F.col("num_of_writes"))
                    .alias("avg_write_latency_ms"),
                    "physical_name")
            .orderBy("instance_id", "captured_at", F.desc_nulls_last("avg_write_latency_ms")))


def pages_to_units(pages, pages_per_unit: int, precision: int = 10):
    """Pages as a decimal number of MB or GB, rounded half up to 2 places
    straight from the page count (never from an already rounded value)."""
    hundredths = F.call_function("div", pages.cast("long") * 100 + pages_per_unit // 2,
                                 F.lit(pages_per_unit))
    return (hundredths.cast(f"decimal({precision + 2},0)") / 100).cast(
        f"decimal({precision},2)")


def file_size_report(master_files: DataFrame, server_databases: DataFrame) -> DataFrame:
    """Size of every file of a known database in MB and GB from its pages."""
    names = latest_names(server_databases)
    return (master_files.join(names, list(DB_KEY))
            .select("instance_id", "database_id", "database_name",
                    F.col("name").alias("logical_name"), "physical_name", "type_desc",
                    pages_to_units(F.col("size"), PAGES_PER_MB).alias("size_mb"),
                    pages_to_units(F.col("size"), PAGES_PER_GB).alias("size_gb"))
            .orderBy("instance_id", "database_name", "type_desc"))


def file_catalog_lookup(master_files: DataFrame) -> DataFrame:
    return master_files.select(*FILE_KEY, "physical_name", "type_desc")


def slow_file_intervals(file_io_stats: DataFrame, master_files: DataFrame,
                        read_ms: int = 20, write_ms: int = 20) -> DataFrame:
    """File intervals whose mean read or write latency exceeds a threshold."""
    d = file_io_deltas(file_io_stats).filter(
        (F.col("read_latency_ms") > read_ms) | (F.col("write_latency_ms") > write_ms))
    return (d.join(file_catalog_lookup(master_files), list(FILE_KEY), "left")
            .select(*FILE_KEY, "interval_end", "read_latency_ms", "write_latency_ms",
                    "physical_name", "type_desc"))


def fleet_latency_quantiles(file_io_stats: DataFrame, master_files: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of interval latency per file
    type and measure. Each quantile's rank is within ``1/accuracy`` of n of
    the exact rank; n is exact. One pass, partial aggregation per map task."""
    d = file_io_deltas(file_io_stats).join(
        master_files.select(*FILE_KEY, "type_desc"), list(FILE_KEY), "left")
    values = d.select(
        F.coalesce("type_desc", F.lit("UNKNOWN")).alias("type_desc"),
        F.inline(F.array(
            F.struct(F.lit("read").alias("measure"), F.col("read_latency_ms").alias("ms")),
            F.struct(F.lit("write").alias("measure"), F.col("write_latency_ms").alias("ms")))))
    q = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return (values.filter(F.col("ms").isNotNull()).groupBy("type_desc", "measure")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("type_desc", "measure", "n",
                    *[F.col("q")[i].cast("long").alias(name)
                      for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))]))


def folder_latency(file_io_stats: DataFrame, master_files: DataFrame) -> DataFrame:
    """Reads, writes and mean latencies over the whole span by the folder that holds the files.

    A folder is the path up to its last slash of either kind, empty without one;
    folders inside it count for themselves. Files that the catalog does not list are
    left out. Intervals are summed per file before the catalog is joined.
    """
    totals = ("reads", "writes", "read_stall_ms", "write_stall_ms")
    per_file = file_io_deltas(file_io_stats).groupBy(*FILE_KEY).agg(*[F.sum(c).alias(c) for c in totals])
    folders = master_files.select(*FILE_KEY, F.regexp_extract("physical_name", r"(?s)^(.*[/\\])?", 0).alias("folder"))
    summed = per_file.join(folders, list(FILE_KEY)).groupBy("instance_id", "folder").agg(
        F.count("*").alias("files"), *[F.sum(c).alias(c) for c in totals]).select(
        "*", safe_div(F.col("read_stall_ms"), F.col("reads")).alias("read_latency_ms"),
        safe_div(F.col("write_stall_ms"), F.col("writes")).alias("write_latency_ms"))
    slowest = Window.partitionBy("instance_id").orderBy(F.desc_nulls_last("write_latency_ms"), "folder")
    return summed.withColumn("write_rank", F.row_number().over(slowest))


def database_size_rollup(master_files: DataFrame, server_databases: DataFrame) -> DataFrame:
    """Allocated MB, split into data (ROWS) and log files, at database,
    instance and fleet level. Pages are summed exactly and converted once."""
    pages = F.col("size").cast("long")
    agg = (master_files.rollup("instance_id", "database_id")
           .agg(F.count("*").alias("files"),
                F.sum(F.when(F.col("type_desc") == "ROWS", pages).otherwise(0)).alias("dp"),
                F.sum(F.when(F.col("type_desc") == "LOG", pages).otherwise(0)).alias("lp")))
    names = latest_names(server_databases)
    return (agg.join(names, list(DB_KEY), "left")
            .select("instance_id", "database_id", "database_name", "files",
                    pages_to_units(F.col("dp"), PAGES_PER_MB, 20).alias("data_mb"),
                    pages_to_units(F.col("lp"), PAGES_PER_MB, 20).alias("log_mb")))


TREND_EPOCH = dt.datetime(2026, 10, 1)


def _days_since(ts_col, epoch: dt.datetime):
    micros = F.timestamp_diff("MICROSECOND", F.lit(epoch).cast("timestamp_ntz"), ts_col)
    return micros / 86_400_000_000.0


def file_growth_trend(file_io_stats: DataFrame, min_captures: int = 3,
                      epoch: dt.datetime = TREND_EPOCH) -> DataFrame:
    """Least-squares growth of on-disk size per file over the captured span.

    x is days since ``epoch``; ``r2`` is NULL when the size never changes.
    Rows at one capture of a file are copies, so distinct (file, capture)
    pairs are the distinct rows. Copies are dropped map-side before any
    shuffle, and the fit's sums combine map-side too, so neither a file with
    many captures nor a heavily repeated export lands whole in one task.
    """
    pts = (file_io_stats.select(*FILE_KEY, "captured_at", "size_on_disk_bytes")
           .dropDuplicates([*FILE_KEY, "captured_at"])
           .select(*FILE_KEY, _days_since(F.col("captured_at"), epoch).alias("x"),
                   F.col("size_on_disk_bytes").cast("double").alias("y")))
    fit = pts.groupBy(*FILE_KEY).agg(
        F.count("*").alias("captures"),
        F.regr_slope("y", "x").alias("bytes_per_day"),
        F.regr_intercept("y", "x").alias("intercept_bytes"),
        F.regr_r2("y", "x").alias("r2_raw"),
        F.var_pop("y").alias("var_y"))
    return (fit.filter(F.col("captures") >= min_captures)
            .select(*FILE_KEY, "captures", "bytes_per_day", "intercept_bytes",
                    F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2")))


def days_until_file_full(file_io_stats: DataFrame, master_files: DataFrame,
                         horizon_days: float = 90) -> DataFrame:
    """Files whose growth trend reaches their maximum size within a horizon."""
    trend = file_growth_trend(file_io_stats).filter(F.col("bytes_per_day") > 0)
    latest = (file_io_stats.groupBy(*FILE_KEY)
              .agg(F.max_by("size_on_disk_bytes", "captured_at").alias("latest_bytes")))
    limited = master_files.filter(F.col("max_size") != -1).select(
        *FILE_KEY, "physical_name",
        (F.col("max_size").cast("long") * PAGE_BYTES).alias("max_bytes"))
    return (trend.join(limited, list(FILE_KEY)).join(latest, list(FILE_KEY))
            .select(*FILE_KEY, "physical_name", "max_bytes", "latest_bytes", "bytes_per_day",
                    ((F.col("max_bytes") - F.col("latest_bytes")) / F.col("bytes_per_day"))
                    .alias("days_left"))
            .filter(F.col("days_left") <= horizon_days))


def log_file_audit(server_databases: DataFrame, master_files: DataFrame) -> DataFrame:
    """Known databases with no log file or more than one."""
    logs = (master_files.filter(F.col("type_desc") == "LOG").groupBy(*DB_KEY)
            .agg(F.count("*").alias("log_files")))
    dbs = latest_names(server_databases)
    return (dbs.join(logs, list(DB_KEY), "left")
            .select(*DB_KEY, "database_name",
                    F.coalesce("log_files", F.lit(0)).cast("long").alias("log_files"))
            .filter((F.col("log_files") == 0) | (F.col("log_files") > 1))
            .withColumn("finding", F.when(F.col("log_files") == 0, "NO_LOG")
                        .otherwise("MULTIPLE_LOGS")))


LARGE_FILE_PAGES = 131072  # 1 GB
TINY_GROWTH_PAGES = 127


def autogrowth_risk(master_files: DataFrame) -> DataFrame:
    """Files whose growth settings are known to cause trouble; the first
    finding that applies: percent growth on a file over 1 GB, a fixed growth
    of 1 to 127 pages, or no growth at all."""
    finding = (F.when(F.col("is_percent_growth") & (F.col("size") > LARGE_FILE_PAGES),
                      "PERCENT_GROWTH")
               .when(~F.col("is_percent_growth")
                     & F.col("growth").between(1, TINY_GROWTH_PAGES), "TINY_GROWTH")
               .when(F.col("growth") == 0, "NO_GROWTH"))
    return (master_files.select(*FILE_KEY, "name", "size", "growth", "is_percent_growth",
                                finding.alias("finding"))
            .filter(F.col("finding").isNotNull()))


def orphan_file_io(file_io_stats: DataFrame, master_files: DataFrame,
                   server_databases: DataFrame) -> DataFrame:
    """I/O counters of files the catalog does not list, and catalog files of
    databases the inventory does not know."""
    unknown_files = (file_io_stats.join(master_files.select(*FILE_KEY), list(FILE_KEY),
                                        "left_anti")
                     .groupBy(*FILE_KEY)
                     .agg(F.count_distinct("captured_at").alias("captures"))
                     .select(F.lit("UNKNOWN_FILE").alias("kind"), *FILE_KEY, "captures"))
    unknown_dbs = (master_files.join(server_databases.select(*DB_KEY), list(DB_KEY),
                                     "left_anti")
                   .select(F.lit("UNKNOWN_DATABASE").alias("kind"), *FILE_KEY,
                           F.lit(None).cast("long").alias("captures")))
    return unknown_files.unionByName(unknown_dbs)


def _model_periods(server_databases: DataFrame) -> DataFrame:
    """Per database, its periods under one recovery model, where it had more than one.

    ``first_at`` and ``last_at`` are the captures at the period's ends; ``since`` and ``until`` are
    the same, but open before the first and after the last period.
    """
    captures = server_databases.where("recovery_model_desc IS NOT NULL").groupBy(*DB_KEY, "captured_at").agg(
        F.min("recovery_model_desc").alias("model"))
    in_order = Window.partitionBy(*DB_KEY).orderBy("captured_at")
    changed = F.coalesce((F.col("model") != F.lag("model").over(in_order)).cast("int"), F.lit(0))
    periods = (captures.withColumn("changed", changed).withColumn("period", F.sum("changed").over(in_order))
               .groupBy(*DB_KEY, "period", "model").agg(F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at")))
    last = F.max("period").over(Window.partitionBy(*DB_KEY))
    return periods.withColumn("last", last).where("last > 0").select(
        *DB_KEY, "period", "model", "first_at", "last_at", F.when(F.col("period") > 0, F.col("first_at")).alias("since"),
        F.when(F.col("period") < F.col("last"), F.col("last_at")).alias("until"))


def recovery_change_effect(server_databases: DataFrame, master_files: DataFrame, file_io_stats: DataFrame) -> DataFrame:
    """Size and write latency of a database's log before and after each change of its recovery model.

    A period under one model is the time after one change and the time before the next, so
    each is measured once. The time between the two captures around a change belongs to
    neither side. Only log files of databases with a change are read further.
    """
    periods = _model_periods(server_databases)
    logs = (master_files.where("type_desc = 'LOG'").select(*FILE_KEY).distinct()
            .join(periods.select(*DB_KEY), list(DB_KEY), "left_semi"))
    io = file_io_stats.join(logs, list(FILE_KEY), "left_semi")
    key = [*DB_KEY, "period"]

    def within(df: DataFrame, start: str, end: str) -> DataFrame:
        inside = ((F.col("since").isNull() | (F.col(start) >= F.col("since")))
                  & (F.col("until").isNull() | (F.col(end) <= F.col("until"))))
        return df.join(periods.select(*key, "since", "until"), list(DB_KEY)).where(inside)

    sizes = (within(io, "captured_at", "captured_at").groupBy(*key, "file_id")
             .agg(F.max_by("size_on_disk_bytes", "captured_at").alias("bytes")).groupBy(*key).agg(F.sum("bytes").alias("log_bytes")))
    writes = within(file_io_deltas(io), "interval_start", "interval_end").groupBy(*key).agg(
        F.try_divide(F.sum("write_stall_ms"), F.sum("writes")).alias("write_ms"))
    measured = periods.join(sizes, key, "left").join(writes, key, "left")
    before = F.lag(F.struct("model", "last_at", "log_bytes", "write_ms")).over(Window.partitionBy(*DB_KEY).orderBy("period"))
    return measured.withColumn("before", before).where("period > 0").select(
        *DB_KEY, F.col("first_at").alias("captured_at"), F.col("before.last_at").alias("previous_captured_at"),
        F.col("before.model").alias("old_model"), F.col("model").alias("new_model"),
        F.col("before.log_bytes").alias("log_bytes_before"), F.col("log_bytes").alias("log_bytes_after"),
        F.col("before.write_ms").alias("write_ms_before"), F.col("write_ms").alias("write_ms_after"))
