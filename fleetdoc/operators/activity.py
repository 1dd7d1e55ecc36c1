"""Activity across counter sources: load by calendar day, and what is behind a wait."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdoc.functions.waits import label
from fleetdoc.operators.deltas import file_io_deltas, query_stats_deltas, wait_stats_deltas
from fleetdoc.operators.files import FILE_KEY
from fleetdoc.operators.waits import significant_deltas

INTERVAL = ("instance_id", "interval_start", "interval_end")


def spread_over_days(intervals: DataFrame, amounts: list[str]) -> DataFrame:
    """Share the ``amounts`` of each interval out to calendar days by time.

    Returns one row per interval and day on which it has time: the other columns,
    ``day`` and the parts. An interval without any length counts on its day.
    """
    micros = lambda a, b: F.timestamp_diff("MICROSECOND", a, b)
    start, end = F.col("interval_start"), F.col("interval_end")
    # An interval that ends at midnight has no time on the day that begins there.
    last = F.greatest(F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")), F.to_date(start))
    days = intervals.withColumn("day", F.explode(F.sequence(F.to_date(start), last)))
    midnight = F.col("day").cast("timestamp_ntz")
    own = micros(F.greatest(start, midnight), F.least(end, F.timestamp_add("DAY", F.lit(1), midnight)))
    share = F.when(start < end, own / micros(start, end)).otherwise(F.lit(1.0))
    others = [c for c in intervals.columns if c not in (*amounts, "interval_start", "interval_end")]
    return days.select(*others, "day", *[(F.col(c) * share).alias(c) for c in amounts])


def daily_activity(wait_stats: DataFrame, file_io_stats: DataFrame, query_stats: DataFrame) -> DataFrame:
    """Wait, bytes read and written, and CPU of each instance and calendar day.

    Captures come at any time, so an interval's amounts are shared out evenly over the
    days it touches; no day inside an interval is skipped, and all days of an instance add
    up to its deltas. A measure is NULL on days without any interval of its source. The many
    series of an instance share their intervals, so they are summed before days are made.
    """
    sources = [
        (significant_deltas(wait_stats), {"wait_time_delta_ms": "wait_ms"}),
        (file_io_deltas(file_io_stats), {"bytes_read": "bytes_read", "bytes_written": "bytes_written"}),
        (query_stats_deltas(query_stats), {"worker_time": "cpu_us"}),
    ]
    measures = [name for _, names in sources for name in names.values()]
    parts = []
    for deltas, names in sources:
        summed = deltas.groupBy(*INTERVAL).agg(*[F.sum(c).alias(name) for c, name in names.items()])
        spread = spread_over_days(summed, list(names.values()))
        parts.append(spread.select("instance_id", "day", *[
            (F.col(m) if m in names.values() else F.lit(None)).cast("double").alias(m) for m in measures]))
    return reduce(DataFrame.unionByName, parts).groupBy("instance_id", "day").agg(*[F.sum(m).alias(m) for m in measures])


def _candidates(file_io_stats: DataFrame, master_files: DataFrame, query_stats: DataFrame) -> DataFrame:
    """What may be behind a wait, from all sources: ``culprit`` says for which waits, ``amount`` how much."""
    kind = F.col("type_desc")
    files = (file_io_deltas(file_io_stats).join(master_files.select(*FILE_KEY, "type_desc", "physical_name"), list(FILE_KEY))
             .select("instance_id", "interval_end",
                     F.when(kind == "LOG", "log writes").when(kind == "ROWS", "data reads").alias("culprit"),
                     F.when(kind == "LOG", F.col("write_stall_ms")).otherwise(F.col("read_stall_ms")).alias("amount"),
                     "database_id", "file_id", "physical_name"))
    uses = F.array(*[F.struct(F.lit(name).alias("culprit"), F.col(c).alias("amount"))
                     for name, c in (("statement CPU", "worker_time"), ("statement rows", "rows_returned"))])
    statements = query_stats_deltas(query_stats).select(
        "instance_id", "interval_end", F.inline(uses), "plan_handle", "statement_start_offset", "statement_end_offset")
    return files.unionByName(statements, allowMissingColumns=True).where("culprit IS NOT NULL AND amount > 0")


def bottleneck_culprits(wait_stats: DataFrame, file_io_stats: DataFrame, master_files: DataFrame,
                        query_stats: DataFrame) -> DataFrame:
    """The file or statement most likely behind each diagnosed wait of an interval.

    Log waits point to the log file with the longest write stalls, data-page waits to the
    data file with the longest read stalls, parallelism and CPU waits to the statement that
    used most CPU, and network waits to the one that returned most rows, all in intervals that
    end with the wait's. Ties go to the lowest ids. Waits without a candidate keep their row.
    """
    who = ["database_id", "file_id", "plan_handle", "statement_start_offset", "statement_end_offset", "physical_name"]
    keys = ["instance_id", "interval_end", "culprit"]
    # The least of these is the largest amount with the lowest ids; it is found map-side.
    first = F.min(F.struct((-F.col("amount")).alias("less"), *who))
    largest = _candidates(file_io_stats, master_files, query_stats).groupBy(*keys).agg(first.alias("found"))
    kind = F.col("wait_type")
    waits = wait_stats_deltas(wait_stats).where(F.col("wait_time_delta_ms") > 0).select(
        "instance_id", "interval_end", "wait_type", "wait_time_delta_ms", label(kind, 2).alias("meaning"),
        label(kind, 5).alias("culprit")).where("meaning IS NOT NULL")
    return waits.join(largest, keys, "left").select(
        "instance_id", "interval_end", "wait_type", "wait_time_delta_ms", "meaning", "found.database_id", "found.file_id",
        "found.physical_name", "found.plan_handle", "found.statement_start_offset", "found.statement_end_offset",
        (-F.col("found.less")).alias("amount"))
