"""Interval deltas of cumulative counters.

Counter views are cumulative since the server started. A *series* is the
rows of one counter key ordered by capture time; each row after the first
gives the change over the interval since the previous row of its series. If
the server restarted in between (a different start time) or any counter fell,
the counters were reset and the delta is the current value itself.

Exact repeated export rows count once. Copies are dropped map-side, before
the shuffle of the deduplication, so an export repeated many times reaches
the shuffle once per task rather than landing whole in one task. The
previous row is then found per series and capture day, with the first row
of each day taking the last row of the series' latest earlier day from a
table of one row per series and day: however long a series runs, no task
holds more than one day of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Series are windowed per capture day, so one very long series is spread
# over as many tasks as it has days.
DAY = "__capture_day"


def counter_deltas(df: DataFrame, key: Sequence[str], counters: dict[str, str],
                   start_col: str | None = "sqlserver_start_time",
                   carry: Sequence[str] = (), order_col: str = "captured_at",
                   copies_alike: Sequence[str] | None = None) -> DataFrame:
    """Interval deltas of ``counters`` per series ``key``.

    ``counters`` maps an input counter column to its output delta name.
    ``carry`` names extra columns taken from the current row. Exact repeated
    rows count once; when the export guarantees that rows equal in
    ``copies_alike`` are copies, deduplication uses those columns only, which
    lets the scan skip the columns the deltas do not need. Output columns:
    ``key``, ``carry``, ``interval_start``, ``interval_end``, the deltas and
    ``restarted`` (true where the reset rule applied).
    """
    needed = list(dict.fromkeys([*key, *carry, order_col, *counters,
                                 *([start_col] if start_col else [])]))
    if copies_alike:
        rows = df.dropDuplicates(list(copies_alike)).select(*needed)
    else:
        rows = df.dropDuplicates().select(*needed)
    rows = rows.withColumn(DAY, F.to_date(order_col))
    tracked = [order_col, *counters, *([start_col] if start_col else [])]
    # Previous row within the same series and capture day.
    in_day = Window.partitionBy(*key, DAY).orderBy(order_col)
    local = rows.withColumn("__local", F.lag(F.struct(*tracked)).over(in_day))
    # The first row of a day takes the last row of the series' latest
    # earlier day. Copies are alike, so the last rows come straight from the
    # input, combined map-side to one row per series and day per task, and
    # are then lagged over the days of each series.
    last_of_day = (df.select(*key, *tracked).withColumn(DAY, F.to_date(order_col))
                   .groupBy(*key, DAY)
                   .agg(F.max_by(F.struct(*tracked), order_col).alias("__last")))
    carried = last_of_day.select(*key, DAY, F.lag("__last").over(
        Window.partitionBy(*key).orderBy(DAY)).alias("__carry"))
    prev = F.coalesce(F.col("__local"), F.col("__carry"))
    fell: Column = F.lit(False)
    for c in counters:
        fell = fell | (F.col(c) < prev[c])
    if start_col:
        fell = fell | (F.col(start_col) != prev[start_col])
    with_prev = local.join(carried, [*key, DAY], "left").select(
        *needed,
        *[prev[c].alias(f"__prev_{c}") for c in counters],
        prev[order_col].alias("interval_start"),
        F.coalesce(fell, F.lit(False)).alias("restarted"),
    )
    deltas = [
        F.when(F.col("restarted"), F.col(c)).otherwise(F.col(c) - F.col(f"__prev_{c}"))
        .alias(name) for c, name in counters.items()
    ]
    return (with_prev.filter(F.col("interval_start").isNotNull())
            .select(*key, *carry, "interval_start",
                    F.col(order_col).alias("interval_end"), *deltas, "restarted"))


WAIT_COUNTERS = {
    "waiting_tasks_count": "waiting_tasks_delta",
    "wait_time_ms": "wait_time_delta_ms",
    "signal_wait_time_ms": "signal_wait_delta_ms",
}

FILE_COUNTERS = {
    "num_of_reads": "reads",
    "num_of_bytes_read": "bytes_read",
    "io_stall_read_ms": "read_stall_ms",
    "num_of_writes": "writes",
    "num_of_bytes_written": "bytes_written",
    "io_stall_write_ms": "write_stall_ms",
}

QUERY_COUNTERS = {
    "execution_count": "executions",
    "total_worker_time": "worker_time",
    "total_elapsed_time": "elapsed_time",
    "total_logical_reads": "logical_reads",
    "total_rows": "rows_returned",
}

STATEMENT_SERIES_KEY = ("instance_id", "plan_handle", "statement_start_offset",
                        "statement_end_offset", "creation_time")


def wait_stats_deltas(wait_stats: DataFrame) -> DataFrame:
    """Per (instance, wait type) interval deltas; NULL wait types dropped."""
    return counter_deltas(wait_stats.filter(F.col("wait_type").isNotNull()),
                          ("instance_id", "wait_type"), WAIT_COUNTERS)


def safe_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero; NULL for a zero or NULL divisor."""
    return F.when(den != 0, F.call_function("div", num.cast("long"), den))


def file_io_deltas(file_io_stats: DataFrame) -> DataFrame:
    """Per database file interval deltas with mean read and write latency."""
    key = ("instance_id", "database_id", "file_id")
    d = counter_deltas(file_io_stats, key, FILE_COUNTERS,
                       copies_alike=(*key, "captured_at"))
    return d.select(
        "instance_id", "database_id", "file_id", "interval_start", "interval_end",
        "reads", "bytes_read", "read_stall_ms", "writes", "bytes_written",
        "write_stall_ms",
        safe_div(F.col("read_stall_ms"), F.col("reads")).alias("read_latency_ms"),
        safe_div(F.col("write_stall_ms"), F.col("writes")).alias("write_latency_ms"))


def query_stats_deltas(query_stats: DataFrame) -> DataFrame:
    """Per cached statement interval deltas.

    A statement's series is keyed by its plan, offsets and creation time, so
    a recompile or restart (new creation time) starts a new series. The
    counter view exports no server start time; a fall of any counter marks a
    reset. The previous row is the previous capture holding the statement.
    """
    d = counter_deltas(query_stats, STATEMENT_SERIES_KEY, QUERY_COUNTERS,
                       start_col=None, carry=("sql_handle",),
                       copies_alike=(*STATEMENT_SERIES_KEY, "captured_at"))
    return d.select("instance_id", "sql_handle", "plan_handle", "statement_start_offset",
                    "statement_end_offset", "creation_time", "interval_start",
                    "interval_end", *QUERY_COUNTERS.values())
