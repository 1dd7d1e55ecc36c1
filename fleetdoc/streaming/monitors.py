"""Structured Streaming monitors over arriving telemetry exports.

Each monitor reads a folder that export files land in (Parquet, one or more
files per arrival) with ``spark.readStream``, and keeps its results in
append-only batch logs (``fleetdoc.streaming.logs``) under ``out``:

- ``stream_wait_deltas``: interval wait deltas; a late or repeated capture
  recomputes only the series it touches, so the current table always equals
  the batch computation over everything received so far.
- ``stream_latency_alerts``: slow file intervals; each alert is appended
  once, and again only if a late capture changes or retracts it.
- ``stream_latest_state``: the latest capture of every wait counter, kept
  by Spark's own streaming aggregation state.

Progress is checkpointed under ``<out>/_checkpoint``; a restarted monitor
replays at most the unfinished batch, and a replayed batch whose log entry
is already committed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetdoc.operators.deltas import wait_stats_deltas
from fleetdoc.operators.files import slow_file_intervals
from fleetdoc.sources.schemas import SCHEMAS
from fleetdoc.sources.telemetry import conform
from fleetdoc.streaming import logs

WAIT_SERIES = ("instance_id", "wait_type")
WAIT_DELTA_KEY = ("instance_id", "wait_type", "interval_end")
FILE_SERIES = ("instance_id", "database_id", "file_id")
ALERT_KEY = ("instance_id", "database_id", "file_id", "interval_end")


def arrivals(spark: SparkSession, source_dir: str, relation: str,
             files_per_batch: int | None = None) -> DataFrame:
    """A stream of the export files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[relation])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(source_dir), relation)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], out: str,
         available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
              .foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def _series_recompute(raw_dir: str, out_dir: str, relation: str, series: Sequence[str],
                      out_key: Sequence[str],
                      compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int],
                                                                            None]:
    """A batch handler that logs the batch's rows, recomputes every series
    they touch from all rows received so far, and appends the changes."""
    raw_schema = SCHEMAS[relation]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if logs.batch_done(spark, out_dir, batch_id):
            return
        # The micro-batch is read several times below; keep it rather than
        # reading its files again for each.
        batch.persist()
        try:
            logs.append_batch(batch.distinct(), raw_dir, batch_id)
            # Only the parts of the logs with instances of this batch are
            # read back.
            parts = [r[0] for r in batch.select(logs.part()).distinct().collect()]
            # The series of this batch; the planner broadcasts them when its
            # size estimate is small and shuffles otherwise.
            touched = batch.select(*series).distinct()
            rows = (logs.read_parts(spark, raw_dir, raw_schema, parts)
                    .join(touched, list(series), "left_semi"))
            # The recomputed and the logged rows of the touched series are
            # each compared twice below; both are bounded by this batch.
            new = compute(rows).persist()
            log_so_far = logs.read_parts(spark, out_dir, _out_schema(new), parts)
            old = (logs.current(log_so_far, out_key)
                   .join(touched, list(series), "left_semi").persist())
            try:
                logs.append_batch(logs.changes(new, old, out_key, batch_id), out_dir, batch_id)
            finally:
                new.unpersist()
                old.unpersist()
        finally:
            batch.unpersist()

    return handle


def _out_schema(df: DataFrame) -> T.StructType:
    return T.StructType(df.schema.fields + [T.StructField("__active", T.BooleanType()),
                                            T.StructField("__batch", T.LongType())])


def stream_wait_deltas(spark: SparkSession, source_dir: str, out: str,
                       available_now: bool = True,
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the wait-delta monitor; results in ``<out>/deltas``."""
    handler = _series_recompute(f"{out}/raw", f"{out}/deltas", "wait_stats", WAIT_SERIES,
                                WAIT_DELTA_KEY, wait_stats_deltas)
    stream = arrivals(spark, source_dir, "wait_stats", files_per_batch) \
        .filter(F.col("wait_type").isNotNull())
    return _run(stream, handler, out, available_now)


def wait_deltas_table(spark: SparkSession, out: str) -> DataFrame:
    """The current wait-delta table of a monitor writing to ``out``."""
    return _current_of(spark, f"{out}/deltas", WAIT_DELTA_KEY)


def stream_latency_alerts(spark: SparkSession, source_dir: str, master_files: DataFrame,
                          out: str, read_ms: int = 20, write_ms: int = 20,
                          available_now: bool = True,
                          files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the slow-file alert monitor; alerts in ``<out>/alerts``."""
    def compute(rows: DataFrame) -> DataFrame:
        return slow_file_intervals(rows, master_files, read_ms, write_ms)

    handler = _series_recompute(f"{out}/raw", f"{out}/alerts", "file_io_stats", FILE_SERIES,
                                ALERT_KEY, compute)
    return _run(arrivals(spark, source_dir, "file_io_stats", files_per_batch), handler, out,
                available_now)


def latency_alerts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current alerts of a monitor writing to ``out``."""
    return _current_of(spark, f"{out}/alerts", ALERT_KEY)


def stream_latest_state(spark: SparkSession, source_dir: str, out: str,
                        available_now: bool = True,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the latest-state monitor; the state table is ``<out>/state``.

    Spark's streaming aggregation keeps, per (instance, wait type), the row
    with the greatest (captured_at, exported_at); each micro-batch emits the
    keys it updated and they are appended to the state log."""
    stream = arrivals(spark, source_dir, "wait_stats", files_per_batch) \
        .filter(F.col("wait_type").isNotNull())
    cols = stream.columns
    latest = (stream.groupBy(*WAIT_SERIES)
              .agg(F.max_by(F.struct(*cols), F.struct("captured_at", "exported_at"))
                   .alias("row"))
              .select("row.*"))
    state_dir = f"{out}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs.append_batch(batch.withColumn("__active", F.lit(True))
                          .withColumn("__batch", F.lit(batch_id).cast("long")),
                          state_dir, batch_id)

    return _run(latest, handle, out, available_now, output_mode="update")


def latest_state_table(spark: SparkSession, out: str) -> DataFrame:
    """The current latest-state table of a monitor writing to ``out``."""
    return _current_of(spark, f"{out}/state", WAIT_SERIES)


def _current_of(spark: SparkSession, folder: str, key: Sequence[str]) -> DataFrame:
    if not logs.committed_attempts(spark, folder):
        raise FileNotFoundError(f"no committed batch in {folder}")
    paths = logs.log_folders(spark, folder)
    log = spark.read.parquet(*paths) if paths else \
        spark.createDataFrame([], logs.recorded_schema(spark, folder))
    return logs.current(log, key)
