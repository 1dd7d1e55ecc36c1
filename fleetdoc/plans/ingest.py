"""Jobs that load raw exports into stored telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdoc.operators import ingest
from fleetdoc.session import scratch_path
from fleetdoc.sources.schemas import RELATIONS
from fleetdoc.sources.telemetry import read_relation


def telemetry_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type all twelve exports, quarantine rows with a NULL key column and
    load distinct good rows; one summary row per relation. Rerunning with
    the same ``out`` reuses the committed tables."""
    target = out or scratch_path(spark, "telemetry_ingest")
    raw = {r: spark.read.parquet(f"{tables_dir.rstrip('/')}/{r}.parquet") for r in RELATIONS}
    return ingest.telemetry_ingest(raw, target)


def capture_upsert(spark: SparkSession, tables_dir: str, store: str | None = None,
                   batches: int = 4) -> DataFrame:
    """Merge the file, wait and statement counters into stored tables holding
    each capture key once, by its latest export."""
    target = store or scratch_path(spark, "capture_upsert")
    counters = {r: read_relation(spark, tables_dir, r) for r in ingest.CAPTURE_KEYS}
    return ingest.capture_upsert(spark, counters, target, batches)
