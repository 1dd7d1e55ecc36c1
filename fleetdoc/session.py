"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs in this package are tuned for. Adaptive execution
# re-plans joins and coalesces shuffle partitions at run time, and splits
# skewed join partitions (a single hot statement handle can hold a large
# share of the statement counters).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fleetdoc", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        # The setting is fixed once the context starts, so a local session
        # without one registers its folder with the context directly.
        root = tempfile.mkdtemp(prefix="fleetdoc-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_stamp_lock = threading.Lock()
_last_stamp_ns = 0


def run_stamp() -> str:
    """A unique name for one run's output that sorts in creation order.

    UTC time to the nanosecond, strictly increasing within the process (so
    two outputs written in the same instant still sort in the order they
    were made), then a random suffix against clashes between processes.
    """
    global _last_stamp_ns
    with _stamp_lock:
        ns = max(time.time_ns(), _last_stamp_ns + 1)
        _last_stamp_ns = ns
    secs, frac = divmod(ns, 1_000_000_000)
    return (time.strftime("%Y%m%d%H%M%S", time.gmtime(secs)) + f"{frac:09d}-"
            + uuid.uuid4().hex[:10])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/fleetdoc/{name}/{run_stamp()}"
