"""Baselines, forecasts, clusters, outliers, quantiles and the fleet summary."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brute import  table
from data_folder import data_root
from fleetdoc.plans.registry import JOBS

WAIT_COUNTERS = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]


def test_latency_quantile_ranks_within_one_percent(spark):
    d = os.path.join(data_root(), "sf0.01")
    deltas = JOBS["file_io_deltas"](spark, d)
    files = spark.read.parquet(os.path.join(d, "master_files.parquet"))
    vals = (deltas.join(files.select("instance_id", "database_id", "file_id", "type_desc"),
                        ["instance_id", "database_id", "file_id"], "left")
            .select(F.coalesce("type_desc", F.lit("UNKNOWN")).alias("t"),
                    "read_latency_ms", "write_latency_ms").collect())
    for r in JOBS["fleet_latency_quantiles"](spark, d).collect():
        col = "read_latency_ms" if r.measure == "read" else "write_latency_ms"
        xs = sorted(v[col] for v in vals if v.t == r.type_desc and v[col] is not None)
        assert r.n == len(xs)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            assert lo - 0.01 * len(xs) <= q * len(xs) <= hi + 0.01 * len(xs)
