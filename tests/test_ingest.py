"""Loading exports: counts, quarantine, reruns, and capture upserts."""

import datetime as dt
import os

from brute import distinct, group, table
from data_folder import data_root
from fleetdoc.operators import ingest
from fleetdoc.sources import tables
from fleetdoc.sources.schemas import KEYS
from fleetdoc.sources.telemetry import read_relation


def test_ingest_counts_and_rerun(spark, tmp_dir):
    d = os.path.join(data_root(), "odd")
    names = ["wait_stats", "sql_texts", "index_catalog"]
    raw = {r: spark.read.parquet(os.path.join(d, f"{r}.parquet")) for r in names}
    out = os.path.join(tmp_dir, "ingest")
    first = {r.relation: tuple(r)[1:] for r in ingest.telemetry_ingest(raw, out).collect()}
    for name in names:
        rows = table(d, name)
        bad = [r for r in rows if any(r[k] is None for k in KEYS[name])]
        good = distinct([r for r in rows if all(r[k] is not None for k in KEYS[name])])
        read, loaded, quarantined, dups = first[name]
        assert (read, loaded, quarantined) == (len(rows), len(good), len(bad))
        assert read == loaded + quarantined + dups
    again = {r.relation: tuple(r)[1:] for r in ingest.telemetry_ingest(raw, out).collect()}
    assert again == first


def _latest_per_key(rows, key):
    out = {}
    for k, rs in group([r for r in rows if all(r[c] is not None for c in key)], key).items():
        top = max(r["exported_at"] for r in rs)
        out[k] = [r for r in rs if r["exported_at"] == top]
    return out


def test_upsert_holds_latest_export_per_key_for_any_batching(spark, tmp_dir):
    d = os.path.join(data_root(), "odd")
    for name in ("wait_stats", "file_io_stats"):
        key = ingest.CAPTURE_KEYS[name]
        want = _latest_per_key(table(d, name), key)
        results = []
        for batches in (1, 3):
            stored = ingest.upsert_captures(spark, name, read_relation(spark, d, name),
                                            os.path.join(tmp_dir, f"s{batches}"), batches)
            rows = [r.asDict() for r in stored.collect()]
            assert len(rows) == len(want)
            for r in rows:
                assert r in want[tuple(r[c] for c in key)]
            results.append(sorted(map(repr, rows)))
        if all(len(v) == 1 for v in want.values()):
            assert results[0] == results[1]


def test_upsert_restart_reuses_committed_batches(spark, tmp_dir):
    d = os.path.join(data_root(), "odd")
    store = os.path.join(tmp_dir, "store")
    a = ingest.capture_upsert(spark, {"wait_stats": read_relation(spark, d, "wait_stats")},
                              store, 3).collect()
    b = ingest.capture_upsert(spark, {"wait_stats": read_relation(spark, d, "wait_stats")},
                              store, 3).collect()
    assert a == b
    assert isinstance(a[0].max_captured_at, dt.datetime)


def test_upsert_rewrites_only_touched_days(spark, tmp_dir):
    # Made-up wait counters: two capture days, then one late re-export of day one.
    d1, d2 = dt.datetime(2026, 11, 1, 6), dt.datetime(2026, 11, 2, 6)
    cols = ("instance_id long, captured_at timestamp_ntz, sqlserver_start_time timestamp_ntz, "
            "wait_type string, waiting_tasks_count long, wait_time_ms long, "
            "max_wait_time_ms long, signal_wait_time_ms long, exported_at timestamp_ntz")
    rows = [(1, d1, d1, "WRITELOG", 1, 10, 1, 0, d1 + dt.timedelta(hours=1)),
            (1, d2, d1, "WRITELOG", 2, 20, 1, 0, d2 + dt.timedelta(hours=1)),
            (1, d1, d1, "WRITELOG", 1, 15, 1, 0, d2 + dt.timedelta(hours=40))]
    df = spark.createDataFrame(rows, cols)
    store = os.path.join(tmp_dir, "days")
    # Three equal export windows: day one, day two, then the late day-one row.
    stored = ingest.upsert_captures(spark, "wait_stats", df, store, batches=3)
    got = {r.captured_at: r.wait_time_ms for r in stored.collect()}
    assert got == {d1: 15, d2: 20}
    folder = os.path.join(store, "wait_stats")
    last = tables.latest_version(spark, os.path.join(folder, "b=00002"))
    written = sorted(n for n in os.listdir(last.replace("file:", "")) if "=" in n)
    assert written == ["capture_day=2026-11-01"]
    current = ingest.stored_day_paths(spark, folder)
    assert set(current) == {"capture_day=2026-11-01", "capture_day=2026-11-02"}


def test_further_exports_are_merged(spark, tmp_dir):
    # Made-up wait counters: a second export with one known and one new capture.
    t = [dt.datetime(2026, 11, d, 6) for d in (1, 2, 3)]
    cols = ("instance_id long, captured_at timestamp_ntz, sqlserver_start_time timestamp_ntz, "
            "wait_type string, waiting_tasks_count long, wait_time_ms long, "
            "max_wait_time_ms long, signal_wait_time_ms long, exported_at timestamp_ntz")
    row = [(1, x, t[0], "WRITELOG", 1, 10, 1, 0, x) for x in t]
    first, second = spark.createDataFrame(row[:2], cols), spark.createDataFrame(row[1:], cols)
    for _ in range(2):
        for export, loaded in ((first, 2), (second, 1)):
            got = ingest.telemetry_ingest({"wait_stats": export}, os.path.join(tmp_dir, "in")).first()
            assert tuple(got) == ("wait_stats", 2, loaded, 0, 2 - loaded)
            ingest.upsert_captures(spark, "wait_stats", export, os.path.join(tmp_dir, "up"))
        assert ingest.ingested(spark, "wait_stats", os.path.join(tmp_dir, "in")).count() == 3
        stored = ingest.read_stored(spark, os.path.join(tmp_dir, "up", "wait_stats"), first.schema)
        assert sorted(r.captured_at for r in stored.collect()) == t
