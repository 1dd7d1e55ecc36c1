"""Stored-table upkeep: layout measures, repairs, compaction, snapshots, loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from fleetdoc.operators import layout, statistics
from fleetdoc.session import run_stamp
from fleetdoc.sources import tables

KEY = ["instance_id", "captured_at"]
AS_OF = dt.datetime(2026, 12, 31, 6, 30, 15)


@pytest.fixture()
def shuffled(spark, tmp_dir):
    """Statement counters rewritten in hash order over several files."""
    src = os.path.join(data_root(), "sf0.01", "query_stats.parquet")
    path = os.path.join(tmp_dir, "shuffled")
    spark.read.parquet(src).repartition(5, "plan_handle").write.parquet(path)
    return path


def _same_rows(a, b):
    return layout.multiset_difference(a, b).isEmpty()


def test_fragmentation_of_shuffled_table(spark, shuffled):
    m = layout.layout_fragmentation(spark, shuffled, KEY).first()
    assert m.file_count == 5 and m.row_count == spark.read.parquet(shuffled).count()
    assert m.disorder_pct > 10 and m.overlap_pct == 100.0
    assert m.fragmentation_pct == max(m.disorder_pct, m.overlap_pct)


def test_layout_brute_force(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    files = [[3, 1, 2], [5, None, 6], [0, 9]]
    for keys in files:
        (spark.createDataFrame([(k,) for k in keys], "k int").coalesce(1)
         .write.mode("append").parquet(path))
    m = layout.layout_fragmentation(spark, path, ["k"]).first()
    # In-file pairs without NULL keys: (3,1) (1,2) | (5,6) | (0,9): one fall in four.
    # Files by (min, max): [0,9], [1,3], [5,6]; both later files start below 9.
    assert (m.file_count, m.row_count) == (3, 8)
    assert m.disorder_pct == pytest.approx(25.0)
    assert m.overlap_pct == pytest.approx(100.0)
    assert m.fragmentation_pct == pytest.approx(100.0)


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1000])
def test_blocks_do_not_change_the_figures(spark, tmp_dir, block_rows):
    keys = [5, 3, None, 4, 4, 1, None, None, 9, 2, 8]
    path = os.path.join(tmp_dir, "one_file")
    spark.createDataFrame([(k,) for k in keys], "k int").coalesce(1).write.parquet(path)
    m = layout.layout_fragmentation(spark, path, ["k"], block_rows).first()
    # 5 3 4 4 1 9 2 8 without NULL keys: it falls after 5, after 4 and after 9.
    assert m.disorder_pct == pytest.approx(100 * 3 / 7) and (m.file_count, m.row_count) == (1, 11)


def test_compact_splits_large_files_and_packs_small_ones(spark, tmp_dir):
    src = os.path.join(tmp_dir, "mixed")
    text = F.sha2(F.col("id").cast("string"), 512)
    spark.range(40_000).withColumn("t", text).coalesce(1).write.parquet(src)
    spark.range(9_000).withColumn("t", text).repartition(9).write.mode("append").parquet(src)
    files, total, small = layout.stored_files(spark, src, 1 << 20)
    assert files == 10 and 0 < small < total - (1 << 20)
    out = layout.table_compact(spark, src, os.path.join(tmp_dir, "mixed_out"), 1).first()
    assert tuple(out) == (10, -(-total // (1 << 20)), 49_000)
    assert _same_rows(spark.read.parquet(src), spark.read.parquet(os.path.join(tmp_dir, "mixed_out")))


def test_packing_small_files_shuffles_nothing(spark, shuffled, tmp_dir):
    total = layout.stored_files(spark, shuffled)[1]
    out = layout.table_compact(spark, shuffled, os.path.join(tmp_dir, "packed"), total / 3 / (1 << 20)).first()
    assert (out.files_before, out.files_after) == (5, 3)


def test_statistics_grow_by_batches(spark, tmp_dir):
    df = spark.range(20_000).select("id", (F.col("id") % 3000).cast("string").alias("s"),
                                    F.when(F.col("id") % 2 == 0, F.array("id")).alias("l"), F.lit(None).cast("int").alias("n"))
    store = os.path.join(tmp_dir, "store")
    parts = [df.where(F.col("id") % 4 == i) for i in range(4)]
    assert [statistics.add_batch(p, store) for p in parts] == [True] * 4
    # A batch handed in again counts once, and so does one without rows.
    assert not statistics.add_batch(parts[2], store) and not statistics.add_batch(df.limit(0), store)
    want = {r.column_name: r for r in layout.table_statistics(df).collect()}
    for r in statistics.merged_statistics(spark, store, df.schema).collect():
        exact = want.pop(r.column_name)
        assert abs(r.distinct_count - exact.distinct_count) <= 0.05 * exact.distinct_count
        assert r.asDict() | {"distinct_count": 0} == exact.asDict() | {"distinct_count": 0}
    assert not want
    assert statistics.merged_statistics(spark, os.path.join(tmp_dir, "none"), df.schema).isEmpty()


def test_reorganize_and_rebuild(spark, shuffled, tmp_dir):
    src = spark.read.parquet(shuffled)
    reorg = layout.table_reorganize(spark, shuffled, os.path.join(tmp_dir, "reorg"), KEY)
    assert _same_rows(src, reorg)
    assert layout.layout_fragmentation(spark, os.path.join(tmp_dir, "reorg"), KEY) \
        .first().disorder_pct == 0
    rebuilt = layout.table_rebuild(spark, shuffled, os.path.join(tmp_dir, "rebuilt"), KEY,
                                   num_files=4)
    assert _same_rows(src, rebuilt)
    m = layout.layout_fragmentation(spark, os.path.join(tmp_dir, "rebuilt"), KEY).first()
    assert (m.disorder_pct, m.overlap_pct) == (0, 0)
    assert m.file_count == 4


def test_refuses_destination_inside_source(spark, shuffled):
    with pytest.raises(tables.UnsafeDestinationError):
        layout.table_rebuild(spark, shuffled, os.path.join(shuffled, "inner"), KEY)
    with pytest.raises(tables.UnsafeDestinationError):
        layout.table_reorganize(spark, shuffled, shuffled, KEY)


def test_compact(spark, shuffled, tmp_dir):
    out = layout.table_compact(spark, shuffled, os.path.join(tmp_dir, "c"), 128).first()
    assert (out.files_before, out.files_after) == (5, 1)
    assert _same_rows(spark.read.parquet(shuffled), spark.read.parquet(os.path.join(tmp_dir, "c")))


def test_statistics_brute_force(spark):
    rows = [(1, "b", [1, 2]), (None, "a", [1]), (3, None, None), (1, "b", [1, 2])]
    df = spark.createDataFrame(rows, "x int, s string, l array<int>")
    got = {r.column_name: tuple(r)[1:] for r in layout.table_statistics(df).collect()}
    assert got["x"] == (4, 1, 2, "1", "3")
    assert got["s"] == (4, 1, 2, "a", "b")
    assert got["l"][:3] == (4, 1, 2)


def test_statistics_distinct_follows_grouping(spark):
    # -0.0 and 0.0 group as one value, as do all NaNs; binary compares by bytes.
    rows = [(0.0, b"\x00"), (-0.0, b"\x00\x01"), (float("nan"), None), (float("nan"), b"\xff"),
            (None, b"\xff")] + [(7.5, b"\x07")] * 50
    df = spark.createDataFrame(rows, "d double, b binary").repartition(3)
    got = {r.column_name: tuple(r)[1:4] for r in layout.table_statistics(df).collect()}
    for name in ("d", "b"):
        expect = df.filter(F.col(name).isNotNull()).select(name).distinct().count()
        assert got[name][2] == expect
    assert got["d"] == (55, 1, 3) and got["b"] == (55, 1, 4)


def test_maintain_rebuilds_and_snapshots(spark, shuffled, tmp_dir):
    out = layout.table_maintain(spark, shuffled, os.path.join(tmp_dir, "dst"), KEY,
                                os.path.join(tmp_dir, "backups"), AS_OF, "qs").first()
    assert out.action == "REBUILD" and out.fragmentation_after == 0
    assert out.row_count == spark.read.parquet(shuffled).count()
    for label in ("BeforeChange", "Final"):
        snap = spark.read.parquet(os.path.join(tmp_dir, "backups", f"qs_{label}_2026-12-31_06-30-15"))
        assert snap.count() == out.row_count


def test_maintain_leaves_ordered_table_alone(spark, shuffled, tmp_dir):
    ordered = os.path.join(tmp_dir, "ordered")
    layout.table_rebuild(spark, shuffled, ordered, KEY, num_files=2)
    out = layout.table_maintain(spark, ordered, os.path.join(tmp_dir, "dst2"), KEY,
                                os.path.join(tmp_dir, "backups2"), AS_OF).first()
    assert out.action == "NONE"
    assert not tables.path_exists(spark, os.path.join(tmp_dir, "dst2"))


def test_snapshot_replaces_copy_of_same_name(spark, tmp_dir):
    df = spark.range(5)
    base = os.path.join(tmp_dir, "snaps")
    first = tables.table_snapshot(df, base, "t", "BeforeChange", AS_OF).first()
    assert (first.snapshot_name, first.row_count) == ("t_BeforeChange_2026-12-31_06-30-15", 5)
    tables.table_snapshot(spark.range(7), base, "t", "BeforeChange", AS_OF).collect()
    assert spark.read.parquet(os.path.join(base, first.snapshot_name)).count() == 7


def test_replacing_survives_a_stop_at_any_point(spark, tmp_dir, monkeypatch):
    path = os.path.join(tmp_dir, "base", "t")
    tables.replace_table(spark.range(5), path)
    rename = tables._rename
    # Stopped after the new copy is written: the earlier one still stands.
    monkeypatch.setattr(tables, "_rename", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        tables.replace_table(spark.range(6), path)
    assert spark.read.parquet(path).count() == 5
    # Stopped between the renames: the new copy is put in place afterwards.
    calls = []

    def once(*args):
        if calls:
            raise KeyboardInterrupt
        calls.append(rename(*args))

    monkeypatch.setattr(tables, "_rename", once)
    with pytest.raises(KeyboardInterrupt):
        tables.replace_table(spark.range(7), path)
    monkeypatch.setattr(tables, "_rename", rename)
    tables.finish_replacing(spark, path)
    assert spark.read.parquet(path).count() == 7
    assert tables.replace_table(spark.range(8), path).count() == 8


def test_load_create_then_append(spark, tmp_dir):
    path = os.path.join(tmp_dir, "load")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string")
    assert tables.table_load(df, path).count() == 2
    with pytest.raises(Exception):
        tables.table_load(df, path, "create")
    back = tables.table_load(df, path, "append")
    assert back.count() == 4 and back.schema == df.schema
    with pytest.raises(tables.UnsafeDestinationError):
        tables.table_load(spark.read.parquet(path), path, "append")


def test_stamps_sort_in_creation_order():
    stamps = [run_stamp() for _ in range(2000)]
    assert stamps == sorted(stamps) and len(set(stamps)) == len(stamps)


def test_rebuild_spreads_one_hot_key(spark, tmp_dir):
    # Made-up table: one key value holds most rows, as copies of one row.
    src = os.path.join(tmp_dir, "hot")
    rows = [(7, "same")] * 3000 + [(k, "x") for k in range(300)]
    spark.createDataFrame(rows, "k int, v string").repartition(6).write.parquet(src)
    out = os.path.join(tmp_dir, "hot_rebuilt")
    rebuilt = layout.table_rebuild(spark, src, out, ["k"], num_files=4)
    assert _same_rows(spark.read.parquet(src), rebuilt)
    per_file = rebuilt.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 4 and max(r["count"] for r in per_file) < 3000
    m = layout.layout_fragmentation(spark, out, ["k"]).first()
    assert (m.disorder_pct, m.overlap_pct) == (0, 0)
