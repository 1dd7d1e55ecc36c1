"""Hand-worked cases of the jobs that combine or group counter deltas. All rows are made up."""

import datetime as dt
import os

import pytest

from fleetdoc.operators import activity, files, generate, indexes
from fleetdoc.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 11, 1)


def at(days, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


def rows(spark, relation, records):
    """Records as rows of a relation; columns that are not given are 0 or NULL."""
    schema = SCHEMAS[relation]
    numbers = {f.name for f in schema if f.dataType.typeName() in ("long", "integer")}
    full = [tuple(r.get(c, 0 if c in numbers else None) for c in schema.names) for r in records]
    return spark.createDataFrame(full, schema)


def waits(spark, *records):
    return rows(spark, "wait_stats", [dict(instance_id=1, captured_at=a, sqlserver_start_time=T0, wait_type=k, wait_time_ms=ms)
                                      for a, k, ms in records])


def io(spark, *records):
    names = ("captured_at", "database_id", "file_id", "num_of_reads", "io_stall_read_ms", "num_of_writes", "io_stall_write_ms",
             "num_of_bytes_read")
    return rows(spark, "file_io_stats", [dict(zip(names, r), instance_id=1, sqlserver_start_time=T0) for r in records])


def queries(spark, *records):
    names = ("captured_at", "plan_handle", "statement_start_offset", "execution_count", "total_worker_time", "total_rows", "sql_handle")
    return rows(spark, "query_stats", [dict(zip(names, r), instance_id=1, creation_time=T0, statement_end_offset=-1) for r in records])


def test_amounts_are_shared_out_by_time(spark):
    w = waits(spark, (at(0, 12), "WRITELOG", 0), (at(2, 12), "WRITELOG", 480), (at(3), "WRITELOG", 492),
              (at(0, 12), "SLEEP_TASK", 0), (at(2, 12), "SLEEP_TASK", 10**6))
    f = io(spark, (at(1), 5, 1, 0, 0, 0, 0, 0), (at(2), 5, 1, 0, 0, 0, 0, 70), (at(2), 5, 1, 0, 0, 0, 0, 70))
    got = {r.day.day: tuple(r)[2:] for r in activity.daily_activity(w, f, queries(spark)).collect()}
    # 480 ms over 12 + 24 + 12 hours, then 12 ms up to midnight; the next day has no time.
    assert got == {1: (120.0, None, None, None), 2: (240.0, 70.0, 0.0, None), 3: (132.0, None, None, None)}


def test_culprits_and_ties(spark):
    kinds = ["WRITELOG", "PAGEIOLATCH_SH", "CXPACKET", "ASYNC_NETWORK_IO", "LCK_M_S"]
    w = waits(spark, *[(at(d), k, 10 * d) for d in (1, 2, 3) for k in kinds])
    f = io(spark, *[(at(1), d, i, 0, 0, 0, 0, 0) for d in (5, 6) for i in (1, 2)], (at(2), 5, 1, 1, 7, 1, 9, 0), (at(2), 5, 2, 1, 99, 1, 8, 0),
           (at(2), 6, 1, 1, 7, 1, 99, 0), (at(2), 6, 2, 1, 99, 1, 8, 0), (at(2), 7, 2, 0, 0, 0, 0, 0))
    m = rows(spark, "master_files", [dict(instance_id=1, database_id=d, file_id=i, type_desc=k, physical_name=f"{d}{k}")
                                     for d in (5, 6) for i, k in ((1, "ROWS"), (2, "LOG"))])
    q = queries(spark, *[(at(1), p, s, 0, 0, 0, "h") for p in "ab" for s in (0, 2)], (at(2), "a", 2, 1, 50, 3, "h"),
                (at(2), "a", 0, 1, 50, 2, "h"), (at(2), "b", 0, 1, 50, 0, "h"), (at(2), "b", 2, 1, 1, 4, "h"))
    got = {(r.interval_end.day - 1, r.wait_type): tuple(r)[5:] for r in activity.bottleneck_culprits(w, f, m, q).collect()}
    nobody = (None,) * 7
    assert got == {
        # Log files 5.2 and 6.2 stalled equally, as did data files 5.1 and 6.1, and three statements used as much CPU.
        (2, "WRITELOG"): (5, 2, "5LOG", None, None, None, 8), (2, "PAGEIOLATCH_SH"): (5, 1, "5ROWS", None, None, None, 7),
        (2, "CXPACKET"): (None, None, None, "a", 0, -1, 50), (2, "ASYNC_NETWORK_IO"): (None, None, None, "b", 2, -1, 4),
        # Nothing was captured with the third interval.
        **{(3, k): nobody for k in kinds[:4]}}


def test_equal_suggestions_make_one_index(spark):
    def suggestion(handle, equality, inequality, included, table="[d].[s].[t]"):
        return dict(instance_id=1, database_id=5, index_handle=handle, index_group_handle=handle, statement=table,
                    equality_columns=equality, inequality_columns=inequality, included_columns=included)

    details = rows(spark, "missing_index_details", [
        suggestion(9, "[b], [a]", "[c]", "[x], [a]"), suggestion(4, "[a], [b]", "[b], [c]", "[w,1], [x]"),
        suggestion(5, "[a]", "[b], [c]", None), suggestion(6, None, None, "[x]"), suggestion(7, "[served]", None, None),
        suggestion(8, "[A], [b]", "[c]", None)])
    usage = rows(spark, "missing_index_stats", [dict(instance_id=1, group_handle=h, user_seeks=h, avg_total_user_cost=1.0, avg_user_impact=1.0)
                                                for h in range(4, 10)])
    catalog = rows(spark, "index_catalog", [dict(instance_id=1, database_id=5, index_id=2, object_id=1, schema_name="s", table_name="t", index_name="i",
                                                 is_disabled=False, key_columns=["served"], included_columns=[])])
    got = {tuple(r.key_columns): (r.included_columns, r.suggestions, r.improvement_measure, r.command)
           for r in indexes.index_creation_plan(details, usage, catalog).where("size(included_columns) > 0 OR suggestions = 1").collect()}
    start = "CREATE INDEX [IX_missing_"
    assert got == {
        ("[a]", "[b]", "[c]"): (["[w,1]", "[x]"], 3, 18.0, start + "4] ON [d].[s].[t] ([a], [b], [c]) INCLUDE ([w,1], [x]);"),
        ("[A]", "[b]", "[c]"): ([], 1, 8.0, start + "8] ON [d].[s].[t] ([A], [b], [c]);")}


def test_folders(spark):
    f = io(spark, *[(at(1), 5, i, 0, 0, 0, 0, 0) for i in range(1, 6)], *[(at(2), 5, i, 0, 0, n, 10 * i, 0) for i, n in zip(range(1, 6), (1, 3, 0, 2, 1))])
    paths = ["D:\\data\\a.mdf", "D:\\data\\b.mdf", "/var/x/c", "plain"]
    m = rows(spark, "master_files", [dict(instance_id=1, database_id=5, file_id=i + 1, physical_name=p) for i, p in enumerate(paths)])
    got = {r.folder: (r.files, r.writes, r.write_latency_ms, r.write_rank) for r in files.folder_latency(f, m).collect()}
    assert got == {"D:\\data\\": (2, 4, 7, 2), "": (1, 2, 20, 1), "/var/x/": (1, 0, None, 3)}


def test_test_rows_do_not_depend_on_blocks(spark, tmp_dir, monkeypatch):
    inventory = rows(spark, "server_databases", [dict(instance_id=i, captured_at=at(d, i)) for i in (1, 2) for d in (0, 3, 3)])
    whole = sorted(map(tuple, generate.instance_rows(inventory, 25).collect()))
    monkeypatch.setattr(generate, "BLOCK_ROWS", 7)
    cut = generate.instance_rows(inventory, 25)
    assert sorted(map(tuple, cut.collect())) == whole and len(whole) == 50
    assert generate.fill_test_table(cut, os.path.join(tmp_dir, "rows"), 50).count() == 50
    with pytest.raises(generate.RowCountError):
        generate.fill_test_table(cut, os.path.join(tmp_dir, "wrong"), 51)
