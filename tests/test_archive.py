"""Copies of single databases, and what a change of the recovery model did. All rows are made up."""

import datetime as dt
import os

import pytest

from data_folder import data_root
from fleetdoc.operators import archive, files, layout
from fleetdoc.sources.tables import UnsafeDestinationError
from fleetdoc.sources.telemetry import read_relation
from test_activity import at, io, rows

AS_OF = dt.datetime(2026, 12, 31, 6, 30, 15)


def _fleet(spark, *databases, **others):
    """All relations of the archive, empty but for the databases and ``others``."""
    inventory = [dict(instance_id=i, database_id=d, name=n, state_desc=s, captured_at=t) for i, d, n, s, t in databases]
    return {r: rows(spark, r, inventory if r == "server_databases" else others.get(r, [])) for r in archive.DATABASE_COLUMN}


def test_each_database_gets_its_own_rows(spark, tmp_dir):
    text = dict(instance_id=1, sql_handle="h", encrypted=False, text="SELECT 1")
    fleet = _fleet(spark, (1, 5, "a/b", "ONLINE", at(1)), (1, 5, "a/b", "ONLINE", at(1)), (2, 5, "A/B", "ONLINE", at(1)), (1, 4, "msdb", "ONLINE", at(1)),
                   (1, 6, "gone", "ONLINE", at(1)), (1, 6, "gone", "OFFLINE", at(2)), sql_texts=[{**text, "dbid": d} for d in (5, 5, 6, None)])
    result = archive.database_archive(fleet, tmp_dir + "/copies", AS_OF).collect()
    assert len(result) == 2 * len(archive.DATABASE_COLUMN) and len({r.copy_name for r in result}) == 2
    counts = {(r.instance_id, r.database_name, r.relation): r.row_count for r in result if r.row_count}
    assert counts == {(1, "a/b", "server_databases"): 2, (1, "a/b", "sql_texts"): 2, (2, "A/B", "server_databases"): 1}
    assert all("2026-12-31_06-30-15" in r.copy_name for r in result)


def test_a_database_has_one_file_for_all_relations(spark, tmp_dir):
    own = dict(instance_id=1, database_id=5)
    fleet = _fleet(spark, (1, 5, "a", "ONLINE", at(1)), master_files=[own], file_io_stats=[own], store_queries=[own])
    result = archive.database_archive(fleet, tmp_dir + "/copies", AS_OF)
    assert result.where("row_count = 1").count() == 4
    assert len(spark.read.parquet(f"{tmp_dir}/copies/{result.first().copy_name}").inputFiles()) == 1


def test_a_new_copy_replaces_the_old_one_whole(spark, tmp_dir):
    base, database = tmp_dir + "/copies", (1, 5, "a", "ONLINE", at(1))
    file = dict(instance_id=1, database_id=5, file_id=1)
    first = archive.database_archive(_fleet(spark, database, (2, 5, "b", "ONLINE", at(1)), master_files=[file]), base, AS_OF).collect()
    names = {r.instance_id: r.copy_name for r in first}
    archive.database_archive(_fleet(spark, database), base, AS_OF)
    schema = rows(spark, "master_files", []).schema
    assert archive.read_copy(spark, base, names[1], "master_files", schema).isEmpty()
    # The other database was not copied again and keeps its copy.
    assert os.path.isdir(f"{base}/{names[2]}") and len(os.listdir(f"{base}/_replaced/{names[1]}")) == 1


def test_a_damaged_copy_stops_the_job(spark, tmp_dir, monkeypatch):
    fleet = _fleet(spark, (1, 5, "a", "ONLINE", at(1)))
    monkeypatch.setattr(archive, "multiset_difference", lambda a, b: layout.multiset_difference(a, b.limit(0)))
    with pytest.raises(layout.ContentMismatchError):
        archive.database_archive(fleet, tmp_dir + "/copies", AS_OF)
    assert [n for n in os.listdir(tmp_dir + "/copies") if not n.startswith("_")] == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_restore_the_exports(spark, tmp_dir, folder):
    source = os.path.join(data_root(), folder)
    fleet = {r: read_relation(spark, source, r) for r in archive.DATABASE_COLUMN}
    result = archive.database_archive(fleet, tmp_dir + "/copies", AS_OF)
    largest = result.where("relation = 'index_catalog'").orderBy("row_count", ascending=False).first()
    for relation, column in archive.DATABASE_COLUMN.items():
        table = fleet[relation]
        own = table.where((table.instance_id == largest.instance_id) & (table[column] == largest.database_id))
        copy = archive.read_copy(spark, tmp_dir + "/copies", largest.copy_name, relation, table.schema)
        assert layout.multiset_difference(own, copy).isEmpty()
    with pytest.raises(UnsafeDestinationError):
        archive.database_archive(fleet, source, AS_OF)


def test_times_around_a_change_of_the_recovery_model(spark):
    models = [(1, "FULL"), (2, "FULL"), (2, "FULL"), (3, None), (5, "SIMPLE"), (7, "SIMPLE"), (8, "FULL")]
    inventory = rows(spark, "server_databases", [dict(instance_id=1, database_id=5, captured_at=at(d), recovery_model_desc=m) for d, m in models]
                     + [dict(instance_id=1, database_id=6, captured_at=at(d), recovery_model_desc="FULL") for d in (1, 2)])
    catalog = rows(spark, "master_files", [dict(instance_id=1, database_id=5, file_id=f, type_desc=k) for f, k in ((1, "ROWS"), (2, "LOG"), (3, "LOG"))])
    # Writes and stalls double from day to day, so each sum tells its intervals.
    counters = io(spark, *[(at(d), 5, f, 0, 0, 2**d, 3 * 2**d, 0) for d in range(8) for f in (1, 2)], (at(6), 5, 3, 0, 0, 0, 0, 0))
    sized = counters.withColumn("size_on_disk_bytes", counters.num_of_writes + counters.file_id)
    got = [tuple(r)[2:] for r in files.recovery_change_effect(inventory, catalog, sized.union(sized)).orderBy("captured_at").collect()]
    # Up to day 2; days 5 to 7, with the third file as of day 6; nothing from day 8 on.
    assert got == [(at(5), at(2), "FULL", "SIMPLE", 6, 133, 3.0, 3.0), (at(8), at(7), "SIMPLE", "FULL", 133, None, 3.0, None)]
