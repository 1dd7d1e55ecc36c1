"""Text exports give back every value that was written, and damaged ones as NULL."""

import os

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from fleetdoc.operators.ingest import export_profile
from fleetdoc.operators.layout import multiset_difference
from fleetdoc.sources.schemas import RELATIONS, SCHEMAS
from fleetdoc.sources.telemetry import MissingColumnsError, read_relation, telemetry_scan, write_export

# Made-up texts that text formats tend to damage.
HARD_TEXTS = [None, "", " ", " a ", "a,b", 'say "x"', '"', '""', "a\nb", "a\r\nb", "\r", "\n\n", "tab\t", "back\\slash",
              "end\\", '\\"', "\\N", "null", "NULL", "é🙂", '["a"]', "#x", "'q'", " ", "{}"]


def written(df, folder, fmt):
    path = os.path.join(folder, f"{fmt}-export")
    write_export(df, path, fmt)
    return path


@pytest.mark.parametrize("fmt", ["csv", "json"])
@pytest.mark.parametrize("relation", RELATIONS)
def test_round_trip_of_every_relation(spark, tmp_dir, relation, fmt):
    df = read_relation(spark, os.path.join(data_root(), "odd"), relation)
    back = telemetry_scan(spark, written(df, tmp_dir, fmt), relation, fmt)
    assert back.schema == df.schema
    assert multiset_difference(df, back).isEmpty()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_hard_texts_and_lists(spark, tmp_dir, fmt):
    lists = [None, [], [""], [None], ["a", None, "b,c"], ['"', "\n"], ["null"]]
    rows = [(i, x, lists[i % len(lists)]) for i, x in enumerate(HARD_TEXTS)]
    schema = SCHEMAS["index_catalog"]
    df = spark.createDataFrame(rows, "instance_id bigint, index_name string, key_columns array<string>")
    df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    back = telemetry_scan(spark, written(df.coalesce(1), tmp_dir, fmt), "index_catalog", fmt)
    got = {r.instance_id: (r.index_name, r.key_columns) for r in back.collect()}
    assert got == {i: (x, y) for i, x, y in rows}
    # Columns that are NULL in every row are there, with their types.
    assert back.schema == schema and back.where("object_id IS NOT NULL").isEmpty()


def test_damaged_values_become_null_and_rows_stay(spark, tmp_dir):
    # Made-up damage: numbers, times, flags and lists that do not fit their types.
    lines = {"csv": 'instance_id,sql_handle,dbid,encrypted,text,extra\n1,a,n/a,maybe,"x ""y""",kept\n2,b,7,true,,\nx,c,70000,false,"",z\n',
             "json": '{"instance_id":1,"sql_handle":"a","dbid":"n/a","encrypted":"maybe","text":"x \\"y\\"","extra":"kept"}\n'
                     '{"instance_id":2,"sql_handle":"b","dbid":7,"encrypted":true}\n'
                     '{"instance_id":"x","sql_handle":"c","dbid":70000,"encrypted":false,"text":"","extra":"z"}\n'}
    for fmt, text in lines.items():
        path = os.path.join(tmp_dir, f"damaged.{fmt}")
        with open(path, "w") as out:
            out.write(text)
        got = sorted(map(tuple, telemetry_scan(spark, path, "sql_texts", fmt).collect()), key=lambda r: r[1])
        assert got == [(1, "a", None, None, 'x "y"', "kept"), (2, "b", 7, True, None, None), (None, "c", None, False, "", "z")]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_missing_column_fails(spark, tmp_dir, fmt):
    df = read_relation(spark, os.path.join(data_root(), "odd"), "sql_texts").limit(3)
    path = written(df.drop("encrypted"), tmp_dir, fmt)
    with pytest.raises(MissingColumnsError, match="encrypted"):
        telemetry_scan(spark, path, "sql_texts", fmt)


def test_json_that_leaves_nulls_out(spark, tmp_dir):
    path = os.path.join(tmp_dir, "short.json")
    with open(path, "w") as out:
        out.write('{"instance_id":1,"sql_handle":"a"}\n')
    got = telemetry_scan(spark, path, "sql_texts", "json", all_fields=False).first()
    assert tuple(got) == (1, "a", None, None, None)
    with pytest.raises(MissingColumnsError):
        telemetry_scan(spark, path, "sql_texts", "json")


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_empty_export(spark, tmp_dir, fmt):
    df = read_relation(spark, os.path.join(data_root(), "odd"), "sql_texts").limit(0)
    back = telemetry_scan(spark, written(df, tmp_dir, fmt), "sql_texts", fmt)
    assert back.schema == df.schema and back.isEmpty()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_are_compressed(spark, tmp_dir, fmt):
    df = spark.createDataFrame([(1, "a")], "instance_id bigint, sql_handle string")
    parts = [n for n in os.listdir(written(df, tmp_dir, fmt)) if n.startswith("part-")]
    assert parts and all(n.endswith(f".{fmt}.gz") for n in parts)


def test_profile_leaves_out_extremes_without_one_text(spark):
    df = spark.createDataFrame([(1, 2.5, True, ["a"]), (3, None, False, [])], "a int, b double, c boolean, d array<string>")
    got = {r.column_name: tuple(r)[3:] for r in export_profile({("t", "csv"): df}).collect()}
    assert got == {"a": (2, 0, 2, "1", "3"), "b": (2, 1, 1, None, None), "c": (2, 0, 2, None, None), "d": (2, 0, 2, None, None)}
