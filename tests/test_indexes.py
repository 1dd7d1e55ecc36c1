"""Index jobs against plain-Python versions."""

import os
import re

import pytest

from brute import group, table
from data_folder import data_root
from fleetdoc.plans.registry import JOBS

FOLDERS = ["sf0.01", "odd"]


def _lower(xs):
    return tuple(x.lower() for x in xs)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_indexes(spark, folder):
    d = os.path.join(data_root(), folder)
    idx = [r for r in table(d, "index_catalog") if r["index_id"] != 0]
    want = set()
    for k, rs in group([{**r, "k": _lower(r["key_columns"])} for r in idx],
                       ("instance_id", "database_id", "object_id", "k")).items():
        if len(rs) >= 2:
            names = tuple(sorted(r["index_name"] for r in rs if r["index_name"] is not None))
            incl = {frozenset(_lower(r["included_columns"])) for r in rs}
            want.add((*k[:3], k[3], len(rs), names, len(incl) == 1))
    got = {(r.instance_id, r.database_id, r.object_id, tuple(r.key_columns), r.indexes,
            tuple(r.index_names), r.same_includes)
           for r in JOBS["duplicate_indexes"](spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_redundant_prefix_indexes(spark, folder):
    d = os.path.join(data_root(), folder)
    idx = [r for r in table(d, "index_catalog") if r["index_id"] != 0 and not r["is_disabled"]]
    want = set()
    for k, rs in group(idx, ("instance_id", "database_id", "object_id")).items():
        for a in rs:
            if a["is_primary_key"] or a["is_unique"] or not a["key_columns"]:
                continue
            for b in rs:
                ka, kb = _lower(a["key_columns"]), _lower(b["key_columns"])
                if b is not a and len(ka) < len(kb) and kb[:len(ka)] == ka:
                    want.add((*k, a["index_id"], a["index_name"], b["index_id"],
                              b["index_name"]))
    got = {tuple(r) for r in JOBS["redundant_prefix_indexes"](spark, d).collect()}
    assert got == want


def _parts(statement):
    return [p.replace("]]", "]") for p in re.findall(r"\[((?:[^\]]|\]\])*)\]", statement)]


def _cols(s):
    if s is None:
        return []
    out = [re.sub(r"^\[|\]$", "", c.strip()) for c in s.split(",")]
    return [c.lower() for c in out if c]


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_index_already_covered(spark, folder):
    d = os.path.join(data_root(), folder)
    idx = [r for r in table(d, "index_catalog") if r["index_id"] != 0 and not r["is_disabled"]]
    want = set()
    for s in table(d, "missing_index_details"):
        parts = _parts(s["statement"])
        if len(parts) < 2:
            continue
        schema, tname = parts[-2].lower(), parts[-1].lower()
        eq, ineq = _cols(s["equality_columns"]), _cols(s["inequality_columns"])
        best = None
        for i in idx:
            if (i["instance_id"], i["database_id"]) != (s["instance_id"], s["database_id"]):
                continue
            if (i["schema_name"].lower(), i["table_name"].lower()) != (schema, tname):
                continue
            keys = list(_lower(i["key_columns"]))
            if (len(keys) >= len(eq) + len(ineq) and sorted(keys[:len(eq)]) == sorted(eq)
                    and keys[len(eq):len(eq) + len(ineq)] == ineq):
                if best is None or i["index_id"] < best["index_id"]:
                    best = i
        if best is not None:
            want.add((s["instance_id"], s["database_id"], s["index_handle"], s["statement"],
                      best["index_id"], best["index_name"]))
    got = {tuple(r) for r in JOBS["missing_index_already_covered"](spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_index_columns(spark, folder):
    d = os.path.join(data_root(), folder)
    cat = table(d, "index_catalog")
    name = cat[0]["table_name"]
    want = []
    for r in cat:
        if r["table_name"].lower() != name.lower() or r["type_desc"] == "HEAP":
            continue
        base = (r["instance_id"], r["database_id"], r["schema_name"], r["index_name"],
                r["type_desc"], r["is_primary_key"], r["is_unique"])
        want += [(*base, c, i, False) for i, c in enumerate(r["key_columns"], 1)]
        want += [(*base, c, 0, True) for c in r["included_columns"]]
    from fleetdoc.plans import indexes
    got = [tuple(r) for r in indexes.table_index_columns(spark, d, table=name.upper()).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert indexes.table_index_columns(spark, d, table="no such table").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_maintenance_commands_escape_names(spark, folder):
    d = os.path.join(data_root(), folder)
    for r in JOBS["index_maintenance_worklist"](spark, d).collect():
        assert r.command == "ALTER INDEX [{}] ON [{}].[{}] REORGANIZE;".format(
            r.index_name.replace("]", "]]"), r.schema_name.replace("]", "]]"),
            r.table_name.replace("]", "]]"))


def test_rebuild_tier(spark):
    from fleetdoc.operators import indexes as ops
    from fleetdoc.sources.telemetry import read_relation
    d = os.path.join(data_root(), "sf0.01")
    rows = ops.index_maintenance_worklist(read_relation(spark, d, "index_physical_stats"),
                                          read_relation(spark, d, "index_catalog"),
                                          rebuild_pct=30).collect()
    assert rows
    for r in rows:
        rebuild = r.avg_fragmentation_in_percent > 30
        assert r.action == ("REBUILD" if rebuild else "REORGANIZE")
        assert r.command.endswith("REBUILD WITH (MAXDOP = 4, ONLINE = ON);" if rebuild
                                  else "REORGANIZE;")


def _name_part(statement, from_end):
    if statement is None:
        return None
    parts = re.findall(r"\[((?:[^\]]|\]\])*)\]", statement)
    return parts[-from_end].replace("]]", "]") if len(parts) >= from_end else None


def _lower_trim(value):
    return None if value is None else value.strip(" ").lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_missing_index_patterns(spark, folder):
    d = os.path.join(data_root(), folder)
    measure = {(s["instance_id"], s["group_handle"]):
               float(s["avg_total_user_cost"]) * float(s["avg_user_impact"])
               * float(s["user_seeks"] + s["user_scans"])
               for s in table(d, "missing_index_stats")}
    pats = {}
    for r in table(d, "missing_index_details"):
        parts = [_lower_trim(_name_part(r["statement"], n)) for n in (2, 1)]
        key = (".".join(p for p in parts if p is not None),
               *[_lower_trim(r[c]) for c in ("equality_columns", "inequality_columns",
                                             "included_columns")])
        agg = pats.setdefault(key, [set(), 0, 0.0])
        agg[0].add(r["instance_id"])
        agg[1] += 1
        agg[2] += measure.get((r["instance_id"], r["index_group_handle"]), 0.0)
    want = {k: (len(a[0]), a[1], a[2]) for k, a in pats.items() if len(a[0]) >= 2}
    got = {tuple(r)[:4]: tuple(r)[4:]
           for r in JOBS["fleet_missing_index_patterns"](spark, d).collect()}
    assert set(got) == set(want)
    for k, (instances, suggestions, total) in want.items():
        assert got[k][:2] == (instances, suggestions)
        assert got[k][2] == pytest.approx(total, rel=1e-9)
