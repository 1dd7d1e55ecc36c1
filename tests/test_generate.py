"""Generators and the name drill: reproducible at any partition count."""

import datetime as dt
import hashlib
import os

from brute import table
from data_folder import data_root
from fleetdoc.operators import generate
from fleetdoc.plans.registry import JOBS

AS_OF = dt.datetime(2026, 12, 31, 13, 45, 7)


def h(seed, tag, i):
    return int(hashlib.md5(f"{seed}:{tag}:{i}".encode()).hexdigest()[:8], 16)


def test_synthetic_rows_match_python(spark):
    rows = generate.synthetic_rows(spark, AS_OF, n=300, seed=7).collect()
    assert [r.id for r in rows] == list(range(1, 301))
    for r in rows:
        assert r.random_int == h(7, "int", r.id) % 10000
        assert r.random_string == "".join(chr(65 + h(7, f"c{i}", r.id) % 26) for i in (1, 2, 3))
        assert r.random_date == AS_OF - dt.timedelta(days=h(7, "day", r.id) % 1000)
        g = hashlib.md5(f"7:guid:{r.id}".encode()).hexdigest()
        assert r.random_guid == f"{g[:8]}-{g[8:12]}-{g[12:16]}-{g[16:20]}-{g[20:]}"


def test_row_count(spark):
    assert generate.row_count(generate.synthetic_rows(spark, AS_OF, n=1234)).first()[0] == 1234


def test_draws_do_not_depend_on_partitioning(spark):
    words = [f"w{i:04d}" for i in range(500)]
    a = generate.random_draws(spark.createDataFrame([(w,) for w in words], "word string")
                              .repartition(1), "word", n=50, seed=3)
    b = generate.random_draws(spark.createDataFrame([(w,) for w in reversed(words)],
                                                    "word string").repartition(7),
                              "word", n=50, seed=3)
    want = [(i, sorted(words)[h(3, "draw", i) % 500]) for i in range(1, 51)]
    assert sorted(map(tuple, a.collect())) == want
    assert sorted(map(tuple, b.collect())) == want


def test_empty_pool_gives_no_draws(spark):
    pool = spark.createDataFrame([], "word string")
    assert generate.random_draws(pool, "word", n=5).count() == 0


def test_classify_first_new_draw_only(spark):
    draws = spark.createDataFrame([(1, "alpha"), (2, "bravo"), (3, "alpha"), (4, "Charlie")],
                                  "draw_no long, name string")
    existing = spark.createDataFrame([("CHARLIE",), ("delta",)], "name string")
    got = sorted(map(tuple, generate.classify_new_names(draws, existing).collect()))
    assert got == [(1, "alpha", "created"), (2, "bravo", "created"), (3, "alpha", "skipped"),
                   (4, "Charlie", "skipped")]


def test_random_database_drill_matches_python(spark):
    d = os.path.join(data_root(), "sf0.01")
    sdb = table(d, "server_databases")
    inst = min(r["instance_id"] for r in sdb)
    existing = {r["name"].lower() for r in sdb if r["instance_id"] == inst}
    pool = sorted(generate.SPELLING_ALPHABET)
    want, seen = [], set()
    for i in range(1, 11):
        name = pool[h(42, "draw", i) % len(pool)]
        status = "created" if name.lower() not in existing and name.lower() not in seen \
            else "skipped"
        seen.add(name.lower())
        want.append((i, name, status))
    got = sorted(map(tuple, JOBS["random_database_drill"](spark, d).collect()))
    assert got == want
