"""Vectors, components, archives and shards, on rows made up for the tests."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from fleetdoc.llm import components, shards, vectors, warc


def groups(count, pairs):
    least = np.arange(count)
    for _ in range(count):
        before = least.copy()
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if (before == least).all():
            return least.tolist()
    return least.tolist()


def test_components_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_PAIRS", 60)
    pairs = np.random.default_rng(0).integers(0, 300, (220, 2)).tolist()
    expected = groups(300, pairs)
    rows = components.connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id for r in rows} == {x for a, b in pairs if a != b for x in (a, b)}
    assert all(expected[r.id] == r.component for r in rows)


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "HOME_ROWS", 40)
    monkeypatch.setattr(vectors, "VISITOR_ROWS", 60)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 16))[rng.integers(0, 60, 240)] + rng.normal(size=(240, 16)) * 0.25
    points[200:] = points[:40]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, x, "c") for i, x in enumerate([*points.tolist(), *odd])]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    least = groups(240, np.argwhere(linked))
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"))
    for row in got.collect():
        known = row.vec_id < 240
        assert row.n_links == (linked[row.vec_id].sum() if known else 0)
        assert row.component_id == (least[row.vec_id] if known else row.vec_id)
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_archives(spark):
    texts = [None, "", "same", "é" * 1000, "same", "same", "<html>\r\n\r\n</html>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\n", x, "d") for i, x in enumerate(texts)],
                                  "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, warc.archive_folder(pages))
    for row in warc.read_archives(index).collect():
        data = (texts[row.page_id] or "").encode()
        last = max(i for i, x in enumerate(texts) if (x or "").encode() == data)
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if last == row.page_id else ("revisit", last))
        assert row.payload == (data if last == row.page_id else b"")
    assert warc.read_archives(warc.write_archives(pages.where("false"), warc.archive_folder(pages))).count() == 0


def test_shards_of_many_equal_keys(spark, tmp_dir):
    rows = [(7 if i % 3 == 0 else i, None if i == 5 else "x" * (i % 50 * 10), "s") for i in range(2000)] + [(9, "y" * 30000, "s")]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").write.parquet(f"{tmp_dir}/in")
    written = shards.write_shards(spark.read.parquet(f"{tmp_dir}/in"), f"{tmp_dir}/out", "doc_id", "text", 20_000)
    sizes = written.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("rows"),
                                         F.max("shard_bytes").alias("told")).collect()
    assert sum(r.rows for r in sizes) == len(rows)
    assert all((r["size"] or 0) == r.told and (r.told <= 20_000 or r.rows == 1) for r in sizes)
