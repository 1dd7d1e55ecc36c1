"""Every stage of the corpus pipeline, on documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline

# Extra columns have names that the stages or their operators use.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, top_probability string, _position int, "
          "kept string, removed string, position string, row string, c1 string")
EXTRA = ("own", 7, "kept", "gone", "p", "r", "c")


def sentence(rng, kind, size=40):
    return " ".join(f"{kind}{rng.randrange(60)}" for _ in range(size))


@pytest.fixture()
def tables(spark, tmp_dir):
    """Good and toxic documents with labels, a benchmark, and a writer of documents."""
    rng = random.Random(8)
    rated = [(i, sentence(rng, "bad" if i % 2 else "good")) for i in range(400)]
    spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"q{i}" for i in range(15)))], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    def documents(texts):
        path = os.path.join(tmp_dir, f"docs{len(texts)}")
        rows = [(i, x, "en", "s", len(x or ""), *EXTRA) for i, x in texts]
        spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(path)
        return spark.read.parquet(path)

    return tmp_dir, documents, rated


def kept(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(r)[5:] == EXTRA for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go(spark, tables):
    folder, documents, rated = tables
    docs = documents(rated)
    got = kept(pipeline.keep_good_documents(spark, docs, folder), docs)
    assert set(got) == {i for i, _ in rated if i % 2 == 0}


def test_one_of_similar_documents_stays(spark, tables):
    folder, documents, _ = tables
    rng = random.Random(9)
    text = sentence(rng, "w", 100)
    docs = documents([(1, text), (2, text + " end"), (3, text), (4, sentence(rng, "v")), (5, None), (6, None), (7, "")])
    got = kept(pipeline.keep_one_of_similar(spark, docs, folder), docs)
    assert len(set(got) & {1, 2, 3}) == 1 and {4, 5, 6, 7} <= set(got)


def test_repeats_and_benchmark_passages_are_cut(spark, tables):
    folder, documents, _ = tables
    passage, item = sentence(random.Random(10), "w", 40), " ".join(f"q{i}" for i in range(15))
    docs = documents([(1, "one " + passage), (2, passage + " two"), (3, f"a {item} b"), (4, None)])
    got = kept(pipeline.cut_repeated_passages(spark, docs, folder), docs)
    assert got == {1: "one " + passage, 2: " two", 3: f"a {item} b", 4: None}
    got = kept(pipeline.cut_benchmark_passages(spark, docs, folder), docs)
    assert got[3].split() == ["a", "b"] and got[2] == passage + " two"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary that TOKENIZER_DIR names")
def test_whole_run_and_empty_documents(spark, tables):
    folder, documents, rated = tables
    docs = documents(rated[:3])
    for stage in (stage for _, stage in pipeline.STAGES):
        assert stage(spark, docs.limit(0), folder).isEmpty()
    docs.write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r.n_tokens for r in pipeline.run(spark, folder).collect()}
    # Too few documents are rated here to reject any.
    assert set(got) == {0, 1, 2} and min(got.values()) > 0
