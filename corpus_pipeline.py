"""Turn raw documents into token sequences for training, stage by stage.

Each stage takes what the one before it kept, and its result is written before
the next one starts, so a failed run can go on from the last stage. All stages but
the last return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.llm import decontaminate, grading, queries, repeats, shingle_join, tokenizer
from fleetdoc.llm.storage import stored


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbered columns, which clash with none that a stage adds, and the name of the text."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))), f"c{docs.columns.index('text')}"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from ``labels`` finds toxic or poor."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    rows, text = _numbered(docs)
    graded = grading.grade_documents(rows, queries.learn_grades(docs, labels), text)
    return graded.where(F.col("top_probability") >= grading.KEEP_PROBABILITY).select(rows.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by their position, so repeated ids do no harm.
    """
    plain, text = _numbered(docs)
    rows = plain.withColumn("position", F.monotonically_increasing_id())
    groups = shingle_join.similar_documents(rows, "position", text)
    others = groups.where("position <> component_id").select("position")
    return rows.join(others, "position", "left_anti").select(plain.columns).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus."""
    return _measured(repeats.cut_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the ``benchmark`` items."""
    return _measured(decontaminate.remove_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, by the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenizer.encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text").withColumn(
        "n_tokens", F.size("tokens"))


STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of similar documents", keep_one_of_similar),
    ("cut repeated passages", cut_repeated_passages),
    ("cut benchmark passages", cut_benchmark_passages),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
