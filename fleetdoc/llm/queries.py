"""Ready-to-run corpus jobs over a folder of tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetdoc.llm import (decontaminate, grading, language_model, licenses, passages, repeats, search, shards, shingle_join,
                          tokenizer, vectors, warc)
from fleetdoc.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the benchmark passages that each repeats.

    Per document: words, words inside a passage, items found, and a digest of
    their ids.
    """
    found = decontaminate.find_passages(_table(spark, tables_dir, "documents"),
                                        _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that link up at a cosine of 0.9 or more."""
    return vectors.near_duplicates(_table(spark, tables_dir, "embeddings"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in seekable WARC bundles and read every record back."""
    pages = _table(spark, tables_dir, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)))
    return records.drop("payload")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into shards of at most 16 MB of text; list where each went."""
    written = shards.write_shards(_table(spark, tables_dir, "documents"),
                                  scratch_path(spark, "shards"), "doc_id", "text")
    return written.select("doc_id", "shard", F.octet_length("text").alias("n_bytes"), "shard_bytes")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_model.score_documents(_table(spark, tables_dir, "documents"), seventh != 2)


def learn_grades(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A model of the ratings in ``labels``: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    return grading.fit_grades(docs, labels, grade)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents")
    graded = grading.grade_documents(docs, learn_grades(docs, _table(spark, tables_dir, "labels")))
    return graded.select("doc_id", "expected_grade", "top_probability",
                         (F.col("top_probability") >= grading.KEEP_PROBABILITY).alias("kept"))


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; count its tokens and digest both results."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = tokenizer.encode_texts(docs, vocabulary).drop("text")
    return tokenizer.decode_tokens(encoded, vocabulary).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with their places."""
    return licenses.find_notices(_table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    cut = passages.remove_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
