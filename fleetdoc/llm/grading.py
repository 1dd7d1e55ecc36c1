"""Grade documents with an ordinal cumulative-link regression.

Each text becomes hashed counts of its words, of the words' beginnings, and of
their shapes (capitals, trailing signs, repetition of the word before). One
weight per hash value is shared by all grades; ordered thresholds t1 < t2 < ...
cut the resulting score: P(grade >= k) = sigmoid(score - t_k). Documents are
selected by the probability of the highest grade or by their expected grade.

A null text, or one without words, gets the score 0. Repeated documents get equal grades.
Ratings without a document, and missing ones, teach nothing. Without any rated document there
is an even chance for the highest of two grades, so nothing is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetdoc.llm.storage import on_batches
from fleetdoc.llm.words import ALPHANUMERIC, SPACED, WordTable, byte_hashes, mix, pieces, slice_hashes

BUCKETS = 1 << 18
# Most rated documents that a model is fitted on.
TRAINING_ROWS = 10_000
# Features of fewer training documents than this carry no weight.
LEAST_DOCUMENTS = 12
PREFIX_BYTES = 4
# Documents are kept from this probability of the highest grade on.
KEEP_PROBABILITY = 0.5


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash value of each feature occurrence."""
    words = WordTable(data, bounds, ALPHANUMERIC)
    ends = np.minimum(words.ends, words.starts + PREFIX_BYTES)
    begins = mix(slice_hashes(byte_hashes(words.data), words.starts, ends) ^ np.uint64(1))
    tokens = WordTable(data, bounds, SPACED)
    last = tokens.data[tokens.ends - 1].astype(np.uint64)
    sign = np.where((last < 128) & ~ALPHANUMERIC[tokens.data[tokens.ends - 1]], last, np.uint64(0))
    second = np.minimum(tokens.starts + 1, tokens.ends - 1)
    capital = (data[second] >= 65) & (data[second] <= 90) & (tokens.ends - tokens.starts > 1)
    again = np.concatenate([[False], tokens.hashes[1:] == tokens.hashes[:-1]])[:len(tokens.hashes)]
    shape = mix(sign * np.uint64(4) + capital * np.uint64(2) + again + np.uint64(1 << 32))
    return (np.concatenate([words.owner(), words.owner(), tokens.owner()]),
            np.concatenate([words.hashes, begins, shape]) & np.uint64(BUCKETS - 1))


def weighted(texts: np.ndarray, values: np.ndarray, count: int,
             use: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text with the root of their share of the text."""
    total = np.bincount(texts, minlength=count)
    if use is not None:
        kept = use[values]
        texts, values = texts[kept], values[kept]
    pairs, counts = np.unique(texts.astype(np.uint64) * np.uint64(BUCKETS) + values, return_counts=True)
    rows, columns = (pairs // np.uint64(BUCKETS)).astype(np.int64), (pairs % np.uint64(BUCKETS)).astype(np.int64)
    return rows, columns, np.sqrt(counts / total[rows])


def fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
        steps: int = 150, penalty: float = 2e-5, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` (0, 1, ...)."""
    names, column = np.unique(columns, return_inverse=True)
    levels = max(2, int(grades.max(initial=0)) + 1)
    above = grades[:, None] >= np.arange(1, levels)
    # The first threshold, then the logs of the gaps between them.
    share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log(1 / share - 1)) + 0.1 * np.arange(levels - 1)
    state = np.concatenate([np.zeros(len(names)), cuts[:1], np.log(np.diff(cuts))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, gaps = state[:len(names)], np.exp(state[len(names) + 1:])
        thresholds = state[len(names)] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, values * weights[column], len(grades))
        tail = np.column_stack([np.ones(len(grades)), 1 / (1 + np.exp(thresholds - score[:, None])),
                                np.zeros(len(grades))])
        at = np.arange(len(grades))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-12)
        slope = tail * (1 - tail)
        # Derivatives of the log-likelihood by the score and by each threshold.
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_cut = np.zeros((len(grades), levels + 1))
        by_cut[at, grades] -= slope[at, grades] / chance
        by_cut[at, grades + 1] += slope[at, grades + 1] / chance
        cut = by_cut[:, 1:-1].mean(axis=0)
        tails = np.cumsum(cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, values * by_score[rows], len(names)) / len(grades)
                                   - penalty * weights, tails[:1], tails[1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        state = state + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[names] = state[:len(names)]
    return weights, state[len(names)] + np.concatenate([[0], np.cumsum(np.exp(state[len(names) + 1:]))])


def _train(batches):
    """Fit a model on all rows of one partition: hashed features and grades."""
    rows, columns, values, grades, seen = [], [], [], [], 0
    for batch in batches:
        sizes = batch.column("columns").value_lengths().to_numpy()
        rows.append(np.repeat(np.arange(len(sizes)) + seen, sizes))
        columns.append(batch.column("columns").flatten().to_numpy())
        values.append(batch.column("values").flatten().to_numpy())
        grades.append(batch.column("grade").to_numpy())
        seen += len(sizes)
    if seen:
        rows, columns, values, grades = map(np.concatenate, (rows, columns, values, grades))
        often = np.bincount(columns, minlength=BUCKETS) >= LEAST_DOCUMENTS
        kept = often[columns]
        weights, thresholds = fit(rows[kept], columns[kept].astype(np.int64), values[kept], grades)
        yield pa.RecordBatch.from_pydict({"weights": [weights], "thresholds": [thresholds]})


def fit_grades(docs: DataFrame, ratings: DataFrame, grade: Column, doc_id: str = "doc_id", text: str = "text",
               sample: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most ``sample`` rated documents, chosen by the hash of their id.

    ``grade`` is an expression over ``ratings`` that gives 0, 1, ...; rows
    where it is null are left out.
    """
    chosen = ratings.select(F.col(doc_id).alias("id"), grade.cast("int").alias("grade")).where(
        "id IS NOT NULL AND grade IS NOT NULL").orderBy(F.xxhash64("id"), "grade").limit(sample)
    rated = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def extract(batches):
        for rows, data, bounds in pieces(batches, "text"):
            row, column, value = weighted(*features(data, bounds), rows.num_rows)
            ends = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(column, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(value, pa.float32())), rows.column("grade")],
                ["columns", "values", "grade"])

    model = rated.mapInArrow(extract, "columns array<int>, values array<float>, grade int").repartition(
        1).mapInArrow(_train, "weights array<double>, thresholds array<double>").first()
    if model is None:
        return np.zeros(BUCKETS), np.zeros(1)
    return np.array(model[0]), np.array(model[1])


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_probability``, that of the highest grade.

    Input columns of those names are replaced.
    """
    docs = docs.drop("expected_grade", "top_probability")
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def score(batches):
        weights, thresholds = shared.value
        for rows, data, bounds in pieces(batches, text):
            row, column, value = weighted(*features(data, bounds), rows.num_rows, weights != 0)
            total = np.bincount(row, value * weights[column], rows.num_rows)
            tail = 1 / (1 + np.exp(thresholds - total[:, None]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(tail.sum(axis=1)), pa.array(tail[:, -1])],
                                             [*rows.schema.names, "expected_grade", "top_probability"])

    schema = T.StructType([*docs.schema, T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("top_probability", T.DoubleType())])
    return docs.mapInArrow(on_batches(score), schema)
