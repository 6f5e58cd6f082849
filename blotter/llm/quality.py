"""Grade documents with an ordinal regression on hashed text, and keep the good ones.

Raters give grades 0, 1, .. K.  A cumulative-link model explains them with one
score per document, the sum of shared weights over its text features, and K
ascending thresholds: ``P(grade >= k) = sigmoid(score - threshold[k])``.  The
model gives each document an expected grade and the probability of reaching the
grade that a selection asks for.

Features are hashed words and word beginnings (endings vary, so unseen words of
a known stem still count) and immediate repetitions.  A feature's value is the
square root of its share of the document's words, which makes long and short
texts comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.words import find_words, portions, prefix_hashes
from blotter.session import ship_package

BUCKET_BITS = 18
STEMS = (4, 7)


@dataclass
class GradeModel:
    weights: np.ndarray     # one per feature bucket
    thresholds: np.ndarray  # ascending, one per grade above 0

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k = 1 .. K, one row per score."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -40, 40)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts: row, bucket and value, sorted by row."""
    words = find_words(texts)
    own = words.owners()
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1]))
    shift = np.uint64(64 - BUCKET_BITS)
    hashes = [words.hashes, *(prefix_hashes(words, n) + np.uint64(n << 50) for n in STEMS)]
    keys = np.concatenate([(own << BUCKET_BITS) + (h >> shift).astype(np.int64) for h in hashes]
                          + [own[again] << BUCKET_BITS])  # bucket 0: a word right after itself
    keys, times = np.unique(keys, return_counts=True)
    rows = keys >> BUCKET_BITS
    values = 10 * np.sqrt(times / np.maximum(words.counts(), 1)[rows])
    return rows, (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32), values.astype(np.float32)


def fit_grades(rows, buckets, values, grades, steps: int = 100, rate: float = 0.1, decay: float = 1e-3) -> GradeModel:
    """Maximum likelihood with L2 decay, by Adam over all rated documents at once.

    Features of fewer than three documents can't generalise and keep weight 0.
    """
    n, top = len(grades), int(grades.max(initial=0))
    if not top:
        return GradeModel(np.zeros(1 << BUCKET_BITS, np.float32), np.full(1, -40.0))
    known, buckets, uses = np.unique(buckets, return_inverse=True, return_counts=True)
    common = uses >= 3
    rows, values, buckets = (x[common[buckets]] for x in (rows.astype(np.intp), values.astype(float), buckets))
    known, buckets = known[common], (np.cumsum(common) - 1)[buckets]
    at = np.arange(n)
    reached = np.bincount(grades, minlength=top + 1)[::-1].cumsum()[::-1][1:] / n
    odds = np.clip(reached, 0.01, 0.99)
    size = len(known)
    params = np.concatenate([np.zeros(size), -np.log(odds / (1 - odds))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * params[buckets], n)
        tail = GradeModel(params[:size], params[size:]).tails(score)
        tail = np.hstack([np.ones((n, 1)), tail, np.zeros((n, 1))])
        upper, lower = tail[at, grades], tail[at, grades + 1]
        likelihood = np.maximum(upper - lower, 1e-9) * n
        up, low = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = np.concatenate([
            np.bincount(buckets, values * (low - up)[rows], size) + decay * params[:size],
            np.bincount(grades, up, top + 1)[1:] - np.bincount(grades, low, top + 1)[:-1],
        ])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        params -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        params[size:].sort()
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[known] = params[:size]
    return GradeModel(weights, params[size:])


def train_grades(documents: DataFrame, ratings: DataFrame, sample: int = 4000) -> GradeModel:
    """Fit the model on at most ``sample`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0.  Rows with a null
    are left out; a document rated twice has its lowest grade.  Without any
    rating above 0 the model gives every document the top grade.
    """
    ship_package(documents.sparkSession)
    rated = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
             .groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches):
        for batch in portions(batches):
            rows, buckets, values = text_features(batch.column("text"))
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("grade"), pa.ListArray.from_arrays(ends, buckets),
                 pa.ListArray.from_arrays(ends, values)], ["doc_id", "grade", "buckets", "values"])

    found = (documents.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
             .select("doc_id", "text", "grade")
             .mapInArrow(features, "doc_id long, grade int, buckets array<int>, values array<float>")
             .groupBy("doc_id").agg(F.min(F.struct("grade", "buckets", "values")).alias("one"))
             .orderBy("doc_id").select("one.*").toArrow().combine_chunks())
    lists = found.column("buckets").combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return fit_grades(np.repeat(np.arange(len(lengths)), lengths), lists.flatten().to_numpy(),
                      found.column("values").combine_chunks().flatten().to_numpy(),
                      found.column("grade").to_numpy())


def _scored(batches, model: GradeModel):
    for batch in portions(batches):
        rows, buckets, values = text_features(batch.column("text"))
        yield batch, model.tails(np.bincount(rows, values * model.weights[buckets], batch.num_rows))


def grade_documents(documents: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """Score every document: ``doc_id, expected_grade, tail_probability``.

    ``tail_probability`` is that of a grade of ``least`` or more.  A null text is
    scored as an empty one; repeated rows each get their own equal row.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, tails in _scored(batches, shared.value):
            tail = tails[:, min(least, tails.shape[1]) - 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(1)), pa.array(tail)],
                                             ["doc_id", "expected_grade", "tail_probability"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, expected_grade double, tail_probability double")


def select_documents(documents: DataFrame, model: GradeModel, least: int, probability: float = 0.5) -> DataFrame:
    """The documents, all columns kept, that reach grade ``least`` with at least ``probability``."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def select(batches):
        for batch, tails in _scored(batches, shared.value):
            yield batch.filter(pa.array(tails[:, min(least, tails.shape[1]) - 1] >= probability))

    return documents.mapInArrow(select, documents.schema)
