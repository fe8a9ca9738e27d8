"""Document quality: a linear classifier over n-gram indicators scaled by naive Bayes ratios.

Every document becomes the set of its byte trigrams, hashed to ``2**BITS``
indicators, plus indicators of how many of its word pairs say one word twice
(any, and more than the shares in ``REPEATS``). Each indicator
is scaled by the log ratio of its smoothed counts in good and in poor documents,
and a linear model with hinge loss is fitted to the scaled vectors by dual
coordinate descent. Margins become probabilities by a logistic curve fitted to
labelled documents that the descent did not see.

Fitting uses at most ``SAMPLE_ROWS`` labelled documents, those with the smallest
hashed ids, so what reaches the driver is bounded; scoring reads every document
once, without a shuffle. With no usable labels of both classes, every document
scores 0.5. NULL and empty texts are scored by the model's constant alone;
repeated ids are scored row by row, and count once in fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evfleet.llm.folds import fold, read_table
from evfleet.llm.text_arrays import PRINTED, words_of

BITS = 18
SAMPLE_ROWS = 8000
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
REPEATS = (0.0, 0.05, 0.2, 0.5)
_PATTERNS = len(REPEATS)


@dataclass
class QualityModel:
    weights: np.ndarray
    constant: float
    slope: float
    shift: float

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -40, 40)))


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct indicators that it sets."""
    for words in words_of(column, PRINTED, lower=False):
        data = words.data.astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
        twice = np.flatnonzero(words.hashes[1:] == words.hashes[:-1])
        for i in range(words.texts):
            lo, hi = words.offsets[i], words.offsets[i + 1]
            found = np.unique(codes[lo:max(lo, hi - 2)]) + np.uint32(_PATTERNS)
            a, b = np.searchsorted(twice, [words.bounds[i], max(words.bounds[i], words.bounds[i + 1] - 1)])
            pairs = words.bounds[i + 1] - words.bounds[i] - 1
            patterns = [k for k, share in enumerate(REPEATS) if b - a > share * pairs]
            yield np.concatenate([np.array(patterns, np.uint32), found])


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float, rounds: int) -> np.ndarray:
    """Dual coordinate descent for hinge loss; the last weight belongs to a constant input of 1."""
    weights = np.zeros(len(ratio) + 1)
    inputs = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = [float(x @ x) + 1 for x in inputs]
    alpha = np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ inputs[i] + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[rows[i]] += step * inputs[i]
                weights[-1] += step
                alpha[i] = new
    return weights


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit to indicator sets with labels 0 and 1; a quarter of them sets the logistic curve."""
    size = (1 << BITS) + _PATTERNS
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(size), 0.0, 0.0, 0.0)
    signs = np.where(labels > 0, 1.0, -1.0)
    good, poor = np.ones(size), np.ones(size)
    for row, label in zip(rows, labels, strict=True):
        (good if label else poor)[row] += 1
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())

    def margins(w: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.array([w[rows[i]] @ ratio[rows[i]] / np.sqrt(max(1, len(rows[i]))) + w[-1] for i in of])

    kept = np.arange(len(rows)) % 4 == 0
    seen, unseen = np.flatnonzero(~kept), np.flatnonzero(kept)
    slope, shift = 2.0, 0.0
    if len(set(labels[seen].tolist())) == 2 and len(set(labels[unseen].tolist())) == 2:
        m = margins(_descend([rows[i] for i in seen], signs[seen], ratio, cost, rounds), unseen)
        counts = np.array([(labels[unseen] == 0).sum(), (labels[unseen] == 1).sum()])
        target = np.where(labels[unseen] > 0, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2))
        x = np.stack([m, np.ones_like(m)])
        theta = np.array([slope, shift])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(theta @ x, -40, 40)))
            hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, x @ (p - target) + 1e-3 * (theta - [2.0, 0.0]))
            theta = theta - step
            if np.abs(step).max() < 1e-8:
                break
        slope, shift = theta
    weights = _descend(rows, signs, ratio, cost, rounds)
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), float(slope), float(shift))


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit to the labelled documents outside the held-out fold; conflicting labels of an id are averaged."""
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                     & (fold("doc_id", HELD_OUT_FOLDS) != 0))
        .groupBy(F.col("doc_id").alias("id")).agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([x.view(np.int32) for x in indicators(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], sets], ["id", "label", "found"])

    rows = (
        documents.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sample), F.col("doc_id") == F.col("id")).select("id", "label", "text")
        .mapInArrow(extract, "id long, label int, found array<int>")
        .groupBy("id", "label").agg(F.min("found").alias("found"))
        .orderBy(F.xxhash64("id"), "id").toArrow()
    )
    sets = [np.asarray(x.values).view(np.uint32) for x in rows["found"]]
    return fit(sets, np.asarray(rows["label"]))


def _margins(column: pa.Array, model: QualityModel) -> np.ndarray:
    return np.array([model.weights[x].sum() / np.sqrt(max(1, len(x))) for x in indicators(column)]) + model.constant


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shared.value.probability(_margins(batch["text"], shared.value))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        judge, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score ``threshold`` or more, with all of their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = shared.value.probability(_margins(batch["text"], shared.value))
                yield batch.filter(pa.array(scores >= threshold))

    return documents.mapInArrow(judge, documents.schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of ``documents`` with a model fitted to ``labels``.

    ``held_out`` marks the fifth of all ids that fitting never uses; ``predicted``
    is 1 from a score of 0.3.
    """
    documents = read_table(spark, root, "documents")
    model = train(documents, read_table(spark, root, "labels"))
    return score(documents, model).select(
        "doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
