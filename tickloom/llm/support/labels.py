"""Shared helpers for document classifiers: training data sampling, calibration and filtering."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tickloom.llm.support.arrays import reduce_rows
from tickloom.llm.support.tasks import Columns, map_batches
from tickloom.llm.support.texts import (
    NON_SPACE,
    TextBuffer,
    to_utf8_bytes,
    shingles,
    split_batches,
)

_FAMILY_SHINGLE_WORDS = 5
_MAX_NEWTON_ITERATIONS = 200
_L2_PENALTY = 1e-6


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash, returning ``doc_id``, ``text`` and ``label``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored,
    as are ids with conflicting labels. Texts are deduplicated by label and MinHash so that the
    words of a heavily duplicated page are not over-represented. Only the sampled ids are
    broadcast; no text is shuffled.
    """

    def sample_with_text(labelled: DataFrame) -> DataFrame:
        sampled = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
        sampled = sampled.select("doc_id", col("label").cast("int"))
        return docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")

    valid = labels.filter(col("label").isin(0, 1) & col("doc_id").isNotNull())
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    minhashes = map_batches(
        sample_with_text(consistent),
        _compute_family_hashes,
        "doc_id long, label int, family long",
    )
    return sample_with_text(
        minhashes.groupBy("family", "label").agg(F.min("doc_id").alias("doc_id"))
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with all columns and no shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield batch.filter(predicate(to_utf8_bytes(batch["text"]))).columns

    return map_batches(docs, filter_batches, docs.schema)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration that maps arcsinh-transformed model scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit with Platt scaling. Smoothed targets keep the slope finite for separable classes."""
        positives = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
        )
        features = np.column_stack([np.arcsinh(scores), np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(_MAX_NEWTON_ITERATIONS):
            probs = sigmoid(features @ weights)
            hessian = (
                features.T * probs * (1 - probs)
            ) @ features + _L2_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (targets - probs))
            weights += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(*map(float, weights))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.arcsinh(scores) + self.intercept)


def _compute_family_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = TextBuffer(to_utf8_bytes(batch["text"])).word_hashes(NON_SPACE)
        minhashes = reduce_rows(np.minimum, *shingles(*words, _FAMILY_SHINGLE_WORDS))
        yield batch["doc_id"], batch["label"], minhashes.view(np.int64)
