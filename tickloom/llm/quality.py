"""Document quality classification with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text features. Its covariance is shrunk
towards the pooled covariance and a scaled identity, with weights chosen by cross-validation. A
text's ``evidence`` is its log-likelihood ratio between the two classes. Mahalanobis distances use
Cholesky factors that are precomputed during training.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.support.arrays import distinct_in_rows, reduce_rows, to_lists
from tickloom.llm.support.labels import (
    Calibration,
    filter_by_text,
    sample_labelled_docs,
)
from tickloom.llm.support.tasks import Columns, map_batches
from tickloom.llm.support.texts import (
    NON_SPACE,
    TextBuffer,
    to_utf8_bytes,
    make_byte_class_table,
    shingles,
    split_batches,
)
from tickloom.llm.support.vectors import to_matrix, squared_norms

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": make_byte_class_table(string.ascii_uppercase.encode()),
    "digits": make_byte_class_table(string.digits.encode()),
    "prose_marks": make_byte_class_table(_PROSE_PUNCTUATION.encode()),
    "symbols": make_byte_class_table(
        set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION.encode())
    ),
    "line_breaks": make_byte_class_table(b"\n"),
}
_NON_NEWLINE_BYTES = make_byte_class_table(set(range(256)) - {ord("\n")})
_SHORT_WORD_BYTES = 3
FEATURE_NAMES = (
    "words",
    "brevity",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)

_NUM_FOLDS = 5
_POOLING_GRID = (0.0, 0.1, 0.5)
_SPHERICAL_SHRINKAGE_GRID = (0.001, 0.01, 0.1, 0.5)
_MIN_VARIANCE = 1e-3


def train_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
) -> QualityModel:
    """Train a quality model on the documents in ``labels`` (``doc_id``, ``label``; 1 is good).

    Features are extracted in Spark for at most ``max_training_rows`` labelled ids, and only the
    feature vectors are collected to the driver. Every text scores 1 if there are no negative
    examples, and 0 if there are only negative examples.
    """

    def featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            features = extract_features(to_utf8_bytes(batch["text"]))
            lengths = np.full(len(features), len(FEATURE_NAMES))
            yield batch["doc_id"], batch["label"], to_lists(features.ravel(), lengths)

    sample_df = sample_labelled_docs(docs, labels, max_training_rows)
    features_df = map_batches(
        sample_df, featurise_batches, "doc_id long, label int, point array<double>"
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.min("point").alias("point")
    )
    table = deduplicated_df.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    return QualityModel.fit(to_matrix(table["point"]), table["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``evidence`` (log-likelihood ratio) for each row.

    Texts are never truncated. A null text is treated as empty, so all its ratio features are 0.
    Null ids and duplicate rows are scored like any other row, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            raw_scores = model.evidence(to_utf8_bytes(batch["text"]))
            yield batch["doc_id"], model.calibration(raw_scores), raw_scores

    schema = "doc_id long, score double, evidence double"
    return map_batches(docs.select("doc_id", "text"), score_batches, schema)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """Filter to rows scoring at least ``threshold``; duplicates are all kept or all dropped."""
    return filter_by_text(
        docs, lambda texts: model.calibration(model.evidence(texts)) >= threshold
    )


def extract_features(raw_texts: list[bytes]) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text: log sizes and arcsine square root ratios."""
    texts = TextBuffer(raw_texts)
    starts, lengths = texts.words(NON_SPACE)
    n_words = texts.count_per_text(starts)
    hashes = texts.fingerprints(starts, lengths)
    _, occurrences, n_distinct = distinct_in_rows(hashes, n_words)
    class_positions = (
        np.flatnonzero(texts.flags(byte_class)) for byte_class in _BYTE_CLASSES.values()
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            1 / np.sqrt(n_words + 1),
            np.log1p(reduce_rows(np.add, lengths, n_words) / np.maximum(n_words, 1)),
            *(
                _arcsine_fraction(texts.count_per_text(positions), texts.lengths)
                for positions in class_positions
            ),
            _arcsine_fraction(
                texts.count_per_text(starts[lengths <= _SHORT_WORD_BYTES]), n_words
            ),
            _arcsine_fraction(
                reduce_rows(np.maximum, occurrences, n_distinct), n_words
            ),
            _arcsine_fraction(n_words - n_distinct, n_words),
            _arcsine_duplicate_fraction(*shingles(hashes, n_words, 3)),
            _arcsine_duplicate_fraction(*texts.word_hashes(_NON_NEWLINE_BYTES)),
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and its covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-density, up to a constant that depends only on the dimension."""
        squared_mahalanobis = squared_norms(
            np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pooling: float,
        spherical_shrinkage: float,
    ) -> Discriminant:
        """Fit both classes, shrinking covariances towards the pooled one, then a scaled identity.

        The identity is scaled to the mean variance in standardised feature space. A class with no
        examples is fitted on the other class's data.
        """
        std = np.sqrt(features.var(axis=0) + _MIN_VARIANCE)
        scale = np.outer(std, std)
        class_features = [
            features[labels == label] if label in labels else features
            for label in (0, 1)
        ]
        class_covs = [
            np.cov(rows, rowvar=False, bias=True) / scale for rows in class_features
        ]
        pooled_cov = np.average(
            class_covs, axis=0, weights=[len(rows) for rows in class_features]
        )

        def fit_gaussian(rows: np.ndarray, covariance: np.ndarray) -> Gaussian:
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            spherical_cov = max(np.diag(blended_cov).mean(), _MIN_VARIANCE) * np.eye(
                len(blended_cov)
            )
            shrunk_cov = (
                1 - spherical_shrinkage
            ) * blended_cov + spherical_shrinkage * spherical_cov
            return Gaussian.of(rows.mean(axis=0), shrunk_cov * scale)

        return cls(*map(fit_gaussian, class_features, class_covs))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self.good.log_density(features) - self.bad.log_density(features)


@dataclass(frozen=True)
class QualityModel:
    discriminant: Discriminant | None
    calibration: Calibration

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> QualityModel:
        """Fit the model, using out-of-fold scores to select the shrinkage and to calibrate."""
        if labels.all() or not labels.any():
            return cls(None, Calibration(0.0, inf if labels.all() else -inf))
        trials = []
        for shrinkage in product(_POOLING_GRID, _SPHERICAL_SHRINKAGE_GRID):
            raw_scores = _compute_out_of_fold_scores(features, labels, shrinkage)
            calibration = Calibration.fit(raw_scores, labels)
            trials.append(
                (
                    np.mean((calibration(raw_scores) - labels) ** 2),
                    shrinkage,
                    calibration,
                )
            )
        _, shrinkage, calibration = min(trials)
        return cls(Discriminant.fit(features, labels, *shrinkage), calibration)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        return (
            self.discriminant(extract_features(texts))
            if self.discriminant
            else np.zeros(len(texts))
        )


def _compute_out_of_fold_scores(
    features: np.ndarray, labels: np.ndarray, shrinkage: tuple[float, float]
) -> np.ndarray:
    scores = np.zeros(len(labels))
    folds = np.arange(len(labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        scores[held_out] = Discriminant.fit(
            features[~held_out], labels[~held_out], *shrinkage
        )(features[held_out])
    return scores


def _arcsine_fraction(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def _arcsine_duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _arcsine_fraction(counts - distinct_in_rows(hashes, counts)[2], counts)
