"""Detect toxic passages as maximal scoring segments, and score documents by their significance.

A word's score is its log-odds of coming from a toxic document, smoothed by a Dirichlet prior,
minus a drift term that makes ordinary text score negatively. The Ruzzo-Tompa algorithm (1999)
finds all maximal segments in linear time. In clean text of ``n`` words, about
``K n exp(-lambda S)`` segments reach score ``S`` by chance (Karlin and Altschul, 1990). This null
distribution, fitted to clean documents, determines which passages are significant and their
combined evidence. An insult is therefore detected in long and short documents alike, while
length alone does not inflate the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import inf, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tickloom.llm.support.arrays import (
    distinct_in_rows,
    lengths_to_row_indices,
    reduce_rows,
    to_lists,
)
from tickloom.llm.support.labels import (
    Calibration,
    filter_by_text,
    sample_labelled_docs,
)
from tickloom.llm.support.tasks import Columns, map_batches, steps
from tickloom.llm.support.texts import (
    ALPHANUMERIC,
    TextBuffer,
    to_utf8_bytes,
    split_batches,
)

# Scores are quantised to multiples of this unit, so sums do not depend on how texts are batched.
_SCORE_UNIT = 1 / 1024
# Latin-1, general Unicode and CJK punctuation, encoded as UTF-8.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|[\xe2\xe3]\x80[\x80-\xbf]")
_TAIL_FRACTION = 0.1
_TERM_COUNT_BATCH_BYTES = 1 << 23
_PASSAGE_FIELDS = ("start", "end", "score", "e_value")
_SCORES_SCHEMA = (
    "doc_id long, score double, evidence double,"
    " passages array<struct<start: long, end: long, score: double, e_value: double>>"
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    max_terms: int = 500_000,
    prior: float = 8.0,
    drift: float = 1.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses at most ``max_training_rows`` labelled ids and keeps the ``max_terms`` most
    frequent words, which bounds the model size. ``prior`` is the neutral pseudocount added to each
    word. A passage is significant if its E-value (the number of passages expected to score as high
    by chance) is below ``significance``. With no toxic examples every text scores 0, and with only
    toxic examples every text scores 1.
    """
    with steps() as step:
        sample = step(sample_labelled_docs(docs, labels, max_training_rows))
        partial_counts = map_batches(
            sample, _count_terms, "term long, toxic long, total long"
        )
        term_counts = step(
            partial_counts.groupBy("term")
            .sum("toxic", "total")
            .toDF(*partial_counts.columns)
        )
        n_toxic, n_total = term_counts.agg(F.sum("toxic"), F.sum("total")).first()
        top_terms = (
            term_counts.where(col("total") > 1)
            .orderBy(desc("total"), "term")
            .limit(max_terms)
        )
        columns = (column.to_numpy() for column in top_terms.toArrow().columns)
        lexicon = Lexicon(
            *columns, ((n_toxic or 0) + 1) / ((n_total or 0) + 2), prior, drift
        )
        detector = Detector(lexicon, NullDistribution(1.0, 0.0), significance)
        if not n_toxic or n_toxic == n_total:
            return ToxicityModel(detector, Calibration(0.0, inf if n_toxic else -inf))
        clean_results = _scan_leave_one_out(sample.where(col("label") == 0), detector)
        null_dist = NullDistribution.fit(
            clean_results["best"].to_numpy(), clean_results["words"].to_numpy()
        )
        detector = Detector(lexicon, null_dist, significance)
        sample_results = _scan_leave_one_out(sample, detector)
    calibration = Calibration.fit(
        sample_results["evidence"].to_numpy(), sample_results["label"].to_numpy()
    )
    return ToxicityModel(detector, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``evidence`` and all significant ``passages``.

    Each passage has a byte range in the UTF-8 text, a score and an E-value (the number of such
    passages expected by chance). Texts are never truncated. Null and empty texts have no passages
    and a low score. Null ids and duplicate rows are scored like any other row, and other columns
    are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            result = broadcast_model.value.detector.scan(to_utf8_bytes(batch["text"]))
            probabilities = broadcast_model.value.calibration(result.evidence)
            yield batch["doc_id"], probabilities, result.evidence, result.passages

    return map_batches(docs.select("doc_id", "text"), score_partition, _SCORES_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Duplicates are all kept or all dropped."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(
        docs, lambda texts: broadcast_model.value.scores(texts) < threshold
    )


def maximal_segments(scores: Iterable[int]) -> list[tuple[int, int, int]]:
    """Return (start, end, score) for every maximal scoring segment, in order. Runs in linear time."""
    # Each candidate holds its start, its end, the cumulative scores before and after it, and the
    # index of the nearest earlier candidate that starts at a lower cumulative score.
    candidates: list[tuple[int, int, int, int, int]] = []
    total = 0
    for position, score in enumerate(scores):
        start, start_total, total = position, total, total + score
        if score <= 0:
            continue
        prev_index = len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index][2] >= start_total:
                prev_index = candidates[prev_index][4]
            if prev_index < 0 or candidates[prev_index][3] >= total:
                break
            merge_index = prev_index
            start, _, start_total, _, prev_index = candidates[merge_index]
            del candidates[merge_index:]
        candidates.append((start, position + 1, start_total, total, prev_index))
    return [
        (start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Toxic and total document frequencies for each word in the vocabulary."""

    terms: np.ndarray
    toxic: np.ndarray
    total: np.ndarray
    toxic_share: float
    prior: float
    drift: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def scores(
        self, word_hashes: np.ndarray, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Score each word. If labels are given, exclude its own document from the counts (leave-one-out)."""
        term_indices = self._index.get_indexer(word_hashes.view(np.int64))
        in_vocab = np.flatnonzero(term_indices >= 0)
        n_toxic = self.toxic[term_indices[in_vocab]]
        n_total = self.total[term_indices[in_vocab]]
        if held_out_labels is not None:
            n_toxic = n_toxic - held_out_labels[in_vocab]
            n_total = n_total - 1
        toxic_freq = n_toxic / self.toxic_share + self.prior
        clean_freq = (n_total - n_toxic) / (1 - self.toxic_share) + self.prior
        log_odds = np.zeros(len(word_hashes))
        log_odds[in_vocab] = np.log(toxic_freq / clean_freq)
        return np.rint((log_odds - self.drift) / _SCORE_UNIT).astype(np.int64)


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores in clean text, with parameters lambda and log K."""

    decay: float
    log_rate: float

    @classmethod
    def fit(cls, best_scores: np.ndarray, word_counts: np.ndarray) -> NullDistribution:
        """Fit an exponential tail to the best scores of clean texts using peaks over threshold."""
        threshold = float(np.quantile(best_scores, 1 - _TAIL_FRACTION))
        excess = best_scores[best_scores > threshold] - threshold
        # Unlike the mean, the median is robust to toxic texts mislabelled as clean.
        decay = log(2) / float(np.median(np.append(excess, log(2))))
        return cls(
            decay, log((len(excess) + 1) / (word_counts.sum() + 1)) + decay * threshold
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log E-value of each segment score."""
        return self.decay * scores - self.log_rate - np.log(np.maximum(word_counts, 1))

    def least_score(self, e_value: float, word_counts: np.ndarray) -> np.ndarray:
        return (
            self.log_rate + np.log(np.maximum(word_counts, 1)) - log(e_value)
        ) / self.decay


@dataclass(frozen=True)
class ScanResult:
    """Word count, best segment score, combined evidence and significant passages for each text."""

    words: np.ndarray
    best: np.ndarray
    evidence: np.ndarray
    passages: pa.Array


@dataclass(frozen=True)
class Detector:
    lexicon: Lexicon
    law: NullDistribution
    significance: float

    def scan(
        self, values: list[bytes], held_out_labels: np.ndarray | None = None
    ) -> ScanResult:
        texts = TextBuffer([_normalise_text(value) for value in values])
        starts, lengths = texts.words(ALPHANUMERIC)
        word_counts = texts.count_per_text(starts)
        word_to_text = lengths_to_row_indices(word_counts)
        word_labels = None if held_out_labels is None else held_out_labels[word_to_text]
        scores = self.lexicon.scores(texts.fingerprints(starts, lengths), word_labels)
        thresholds = np.maximum(
            self.law.least_score(self.significance, word_counts) / _SCORE_UNIT, 1
        )
        suffix_scores = _max_suffix_scores(scores, word_to_text)
        first, end, total = _find_segments_reaching_threshold(
            scores, suffix_scores, thresholds[word_to_text]
        )

        segment_to_text = word_to_text[first]
        neg_log_e = self.law.surprise(total * _SCORE_UNIT, word_counts[segment_to_text])
        passage_counts = np.bincount(segment_to_text, minlength=len(word_counts))
        best_scores = (
            reduce_rows(np.maximum, np.maximum(suffix_scores, 0), word_counts)
            * _SCORE_UNIT
        )
        # Negative log probability that clean text has any segment scoring as high as the best one.
        best_e_values = np.exp(
            -np.clip(self.law.surprise(best_scores, word_counts), -30, 30)
        )
        fallback_evidence = np.where(
            best_scores > 0, -np.log(-np.expm1(-best_e_values)), 0
        )
        evidence = np.where(
            passage_counts > 0,
            reduce_rows(np.add, neg_log_e, passage_counts),
            fallback_evidence,
        )

        text_offsets = texts.starts[segment_to_text]
        last = end - 1
        span = starts[first] - text_offsets, starts[last] + lengths[last] - text_offsets
        passages = pa.StructArray.from_arrays(
            [*span, total * _SCORE_UNIT, np.exp(-neg_log_e)], _PASSAGE_FIELDS
        )
        return ScanResult(
            word_counts, best_scores, evidence, to_lists(passages, passage_counts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    detector: Detector
    calibration: Calibration

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration(self.detector.scan(texts).evidence)


def _max_suffix_scores(scores: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    """Return the maximum score of a segment ending at each word, without crossing text boundaries."""
    # Offset each text below all earlier prefix sums so the running minimum resets at its start.
    prefix_sums = np.cumsum(scores) - word_to_text * (np.abs(scores).sum() + 1)
    return prefix_sums - np.minimum.accumulate(prefix_sums - scores)


def _find_segments_reaching_threshold(
    scores: np.ndarray, suffix_scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the starts, ends and scores of maximal segments that reach the threshold, as three rows.

    No maximal segment spans a point where the cumulative score hits a new minimum, so only the
    regions between such points that reach the threshold need a word-by-word scan.
    """
    bounds = np.append(np.flatnonzero(suffix_scores == scores), len(scores))
    candidate_regions = np.unique(
        np.searchsorted(bounds, np.flatnonzero(suffix_scores >= thresholds), "right")
    )
    segments = [
        (low + start, low + end, total)
        for low, high in zip(
            bounds[candidate_regions - 1].tolist(), bounds[candidate_regions].tolist()
        )
        for start, end, total in maximal_segments(scores[low:high].tolist())
        if total >= thresholds[low]
    ]
    return np.array(segments, np.int64).reshape(-1, 3).T


def _normalise_text(value: bytes) -> bytes:
    """Lowercase a text and replace multibyte punctuation with spaces, preserving byte offsets."""
    if value.isascii():
        return value.lower()
    lowercased = value.decode(errors="replace").lower().encode()
    lowercased = lowercased if len(lowercased) == len(value) else value.lower()
    return _MULTIBYTE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), lowercased)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count each word once per document, so repetition on one spam page cannot skew its score."""
    for batch in split_batches(batches, limit=_TERM_COUNT_BATCH_BYTES):
        term_chunks, toxic_masks = [], []
        for sub_batch in split_batches([batch]):
            texts = TextBuffer(
                [_normalise_text(value) for value in to_utf8_bytes(sub_batch["text"])]
            )
            terms, _, terms_per_doc = distinct_in_rows(*texts.word_hashes(ALPHANUMERIC))
            term_chunks.append(terms.view(np.int64))
            toxic_masks.append(
                np.repeat(sub_batch["label"].to_numpy() == 1, terms_per_doc)
            )
        term_indices, terms = pd.factorize(np.concatenate(term_chunks))
        toxic_counts = np.bincount(
            term_indices[np.concatenate(toxic_masks)], minlength=len(terms)
        )
        yield terms, toxic_counts, np.bincount(term_indices, minlength=len(terms))


def _scan_leave_one_out(sample: DataFrame, detector: Detector) -> pa.Table:
    """Return leave-one-out scan results for the training sample, one row per ``doc_id``."""
    broadcast_detector = sample.sparkSession.sparkContext.broadcast(detector)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            result = broadcast_detector.value.scan(
                to_utf8_bytes(batch["text"]), batch["label"].to_numpy()
            )
            yield batch["doc_id"], batch[
                "label"
            ], result.words, result.best, result.evidence

    schema = "doc_id long, label int, words long, best double, evidence double"
    results = map_batches(sample, scan_partition, schema)
    doc_results = results.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in results.columns[1:])
    )
    return doc_results.toArrow().sort_by("doc_id")
