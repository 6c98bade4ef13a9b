"""Tests for the toxicity and quality classifiers: brute-force checks and held-out accuracy."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.builders import documents, labels, make_edge_case_corpus, prose
from tickloom.llm import quality, toxicity
from tickloom.llm.support.labels import sample_labelled_docs
from tickloom.llm.support.texts import NON_SPACE, TextBuffer

# Synthetic placeholders for toxic terms.
TOXIC_WORDS = ["grob", "snarf", "blegg", "ükk"]


def insulting(random, count):
    words = prose(random, count).split()
    for toxic_word in random.choices(TOXIC_WORDS, k=3):
        words.insert(random.randrange(len(words)), toxic_word)
    return " ".join(words)


def junk(random, count):
    """Generate low-quality text using one of three corruption patterns."""
    words = prose(random, count).split()
    variants = [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (count // 2)),
    ]
    return random.choice(variants)


def train_model(spark, train_fn, text_generators):
    random = Random(4)
    targets = [int(i % 4 == 0) for i in range(400)]
    texts = [
        text_generators[target](random, random.randint(20, 300)) for target in targets
    ]
    return train_fn(
        documents(spark, enumerate(texts)), labels(spark, enumerate(targets))
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return train_model(spark, toxicity.train_toxicity, [prose, insulting])


@pytest.fixture(scope="module")
def quality_model(spark):
    return train_model(spark, quality.train_quality, [junk, prose])


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    assert toxicity.maximal_segments(scores) == brute_force.find_maximal_segments(
        scores
    )


@given(st.lists(st.lists(st.sampled_from("abcx"), max_size=12), min_size=1, max_size=4))
def test_scan_finds_all_significant_segments_within_document_boundaries(texts):
    terms, _ = TextBuffer([b"a b c x"]).word_hashes(NON_SPACE)
    counts = np.array([90, 9, 0]), np.array([90, 20, 50])
    lexicon = toxicity.Lexicon(terms[:3].view(np.int64), *counts, 0.1, 8.0, 1.0)
    detector = toxicity.Detector(lexicon, toxicity.NullDistribution(1.0, -1.0), 0.05)
    word_scores = dict(zip("abcx", lexicon.scores(terms).tolist()))
    actual = detector.scan(
        [" ".join(text).encode() for text in texts]
    ).passages.to_pylist()
    for text, passages in zip(texts, actual):
        segments = brute_force.find_maximal_segments(
            [word_scores[word] for word in text]
        )
        min_score = 1024 * detector.law.least_score(0.05, len(text))
        expected = [
            (2 * start, 2 * end - 1)
            for start, end, score in segments
            if score >= min_score
        ]
        assert [(passage["start"], passage["end"]) for passage in passages] == expected


def test_null_distribution_fit_recovers_gumbel_parameters():
    random = np.random.default_rng(0)
    n_words = random.integers(100, 1000, 50_000)
    null_dist = toxicity.NullDistribution.fit(
        (random.gumbel(size=len(n_words)) + np.log(0.2 * n_words)) / 2, n_words
    )
    assert null_dist.decay == pytest.approx(2, rel=0.1)
    assert null_dist.least_score(0.01, 500) == pytest.approx(
        np.log(0.2 * 500 / 0.01) / 2, rel=0.05
    )


def test_toxicity_model_classifies_held_out_texts(toxicity_model):
    random = Random(5)
    clean, toxic = (
        [make_text(random, 200).encode() for _ in range(100)]
        for make_text in (prose, insulting)
    )
    assert (toxicity_model.scores(clean) >= 0.3).sum() <= 2
    assert toxicity_model.scores(toxic).min() >= 0.3


def test_detects_toxic_passages_at_both_ends_of_long_text(spark, toxicity_model):
    book = prose(Random(6), 100_000)
    text = f"Grob snarf! {book} “ÜKK” blegg"
    scores_df = toxicity.score_toxicity(
        documents(spark, [(1, text), (2, book)]), toxicity_model
    )
    toxic, clean = scores_df.orderBy("doc_id").collect()
    passages = [
        text.encode()[passage.start : passage.end].decode()
        for passage in toxic.passages
    ]
    assert [passages[0], passages[-1]] == ["Grob snarf", "ÜKK” blegg"]
    assert clean.score < 0.3 < toxic.score


def test_gaussian_log_density_matches_closed_form():
    points = np.random.default_rng(1).normal(size=(50, 4))
    mean = points.mean(axis=0)
    covariance = np.cov(points, rowvar=False)
    distances = [
        (row - mean) @ np.linalg.inv(covariance) @ (row - mean) for row in points
    ]
    expected = -(np.log(np.linalg.det(covariance)) + np.array(distances)) / 2
    assert quality.Gaussian.of(mean, covariance).log_density(points) == pytest.approx(
        expected
    )


def test_separates_classes_that_differ_only_in_variance():
    random = np.random.default_rng(2)
    targets = np.arange(2000) % 2
    features = random.normal(size=(2000, 6)) * np.where(targets, 1, 6)[:, None]
    features[:, 0] = 3
    model = quality.QualityModel.fit(features[:1000], targets[:1000])
    scores = model.calibration(model.discriminant(features[1000:]))
    assert ((scores > 0.5) == targets[1000:]).mean() > 0.95


def test_quality_model_classifies_held_out_texts(quality_model):
    random = Random(7)
    for make_text, is_good in ((junk, False), (prose, True)):
        texts = [
            make_text(random, random.randint(20, 600)).encode() for _ in range(100)
        ]
        assert (
            (quality_model.calibration(quality_model.evidence(texts)) >= 0.3) == is_good
        ).all()


@pytest.mark.parametrize(
    ("model", "score", "keep"),
    [
        ("toxicity_model", toxicity.score_toxicity, toxicity.drop_toxic),
        ("quality_model", quality.score_quality, quality.keep_good),
    ],
)
def test_edge_case_rows_are_scored_and_filtered_without_modification(
    request, spark, model, score, keep
):
    model = request.getfixturevalue(model)
    rows = make_edge_case_corpus()
    docs = documents(spark, rows)
    scored = score(docs, model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    keep_mask = [(row.score >= 0.3) == (keep is quality.keep_good) for row in scored]
    expected = [
        row for row, should_keep in zip(docs.collect(), keep_mask) if should_keep
    ]
    assert keep(docs, model, 0.3).collect() == expected
    assert score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "toxic", "good"),
    [([], 0, 1), ([(1, 0)], 0, 0), ([(1, 1), (2, None)], 1, 1)],
)
def test_single_class_or_empty_labels_give_constant_score(spark, marks, toxic, good):
    docs = documents(spark, [(1, "ka lo"), (2, None)])
    marks = labels(spark, marks)
    assert (
        toxicity.train_toxicity(docs, marks).scores([b"ka", b""]).tolist()
        == [toxic] * 2
    )
    model = quality.train_quality(docs, marks)
    assert model.calibration(model.evidence([b"ka", b""])).tolist() == [good] * 2


def test_sample_respects_limit_and_skips_invalid_labels_and_duplicates(spark):
    docs = documents(
        spark, [(None, "z"), *enumerate(["a", "b", "c", "d", "d", "e", None])]
    )
    invalid_labels = [(None, 1), (0, None), (1, 7), (2, 0), (2, 1)]
    labels_df = labels(
        spark, [*invalid_labels, (3, 1), (4, 1), (5, 0), (5, 0), (6, 0), (99, 1)]
    )
    sample = sample_labelled_docs(docs, labels_df, 9).collect()
    assert sorted(sample) == [(3, "d", 1), (5, "e", 0), (6, None, 0)]
    assert sample_labelled_docs(docs, labels_df, 2).count() <= 2
