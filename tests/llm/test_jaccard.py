from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose, words
from tickloom.llm.jaccard import drop_near_duplicates, jaccard_classes


def assert_clusters_match_brute_force(spark, texts, shingle_words, threshold):
    docs = documents(spark, enumerate(texts))
    actual = jaccard_classes(
        docs, shingle_words, threshold, chunk_bytes=50_000, tile_rows=8
    ).collect()
    expected = brute_force.cluster_by_jaccard(
        dict(enumerate(texts)), shingle_words, threshold
    )
    assert sorted(row[:3] for row in actual) == [
        (doc_id, *values) for doc_id, values in expected.items()
    ]
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_clusters_near_duplicates_around_threshold(spark):
    random, texts = Random(1), []
    for size in (30, 60, 120, 30_000):
        variants = [words(random, size)]
        for _ in range(60 if size < 1000 else 1):
            variant = list(random.choice(variants))
            position = random.randrange(size)
            variant[position : position + random.randrange(3)] = words(
                random, random.randrange(3)
            )
            variants.append(variant)
        texts += map(" ".join, variants)
    boundary_texts = [
        "a b c d e f g h i j k l",
        "A\tB  c\nd e f g h i j k",
        "a b c d e f g h i j",
    ]
    short_texts = ["one two", "ONE  two", "two one", "one", "É", "é", "one two"]
    texts += [*boundary_texts, *short_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.shuffle(texts)
    assert_clusters_match_brute_force(spark, texts, 3, 0.9)


def test_finds_edges_that_require_full_pass(spark):
    random, letters = Random(2), "abcdefghijklmnopqr"
    texts = [" ".join(random.sample(letters, random.randint(4, 9))) for _ in range(250)]
    assert_clusters_match_brute_force(spark, texts, 1, 0.75)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first, second, third = (prose(Random(seed), 100) for seed in range(3))
    expected_rows = [
        (2, first),
        (2, second),
        (None, third),
        (5, None),
        (6, None),
        (7, ""),
        (8, " "),
    ]
    duplicate_rows = [
        (2, first),
        (3, first + " more"),
        (None, first),
        (None, third),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert_same_rows(
        deduplicated_df.collect(), documents(spark, expected_rows).collect()
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_classes(documents(spark, []), threshold=0)
