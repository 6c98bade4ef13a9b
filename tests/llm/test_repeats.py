from os.path import commonprefix
from random import Random
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.builders import documents, make_edge_case_corpus, prose
from tickloom.llm import suffix_array
from tickloom.llm.repeats import remove_repeated_spans, remove_repeated_text

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 9]), max_size=30
)


def assert_removal_matches_brute_force(spark, rows, min_bytes, **options):
    actual = remove_repeated_spans(
        documents(spark, rows), min_bytes, **options
    ).collect()
    reference = brute_force.repeats([text for _, text in rows], min_bytes)
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, reference)
    ]
    assert_same_rows(actual, expected)


@settings(max_examples=300)
@given(
    REPETITIVE_BYTES_STRATEGY.map(b"".join) | st.binary(),
    st.none() | st.integers(1, 20),
    st.booleans(),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth, low_memory):
    data = np.frombuffer(text, np.uint8)
    with patch.object(suffix_array, "_KEY_BYTES_AT_ONCE", 1 if low_memory else 1 << 20):
        positions = suffix_array.build_suffix_array(data, depth)
    suffixes = [text[position:] for position in positions]
    assert sorted(positions) == list(range(len(text)))
    assert [suffix[:depth] for suffix in suffixes] == sorted(
        suffix[:depth] for suffix in suffixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert suffix_array.build_lcp_array(data, positions).tolist() == expected_lcp


def test_removal_handles_edge_case_rows_and_boundary_length_passages(spark):
    rng = Random(1)
    at_threshold, below_threshold, split_passage, inner_repeat = (
        rng.randbytes(150).hex() for _ in range(4)
    )
    texts = [
        *(f"{delimiter}{at_threshold[:200]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{below_threshold[:199]}{delimiter}" for delimiter in "<>"),
        *(split_passage[:150], split_passage[150:], split_passage),
        f"{inner_repeat} {prose(rng, 50)} {inner_repeat}",
        *("a" * 200, "b" * 201, "c" * 5000, prose(rng, 70) + " tralala" * 26),
    ]
    assert_removal_matches_brute_force(
        spark, [*make_edge_case_corpus(60_000), *enumerate(texts, 1000)], 200
    )


def test_phrase_shared_by_all_documents_is_resolved_with_longer_anchors(spark):
    rng = Random(2)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [
        f"{make_noise()} all rights are reserved here {make_noise()}"
        for _ in range(300)
    ]
    assert_removal_matches_brute_force(
        spark, list(enumerate(texts)), 40, batch_segments=3
    )


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    # The characters after the shared passage differ but have the same leading UTF-8 byte.
    docs_df = documents(
        spark, [(1, "x shared passage é1"), (2, "y shared passage è2"), (None, None)]
    )
    cleaned_df = remove_repeated_text(docs_df, min_bytes=10)
    assert cleaned_df.schema == docs_df.schema
    expected_df = documents(spark, [(1, "x1"), (2, "y2"), (None, None)])
    assert_same_rows(cleaned_df.collect(), expected_df.collect())
