"""Test SentencePiece encoding and decoding against the sentencepiece library."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.brute_force import pack_ids
from tests.llm.builders import documents, make_edge_case_corpus, table
from tickloom.llm import pieces
from tickloom.llm.piece_model import PieceModel
from tickloom.llm.support.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.parse(Path(path).read_bytes())


@settings(max_examples=300)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, 0)),
    st.text("aabbc", max_size=30),
)
def test_backtracking_matches_bpe_merging_with_tied_scores(scores, text):
    encoder = pieces.BacktrackingEncoder({"a": -9, "b": -9, **scores})
    assert encoder.split(text) == encoder.merge(text)


def test_encoder_matches_sentencepiece(library, model):
    encoder = pieces.PieceEncoder(model)
    fragments = (
        st.sampled_from(model.pieces)
        | st.text(max_size=3)
        | st.text(" ▁\n\r-=", max_size=40)
    )

    @settings(max_examples=500)
    @given(st.lists(fragments, max_size=12).map("".join))
    def assert_encoding_matches(text):
        assert encoder.encode([text.encode()], framed=False)[
            0
        ].tolist() == library.encode(text)

    assert_encoding_matches()


def test_decoder_matches_sentencepiece(library, model):
    decoder = pieces.PieceDecoder(model)
    special_ids = st.sampled_from(
        [0, 1, 2, *(3 + byte for byte in " é▁".encode()), 259, 28705]
    )

    @settings(max_examples=1000)
    @given(
        st.lists(special_ids | st.integers(0, 300) | st.integers(0, 31_999), max_size=8)
    )
    def assert_decoding_matches(ids):
        texts = decoder.decode(np.array(ids, np.uint32), np.array([len(ids)]))
        assert texts == [library.decode(ids)]

    assert_decoding_matches()


def test_encodes_and_decodes_edge_case_rows_without_truncation(spark, path, library):
    rows = make_edge_case_corpus()
    ids_per_doc = [
        library.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = [
        (row[0], pack_ids(ids), library.decode(ids))
        for row, ids in zip(rows, ids_per_doc)
    ]
    encoded_df = pieces.encode_pieces(documents(spark, rows), path, decoded=True)
    assert encoded_df.collect() == expected
    assert pieces.decode_pieces(encoded_df, path).collect() == [
        row[::2] for row in expected
    ]


def test_handles_empty_input_and_null_token_ids(spark, path):
    assert pieces.encode_pieces(documents(spark, []), path).isEmpty()
    null_ids_df = table(spark, [(1, None)], "doc_id long, ids binary")
    assert pieces.decode_pieces(null_ids_df, path).collect() == [(1, "")]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.parse(b"")
