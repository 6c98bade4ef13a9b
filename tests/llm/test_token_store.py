import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.brute_force import pack_ids
from tests.llm.builders import documents, make_edge_case_corpus
from tickloom.llm.support.tokenization import resolve_tokenizer_path
from tickloom.llm.token_file import DOCUMENT_DTYPE, TokenFile, encode_file
from tickloom.llm.token_store import read_manifest, read_tokens, write_tokens
from tickloom.session import overridden


def encode_token_file(tokens, block_tokens=64, lanes=4):
    entries = np.array([(1, False, len(tokens))], DOCUMENT_DTYPE)
    return encode_file(entries, np.array(tokens, np.uint32), block_tokens, lanes)


def open_token_file(content):
    return TokenFile(pa.BufferReader(bytes(content)))


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=200),
    st.integers(1, 40),
    st.integers(1, 5),
    st.data(),
)
def test_arbitrary_token_ranges_round_trip(tokens, block_tokens, lanes, data):
    token_file = open_token_file(encode_token_file(tokens, block_tokens, lanes))
    start, end = sorted(data.draw(st.integers(0, len(tokens))) for _ in range(2))
    assert token_file.read(0, len(tokens)).tolist() == tokens
    assert token_file.read(start, end).tolist() == tokens[start:end]


def test_compressed_size_is_close_to_entropy_bound():
    tokens = np.random.default_rng(0).zipf(1.3, 500_000) % 1000
    counts = np.bincount(tokens)
    entropy_bytes = -(counts * np.log2(counts / len(tokens))).sum() / 8
    content = encode_token_file(tokens, 1 << 15, 32)
    assert len(content) < 1.04 * entropy_bytes
    assert (open_token_file(content).read(0, len(tokens)) == tokens).all()


def test_corruption_is_detected_and_intact_blocks_remain_readable():
    tokens = list(range(256))
    # Deliberately corrupt each copy: flip a bit in the last block or the directory, or truncate it.
    corrupt_block = bytearray(encode_token_file(tokens))
    corrupt_directory = bytearray(encode_token_file(tokens))
    corrupt_block[-1] ^= 1
    corrupt_directory[100] ^= 1
    assert open_token_file(corrupt_block).read(0, 192).tolist() == tokens[:192]
    cases = {
        "block 3": corrupt_block,
        "directory": corrupt_directory,
        "cut short": encode_token_file(tokens)[:-4],
    }
    for message, content in cases.items():
        with pytest.raises(ValueError, match=message):
            open_token_file(content).read(0, 256)


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = make_edge_case_corpus(long_words=120_000)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(
            documents(spark, rows[::-1]),
            str(tmp_path),
            tokenizer_path,
            0,
            file_tokens=1000,
        )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, pack_ids([*tokenizer.encode(text or "").ids, 0]))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    lengths = [len(row.ids) // 4 for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *np.cumsum(lengths)[:-1]]
    assert (
        read_manifest(spark, str(tmp_path)).count()
        == len(list(tmp_path.glob("*.rans")))
        > 3
    )


def test_write_accepts_empty_table_and_rejects_existing_store(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    write_tokens(*args)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(*args)
