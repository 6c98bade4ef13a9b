"""File format for entropy-coded token ids, with random access by block.

All numbers are little-endian. The file layout is:

- a header: magic bytes, lanes and tokens per block, and the id, document and token counts;
- the frequency table shared by all blocks: the ids, then their frequencies;
- per document, its id and token count;
- per block, a checkpoint: its word count, the CRC-32 of its words, and the initial lane states;
- the CRC-32 of all preceding bytes;
- the encoded words of all blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.rans import WORD_DTYPE, EncodedBlocks, FrequencyTable
from tickloom.llm.support.arrays import TOKEN_ID_DTYPE, lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])

_MAGIC = b"TOKRANS1"
_HEADER = struct.Struct("<8sIIIQQ")
_CHECKSUM = struct.Struct("<I")
_TOKENS_PER_BATCH = 1 << 22


def encode_file(
    documents: np.ndarray, tokens: np.ndarray, block_tokens: int, lanes: int
) -> bytes:
    """Serialise ``DOCUMENT_DTYPE`` entries and their tokens. Requires at least one token."""
    table = FrequencyTable.of(tokens)
    encoded = [
        table.encode(
            tokens[first * block_tokens :][: count * length].reshape(count, length),
            lanes,
        )
        for first, count, length in _group_blocks_by_size(
            0, len(tokens), len(tokens), block_tokens
        )
    ]
    words = np.concatenate([blocks.words for blocks in encoded])
    checkpoints = np.zeros(-(-len(tokens) // block_tokens), _checkpoint(lanes))
    checkpoints["states"] = np.concatenate([blocks.states for blocks in encoded])
    checkpoints["n_words"] = np.concatenate([blocks.lengths for blocks in encoded])
    checkpoints["crc32"] = _compute_checksums(words, checkpoints["n_words"])
    header = _HEADER.pack(
        _MAGIC, lanes, block_tokens, len(table.ids), len(documents), len(tokens)
    )
    sections = (table.ids, table.frequencies, documents, checkpoints)
    directory = header + b"".join(section.tobytes() for section in sections)
    return b"".join([directory, _CHECKSUM.pack(zlib.crc32(directory)), words.data])


class TokenFile:
    """Token file reader. Raises ``ValueError`` when it reads corrupt or truncated data."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        magic, lanes, self._block_tokens, n_ids, n_documents, self.n_tokens = (
            _HEADER.unpack(self._bytes(0, _HEADER.size))
        )
        if magic != _MAGIC or not self._block_tokens:
            raise ValueError("not a token file")
        dtypes = (TOKEN_ID_DTYPE, WORD_DTYPE, DOCUMENT_DTYPE, _checkpoint(lanes))
        counts = (n_ids, n_ids, n_documents, -(-self.n_tokens // self._block_tokens))
        sections, offset = [], _HEADER.size
        for dtype, count in zip(dtypes, counts):
            sections.append(
                np.frombuffer(self._bytes(offset, dtype.itemsize * count), dtype)
            )
            offset += sections[-1].nbytes
        if self._bytes(offset, _CHECKSUM.size) != _CHECKSUM.pack(
            zlib.crc32(self._bytes(0, offset))
        ):
            raise ValueError("the token file's directory fails its checksum")
        ids, frequencies, self.documents, self._checkpoints = sections
        self._table = FrequencyTable(ids, frequencies)
        word_offsets = lengths_to_offsets(self._checkpoints["n_words"])
        self._offsets = offset + _CHECKSUM.size + WORD_DTYPE.itemsize * word_offsets

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the tokens in ``[start, end)``, decoding only the blocks that contain them."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"tokens {start} to {end} are not among {self.n_tokens}")
        block_groups = _group_blocks_by_size(
            start, end, self.n_tokens, self._block_tokens
        )
        chunks = [
            np.zeros(0, TOKEN_ID_DTYPE),
            *(self._decode(*group).ravel() for group in block_groups),
        ]
        return np.concatenate(chunks)[start % self._block_tokens :][: end - start]

    def _decode(self, first: int, count: int, length: int) -> np.ndarray:
        checkpoints = self._checkpoints[first : first + count]
        start, end = self._offsets[[first, first + count]].tolist()
        words = np.frombuffer(self._bytes(start, end - start), WORD_DTYPE)
        corrupt = np.flatnonzero(
            _compute_checksums(words, checkpoints["n_words"]) != checkpoints["crc32"]
        )
        if len(corrupt):
            raise ValueError(
                f"block {first + corrupt[0]} of the token file fails its checksum"
            )
        blocks = EncodedBlocks(checkpoints["states"], words, checkpoints["n_words"])
        return self._table.decode(blocks, length)

    def _bytes(self, offset: int, n_bytes: int) -> bytes:
        if offset + n_bytes > self._stream.size():
            raise ValueError("the token file is cut short")
        return self._stream.read_at(n_bytes, offset)


def _checkpoint(lanes: int) -> np.dtype:
    return np.dtype([("n_words", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))])


def _compute_checksums(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(words[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths))
        ]
    )


def _group_blocks_by_size(
    start: int, end: int, n_tokens: int, block_tokens: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first block, block count, tokens per block) for the groups covering a token range."""
    n_full_blocks = n_tokens // block_tokens
    end_block = -(-end // block_tokens)
    blocks_per_batch = max(_TOKENS_PER_BATCH // block_tokens, 1)
    for first in range(
        start // block_tokens, min(n_full_blocks, end_block), blocks_per_batch
    ):
        yield first, min(
            blocks_per_batch, n_full_blocks - first, end_block - first
        ), block_tokens
    if end_block > n_full_blocks:
        yield n_full_blocks, 1, n_tokens % block_tokens
