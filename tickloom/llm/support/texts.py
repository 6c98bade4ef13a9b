"""Vectorised word splitting, shingling and fingerprinting for batches of text."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.support.arrays import lengths_to_offsets, concat_ranges, batch_by_size

# Small enough for the arrays derived from one batch to stay in the CPU cache.
BATCH_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(0x80, 0x100))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PADDING = b"\n" * 32


def make_byte_class_table(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    members = set(members)
    return bytes(value in members for value in range(256))


NON_SPACE = make_byte_class_table(set(range(256)) - set(WHITESPACE))
ALPHANUMERIC = make_byte_class_table(
    (string.ascii_letters + string.digits).encode() + NON_ASCII
)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of ``column`` each, without splitting any value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in batch_by_size(sizes, limit):
            yield batch.slice(start, length)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a text column to UTF-8 byte strings, treating nulls as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place using the SplitMix64 finaliser."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class TextBuffer:
    """A contiguous buffer of texts, each surrounded by newlines so that no word spans two texts."""

    def __init__(self, values: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self.ends = self.starts + self.lengths
        self.raw = b"\n".join([b"", *values, _PADDING])
        self.data = np.frombuffer(self.raw, np.uint8)
        # The 8-byte window starting at each position, viewed as a uint64.
        self.octets = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the buffer bytes in ``byte_class`` (see ``make_byte_class_table``)."""
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def count_per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the buffer positions within each text. ``positions`` must be sorted ascending."""
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )

    def words(self, byte_class: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the maximal runs of bytes in ``byte_class``.

        The byte class must exclude newlines, which separate the texts.
        """
        in_word = self.flags(byte_class)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return boundaries[0::2] + 1, boundaries[1::2] - boundaries[0::2]

    def word_hashes(self, byte_class: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint of every word and the word count of each text."""
        starts, lengths = self.words(byte_class)
        return self.fingerprints(starts, lengths), self.count_per_text(starts)

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each span's prefix of up to eight bytes as a uint64."""
        return self.octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over the full contents of each span."""
        hashes = mix64(
            self.heads(starts, lengths) - lengths.view(np.uint64) * _GOLDEN_RATIO
        )
        long_spans = np.flatnonzero(lengths > 8)
        starts = starts[long_spans]
        lengths = lengths[long_spans]
        num_blocks = (lengths - 1) >> 3
        offsets = concat_ranges(1, num_blocks) << 3
        blocks = self.heads(
            np.repeat(starts, num_blocks) + offsets,
            np.repeat(lengths, num_blocks) - offsets,
        )
        prefix_sums = np.cumsum(mix64(blocks + offsets.view(np.uint64) * _GOLDEN_RATIO))
        hashes[long_spans] += np.diff(
            prefix_sums[np.cumsum(num_blocks) - 1], prepend=np.uint64(0)
        )
        return hashes


def shingles(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and the shingle count of each text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    ends = np.cumsum(counts)
    hashes = word_hashes.copy()
    for offset in range(1, width):
        shifted = np.zeros_like(word_hashes)
        weight = np.uint64(pow(int(_GOLDEN_RATIO), offset, 1 << 64))
        shifted[:-offset] = word_hashes[offset:] * weight
        tail_lengths = np.minimum(counts, offset)
        shifted[concat_ranges(ends - tail_lengths, tail_lengths)] = 0
        hashes += shifted
    shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return mix64(hashes[concat_ranges(ends - counts, shingle_counts)]), shingle_counts
