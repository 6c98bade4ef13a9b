"""A static range asymmetric numeral system (Duda, 2013) over interleaved lanes (Giesen, 2014).

Each block assigns its tokens round-robin to several rANS states (lanes) that share one stream of
32-bit words. Blocks are independent, so coding is vectorised across the lanes of many blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.support.arrays import (
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    concat_ranges,
)

WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = np.uint64(32)
# Minimum normalised state. Encoding starts at this value, so decoding must end at it.
_STATE_LOWER_BOUND = np.uint64(1 << 32)
_SPARE_BITS = 4
_COUNT_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class EncodedBlocks:
    """Encoded blocks: initial decoder states, concatenated words and the word count per block."""

    states: np.ndarray
    words: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class FrequencyTable:
    """Observed token ids in ascending order, with frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        """Build a table from normalised token counts, giving each observed id at least one slot."""
        vocab_size = int(tokens.max()) + 1
        counts = sum(
            np.bincount(tokens[start : start + _COUNT_BATCH_SIZE], minlength=vocab_size)
            for start in range(0, len(tokens), _COUNT_BATCH_SIZE)
        )
        ids = np.flatnonzero(counts)
        n_slots = 1 << len(ids).bit_length() + _SPARE_BITS
        scaled_cdf = (
            lengths_to_offsets(counts[ids]) * (n_slots - len(ids)) // len(tokens)
        )
        return cls(
            ids.astype(TOKEN_ID_DTYPE), (np.diff(scaled_cdf) + 1).astype(WORD_DTYPE)
        )

    @cached_property
    def _precision(self) -> np.uint64:
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @cached_property
    def _by_id(self) -> np.ndarray:
        """Encoder lookup table with two rows: each id's frequency and its first slot."""
        table = np.zeros((2, self.ids[-1] + 1), np.uint64)
        table[:, self.ids] = self.frequencies, lengths_to_offsets(self.frequencies)[:-1]
        return table

    @cached_property
    def _by_slot(self) -> np.ndarray:
        """Decoder lookup table by slot: id, frequency, offset in the id's slots, and padding."""
        table = np.zeros((1 << int(self._precision), 4), np.uint32)
        table[:, 0] = np.repeat(self.ids, self.frequencies)
        table[:, 1] = np.repeat(self.frequencies, self.frequencies)
        table[:, 2] = concat_ranges(0, self.frequencies)
        return table

    def encode(self, tokens: np.ndarray, n_lanes: int) -> EncodedBlocks:
        """Encode each row of ``tokens`` as a block, padding rows to a multiple of ``n_lanes``."""
        n_blocks = len(tokens)
        tokens = np.pad(tokens, ((0, 0), (0, -tokens.shape[1] % n_lanes)), "edge")
        tokens_by_step = (
            tokens.reshape(n_blocks, -1, n_lanes)
            .transpose(1, 0, 2)
            .reshape(-1, n_blocks * n_lanes)
        )
        frequency_by_id, first_slot_by_id = self._by_id
        states = np.full(n_blocks * n_lanes, _STATE_LOWER_BOUND)
        words, block_ids_by_step = [], []
        for step_tokens in tokens_by_step[::-1]:
            step_tokens = step_tokens.astype(np.intp)
            frequencies = frequency_by_id.take(step_tokens)
            renorm_lanes = np.flatnonzero(
                states >> (np.uint64(64) - self._precision) >= frequencies
            )
            renorm_states = states[renorm_lanes]
            words.append(renorm_states.astype(WORD_DTYPE))
            block_ids_by_step.append(
                (renorm_lanes // n_lanes).astype(np.min_scalar_type(n_blocks))
            )
            states[renorm_lanes] = renorm_states >> _WORD_BITS
            quotients, remainders = np.divmod(states, frequencies)
            states = (
                (quotients << self._precision)
                + remainders
                + first_slot_by_id.take(step_tokens)
            )
        # Decoding runs forwards, so it needs the words in the reverse of the order written.
        block_ids = np.concatenate(block_ids_by_step[::-1])
        ordered_words = np.concatenate(words[::-1])[
            np.argsort(block_ids, kind="stable")
        ]
        return EncodedBlocks(
            states.reshape(n_blocks, n_lanes),
            ordered_words,
            np.bincount(block_ids, minlength=n_blocks),
        )

    def decode(self, blocks: EncodedBlocks, block_length: int) -> np.ndarray:
        """Decode each block into a row of ``block_length`` tokens."""
        n_blocks, n_lanes = blocks.states.shape
        states = blocks.states.flatten()
        offsets = lengths_to_offsets(blocks.lengths)
        cursors = offsets[:-1].copy()
        slot_mask = np.uint64(len(self._by_slot) - 1)
        tokens = np.empty(
            (n_blocks, -(-block_length // n_lanes), n_lanes), TOKEN_ID_DTYPE
        )
        for step in range(tokens.shape[1]):
            slots = self._by_slot.take((states & slot_mask).view(np.int64), axis=0)
            tokens[:, step] = slots[:, 0].reshape(n_blocks, n_lanes)
            states = (states >> self._precision) * slots[:, 1] + slots[:, 2]
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // n_lanes, minlength=n_blocks)
            states[renorm_lanes] = states[
                renorm_lanes
            ] << _WORD_BITS | blocks.words.take(concat_ranges(cursors, read_counts))
            cursors += read_counts
        if (states != _STATE_LOWER_BOUND).any() or (cursors != offsets[1:]).any():
            raise ValueError("the blocks were not encoded with this table")
        return tokens.reshape(n_blocks, -1)[:, :block_length]
