"""A token id cache that avoids re-encoding repeated text fragments."""

from collections.abc import Callable

import numpy as np

from tickloom.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    to_binary,
)
from tickloom.llm.support.texts import TextBuffer

# Maps fragments to their concatenated token ids and per-fragment token counts.
FragmentEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_KEY_BYTES = 23
_COUNT_BITS = 8
_POOL_IDS_PER_SLOT = 4
_SLOT_BYTES = 32
# Masks selecting the slot bytes that hold a fragment, indexed by fragment length.
_KEY_MASKS = np.tri(_KEY_BYTES + 1, _SLOT_BYTES, -1, np.uint8).view(
    np.uint64
) * np.uint64(0xFF)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0], np.uint64
)


class FragmentCache:
    """A fixed-size, direct-mapped cache with vectorised lookups for a batch of fragments.

    Each slot stores the fragment's bytes and length, so hash collisions cannot cause false hits.
    Eviction is second-chance: a new fragment replaces an entry unless that entry has been hit
    since the last eviction attempt, so one-off words do not evict common ones. Fragments too long
    for a slot are encoded once per batch.
    """

    def __init__(
        self, encoder: FragmentEncoder, vocabulary_size: int, slot_bits: int = 21
    ):
        self._encode = encoder
        self._shift = np.uint64(64 - slot_bits)
        # Slot layout: three uint64s for the key, then one packing the pool offset and token count.
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._met_again = np.zeros(1 << slot_bits, bool)
        self._capacity = _POOL_IDS_PER_SLOT << slot_bits
        self._pool = np.zeros(self._capacity, smallest_id_dtype(vocabulary_size))
        self._used = 0

    def encode(
        self, texts: TextBuffer, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text.

        ``split_mask`` marks the first byte of each fragment.
        """
        if self._used >= self._capacity:
            self._make_room()
        starts, lengths = _find_fragment_spans(texts, split_mask)
        keys = _build_cache_keys(texts, starts, lengths)
        slots = (keys @ _HASH_MULTIPLIERS >> self._shift).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        packed_spans = entries[:, 3].view(np.int64)
        offsets = packed_spans >> _COUNT_BITS
        counts = packed_spans & ((1 << _COUNT_BITS) - 1)
        # View a slot's four comparisons as one uint32 and mask out the last, which is not key data.
        is_hit = ((entries != keys).view("<u4").ravel() & 0xFFFFFF) == 0
        self._met_again[slots[is_hit]] = True
        misses = np.flatnonzero(~is_hit)
        if len(misses):
            offsets[misses], counts[misses] = self._add(
                texts, starts[misses], lengths[misses]
            )
            inserts = misses[
                (lengths[misses] <= _KEY_BYTES) & (counts[misses] < 1 << _COUNT_BITS)
            ]
            target_slots = slots[inserts]
            inserts = inserts[~self._met_again[target_slots]]
            self._met_again[target_slots] = False
            keys[inserts, 3] = offsets[inserts] << _COUNT_BITS | counts[inserts]
            self._slots[slots[inserts]] = keys.take(inserts, axis=0)
        tokens_per_text = reduce_rows(np.add, counts, texts.count_per_text(starts))
        return self._pool.take(concat_ranges(offsets, counts)), tokens_per_text

    def _make_room(self) -> None:
        """Compact the cache, retaining recently hit entries up to half the pool's capacity."""
        slots = np.flatnonzero(self._met_again)
        offsets, counts = np.divmod(
            self._slots[slots, 3].view(np.int64), 1 << _COUNT_BITS
        )
        fits = np.cumsum(counts) <= self._capacity // 2
        slots = slots[fits]
        offsets = offsets[fits]
        counts = counts[fits]
        ids = self._pool.take(concat_ranges(offsets, counts))
        self._pool[: len(ids)], self._used = ids, len(ids)
        retained_entries = self._slots[slots]
        retained_entries[:, 3] = lengths_to_offsets(counts)[:-1] << _COUNT_BITS | counts
        self._slots[:], self._met_again[:] = 0, False
        self._slots[slots] = retained_entries

    def _add(
        self, texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments into the pool and return their pool offsets and token counts."""
        fragments = to_binary(
            texts.data[concat_ranges(starts, lengths)], lengths
        ).dictionary_encode()
        ids, counts = self._encode(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        offsets = self._used + lengths_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]], self._used = ids, offsets[-1]
        indices = fragments.indices.to_numpy()
        return offsets[indices], counts[indices]


def smallest_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return uint16 if it can hold every token id in the vocabulary, otherwise uint32."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _find_fragment_spans(
    texts: TextBuffer, split_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    split_mask = split_mask.copy()
    split_mask[0], split_mask[texts.ends[-1] :] = False, False
    split_mask[texts.starts] = split_mask[texts.ends] = True
    boundaries = np.flatnonzero(split_mask)
    separators = np.searchsorted(boundaries, texts.ends[:-1])
    return np.delete(boundaries[:-1], separators), np.delete(
        np.diff(boundaries), separators
    )


def _build_cache_keys(
    texts: TextBuffer, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each fragment's prefix and length into three uint64s, zero-padded to the slot size."""
    spans = np.ndarray(
        len(texts.raw) - _SLOT_BYTES + 1, f"V{_SLOT_BYTES}", texts.raw, strides=(1,)
    )
    keys = spans[starts].view(np.uint64).reshape(-1, 4)
    keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
    keys.view(np.uint8)[:, _KEY_BYTES] = np.minimum(lengths, _KEY_BYTES + 1)
    return keys
