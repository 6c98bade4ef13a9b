"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and LCP arrays.

Only S-type suffixes (those smaller than their successors) are sorted directly. The order of the
L-type suffixes is induced: each is larger than its successor, so a left-to-right scan of the
buckets visits the successor first and can place the suffix in the next free slot of its bucket.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.support.arrays import changes, lengths_to_offsets, concat_ranges

_KEY_BYTES_AT_ONCE = 1 << 24
_GROUP_BYTES = 8


def build_suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array in lexicographic order.

    If ``depth`` is set, suffixes that share their first ``depth`` bytes may appear in any order,
    which bounds the work on repetitive data.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64)
    is_s_type = is_s_type_suffix(data)
    # Reverse the positions so that stable sorts put a suffix before longer ones it is a prefix of.
    s_suffixes = _sort_suffixes_directly(
        data, np.flatnonzero(is_s_type)[::-1], depth or len(data)
    )
    return _induced_sort(data, s_suffixes, is_s_type)


def is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that sort before their successors.

    All suffixes in a run of equal bytes have the same type, determined by the end of the run.
    """
    run_ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    is_s_run = np.append(data[run_ends[:-1]] < data[run_ends[:-1] + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1))


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the one sorted before it.

    If two adjacent suffixes have adjacent successors, the successors' LCP is one byte shorter
    (Karkkainen et al., 2009), so bytes are compared only at the end of each such chain.
    """
    size = len(data)
    previous = np.empty(size, np.int64)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    same_first_byte = (previous < size) & (data == data.take(previous, mode="clip"))
    chained = np.append(
        same_first_byte[:-1] & (previous[1:] == previous[:-1] + 1), False
    )[:size]
    chain_ends = np.flatnonzero(~chained)
    match_ends = chain_ends + _common_prefix_lengths(
        data, chain_ends, previous[chain_ends]
    )
    return (np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(size))[
        suffixes
    ]


def _sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position, including the end, as a uint64."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def _sort_suffixes_directly(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties in memory-bounded passes."""
    keys = _sliding_uint64(data, ">")[positions].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    positions = positions[order]
    is_group_start = changes(keys[order])
    indices = np.arange(len(positions))
    bytes_compared = 8
    while bytes_compared < depth:
        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[tied]
        group_ids = np.cumsum(is_group_start)[tied]
        if len(indices) == 0:
            break
        width = min(depth - bytes_compared, max(_KEY_BYTES_AT_ONCE // len(indices), 8))
        width += -width % 8
        windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
        rows = np.empty((len(indices), _GROUP_BYTES + width), np.uint8)
        rows.view(">u8")[:, 0] = group_ids
        rows[:, _GROUP_BYTES:] = windows[
            np.minimum(positions[indices] + bytes_compared, len(data))
        ]
        buffers = [None, pa.py_buffer(rows)]
        sort_keys = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
        order = pc.sort_indices(sort_keys).to_numpy()
        positions[indices] = positions[indices][order]
        bytes_compared += width
        if bytes_compared < depth:
            sorted_rows = rows.view(np.uint64)[order]
            is_group_start = np.append(
                True, (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
            )
    return positions


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes at the end of each bucket."""
    sizes = np.bincount(data, minlength=256)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    bucket_offsets = lengths_to_offsets(sizes)
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    next_free = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce_from(placed: np.ndarray) -> None:
        induced = placed[follows_l_type[placed]] - 1
        first_bytes = data[induced]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(next_free, counts)] = induced[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(sizes):
        # Runs of this byte append to the current bucket while it is being scanned.
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            placed, cursor = suffixes[cursor : next_free[byte]], next_free[byte]
            induce_from(placed)
        induce_from(suffixes[cursor : bucket_offsets[byte + 1]])
    return suffixes


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    windows = _sliding_uint64(data, "<")
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        matched = lengths[active]
        difference = windows[left[active] + matched] ^ windows[right[active] + matched]
        zero_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        lengths[active] = matched = matched + zero_bytes
        active = active[(zero_bytes == 8) & (matched < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
