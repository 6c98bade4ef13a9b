"""Builds each document's set of word shingles, sorted by ascending corpus frequency.

Counting with one row per shingle would shuffle many times the corpus size. Instead, documents are
hash-partitioned into chunks, and each chunk sends every hash bucket one packed list of its distinct
shingles, at five bytes each. The response holds one frequency byte per shingle, in request order.
A frequent shingle therefore costs one entry per chunk, and each text is shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from tickloom.llm.support.arrays import (
    distinct_in_rows,
    from_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_runs,
    to_binary,
    to_lists,
)
from tickloom.llm.support.tasks import Columns, map_cogroups, map_groups
from tickloom.llm.support.texts import (
    NON_SPACE,
    TextBuffer,
    to_utf8_bytes,
    shingles,
    split_batches,
)
from tickloom.session import get_shuffle_partition_count

BITMAP_WORDS = 32

# Frequencies are quantised on a log scale for the shuffle, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 6
_ROW_BYTES = 64
_FREQUENCY_REQUESTS_SCHEMA = "chunk int, bucket long, keys binary, counts binary"
_FREQUENCY_LEVELS_SCHEMA = "chunk int, bucket long, levels binary"
_PROFILES_SCHEMA = (
    "row long, doc_id long, text_key long, n_shingles long, n_unshared long, set_key binary,"
    " group_key binary, prefix array<long>, shared array<long>, bitmap array<long>"
)


def text_key(text: Column) -> Column:
    """Hash the text to distinguish rows that have the same id."""
    return xxhash64(text, text.isNull())


def profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return one shingle profile, identified by ``row``, for each distinct ``doc_id`` and text.

    Two sets whose Jaccard similarity reaches ``threshold`` must overlap in their prefixes (their
    rarest shingles). The first ``n_unshared`` shingles are unique to the document, so ``prefix``
    and ``shared`` (the full set) omit them. ``set_key`` identifies the set, and ``group_key`` its
    size and prefix. A document whose remaining prefix is empty cannot match any other; its keys
    are null and its lists empty. Each shared shingle flips one bit of ``bitmap``, so the Hamming
    distance between bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2020).
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    n_rows, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    min_chunks = ceil(((total_bytes or 0) + n_rows * _ROW_BYTES) / chunk_bytes)
    profiler = _ShingleProfiler(
        shingle_words, threshold, max(min_chunks, spark.sparkContext.defaultParallelism)
    )
    keyed_df = texts.withColumn("text_key", text_key(col("text")))
    chunk_id = pmod(xxhash64("doc_id", "text_key"), lit(profiler.n_chunks)).cast("int")
    n_partitions = get_shuffle_partition_count(spark)
    chunks = (
        keyed_df.withColumn("chunk", chunk_id)
        .repartitionById(n_partitions, "chunk")
        .distinct()
    )
    frequency_requests = map_groups(
        chunks, ["chunk"], profiler.ask, _FREQUENCY_REQUESTS_SCHEMA
    )
    frequency_levels = map_groups(
        frequency_requests,
        ["bucket"],
        _compute_frequency_levels,
        _FREQUENCY_LEVELS_SCHEMA,
    )
    frequency_levels = frequency_levels.repartitionById(n_partitions, "chunk")
    return map_cogroups(
        chunks, frequency_levels, ["chunk"], profiler.describe, _PROFILES_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleProfiler:
    width: int
    threshold: Fraction
    n_chunks: int

    def ask(self, chunk: pa.Table) -> Columns:
        hashes, counts = np.unique(self._sets(chunk)[0], return_counts=True)
        # The high 32 bits select the bucket and the low 32 bits are the key within it. Collisions
        # only overestimate a shingle's frequency, equally for all documents, so no match is lost.
        buckets = ((hashes >> 32) * self.n_chunks >> 32).view(np.int64)
        starts, lengths = find_runs(buckets)
        return (
            np.full(len(starts), chunk["chunk"][0].as_py()),
            buckets[starts],
            to_binary(hashes.astype(np.uint32), lengths),
            to_binary(np.minimum(counts, 255).astype(np.uint8), lengths),
        )

    def describe(self, chunk: pa.Table, frequency_levels: pa.Table) -> Columns:
        chunk = chunk.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        hashes, sizes = self._sets(chunk)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        levels = from_binary(frequency_levels.sort_by("bucket")["levels"], np.uint8)[0][
            inverse
        ]
        sort_keys, _, _ = distinct_in_rows(
            levels.astype(np.int64) << 32 | inverse, sizes
        )
        sorted_hashes = unique_hashes[sort_keys & 0xFFFFFFFF].view(np.int64)

        n_unshared = reduce_rows(np.add, levels == 0, sizes)
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        n_prefix = np.maximum(
            np.minimum(sizes - min_overlap + 1, sizes) - n_unshared, 0
        )
        n_shared = np.where(n_prefix > 0, sizes - n_unshared, 0)
        offsets = lengths_to_offsets(sizes)
        prefix_starts = offsets[:-1] + n_unshared
        shared_hashes = sorted_hashes[concat_ranges(prefix_starts, n_shared)]
        set_keys = []
        group_keys = []
        for (start, end), prefix_start, prefix_len in zip(
            pairwise(offsets), prefix_starts, n_prefix
        ):
            prefix_and_size = (
                np.append(
                    sorted_hashes[prefix_start : prefix_start + prefix_len], end - start
                )
                if prefix_len
                else None
            )
            set_keys.append(_digest(sorted_hashes[start:end]) if prefix_len else None)
            group_keys.append(_digest(prefix_and_size) if prefix_len else None)
        return (
            (chunk["chunk"][0].as_py() << 32) + np.arange(len(sizes)),
            chunk["doc_id"],
            chunk["text_key"],
            sizes,
            n_unshared,
            set_keys,
            group_keys,
            to_lists(sorted_hashes[concat_ranges(prefix_starts, n_prefix)], n_prefix),
            to_lists(shared_hashes, n_shared),
            _build_bitmaps(shared_hashes, n_shared),
        )

    def _sets(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        hashes, sizes = [], []
        for batch in split_batches(chunk.to_batches()):
            texts = TextBuffer([text.lower() for text in to_utf8_bytes(batch["text"])])
            distinct_shingles = distinct_in_rows(
                *shingles(*texts.word_hashes(NON_SPACE), self.width)
            )
            hashes.append(distinct_shingles[0])
            sizes.append(distinct_shingles[2])
        return np.concatenate(hashes), np.concatenate(sizes)


def _compute_frequency_levels(questions: pa.Table) -> Columns:
    keys, lengths = from_binary(questions["keys"], np.uint32)
    key_indices, _ = pd.factorize(keys)
    totals = np.bincount(key_indices, from_binary(questions["counts"], np.uint8)[0])
    levels = np.minimum(np.log2(totals) * _LEVELS_PER_DOUBLING, 255).astype(np.uint8)
    return (
        questions["chunk"],
        questions["bucket"],
        to_binary(levels[key_indices], lengths),
    )


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    is_non_empty = sizes > 0
    words = np.zeros(is_non_empty.sum() * BITMAP_WORDS, np.int64)
    word_indices = (
        lengths_to_row_indices(sizes[is_non_empty]) * BITMAP_WORDS
        + (hashes >> 6) % BITMAP_WORDS
    )
    np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
    return to_lists(words, is_non_empty * BITMAP_WORDS)


def _digest(values: np.ndarray) -> bytes:
    return blake2b(values, digest_size=16).digest()
