"""Pack documents into training windows so that each window contains related texts.

A first pass computes corpus-wide document frequencies. Documents are then partitioned into
equal-sized shards, co-locating those with the same topic (a MinHash of their longer words).
Each shard builds a BM25 inverted index. The first document in a window is its seed, and the window
is filled with the seed's unused neighbours in descending score order. The document that is split
at the window boundary seeds the next window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tickloom.llm.support.arrays import (
    TOKEN_ID_DTYPE,
    distinct_in_rows,
    from_binary,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    reduce_rows,
    find_runs,
    to_binary,
)
from tickloom.llm.support.tasks import Columns, map_batches, map_groups
from tickloom.llm.support.texts import (
    ALPHANUMERIC,
    TextBuffer,
    to_utf8_bytes,
    split_batches,
)
from tickloom.llm.support.tokenization import text_encoder

# BM25 parameters for term frequency saturation and document length normalisation.
_K1, _B = 1.2, 0.75
# Corpus counts are hashed into a fixed number of slots to bound the broadcast size.
_SLOT_BITS = 20
_NUM_SLOTS = 1 << _SLOT_BITS
# Shuffle counts as one row per block of slots: a row per slot costs more than the counting itself.
_BLOCK_SLOTS = 1 << 10
_TOPIC_WORD_BYTES = 7
_SEQUENCE_BITS = 32
# Posting lists that cover at least this fraction of a shard are faster to sum as dense rows.
_DENSITY_THRESHOLD = 1 / 24
# Prune packed documents from the index whenever the unused fraction drops to this threshold.
_UNUSED_SHARE = 0.6
# Interleave the two fields so that reading a posting takes a single memory access.
_POSTING_DTYPE = np.dtype([("document", np.int32), ("weight", np.float32)])
_COUNTS_SCHEMA = "block int, cells binary, counts binary"
_SHARDED_DOCS_SCHEMA = (
    "shard long, doc_id long, text_key long, n_words long, terms binary, frequencies binary,"
    " n_tokens long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int,
    shard_bytes: int = 1 << 22,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces that fill windows without gaps.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``length`` and ``ids``, and its ``offset`` in window ``sequence_id``. Each shard
    holds about ``shard_bytes`` of text, and only its last window can be partially filled.

    Every row is treated as a document, even if its id is null or duplicated. A null or empty text
    yields only ``end_id``, and a long text spans multiple windows. Score ties go to the smaller
    id. Other columns are ignored, and an empty table produces no pieces.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("text_key"))
    stats = CorpusStats.of(docs)
    bm25_bc = sc.broadcast(stats.weighting())
    layout_bc = sc.broadcast(stats.sharding(shard_bytes))
    tokenizer_bc = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def encode_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = text_encoder(tokenizer_bc.value)
        for batch in split_batches(batches):
            values = to_utf8_bytes(batch["text"])
            bags = BagOfWordsBatch.of(values)
            ids, counts = encoder.encode(values, end_id)
            yield (
                layout_bc.value.shards(bags.topics, batch["text_key"].to_numpy()),
                batch["doc_id"],
                batch["text_key"],
                bags.n_words,
                to_binary(bags.terms, bags.n_terms),
                to_binary(bags.frequencies, bags.n_terms),
                counts,
                to_binary(ids, counts),
            )

    sharded_docs = map_batches(texts, encode_and_shard, _SHARDED_DOCS_SCHEMA)
    return map_groups(
        sharded_docs,
        ["shard"],
        lambda shard: _pack_shard(shard, bm25_bc.value, window),
        _PIECES_SCHEMA,
    )


def assemble_windows(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per window: ``sequence_id``, right-padded ``ids`` and ``piece_lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(concatenated, window * TOKEN_ID_DTYPE.itemsize, padding)
    lengths = col("parts.length").alias("piece_lengths")
    return windows.select("sequence_id", padded.alias("ids"), lengths)


@dataclass(frozen=True)
class BagOfWordsBatch:
    """Distinct terms, term frequencies and topic for each text in a batch."""

    terms: np.ndarray
    frequencies: np.ndarray
    n_terms: np.ndarray
    n_words: np.ndarray
    topics: np.ndarray

    @classmethod
    def of(cls, values: list[bytes]) -> BagOfWordsBatch:
        texts = TextBuffer([value.lower() for value in values])
        starts, lengths = texts.words(ALPHANUMERIC)
        n_words = texts.count_per_text(starts)
        hashes = texts.fingerprints(starts, lengths)
        terms, frequencies, n_terms = distinct_in_rows(
            hashes.astype(np.uint32), n_words
        )
        max_hashes = reduce_rows(
            np.maximum, hashes * (lengths >= _TOPIC_WORD_BYTES), n_words
        )
        # Clipping is safe because BM25 saturates well below the uint16 maximum.
        frequencies = np.minimum(frequencies, np.iinfo(np.uint16).max).astype(np.uint16)
        return cls(terms, frequencies, n_terms, n_words, _slots(max_hashes))


@dataclass(frozen=True)
class BM25Weights:
    """Corpus-level BM25 statistics: inverse document frequencies and mean document length."""

    idf: np.ndarray
    mean_words: float

    def weights(
        self, terms: np.ndarray, frequencies: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Compute each term's BM25 weight from its frequency and its document's word count."""
        length_norm = _K1 * (1 - _B + _B * n_words.astype(np.float32) / self.mean_words)
        return (
            self.idf.take(_slots(terms))
            * frequencies
            * (_K1 + 1)
            / (frequencies + length_norm)
        )


@dataclass(frozen=True)
class ShardLayout:
    """Topic boundaries, as fractional shard offsets, with the corpus ordered by topic."""

    bounds: np.ndarray

    def shards(self, topics: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Assign shards by hash within each topic's range, so large topics span multiple shards."""
        fraction = (keys & 0xFFFFFF) / 0x1000000
        low = self.bounds[topics]
        high = self.bounds[topics + 1]
        return (low + fraction * (high - low)).astype(np.int64)


@dataclass(frozen=True)
class CorpusStats:
    """Document frequency per term slot, and document, word and byte counts per topic slot."""

    holders: np.ndarray
    documents: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStats:
        partial_counts = map_batches(
            docs.select("text"), _count, _COUNTS_SCHEMA
        ).repartition("block")
        totals = map_batches(
            partial_counts,
            lambda batches: [_to_sparse_blocks(_sum_block_counts(batches))],
            _COUNTS_SCHEMA,
        )
        return cls(*_sum_block_counts(totals.toArrow().to_batches()))

    def weighting(self) -> BM25Weights:
        n_docs = int(self.documents.sum())
        doc_freqs = np.minimum(self.holders, n_docs)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return BM25Weights(
            idf.astype(np.float32), max(int(self.words.sum()), 1) / max(n_docs, 1)
        )

    def sharding(self, shard_bytes: int) -> ShardLayout:
        bounds = lengths_to_offsets(self.sizes)
        return ShardLayout(
            bounds * (ceil(bounds[-1] / shard_bytes) / max(bounds[-1], 1))
        )


class InvertedIndex:
    """BM25 inverted index for one shard, queried with all the terms of an indexed document."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, n_terms: np.ndarray):
        self.size = len(n_terms)
        sorted_keys = np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms)))
        order = sorted_keys & 0xFFFFFFFF
        _, lengths = find_runs(sorted_keys >> 32)
        postings = np.empty(len(terms), _POSTING_DTYPE)
        postings["document"], postings["weight"] = (
            lengths_to_row_indices(n_terms),
            weights,
        )

        is_dense = lengths >= max(_DENSITY_THRESHOLD * self.size, 2)
        dense_mask = np.repeat(is_dense, lengths)
        dense = postings.take(order[dense_mask])
        self._postings = postings.take(order[~dense_mask])
        self._dense = np.zeros((is_dense.sum(), self.size), np.float32)
        self._dense[lengths_to_row_indices(lengths[is_dense]), dense["document"]] = (
            dense["weight"]
        )
        self._offsets = lengths_to_offsets(lengths[~is_dense]).astype(np.int32)

        # Posting list id per term: sparse lists count up from 0, dense rows count down from -1.
        list_ids = np.where(is_dense, -np.cumsum(is_dense), np.cumsum(~is_dense) - 1)
        self._lists = np.empty(len(terms), np.int32)
        self._lists[order] = np.repeat(list_ids.astype(np.int32), lengths)
        self._bounds = lengths_to_offsets(n_terms).tolist()

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed's distinct terms as the query."""
        list_ids = self._lists[self._bounds[seed] : self._bounds[seed + 1]]
        sparse_ids = list_ids[list_ids >= 0]
        starts = self._offsets.take(sparse_ids)
        postings = self._postings.take(
            concat_ranges(starts, self._offsets[1:].take(sparse_ids) - starts)
        )
        sparse_scores = np.bincount(postings["document"], postings["weight"], self.size)
        return sparse_scores + self._dense.take(~list_ids[list_ids < 0], axis=0).sum(
            axis=0
        )

    def narrowed(self, doc_mask: np.ndarray) -> InvertedIndex:
        """Return a copy that scores only documents in ``doc_mask``. Seed indices are unchanged."""
        index = copy(self)
        posting_mask = doc_mask.take(self._postings["document"])
        index.size, index._dense = int(doc_mask.sum()), self._dense.compress(
            doc_mask, axis=1
        )
        index._postings = self._postings.compress(posting_mask)
        index._postings["document"] = lengths_to_offsets(doc_mask).take(
            index._postings["document"]
        )
        index._offsets = (
            lengths_to_offsets(posting_mask).take(self._offsets).astype(np.int32)
        )
        return index


def compute_packing_order(
    index: InvertedIndex, n_tokens: list[int], window: int
) -> list[int]:
    """Return the order in which a shard's documents are packed into windows."""
    order: list[int] = []
    # Additive score mask that excludes documents that are already packed.
    score_mask = np.zeros(index.size)
    candidates = np.arange(index.size)
    scores = score_mask
    filled = 0
    for remaining in range(index.size, 0, -1):
        if remaining <= index.size * _UNUSED_SHARE:
            is_unused = score_mask == 0
            index = index.narrowed(is_unused)
            candidates = candidates[is_unused]
            scores = scores[is_unused]
            score_mask = score_mask[is_unused]
        best = scores.argmax()
        doc_idx = int(candidates[best])
        order.append(doc_idx)
        score_mask[best] = scores[best] = -np.inf
        filled += n_tokens[doc_idx]
        if filled % window == 0:
            scores, filled = score_mask, 0
        elif filled > window or filled == n_tokens[doc_idx]:
            scores = index.scores(doc_idx) + score_mask
            filled = filled % window
    return order


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_SLOTS - 1)).astype(np.intp)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    doc_freqs, doc_counts, word_counts, byte_counts = counts = np.zeros(
        (4, _NUM_SLOTS), np.int64
    )
    for batch in split_batches(batches):
        values = to_utf8_bytes(batch["text"])
        bags = BagOfWordsBatch.of(values)
        np.add.at(doc_freqs, _slots(bags.terms), 1)
        np.add.at(doc_counts, bags.topics, 1)
        np.add.at(word_counts, bags.topics, bags.n_words)
        # Add a fixed per-document overhead so that empty documents are also spread across shards.
        np.add.at(byte_counts, bags.topics, [len(value) + 64 for value in values])
    yield _to_sparse_blocks(counts)


def _to_sparse_blocks(counts: np.ndarray) -> Columns:
    """Return the flat indices and values of the non-zero counts, one row per block of slots."""
    slots, metrics = np.divmod(np.flatnonzero((counts != 0).T), len(counts))
    blocks = slots // _BLOCK_SLOTS
    cells = (metrics * _NUM_SLOTS + slots).astype(np.int32)
    starts, lengths = find_runs(blocks)
    return (
        blocks[starts],
        to_binary(cells, lengths),
        to_binary(counts.take(cells), lengths),
    )


def _sum_block_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(4 * _NUM_SLOTS, np.int64)
    for batch in batches:
        cells, _ = from_binary(batch["cells"], np.int32)
        counts, _ = from_binary(batch["counts"], np.int64)
        np.add.at(totals, cells, counts)
    return totals.reshape(4, _NUM_SLOTS)


def _pack_shard(shard: pa.Table, bm25: BM25Weights, window: int) -> Columns:
    shard = shard.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
    terms, n_terms = from_binary(shard["terms"], np.uint32)
    frequencies, _ = from_binary(shard["frequencies"], np.uint16)
    n_tokens = shard["n_tokens"].to_numpy()
    weights = bm25.weights(
        terms, frequencies, np.repeat(shard["n_words"].to_numpy(), n_terms)
    )
    order = np.array(
        compute_packing_order(
            InvertedIndex(terms, weights, n_terms), n_tokens.tolist(), window
        )
    )

    # Concatenate the documents in packing order, then split at document and window boundaries.
    bounds = lengths_to_offsets(n_tokens[order])
    split_points = np.union1d(bounds, np.arange(0, bounds[-1], window))
    starts = split_points[:-1]
    lengths = np.diff(split_points)
    doc_positions = np.searchsorted(bounds, starts, "right") - 1
    token_bytes, _ = from_binary(shard["ids"].take(order), np.uint8)
    ids = token_bytes.view(f"<u{len(token_bytes) // bounds[-1]}").astype(TOKEN_ID_DTYPE)
    return (
        shard["doc_id"].take(order[doc_positions]),
        starts - bounds[doc_positions],
        lengths,
        to_binary(ids, lengths),
        n_tokens[order[doc_positions]],
        (shard["shard"][0].as_py() << _SEQUENCE_BITS) + starts // window,
        starts % window,
    )
