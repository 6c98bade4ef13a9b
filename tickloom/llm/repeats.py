"""Exact substring deduplication: removes every repeated passage in a corpus using suffix arrays.

The corpus is too large for one suffix array, so it is partitioned to co-locate equal substrings.
Each window of ``min_bytes`` selects a shorter substring as its *anchor*, based only on its
content. Consecutive windows with the same anchor form a *segment*, so equal windows belong to
segments with equal anchors. The search works as follows:

1. Segments whose anchor occurs only once have no repeats; only their fingerprints are shuffled.
2. Identical segments are deduplicated, keeping a count of their copies.
3. The remaining segments are partitioned by anchor and batched. Each batch's suffix array and
   longest common prefix (LCP) array identify the repeated windows.
4. Skewed anchors, with too many distinct segments for one batch, are handled recursively: their
   segments form a new corpus in which every window is its own anchor.

Segments are considered identical if both their anchor and content 64-bit fingerprints match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    shiftleft,
    struct,
    xxhash64,
)

from tickloom.llm.suffix_array import build_lcp_array, build_suffix_array
from tickloom.llm.support.arrays import (
    changes,
    from_binary,
    from_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
    batch_by_size,
    to_lists,
)
from tickloom.llm.support.tasks import Columns, map_batches, steps, stored
from tickloom.llm.support.texts import TextBuffer, to_utf8_bytes, split_batches
from tickloom.operators.keyed import prepare_for_skew_join
from tickloom.session import get_shuffle_partition_count

_SCAN_BYTES = 1 << 17
_SORT_BYTES = 1 << 17
_WINDOW_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SOURCE = ["source", "source_digest"]
_SEGMENT = ["anchor", "digest"]
_SEGMENTS_SCHEMA = (
    "source long, source_digest long, copies long, start int, length int, anchor long, digest long,"
    " sightings int"
)
_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, batch_segments: int = 1000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes`` in UTF-8, the maximal removed ``spans`` and the ``kept`` bytes
    for each row. All occurrences are removed, including overlapping ones in the same text. Matches
    never cross documents. ``batch_segments`` limits task memory and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. Each row is a separate
    document, so null ids are allowed and duplicate rows count as repeats of each other. Other
    columns are ignored.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            texts, spans = to_utf8_bytes(batch["text"]), _merge_spans(batch.columns[-1])
            retained_bytes = [
                b"".join(parts) for parts in _iter_retained_slices(texts, spans)
            ]
            yield batch["doc_id"], [len(text) for text in texts], spans, retained_bytes

    docs_with_spans = _with_repeated_spans(
        docs.select("doc_id", "text"), _RepeatFinder(min_bytes, batch_segments)
    )
    return map_batches(docs_with_spans, remove_spans, _SPAN_REMOVAL_SCHEMA)


def remove_repeated_text(
    docs: DataFrame, min_bytes: int = 200, batch_segments: int = 1000
) -> DataFrame:
    """Return ``docs`` with the spans found by ``remove_repeated_spans`` removed from ``text``.

    Partially removed multi-byte characters are dropped entirely. Null texts stay null.
    """

    def rewrite_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            *columns, spans = batch.columns
            retained_slices = _iter_retained_slices(
                to_utf8_bytes(batch["text"]), _merge_spans(spans)
            )
            texts = [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in retained_slices
            ]
            is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
            columns[batch.schema.get_field_index("text")] = pa.array(
                texts, pa.string(), is_null
            )
            yield columns

    return map_batches(
        _with_repeated_spans(docs, _RepeatFinder(min_bytes, batch_segments)),
        rewrite_text,
        docs.schema,
    )


def find_repeated_windows(
    data: np.ndarray, lengths: np.ndarray, copy_counts: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of repeated windows in the byte rows."""
    suffix_array = build_suffix_array(data, window_bytes)
    # Adjacent suffixes with an LCP of at least one window start with the same substring.
    substring_ids = np.empty(len(data), np.int64)
    substring_ids[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array) < window_bytes
    )
    row_starts = lengths_to_offsets(lengths)[:-1]
    n_windows = lengths - window_bytes + 1
    positions = concat_ranges(row_starts, n_windows)
    rows = lengths_to_row_indices(n_windows)
    substring_ids = substring_ids[positions]
    is_repeated = np.bincount(substring_ids, copy_counts[rows])[substring_ids] > 1
    positions = positions[is_repeated]
    rows = rows[is_repeated]
    run_starts, run_lengths = find_runs(rows, positions - np.arange(len(positions)))
    starts = positions[run_starts] - row_starts[rows[run_starts]]
    return rows[run_starts], starts, starts + run_lengths - 1 + window_bytes


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    batch_segments: int

    def __post_init__(self) -> None:
        if self.window < 8:
            raise ValueError("repeats must be at least 8 bytes long")

    def spans(self, sources: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return ``start`` and ``end`` of the unmerged repeated spans in each source's ``data``."""
        with steps() as materialise:
            with steps() as materialise_temp:
                segmenter = partial(self._segments, anchor_bytes)
                segments = materialise_temp(
                    map_batches(sources, segmenter, _SEGMENTS_SCHEMA)
                )
                total = F.sum(col("copies") * col("sightings")).alias("total")
                repeated_anchors = (
                    segments.groupBy("anchor").agg(total).filter(col("total") > 1)
                )
                candidates = materialise(
                    segments.join(
                        prepare_for_skew_join(repeated_anchors), "anchor", "semi"
                    )
                )
            distinct_segments = materialise(_get_distinct_segments(candidates, sources))
            segment_counts = distinct_segments.groupBy("anchor").count()
            # A full-window anchor has only a few distinct segments (runs of a single byte).
            is_final = anchor_bytes == self.window
            skewed_anchors = (
                None
                if is_final
                else materialise(
                    segment_counts.filter(col("count") > self.batch_segments)
                )
            )
            if is_final or skewed_anchors.isEmpty():
                segment_spans = self._sorted_out(distinct_segments)
            else:
                skewed_segments = distinct_segments.join(
                    skewed_anchors, "anchor", "semi"
                )
                skewed_spans = self.spans(
                    skewed_segments.toDF(*_SOURCE, "copies", "data"), self.window
                )
                segment_spans = self._sorted_out(
                    distinct_segments.join(skewed_anchors, "anchor", "anti")
                ).union(skewed_spans)
            source_spans = candidates.withColumnRenamed("start", "base").join(
                segment_spans, _SEGMENT
            )
            absolute_bounds = (
                (col("base") + col(bound)).alias(bound) for bound in ("start", "end")
            )
            return stored(source_spans.select(*_SOURCE, *absolute_bounds))

    def _segments(
        self, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for batch in split_batches(batches, "data", _SCAN_BYTES):
            texts = TextBuffer(to_utf8_bytes(batch["data"]))
            rows, starts, n_windows, anchor_positions = _group_windows_by_anchor(
                texts, self.window, anchor_bytes
            )
            anchors = texts.fingerprints(
                anchor_positions, np.full(len(anchor_positions), anchor_bytes)
            )
            # In periodic text, consecutive segments share an anchor; merge them up to a size limit.
            offsets = starts - texts.starts[rows]
            first_indices, run_lengths = find_runs(
                rows, anchors, offsets // self.window
            )
            last_indices = first_indices + run_lengths - 1
            lengths = (
                starts[last_indices]
                + n_windows[last_indices]
                - 1
                + self.window
                - starts[first_indices]
            )
            digests = texts.fingerprints(starts[first_indices], lengths)
            source_columns = (
                batch.select([*_SOURCE, "copies"]).take(rows[first_indices]).columns
            )
            hashes = anchors[first_indices].view(np.int64), digests.view(np.int64)
            yield *source_columns, offsets[first_indices], lengths, *hashes, run_lengths

    def _sorted_out(self, segments: DataFrame) -> DataFrame:
        n_partitions = get_shuffle_partition_count(segments.sparkSession)
        sorted_segments = segments.repartition(
            n_partitions, "anchor"
        ).sortWithinPartitions(*_SEGMENT)
        return map_batches(
            sorted_segments,
            self._search,
            "anchor long, digest long, start int, end int",
        )

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_anchor(batches):
            data, lengths = from_binary(batch["data"], np.uint8)
            rows, *bounds = find_repeated_windows(
                data, lengths, batch["copies"].to_numpy(), self.window
            )
            yield *batch.select(_SEGMENT).take(rows).columns, *bounds


def _with_repeated_spans(docs: DataFrame, finder: _RepeatFinder) -> DataFrame:
    """Append a column to ``docs`` containing each text's unmerged repeated spans."""

    def build_source_key(df: DataFrame) -> list[Column]:
        return [coalesce(df["doc_id"].cast("long"), lit(0)), xxhash64(df["text"])]

    sources = docs.select(
        *build_source_key(docs), lit(1).cast("long"), col("text").cast("binary")
    )
    spans = finder.spans(
        sources.toDF(*_SOURCE, "copies", "data"), max(finder.window // 4, 8)
    )
    # Duplicate rows report the same spans, so collect a set; its size is bounded by text length.
    spans_by_source = prepare_for_skew_join(
        spans.groupBy(*_SOURCE).agg(collect_set(_packed_span()).alias("spans"))
    )
    join_conditions = [
        spans_by_source[name] == value
        for name, value in zip(_SOURCE, build_source_key(docs))
    ]
    unused_name = "_" * (1 + max(map(len, docs.columns)))
    return docs.join(spans_by_source, join_conditions, "left").select(
        docs["*"], spans_by_source["spans"].alias(unused_name)
    )


def _packed_span() -> Column:
    return shiftleft(col("start").cast("long"), 32) + col("end")


def _get_distinct_segments(segments: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each distinct segment with its copy count and the bytes of its first occurrence."""
    # Any copy would work, but the choice must be deterministic across task retries.
    first_location = F.min(struct(*_SOURCE, "start", "length")).alias("place")
    distinct_segments = segments.groupBy(*_SEGMENT).agg(
        F.sum("copies").alias("copies"), first_location
    )
    # Aggregate to one row per source so the join does not copy a long text for each segment.
    requests = collect_list(struct(*_SEGMENT, "copies", "start", "length"))
    requests_by_source = (
        distinct_segments.select("*", "place.*")
        .groupBy(*_SOURCE)
        .agg(requests.alias("requests"))
    )
    joined_df = sources.join(prepare_for_skew_join(requests_by_source), _SOURCE).select(
        "requests", "data"
    )
    return map_batches(
        joined_df,
        _extract_segments,
        "anchor long, digest long, copies long, data binary",
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "data"):
        requests, counts = from_lists(batch["requests"])
        *segment_columns, starts, lengths = requests.flatten()
        texts = to_utf8_bytes(batch["data"])
        locations = zip(
            lengths_to_row_indices(counts).tolist(), starts.tolist(), lengths.tolist()
        )
        yield *segment_columns, [
            texts[row][start : start + length] for row, start, length in locations
        ]


def _group_windows_by_anchor(
    texts: TextBuffer, window_bytes: int, anchor_bytes: int
) -> Sequence[np.ndarray]:
    """Group consecutive windows that share an anchor position.

    Returns the text index, first window position, window count and anchor position of each group.
    """
    n_windows = np.maximum(texts.lengths - window_bytes + 1, 0)
    n_candidates = window_bytes - anchor_bytes + 1
    run_starts = [np.zeros(0, np.int64)]
    anchor_positions = [np.zeros(0, np.int64)]
    for offset in range(0, len(texts.octets) - n_candidates + 1, _WINDOW_BATCH_SIZE):
        minimizers = _compute_minimizers(
            texts.octets[offset : offset + _WINDOW_BATCH_SIZE + n_candidates - 1],
            n_candidates,
        )
        change_indices = np.flatnonzero(changes(minimizers))
        run_starts.append(offset + change_indices)
        anchor_positions.append(
            offset + (minimizers[change_indices] & _POSITION_MASK).view(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    anchor_positions = np.concatenate(anchor_positions)
    limits = texts.starts + n_windows
    bounds = np.unique(
        np.concatenate([run_starts[run_starts > 0], texts.starts, limits])
    )
    rows = np.searchsorted(texts.starts, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < limits[rows]
    starts = bounds[:-1][is_valid]
    selected_positions = anchor_positions[
        np.searchsorted(run_starts, starts, "right") - 1
    ]
    return rows[is_valid], starts, np.diff(bounds)[is_valid], selected_positions


def _compute_minimizers(octets: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return the minimum hash in each sliding window of ``n_candidates`` positions.

    The low 32 bits hold the position of the minimum; ties resolve to the leftmost position.
    """
    minimizers = octets * _HASH_MULTIPLIER
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted segments and regroup them into small batches without splitting anchors."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        batch = batch.filter(changes(*(batch[name].to_numpy() for name in _SEGMENT)))
        run_starts, _ = find_runs(batch["anchor"].to_numpy())
        sizes = np.diff(
            lengths_to_offsets(from_binary(batch["data"], np.uint8)[1])[run_starts]
        )
        for start, count in batch_by_size(sizes, _SORT_BYTES):
            yield batch[run_starts[start] : run_starts[start + count]]
        pending = [batch[run_start:] for run_start in run_starts[-1:]]
    yield from pending


def _merge_spans(packed_spans: pa.Array) -> pa.Array:
    """Sort each row's spans and merge those that are adjacent or overlapping."""
    packed, counts = from_lists(packed_spans)
    packed = packed.to_numpy()
    row_bits = lengths_to_row_indices(counts) << 32
    # Pack the row index into the high 32 bits so one sort and running maximum cover all rows.
    starts = row_bits | packed >> 32
    ends = row_bits | packed & 0xFFFFFFFF
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    bounds = [
        starts[is_new_span] & 0xFFFFFFFF,
        max_ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_lists(
        spans, np.bincount(starts[is_new_span] >> 32, minlength=len(counts))
    )


def _iter_retained_slices(texts: list[bytes], spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts, spans.to_pylist()):
        bounds = [
            0,
            *(bound for span in removed_spans for bound in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
