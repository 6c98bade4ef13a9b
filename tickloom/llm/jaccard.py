"""Exact near-duplicate clustering by a grouped prefix join of word shingles (Bouros et al., 2012).

Documents with identical shingles collapse into one *set*, and sets with the same size and prefix
into one *group*. The prefix, length, position and bitmap filters are applied to pairs of groups;
only the pairs that pass are expanded to their members and verified on the full sets.

Clustering needs connectivity rather than every pair, so the join has two passes. The first checks
a few likely candidates per set, which connects large near-duplicate clusters with linear work. The
second is exhaustive, but skips pairs that are already connected. Only that pass needs to see all
rows for a key together; before it, a hot key can be split arbitrarily without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tickloom.llm import shingle_sets
from tickloom.llm.support.arrays import from_binary, from_lists, find_runs, to_lists
from tickloom.llm.support.components import components
from tickloom.llm.support.tasks import Columns, Transform, map_batches, steps, stored
from tickloom.operators.keyed import prepare_for_skew_join

_JOIN_SIDES = ("one", "other")
_CELL_KEYS = ("group_id", "component")
_DOCUMENT_COLUMNS = ("doc_id", "text_key", "n_shingles")
_MEMBERS_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, row long, set_id long, group_id long,"
    " n_unshared long, prefix array<long>, bitmap array<long>, partners array<long>"
)
# First-pass candidate counts: sets with a shingle at its earliest position, and random sets.
_CENTRAL_TRIES, _RANDOM_TRIES = 2, 6


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = 1 << 22,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if their
    shingle sets, compared as 64-bit hashes, have a Jaccard similarity of at least ``threshold``.
    A text shorter than ``shingle_words`` forms a single shingle; a null or blank text has none and
    is never linked. ``chunk_bytes`` and ``tile_rows`` limit the work per task and do not affect
    the result.

    Rows are deduplicated by id and text. Rows with a null id are linked as usual, but never supply
    a cluster id. Other input columns are ignored.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component), ``text_key`` (distinguishes texts that share an id) and ``kept``
    (true for exactly one document per cluster).
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    with steps() as step:
        profiles = step(
            shingle_sets.profiles(docs, shingle_words, threshold_ratio, chunk_bytes)
        )
        members = step(_build_group_members(profiles.filter(isnotnull("set_key"))))
        join = _GroupedJoin(profiles, members, threshold_ratio, tile_rows, step)
        clusters = components(join.verified(join.likely_pairs()))
        missed_edges = step(join.verified(join.pairs_across(clusters)))
        if not missed_edges.isEmpty():
            clusters = components(clusters.union(missed_edges))
        return stored(
            _assign_component_ids(
                _attach_components(members, clusters),
                profiles.filter(isnull("set_key")),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_classes`` cluster, with all its columns.

    Null and blank texts form singleton clusters. Rows with the same id and text are deduplicated.
    """
    clusters = jaccard_classes(docs, shingle_words, threshold)
    # Join nullable ids as a null flag and a value, so the window reuses the join's partitioning.
    id_columns = [
        isnull("doc_id").alias("nameless"),
        coalesce("doc_id", lit(0)).alias("name"),
    ]
    join_keys = ["nameless", "name", "text_key"]
    rows = docs.select(*id_columns, shingle_sets.text_key(col("text")), struct("*"))
    representatives = clusters.filter("kept").select(*id_columns, "text_key")
    matched_rows = rows.toDF(*join_keys, "row").join(representatives, join_keys, "semi")
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("text_key"))
    return (
        matched_rows.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


@dataclass(frozen=True)
class _GroupedJoin:
    profiles: DataFrame
    members: DataFrame
    threshold: Fraction
    tile_rows: int
    step: Transform

    def likely_pairs(self) -> DataFrame:
        """Sample candidate pairs within each group and between group representatives."""
        postings = self._postings().hint("rebalance", "shingle")
        shuffled = postings.sortWithinPartitions(
            "shingle", xxhash64("shingle", "group_id")
        )
        generate_pairs = partial(_generate_candidate_pairs, self.threshold)
        candidates = map_batches(
            shuffled, generate_pairs, "one long, other long, central boolean"
        )
        pair_hash = xxhash64(*_JOIN_SIDES)
        n_buckets = when(col("central"), _CENTRAL_TRIES).otherwise(_RANDOM_TRIES)
        buckets = candidates.groupBy("one", "central", pmod(pair_hash, n_buckets))
        cross_group_pairs = buckets.agg(
            min_by("other", pair_hash).alias("other")
        ).select(*_JOIN_SIDES)
        candidate_ids = array_except("partners", array("set_id"))
        return cross_group_pairs.union(
            self._sets().select("set_id", explode(candidate_ids))
        )

    def pairs_across(self, clusters: DataFrame) -> DataFrame:
        """Return all pairs of sets from different clusters whose groups pass the filters."""
        sketch = struct("n_shingles", "n_unshared", "bitmap").alias("sketch")
        clustered_sets = self.step(
            _attach_components(
                self._sets().select("set_id", "group_id", sketch), clusters
            )
        )
        # A cell holds a group's sets within one cluster. Only single-set cells have a sketch.
        singleton_sketch = when(count("*") == 1, first("sketch")).alias("sketch")
        cells = clustered_sets.groupBy(*_CELL_KEYS).agg(singleton_sketch)
        shared_postings = self._contested(
            self._postings().join(cells.drop("sketch"), "group_id")
        )
        pairs = self._cell_pairs(
            self.step(shared_postings.join(cells, list(_CELL_KEYS)))
        )
        sets = clustered_sets.select(struct(*_CELL_KEYS), "set_id", "sketch")
        for side in _JOIN_SIDES:
            pairs = pairs.join(
                sets.toDF(f"{side}_cell", side, f"{side}_sketch"), f"{side}_cell"
            )
        return pairs.filter(self._sketches_allow("one_sketch", "other_sketch")).select(
            *_JOIN_SIDES
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the Jaccard threshold."""
        pairs = self.step(pairs)
        linkable = self.profiles.filter(isnotnull("set_key"))
        for side in _JOIN_SIDES:
            shingle_set = struct("n_shingles", "shared").alias(f"{side}_set")
            pairs = pairs.join(
                linkable.select(col("row").alias(side), shingle_set), side
            )
        overlap = size(array_intersect("one_set.shared", "other_set.shared")).cast(
            "long"
        )
        total_size = col("one_set.n_shingles") + col("other_set.n_shingles")
        return pairs.filter(
            _meets_jaccard_threshold(overlap, total_size, self.threshold)
        ).select(*_JOIN_SIDES)

    def _cell_pairs(self, postings: DataFrame) -> DataFrame:
        """Return cross-cluster cell pairs that pass the filters, with any single-set cell first."""
        posting = struct(
            "size", struct(*_CELL_KEYS).alias("cell"), "position", "sketch"
        )
        salt = pmod(xxhash64(*_CELL_KEYS), col("tiles"))
        probe_tile = when(col("leading"), salt).otherwise(
            -1 - salt % col("rival_tiles")
        )
        probe_side = postings.select(
            "shingle", probe_tile.alias("tile"), posting.alias("other")
        )
        # The smaller set of a pair must contain the shingle in a prefix only about half as long.
        in_index_prefix = _meets_jaccard_threshold(
            col("size") - col("position"), 2 * col("size"), self.threshold
        )
        # Replicate the largest cluster's postings only to negative tiles to avoid their self-join.
        last_tile = when(col("leading"), -1).otherwise(col("tiles") - 1)
        index_tiles = explode(sequence(-col("rival_tiles"), last_tile)).alias("tile")
        index_side = postings.filter(in_index_prefix).select(
            "shingle", index_tiles, posting.alias("one")
        )

        left, right = map(col, _JOIN_SIDES)
        max_overlap = least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        candidates = index_side.join(probe_side, ["shingle", "tile"]).filter(
            (left["cell"]["component"] != right["cell"]["component"])
            & (left < right)
            & _meets_jaccard_threshold(
                max_overlap, left["size"] + right["size"], self.threshold
            )
            & self._sketches_allow("one.sketch", "other.sketch")
        )
        # Expanding the single-set cell first defers most of the fan-out to the join that filters it.
        return candidates.selectExpr(
            "IF(one.sketch IS NULL, other.cell, one.cell) AS one_cell",
            "IF(one.sketch IS NULL, one.cell, other.cell) AS other_cell",
        ).distinct()

    def _sketches_allow(self, left: str, right: str) -> Column:
        """Build the bitmap filter predicate, which is true if either sketch is null."""
        words = range(shingle_sets.BITMAP_WORDS)
        hamming_sql = " + ".join(
            f"bit_count({left}.bitmap[{n}] ^ {right}.bitmap[{n}])" for n in words
        )
        min_difference = expr(f"{hamming_sql} + {left}.n_unshared + {right}.n_unshared")
        total_size = expr(f"{left}.n_shingles + {right}.n_shingles")
        return coalesce(
            _meets_jaccard_threshold(
                total_size - min_difference, 2 * total_size, self.threshold
            ),
            lit(True),
        )

    def _sets(self) -> DataFrame:
        return self.members.filter(col("row") == col("set_id"))

    def _postings(self) -> DataFrame:
        """Explode each group's prefix into shingles, with their positions and the set size."""
        exploded = self.members.select(
            "*", posexplode("prefix").alias("place", "shingle")
        )
        position = (col("n_unshared") + col("place")).alias("position")
        return exploded.select(
            "shingle", position, "group_id", col("n_shingles").alias("size")
        )

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return postings of shingles in multiple clusters, flagging the largest as ``leading``.

        ``tiles`` is the tile count for all of a shingle's postings, and ``rival_tiles`` is the
        count for those outside its largest cluster.
        """
        cluster_counts = postings.groupBy("shingle", "component").count()
        largest = F.max(struct("count", "component")).alias("largest")
        totals = cluster_counts.groupBy("shingle").agg(
            largest, F.sum("count").alias("total")
        )
        n_other_postings = col("total") - col("largest.count")
        return postings.join(
            prepare_for_skew_join(totals.filter(n_other_postings > 0)), "shingle"
        ).select(
            *postings.columns,
            (col("component") == col("largest.component")).alias("leading"),
            ceil(col("total") / self.tile_rows).alias("tiles"),
            ceil(n_other_postings / self.tile_rows).alias("rival_tiles"),
        )


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, total_size: T, threshold: Fraction
) -> T:
    """Return whether two sets with this overlap and summed size meet the Jaccard threshold.

    With the suffix length from their first common shingle as ``overlap``, this acts as both the
    position filter and the length filter.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def _generate_candidate_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pair each posting with the earliest-position and the previous posting for its shingle."""
    for batch in batches:
        shingles, positions, groups, sizes = (
            column.to_numpy() for column in batch.columns
        )
        run_starts = np.repeat(*find_runs(shingles))
        suffix_lengths = sizes - positions
        earliest_idx = np.lexsort((groups, positions, run_starts))[run_starts]
        previous_idx = np.maximum(np.arange(len(batch)) - 1, run_starts)
        for candidate_idx in (earliest_idx, previous_idx):
            max_overlaps = np.minimum(suffix_lengths, suffix_lengths[candidate_idx])
            mask = _meets_jaccard_threshold(
                max_overlaps, sizes + sizes[candidate_idx], threshold
            )
            mask &= groups != groups[candidate_idx]
            left_ids, right_ids = np.unique(
                [groups[mask], groups[candidate_idx[mask]]], axis=1
            )
            yield left_ids, right_ids, np.full(
                len(left_ids), candidate_idx is earliest_idx
            )


def _build_group_members(linkable: DataFrame) -> DataFrame:
    """Assign each row a set id and a group id, taken from the first row of its set and group.

    Only a group's first row, its representative, retains the prefix. ``partners`` lists first-pass
    candidates within the group: the representative, the previous set in bitmap order, and a random
    sample.
    """

    def assign_group_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_ids = batch["row"].to_numpy()
            set_runs, group_runs = (
                find_runs(*from_binary(batch[key], np.int64)[0].reshape(-1, 2).T)
                for key in ("set_key", "group_key")
            )
            set_ids = row_ids[np.repeat(*set_runs)]
            group_ids = row_ids[np.repeat(*group_runs)]
            group_starts, group_sizes = (
                np.repeat(values, group_runs[1]) for values in group_runs
            )
            random_offsets = np.random.default_rng(0).integers(
                group_sizes, size=(_RANDOM_TRIES, len(row_ids))
            )
            previous_idx = np.maximum(np.arange(len(row_ids)) - 1, group_starts)
            candidate_ids = set_ids[
                np.column_stack(
                    [group_starts, previous_idx, *(group_starts + random_offsets)]
                )
            ]
            candidate_ids = to_lists(
                candidate_ids.ravel(), np.full(len(row_ids), candidate_ids.shape[1])
            )
            shingles, lengths = from_lists(batch["prefix"])
            is_representative = row_ids == group_ids
            prefixes = to_lists(
                shingles.filter(np.repeat(is_representative, lengths)),
                lengths * is_representative,
            )
            document_columns = batch.select(_DOCUMENT_COLUMNS).columns
            filter_columns = batch["n_unshared"], prefixes, batch["bitmap"]
            yield *document_columns, row_ids, set_ids, group_ids, *filter_columns, candidate_ids

    by_group = linkable.drop("shared").hint("rebalance", "group_key")
    ordered = by_group.sortWithinPartitions("group_key", "bitmap", "set_key", "row")
    return map_batches(ordered, assign_group_ids, _MEMBERS_SCHEMA)


def _attach_components(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(clusters.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _assign_component_ids(
    clustered_rows: DataFrame, singletons: DataFrame
) -> DataFrame:
    """Assign each document the smallest id in its cluster."""
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    representatives = prepare_for_skew_join(
        clustered_rows.groupBy("component").agg(F.min(sort_key).alias("first"))
    )

    def select_output(
        rows: DataFrame, component_id: Column, is_representative: Column
    ) -> DataFrame:
        return rows.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            "text_key",
            is_representative.alias("kept"),
        )

    labelled = select_output(
        clustered_rows.join(representatives, "component"),
        col("first.doc_id"),
        sort_key == col("first"),
    )
    return labelled.union(select_output(singletons, col("doc_id"), lit(True)))
