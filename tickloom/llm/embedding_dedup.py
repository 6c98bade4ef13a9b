"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

Unit vectors with a cosine similarity of at least ``t`` lie within a squared distance of ``2 - 2t``.
If their coordinates are split into blocks, at least one block is within its proportional share of
that bound. A random rotation first spreads the variance evenly, which limits false positives. Each
block is range-joined on a grid whose resolution grows with the number of vectors. A candidate pair
is verified exactly once, in the first block that generates it.

Matching pairs are never shuffled: each task emits only per-vector link counts and a spanning
forest for computing connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log2, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tickloom.llm.support.arrays import from_binary, to_binary, to_lists
from tickloom.llm.support.components import components, build_spanning_stars
from tickloom.llm.support.tasks import Columns, map_batches, map_cogroups, steps, stored
from tickloom.llm.support.tiles import TILE_COLUMNS, assign_tiles
from tickloom.llm.support.vectors import (
    l2_normalise,
    inner_products,
    is_valid_vector,
    to_matrix,
    squared_distances,
    squared_norms,
)
from tickloom.operators.keyed import prepare_for_skew_join

# Rotated coordinates are scaled by this factor and rounded to integers. Distances between them are
# then exact, so all tasks agree on which block generates a pair first.
_QUANTISATION_SCALE = 1 << 14
_POINT_BATCH_SIZE = 256
_CELL_KEYS = ["group", "block", "cell"]
_MATCHES_SCHEMA = "vec_id long, n_links long, partner long"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    within: str | None = None,
    block_dimensions: int = 8,
    cell_rows: int = 2048,
) -> DataFrame:
    """Cluster vectors by linking all pairs with a cosine similarity of at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether that is its own id). Similarity is computed
    in double precision. If ``within`` is set, only vectors with the same non-null value in that
    column are compared. ``block_dimensions`` and ``cell_rows`` affect only performance.

    Vectors that are null, zero, non-finite or contain nulls are never linked, nor are vectors of
    different dimensions. Identical vectors are always linked. Rows with a null id are dropped, and
    duplicate ids resolve to the smallest valid value. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    join = _SubspaceJoin(threshold, block_dimensions, cell_rows)
    label = col(within) if within else lit(0)
    is_comparable = is_valid_vector(col("embedding")) & label.isNotNull()
    value = when(is_comparable, struct(label.alias("label"), "embedding"))
    rows_with_id = embeddings.filter(col("vec_id").isNotNull())
    with steps() as step:
        rows = step(rows_with_id.groupBy("vec_id").agg(F.min(value).alias("value")))
        valid_rows = rows.filter(col("value").isNotNull())
        # Deduplicate identical vectors into one point, identified by their minimum id.
        dedup_aggs = [F.min("vec_id").alias("point"), count("*").alias("copies")]
        points = step(valid_rows.groupBy("value").agg(*dedup_aggs))
        matches = step(join.links(step(join.placed(points))))
        link_counts = matches.groupBy(col("vec_id").alias("point")).agg(
            F.sum("n_links").alias("links")
        )
        edges = matches.filter(col("partner").isNotNull()).select("vec_id", "partner")
        clusters = components(edges).withColumnRenamed("node", "point")
        clustered_points = points.join(link_counts, "point", "left").join(
            clusters, "point", "left"
        )
        clustered_rows = valid_rows.join(clustered_points, "value").select(
            "vec_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "point").alias("component_id"),
        )
        invalid_rows = rows.filter(isnull("value")).selectExpr(
            "vec_id", "0", "vec_id AS component_id"
        )
        is_representative = col("vec_id") == col("component_id")
        return stored(
            clustered_rows.union(invalid_rows).withColumn("kept", is_representative)
        )


@dataclass(frozen=True)
class _SubspaceBlock:
    """A slice of rotated coordinates and the maximum squared distance for a candidate pair."""

    columns: slice
    budget: float


@dataclass(frozen=True)
class _TileSide:
    """The points on one side of a tile join."""

    ids: np.ndarray
    copies: np.ndarray
    rotated: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _TileSide:
        vectors = to_matrix(rows["embedding"])
        indices = np.arange(len(rows))
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        rotated = (
            from_binary(rows["rotated"], np.int16)[0]
            .reshape(vectors.shape)
            .astype(float)
        )
        norms = np.sqrt(inner_products(vectors, indices, vectors, indices))
        return cls(
            rows["vec_id"].to_numpy(),
            rows["copies"].to_numpy(),
            rotated,
            vectors,
            norms,
        )


@dataclass(frozen=True)
class _SubspaceJoin:
    threshold: float
    block_dimensions: int
    cell_rows: int

    def placed(self, points: DataFrame) -> DataFrame:
        """Return each point with its rotated coordinates, home cells and cells to probe."""
        flattened = points.select(col("point").alias("vec_id"), "copies", "value.*")
        flattened = flattened.withColumn("dimension", F.size("embedding"))
        groups = flattened.groupBy("label", "dimension").agg(
            F.min("vec_id").alias("group"), count("*").alias("size")
        )
        schema = (
            f"group long, vec_id long, copies long, embedding {dict(flattened.dtypes)['embedding']},"
            " rotated binary, places array<struct<block: int, cell: long, at_home: boolean>>"
        )
        grouped = flattened.join(
            prepare_for_skew_join(groups.filter(col("size") > 1)),
            ["label", "dimension"],
        )
        return map_batches(grouped.drop("label"), self._place, schema)

    def links(self, points: DataFrame) -> DataFrame:
        """Return partial link counts (``n_links``) and spanning forest edges (``partner``)."""
        entries = points.select("group", "vec_id", inline("places"))
        tiles = assign_tiles(
            entries,
            entries.filter("at_home"),
            _CELL_KEYS,
            ["vec_id"],
            2 * self.cell_rows,
        )
        # Join the vectors last so that their many replicas are shuffled only once.
        joined = (side.join(points.drop("group", "places"), "vec_id") for side in tiles)
        sides = (side.toDF(*side.columns) for side in joined)
        return map_cogroups(
            *sides, [*_CELL_KEYS, *TILE_COLUMNS], self._join_tile, _MATCHES_SCHEMA
        )

    def _blocks(self, dimension: int) -> list[_SubspaceBlock]:
        blocks = []
        for axes in np.array_split(
            range(dimension), ceil(dimension / self.block_dimensions)
        ):
            radius = _QUANTISATION_SCALE * sqrt(
                (2 - 2 * self.threshold) * len(axes) / dimension
            )
            # Quantisation changes each coordinate difference by at most one unit.
            blocks.append(
                _SubspaceBlock(
                    slice(axes[0], axes[-1] + 1), (radius + sqrt(len(axes)) + 1) ** 2
                )
            )
        return blocks

    def _place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            grid_bits = [
                max(ceil(log2(size / self.cell_rows)), 0)
                for size in batch["size"].tolist()
            ]
            shapes = np.column_stack([batch["dimension"].to_numpy(), grid_bits])
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(sub_batch), _POINT_BATCH_SIZE):
                    yield self._places(
                        sub_batch.slice(start, _POINT_BATCH_SIZE), *shape.tolist()
                    )

    def _places(
        self, points: pa.RecordBatch, dimension: int, grid_bits: int
    ) -> Columns:
        rotated = np.rint(
            l2_normalise(to_matrix(points["embedding"]))
            @ _random_rotation_matrix(dimension)
            * _QUANTISATION_SCALE
        )
        assignments = []
        for block_idx, block in enumerate(self._blocks(dimension)):
            stddev = _QUANTISATION_SCALE / sqrt(dimension)
            rows, *cells = _assign_grid_cells(
                rotated[:, block.columns], block.budget, grid_bits, stddev
            )
            assignments.append((rows, np.full(len(rows), block_idx, np.int32), *cells))
        rows, *fields = map(np.concatenate, zip(*assignments))
        cell_entries = pa.StructArray.from_arrays(fields, ["block", "cell", "at_home"])
        return (
            *points.select(["group", "vec_id", "copies", "embedding"]).columns,
            to_binary(rotated.astype(np.int16), np.full(len(points), dimension)),
            to_lists(
                cell_entries.take(np.argsort(rows, kind="stable")), np.bincount(rows)
            ),
        )

    def _join_tile(self, probe_rows: pa.Table, index_rows: pa.Table) -> Columns:
        if not len(probe_rows) or not len(index_rows):
            return [], [], []
        left = _TileSide.of(probe_rows)
        right = _TileSide.of(index_rows)
        *earlier_blocks, block = self._blocks(left.vectors.shape[1])[
            : probe_rows["block"][0].as_py() + 1
        ]
        from_other_cell = pc.invert(probe_rows["at_home"]).to_numpy()
        ids = np.concatenate([left.ids, right.ids])
        link_counts = np.zeros(len(ids), np.int64)
        forest = (ids[:0], ids[:0])
        for start in range(0, len(probe_rows), _POINT_BATCH_SIZE):
            probe_batch = left.rotated[start : start + _POINT_BATCH_SIZE, block.columns]
            sq_distances = squared_distances(
                probe_batch, right.rotated[:, block.columns]
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(sq_distances <= block.budget), len(index_rows)
            )
            left_idx += start
            # Drop self-pairs and symmetric duplicates among points with the same home cell.
            mask = from_other_cell[left_idx] | (
                left.ids[left_idx] < right.ids[right_idx]
            )
            left_idx, right_idx = self._verified(
                left, left_idx[mask], right, right_idx[mask], earlier_blocks
            )
            np.add.at(link_counts, left_idx, right.copies[right_idx])
            np.add.at(link_counts, len(probe_rows) + right_idx, left.copies[left_idx])
            edges = np.append(forest[0], left.ids[left_idx]), np.append(
                forest[1], right.ids[right_idx]
            )
            forest = build_spanning_stars(*edges)
        linked_idx, (src_ids, dst_ids) = np.flatnonzero(link_counts), forest
        return (
            np.append(ids[linked_idx], src_ids),
            np.append(link_counts[linked_idx], np.zeros_like(src_ids)),
            [None] * len(linked_idx) + dst_ids.tolist(),
        )

    def _verified(
        self,
        left: _TileSide,
        left_idx: np.ndarray,
        right: _TileSide,
        right_idx: np.ndarray,
        earlier_blocks: list[_SubspaceBlock],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs that meet the cosine threshold and appear in no earlier block."""
        for block in earlier_blocks:
            deltas = (
                left.rotated[left_idx, block.columns]
                - right.rotated[right_idx, block.columns]
            )
            is_new = squared_norms(deltas) > block.budget
            left_idx = left_idx[is_new]
            right_idx = right_idx[is_new]
        dot_products = inner_products(left.vectors, left_idx, right.vectors, right_idx)
        is_match = (
            dot_products / (left.lengths[left_idx] * right.lengths[right_idx])
            >= self.threshold
        )
        return left_idx[is_match], right_idx[is_match]


def _assign_grid_cells(
    points: np.ndarray, max_sq_distance: float, grid_bits: int, stddev: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each point to its home cell and every higher-numbered cell within the distance bound.

    Returns row indices, cell ids and home-cell flags. The grid has ``2 ** grid_bits`` cells, whose
    boundaries are quantiles of a rotated coordinate.
    """
    rows = np.arange(len(points))
    n_dims = points.shape[1]
    cells = np.zeros_like(rows)
    home_cells = np.zeros_like(rows)
    sq_distances = np.zeros(len(rows))
    for axis in range(min(grid_bits, n_dims)):
        n_bins = 1 << len(range(axis, grid_bits, n_dims))
        bin_edges = [
            NormalDist(0, stddev).inv_cdf(bin_idx / n_bins)
            for bin_idx in range(1, n_bins)
        ]
        home_cells = home_cells * n_bins + np.searchsorted(bin_edges, points[:, axis])
        values = points[rows, axis, None]
        deltas = values - np.clip(values, [-np.inf, *bin_edges], [*bin_edges, np.inf])
        bin_sq_distances = sq_distances[:, None] + deltas**2
        entry_idx, bin_idx = np.nonzero(bin_sq_distances <= max_sq_distance)
        rows = rows[entry_idx]
        cells = cells[entry_idx] * n_bins + bin_idx
        sq_distances = bin_sq_distances[entry_idx, bin_idx]
    mask = cells >= home_cells[rows]
    return rows[mask], cells[mask], (cells == home_cells[rows])[mask]


@lru_cache(maxsize=4)
def _random_rotation_matrix(dimension: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(dimension).normal(size=(dimension, dimension))
    )[0]
