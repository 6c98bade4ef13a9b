"""Approximate maximum inner product search (MIPS) over balanced posting lists (Chen et al., 2021).

Balanced centroids are fitted to a bounded sample, and only the centroids and their graph are held
in memory. Each vector is assigned to the posting list of its nearest centroid, and vectors near a
cluster boundary are replicated to a few more. A query traverses the graph and probes the lists
whose centroids are within a ratio of the nearest centroid's distance. That ratio is tuned against
brute-force search, so recall does not depend on how clustered the data is.

Vectors are augmented with one extra dimension so that they all have the same norm, which reduces
MIPS to nearest neighbour search (Bachrach et al., 2014). Scores use the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    hypot,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tickloom.llm.centroids import CentroidGraph, fit_balanced_centroids
from tickloom.llm.support.arrays import concat_ranges, find_runs, to_lists
from tickloom.llm.support.tasks import Columns, map_batches, map_cogroups, steps, stored
from tickloom.llm.support.tiles import TILE_COLUMNS, assign_tiles
from tickloom.llm.support.vectors import (
    l2_normalise,
    inner_products,
    is_valid_vector,
    to_matrix,
    squared_norms,
)

_ASSIGNMENT_BEAM_WIDTH = 16
_MIN_PROBES = 4
_SAMPLE_ROWS_PER_LIST = 8
_QUERY_BATCH_SIZE = 256
# Relative to the product of two vector norms; well above the rounding error of a matrix product.
_ROUNDING_TOLERANCE = 1e-9
_HITS_SCHEMA = "query_id long, hits array<struct<loss: double, vec_id: long>>"


@dataclass(frozen=True)
class ProbeSettings:
    """Search parameters and the recall they achieved on the tuning sample."""

    beam: int
    distance_ratio: float
    sample_recall: float = float("nan")


@dataclass(frozen=True)
class VectorIndex:
    """Posting list index. ``vectors`` has columns ``vec_id``, ``embedding`` and ``lists``."""

    vectors: DataFrame
    graph: Broadcast
    dimension: int
    replicas: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        list_rows: int = 128,
        replicas: int = 4,
        boundary_ratio: float = 1.05,
        max_sample_values: int = 1 << 23,
    ) -> VectorIndex:
        """Index all valid vectors, with about ``list_rows`` per posting list before replication.

        Each vector is assigned to up to ``replicas`` lists whose centroids are within
        ``boundary_ratio`` times the nearest centroid's distance. Centroids are fitted to a sample
        of ``max_sample_values`` scalar values, which also caps the number of centroids. Once that
        cap is reached, the lists grow instead.

        Rows are dropped if the id is null or the vector is null, zero, non-finite, contains nulls,
        or does not have the most common dimension. The rest are deduplicated by id, keeping the
        lexicographically smallest vector. Other columns are ignored. An index built from an empty
        table returns no results.
        """
        with steps() as step:
            vectors = step(_deduplicate_embeddings(embeddings))
            dimension, count, max_norm = _compute_vector_stats(vectors)
            vectors = vectors.filter(size("embedding") == dimension)
            sample = _sample_vectors(
                vectors, count, max(max_sample_values // dimension, 1)
            )
            points = (
                _augment_for_mips(sample["embedding"], max_norm)
                if count
                else np.zeros((1, 2))
            )
            n_lists = min(ceil(count / list_rows), len(points) // _SAMPLE_ROWS_PER_LIST)
            graph = CentroidGraph.of(fit_balanced_centroids(points, max(n_lists, 1)))
            graph_bc = embeddings.sparkSession.sparkContext.broadcast(graph)

            def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
                for batch in batches:
                    points = _augment_for_mips(batch["embedding"], max_norm)
                    list_ids, distances = graph_bc.value.nearest(
                        points, max(_ASSIGNMENT_BEAM_WIDTH, replicas)
                    )
                    selected = distances <= boundary_ratio * distances[:, :1]
                    selected[:, replicas:] = False
                    yield *batch.columns, to_lists(
                        list_ids[selected], selected.sum(axis=1)
                    )

            assigned = stored(
                map_batches(vectors, assign_lists, _build_index_schema(vectors))
            )
        return cls(assigned, graph_bc, dimension, replicas)

    def search(
        self, queries: DataFrame, k: int, settings: ProbeSettings, tile_rows: int = 4096
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        Output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Queries are
        filtered and deduplicated as in ``build``, and never match their own id. Ties go to the
        smaller id. A list with more than ``tile_rows`` vectors or queries is split across tasks.
        """
        graph_bc = self.graph
        queries = self._usable(queries)

        def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                    list_ids, ratios = _find_probe_lists(
                        graph_bc.value, chunk["embedding"], settings.beam
                    )
                    selected = ratios <= settings.distance_ratio
                    yield *chunk.columns, to_lists(
                        list_ids[selected], selected.sum(axis=1)
                    )

        routed = stored(
            map_batches(queries, route_queries, _build_index_schema(queries))
        )
        probes, postings = (
            df.select(explode("lists").alias("list_id"), "vec_id", "embedding")
            for df in (routed, self.vectors)
        )
        tiled_dfs = assign_tiles(probes, postings, ["list_id"], ["vec_id"], tile_rows)
        hits = map_cogroups(
            *tiled_dfs,
            ["list_id", *TILE_COLUMNS],
            lambda *tile: _find_top_k(*tile, k),
            _HITS_SCHEMA,
        )
        return _merge_and_rank_hits(hits, k, self.replicas)

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        max_sample_queries: int = 512,
    ) -> ProbeSettings:
        """Find the narrowest probe settings that reach the target ``recall`` on a query sample."""
        queries = self._usable(queries)
        sample = _sample_vectors(queries, queries.count(), max_sample_queries)
        ground_truth = self._exact(sample, k).join(
            self.vectors.select("vec_id", "lists"), "vec_id"
        )
        neighbours = ground_truth.select("query_id", "lists").collect()
        if not neighbours:
            return ProbeSettings(_MIN_PROBES, 1.0)
        rows = np.searchsorted(
            sample["vec_id"].to_numpy(), [row.query_id for row in neighbours]
        )
        neighbour_list_ids = np.array(
            [np.resize(row.lists, self.replicas) for row in neighbours]
        )
        graph, beam = self.graph.value, _MIN_PROBES
        while True:
            list_ids, ratios = _find_probe_lists(graph, sample["embedding"], beam)
            ratios_by_list = np.full((len(list_ids), len(graph.centroids)), np.inf)
            np.put_along_axis(ratios_by_list, list_ids, ratios, axis=1)
            min_ratios = ratios_by_list[rows[:, None], neighbour_list_ids].min(axis=1)
            # The beam may use up to half of the allowed recall loss; the ratio cutoff gets the rest.
            if np.isfinite(min_ratios).mean() >= (1 + recall) / 2 or beam >= len(
                graph.centroids
            ):
                ratio = float(np.quantile(min_ratios, recall, method="higher"))
                return ProbeSettings(beam, ratio, float(np.mean(min_ratios <= ratio)))
            beam *= 2

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_embeddings(queries).filter(
            size("embedding") == self.dimension
        )

    def _exact(self, sample: pa.Table, k: int) -> DataFrame:
        """Find the exact neighbours of a bounded query sample by scanning all vectors."""
        sample_bc = self.vectors.sparkSession.sparkContext.broadcast(sample)

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            top_candidates = []
            for batch in batches:
                candidates = pa.concat_batches([*top_candidates, batch])
                top_k = _find_top_k(sample_bc.value, candidates, k)
                hit_ids = top_k[1].flatten().field("vec_id").to_numpy()
                top_candidates = [
                    candidates.filter(np.isin(candidates["vec_id"].to_numpy(), hit_ids))
                ]
            if top_candidates:
                yield top_k

        return _merge_and_rank_hits(
            map_batches(self.vectors.drop("lists"), scan_partition, _HITS_SCHEMA), k, 1
        )


def _deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _build_index_schema(vectors: DataFrame) -> str:
    return (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    )


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    """Return the most common dimension, with the count and maximum L2 norm of its vectors."""
    components = col("embedding").cast("array<double>")
    norm = aggregate(components, lit(0.0), lambda acc, x: hypot(acc, x))
    by_dimension = vectors.groupBy(size("embedding").alias("dimension"))
    stats = by_dimension.agg(F.count("*").alias("count"), F.max(norm))
    return stats.orderBy(desc("count"), "dimension").first() or (1, 0, 1.0)


def _sample_vectors(vectors: DataFrame, count: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` of ``count`` vectors by id hash and return them sorted by id."""
    id_hash = pmod(xxhash64("vec_id"), lit(1 << 52))
    candidates = vectors.filter(
        id_hash < (1 << 52) * (2 * max_rows + 64) / max(count, 1)
    )
    return (
        candidates.orderBy(id_hash, "vec_id")
        .limit(max_rows)
        .toArrow()
        .sort_by("vec_id")
    )


def _augment_for_mips(
    embeddings: pa.Array | pa.ChunkedArray, max_norm: float
) -> np.ndarray:
    scaled = to_matrix(embeddings) / max_norm
    extra_coordinate = np.sqrt(np.maximum(1 - squared_norms(scaled), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _find_probe_lists(
    graph: CentroidGraph, queries: pa.Array | pa.ChunkedArray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest lists and the minimum distance ratio needed to probe each."""
    points = np.pad(l2_normalise(to_matrix(queries)), ((0, 0), (0, 1))).astype(
        np.float32
    )
    list_ids, distances = graph.nearest(points, beam)
    ratios = (distances + _ROUNDING_TOLERANCE) / (
        distances[:, :1] + _ROUNDING_TOLERANCE
    )
    ratios[:, :_MIN_PROBES] = 1
    return list_ids, ratios


def _find_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> Columns:
    """Find each query's top ``k`` candidates: shortlist by matrix product, then rescore exactly."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    query_vecs = to_matrix(queries["embedding"])
    candidate_vecs = to_matrix(candidates["embedding"])
    tolerance = _ROUNDING_TOLERANCE * np.sqrt(
        squared_norms(query_vecs) * squared_norms(candidate_vecs).max(initial=0)
    )
    results = [(query_ids[:0], np.zeros(0, np.int64), np.zeros(0), vec_ids[:0])]
    for start in range(
        0, len(query_vecs) if len(candidate_vecs) else 0, _QUERY_BATCH_SIZE
    ):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = query_vecs[chunk] @ candidate_vecs.T
        # Shortlist k + 1 candidates, since one of them may be the query itself.
        kth = max(len(candidate_vecs) - k - 1, 0)
        cutoffs = np.partition(approx_scores, kth)[:, kth] - tolerance[chunk]
        rows, columns = np.nonzero(
            (approx_scores >= cutoffs[:, None]) & (query_ids[chunk, None] != vec_ids)
        )
        losses = -inner_products(query_vecs[chunk], rows, candidate_vecs, columns)
        run_starts, counts = find_runs(rows)
        counts = np.minimum(counts, k)
        top_k = np.lexsort((vec_ids[columns], losses, rows))[
            concat_ranges(run_starts, counts)
        ]
        results.append(
            (
                query_ids[chunk][rows[run_starts]],
                counts,
                losses[top_k],
                vec_ids[columns[top_k]],
            )
        )
    matched_query_ids, counts, losses, hit_ids = map(np.concatenate, zip(*results))
    hits = pa.StructArray.from_arrays([losses, hit_ids], ["loss", "vec_id"])
    return matched_query_ids, to_lists(hits, counts)


def _merge_and_rank_hits(hits: DataFrame, k: int, replicas: int) -> DataFrame:
    """Merge, deduplicate and rank each query's hits.

    A query has up to ``k`` hits per tile, and each vector can appear up to ``replicas`` times.
    """
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k * replicas)
    merged = hits.groupBy("query_id").agg(
        F.slice(array_distinct(top_hits), 1, k).alias("hits")
    )
    return merged.select("query_id", posexplode("hits").alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("hit.vec_id").alias("vec_id"),
        (0 - col("hit.loss")).alias("score"),
    )
