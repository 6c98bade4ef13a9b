"""Compare nearest-neighbour search and embedding deduplication with brute-force results."""

from collections import defaultdict
from math import acos, cos, inf, nan, sin

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.builders import embeddings
from tickloom.llm.centroids import CentroidGraph, fit_balanced_centroids
from tickloom.llm.embedding_dedup import cluster_embeddings
from tickloom.llm.neighbours import VectorIndex
from tickloom.llm.support.vectors import squared_distances

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [nan, 1.0],
    [inf, 1.0],
    [1.0, -inf],
]


def make_clustered_vectors(seed, n_vectors, dimension, n_clusters, noise_std):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n_clusters, dimension))
    # Skew the data by forcing a third of the points into the first cluster.
    cluster_ids = np.where(
        np.arange(n_vectors) % 3, rng.integers(n_clusters, size=n_vectors), 0
    )
    return centres[cluster_ids] + noise_std * rng.normal(size=(n_vectors, dimension))


def group_hits_by_query(hits_df):
    hits_by_query = defaultdict(list)
    for hit in hits_df.orderBy("rank").collect():
        hits_by_query[hit.query_id].append((hit.vec_id, hit.score))
        assert hit.rank == len(hits_by_query[hit.query_id])
    return hits_by_query


def test_centroids_are_balanced_and_graph_search_finds_nearest():
    points = make_clustered_vectors(0, 12_000, 8, 30, 0.4)
    centroids = fit_balanced_centroids(points, 300)
    exact_nearest = squared_distances(points, centroids).argmin(axis=1)
    assert len(centroids) == 300 and np.bincount(exact_nearest).max() < 2.5 * 40
    approx_nearest, _ = CentroidGraph.of(centroids).nearest(points[:1000], 16)
    assert (approx_nearest[:, 0] == exact_nearest[:1000]).mean() > 0.98


def test_tuned_inner_product_search_prunes_lists_and_meets_recall_target(spark):
    points = make_clustered_vectors(1, 3000, 8, 20, 0.5) * np.random.default_rng(
        2
    ).uniform(0.5, 2, (3000, 1))
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in vectors.items()]
    )
    index = VectorIndex.build(embeddings_df, list_rows=32)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    probe_config = index.tune(queries_df, 10, max_sample_queries=30)
    actual = group_hits_by_query(
        index.search(queries_df, 10, probe_config, tile_rows=20)
    )

    true_positives = [
        set(actual[query_id]) & set(brute_force.nearest(vectors, query_id, 10))
        for query_id in actual
    ]
    assert len(true_positives) == 60 and np.mean([*map(len, true_positives)]) >= 9
    assert (
        probe_config.beam < len(index.graph.value.centroids)
        and probe_config.sample_recall >= 0.97
    )
    replica_counts = [len(row.lists) for row in index.vectors.collect()]
    assert (len(replica_counts), min(replica_counts), max(replica_counts)) == (
        3000,
        1,
        4,
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    vectors = {
        -4: [1.0, 0.0],
        3: [2.0, 1.0],
        1: [2.0, 1.0],
        2: [2.0, -5.0],
        9: [-1.0, 0.0],
    }
    edge_case_rows = [
        *enumerate(INVALID_VECTORS, 100),
        (None, [9.0, 9.0]),
        (50, [1.0]),
        (3, vectors[3]),
        (9, None),
    ]
    embeddings_df = embeddings(
        spark, [(*row, None) for row in [*vectors.items(), *edge_case_rows]]
    )
    index = VectorIndex.build(embeddings_df)
    actual = group_hits_by_query(
        index.search(embeddings_df, 20, index.tune(embeddings_df, 20))
    )
    assert actual == {
        vec_id: brute_force.nearest(vectors, vec_id, 20) for vec_id in vectors
    }


def test_link_counts_and_clusters_are_exact_across_cells_blocks_and_tiles(spark):
    vectors = make_clustered_vectors(3, 700, 11, 40, 0.3).tolist()
    boundary_vectors = [
        [cos(angle), sin(angle)] for angle in (0, acos(0.930001), -acos(0.929999))
    ]
    vectors += [vectors[0]] * 50 + [[9 * x for x in vectors[1]]] + INVALID_VECTORS * 2
    rows = [
        (i - 9, vector, [0, 0, 0, 1, None][i % 5]) for i, vector in enumerate(vectors)
    ]
    rows += [
        (vec_id, vector, 0) for vec_id, vector in enumerate(boundary_vectors, 5000)
    ]
    duplicate_rows = [rows[0], (rows[1][0], None, 0), (None, vectors[0], 0)]

    embeddings_df = embeddings(spark, rows + duplicate_rows)
    actual = cluster_embeddings(
        embeddings_df, 0.93, "label", block_dimensions=4, cell_rows=8
    ).collect()
    expected = brute_force.cluster_by_cosine(rows, 0.93)
    assert sorted(actual) == sorted(
        (vec_id, *result, vec_id == result[1]) for vec_id, result in expected.items()
    )


def test_clustering_without_label_column_compares_all_vectors_at_any_magnitude(spark):
    rows = [(1, [1e200, 1e200], 0), (2, [1e-200, 1e-200], 1), (3, [1.0, -1.0], None)]
    actual = cluster_embeddings(embeddings(spark, rows), 0.99).collect()
    assert sorted(actual) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(embeddings(spark, rows), 0)
