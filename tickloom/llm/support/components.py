"""Distributed connected components over a DataFrame of edges."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tickloom.llm.support.tasks import Columns, map_batches, stored
from tickloom.operators.keyed import prepare_for_skew_join


def components(edges: DataFrame, task_edges: int = 1 << 19) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two long columns. The smallest node of each component is omitted from the
    output. Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a
    star forest. Before each iteration, every task contracts about ``task_edges`` edges in memory,
    which eliminates most iterations. High-degree nodes pass only through partial aggregations and
    joins whose skewed partitions Spark can split.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            buffered.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffered) >= task_edges:
                yield build_spanning_stars(*np.hstack(buffered))
                buffered = []
        if buffered:
            yield build_spanning_stars(*np.hstack(buffered))

    current_edges = stored(edges)
    while True:
        coalesced = current_edges.coalesce(
            max(ceil(current_edges.count() / task_edges), 1)
        )
        stars = stored(map_batches(coalesced, contract_edges, "node long, parent long"))
        if _is_star_forest(stars):
            return stars.toDF("node", "component")
        current_edges = stored(_small_star(_large_star(stars)).distinct())


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges, "node"), "node")
    return joined.select(child.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
