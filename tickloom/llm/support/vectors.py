"""Helpers for embeddings stored as Spark columns or NumPy matrices."""

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
)

from tickloom.llm.support.arrays import from_lists

_VALUES_PER_CHUNK = 1 << 18


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    # Spark orders NaN above infinity, so the check on the maximum also rejects NaN.
    min_value = array_min(vector)
    max_value = array_max(vector)
    has_no_nulls = size(array_compact(vector)) == size(vector)
    is_valid = (
        has_no_nulls
        & (min_value > -inf)
        & (max_value < inf)
        & ((min_value != 0) | (max_value != 0))
    )
    return coalesce(is_valid, lit(False))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values, lengths = from_lists(column)
    return (
        values.to_numpy()
        .astype(np.float64)
        .reshape(len(lengths), lengths.max(initial=0))
    )


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, summing the components in order.

    Unlike matrix multiplication, this gives identical results for identical vectors regardless
    of the other rows in the batch.
    """
    products = np.empty(len(left_rows))
    pairs_per_chunk = max(_VALUES_PER_CHUNK // max(left.shape[1], 1), 1)
    for start in range(0, len(products), pairs_per_chunk):
        chunk = slice(start, start + pairs_per_chunk)
        products[chunk] = np.cumsum(
            left[left_rows[chunk]] * right[right_rows[chunk]], axis=1
        )[:, -1]
    return products


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return distances


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, avoiding overflow and underflow on extreme values."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(squared_norms(scaled))[:, None]
