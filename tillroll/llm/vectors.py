"""Task-local operations on dense vectors, stored as the rows of a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import flatten_list_array

# Approximate number of elements per batch of row pairs, sized to fit in the CPU cache.
PAIR_BATCH_SIZE = 1 << 15


def to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the `vector` column to a matrix. Requires at least one row and vectors of equal length."""
    return flatten_list_array(rows["vector"])[0].reshape(len(rows), -1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows and return them as float32. Rows must be finite and non-zero."""
    vectors = rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two in float64, which is exact and avoids overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def paired_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows indexed by `left` and `right`."""
    products = np.empty(len(left), vectors.dtype)
    batch_size = max(1, PAIR_BATCH_SIZE // vectors.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "pd,pd->p",
            vectors.take(left[batch], axis=0),
            vectors.take(right[batch], axis=0),
        )
    return products


def fit_centroids(
    vectors: np.ndarray, num_clusters: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit up to `num_clusters` centroids with spherical k-means, initialized from a seeded sample of the vectors."""
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:num_clusters]
    ]
    for _ in range(num_iterations):
        labels = (vectors @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]).astype(
            np.float32
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids)
    return centroids
