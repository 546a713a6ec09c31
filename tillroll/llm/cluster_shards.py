"""Partition vectors into overlapping, bounded-size shards so that similar vectors share a shard."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillroll.llm.arrays import build_list_array, flatten_list_array
from tillroll.llm.links import deal_into_tiles
from tillroll.llm.vectors import (
    fit_centroids,
    to_matrix,
    rescale_vectors,
    normalize_vectors,
)
from tillroll.operators.joins import lookup_join
from tillroll.storage.workspace import materialize

# Maximum centroids per cell, and the approximate number of vectors sampled to fit them.
MAX_CENTRES, FIT_SAMPLE = 256, 8192
# A cell that retains more than this fraction of its parent is too dense to split by clustering.
STALLED_SHARE = 0.9
# Upper bound on the rounding error of a double-precision cosine similarity.
ROUNDING_TOLERANCE = 1e-9
NODE_COLUMNS = ("node", "copies", "vector")


def cluster_shards(
    nodes: DataFrame, min_cosine: float, shard_size: int, overlap: int
) -> DataFrame:
    """Return one row per input node (`node`, `copies`, `vector`, `cell`) and `shard`, with its `clique` if any.

    Cells are clustered hierarchically until they fit in a shard. A dense cell that cannot be split is
    divided into blocks with one shard per block pair, excluding pairs within its clique.
    """
    pending = nodes.select(*NODE_COLUMNS, "cell", lit(math.inf).alias("parent_size"))
    leaf_dfs = []
    has_dense_cells = False
    while True:
        cell_sizes = pending.groupBy("cell", "parent_size").agg(
            count("*").alias("size")
        )
        is_splittable = (col("size") <= STALLED_SHARE * col("parent_size")).alias(
            "divisible"
        )
        oversized_cells = materialize(
            cell_sizes.where(col("size") > shard_size).select(
                "cell", "size", is_splittable
            )
        )
        with_cell_size = lookup_join(
            pending.drop("parent_size"), oversized_cells, "cell", "left"
        )
        leaf_dfs.append(with_cell_size.where("divisible IS NOT TRUE").drop("divisible"))
        any_splittable, any_unsplittable = oversized_cells.agg(
            bool_or("divisible"), bool_or(~col("divisible"))
        ).first()
        has_dense_cells = has_dense_cells or any_unsplittable
        if not any_splittable:
            break
        pending = materialize(
            _split_cells(
                with_cell_size.where("divisible"), min_cosine, shard_size, overlap
            )
        )

    cells = reduce(DataFrame.unionByName, leaf_dfs)
    if not has_dense_cells:
        return cells.select(
            *NODE_COLUMNS,
            lit(None).cast("long").alias("clique"),
            col("cell").alias("shard"),
        )
    cliques = _find_cliques(cells.where(isnotnull("size")), min_cosine)
    # Only nodes in dense cells have a non-zero weight. It is 2 because each shard holds two blocks.
    weight = when(isnotnull("size"), 2).otherwise(0)
    tiles = deal_into_tiles(
        materialize(lookup_join(cells, cliques, "node", "left")),
        "cell",
        weight,
        shard_size,
    )
    return tiles.select(
        *NODE_COLUMNS, "clique", xxhash64("cell", "tile").alias("shard")
    )


def _split_cells(
    nodes: DataFrame, min_cosine: float, shard_size: int, overlap: int
) -> DataFrame:
    """Split each `cell` into overlapping clusters.

    If two matching vectors fall in different clusters, one lies within half the maximum match distance
    of their boundary. Each vector is therefore also assigned to neighbouring clusters within that margin.
    """
    boundary_margin = math.sqrt(max(2 - 2 * min_cosine, 0)) / 2

    def fit(sample: np.ndarray, cell_size: int) -> np.ndarray:
        centroids = fit_centroids(
            sample, min(math.ceil(2 * overlap * cell_size / shard_size), MAX_CENTRES)
        )
        # Drop centroids that match an earlier one; they would only split a group of near-duplicates.
        return centroids[~np.triu(centroids @ centroids.T >= min_cosine, 1).any(axis=0)]

    def assign(
        vectors: np.ndarray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = normalize_vectors(vectors) @ centroids.T
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
        cosines = np.take_along_axis(cosines, nearest, axis=1)
        centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
            nearest[:, :1], nearest
        ]
        within_margin = cosines[:, :1] - cosines <= boundary_margin * centroid_distances
        return np.nonzero(within_margin)[0], nearest[within_margin]

    child_cell = xxhash64("cell", "centre").alias("cell")
    return _assign_to_centroids(nodes, fit, assign).select(
        *NODE_COLUMNS, child_cell, col("size").alias("parent_size")
    )


def _find_cliques(dense_cells: DataFrame, min_cosine: float) -> DataFrame:
    """Find nodes within half the threshold angle of their cell's median vector, so any two of them must match."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE

    def assign(
        vectors: np.ndarray, centroid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        vectors = rescale_vectors(vectors)
        centroid = centroid.astype(np.float64)
        norm_products = np.linalg.norm(vectors, axis=1, keepdims=True) * np.linalg.norm(
            centroid
        )
        return np.nonzero(vectors @ centroid.T > half_angle_cosine * norm_products)

    clique_members = _assign_to_centroids(
        dense_cells, lambda sample, _: np.median(sample, axis=0), assign
    )
    return clique_members.groupBy("node").agg(
        max_by("cell", struct("size", "cell")).alias("clique")
    )


def _assign_to_centroids(
    nodes: DataFrame,
    fit: Callable[[np.ndarray, int], np.ndarray],
    assign: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """For each cell, `fit` centroids from a sample and the cell `size`, then `assign` its vectors in batches.

    `assign` returns row indices and centroid indices. Each row is emitted once per assigned `centre`.
    """

    def fit_cell(sample: pa.Table) -> pa.Table:
        centroids = fit(
            normalize_vectors(to_matrix(sample.sort_by("node"))),
            sample["size"][0].as_py(),
        ).ravel()
        return sample.select(["cell", "size"])[:1].append_column(
            "centres", build_list_array(centroids, [0, len(centroids)])
        )

    def assign_batch(members: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        if not len(members):
            return members.append_column("centre", pa.array([], pa.int64()))
        vectors = to_matrix(members)
        row_indices, centroid_indices = assign(
            vectors,
            flatten_list_array(cell_centroids["centres"])[0].reshape(
                -1, vectors.shape[1]
            ),
        )
        return members.take(row_indices).append_column(
            "centre", pa.array(centroid_indices)
        )

    node_hash = xxhash64("node", "cell")
    num_batches = ceil(col("size") / FIT_SAMPLE)
    sample = nodes.where(pmod(node_hash, col("size")) < FIT_SAMPLE)
    cell_centroids = sample.groupBy("cell").applyInArrow(
        fit_cell, "cell long, size long, centres array<float>"
    )
    batch_centroids = materialize(cell_centroids).withColumn(
        "part", explode(sequence(lit(0), num_batches - 1))
    )
    members = nodes.withColumn("part", pmod(node_hash, num_batches))
    schema = StructType([*members.schema, *StructType.fromDDL("centre long")])
    return (
        members.groupBy("cell", "part")
        .cogroup(batch_centroids.groupBy("cell", "part"))
        .applyInArrow(assign_batch, schema)
    )
