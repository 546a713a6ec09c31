"""Near-duplicate vector detection using a flat proximity graph with robust pruning.

1. Hierarchically cluster each label's vectors into overlapping shards of bounded size.
2. Build a graph per shard and merge each vector's adjacency lists.
3. Search the merged graph for every vector in each of its shards, starting from the shard's medoids.
4. Verify every candidate pair in double precision, so there are no false positives.
5. Estimate recall against a brute-force search. If it is too low, retry with larger search parameters.

Exact duplicates are searched only once. When a group of near duplicates exceeds the shard size,
links within a provable clique are counted directly instead of searched for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    forall,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    build_list_array,
    flatten_list_array,
)
from tillroll.llm.cluster_shards import cluster_shards
from tillroll.llm.inputs import read_corpus_table
from tillroll.llm.links import (
    LINK_SUMMARY_SCHEMA,
    get_prior_groups,
    collapse_exact_duplicates,
    overlap_counts,
    summarise_links,
    with_components,
    summarise_clique_links,
)
from tillroll.llm.proximity_graph import edges_to_adjacency, build_graph, range_search
from tillroll.llm.vectors import (
    to_matrix,
    paired_dot_products,
    rescale_vectors,
    normalize_vectors,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import shuffle_partitions
from tillroll.storage.workspace import materialize, materialize_and_clean_up

# The search runs in single precision, so its threshold is relaxed by this much.
SEARCH_TOLERANCE = 1e-4
ATTEMPTS = 3


@dataclass(frozen=True)
class GraphSearchConfig:
    """Graph search settings. Vectors are linked if their cosine similarity is at least `min_cosine`.

    A vector is assigned to up to `overlap` clusters per level, a node keeps `degree` edges per shard,
    and `beam` is the search beam width. A sample of `audit_size` vectors is compared with all others
    to check that recall reaches `min_recall`.
    """

    min_cosine: float = 0.93
    shard_size: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 24
    audit_size: int = 1024
    min_recall: float = 0.95


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    config: GraphSearchConfig = GraphSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id`, `kept` and `audited_recall`.

    `component_id` is the smallest id in the row's connected component, and is null only if all of
    those ids are null. `kept` is true when the id equals `component_id`. Other columns are dropped.

    Only vectors with the same label and dimension are compared. A row has no links if its label is
    null, or its vector is null, empty, zero or contains a null or non-finite element. Rows are
    counted individually, so duplicate rows link to each other.
    """
    values = col(vector_column)
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull(label_column) & is_finite & exists(values, lambda value: value != 0)
    )
    blocking_key = when(is_valid, xxhash64(label_column, size(values)))
    # Two hashes give a 128-bit fingerprint without serialising the vector to a string, as a text digest would require.
    fingerprint = struct(
        xxhash64("cell", "vector").alias("high"),
        xxhash64("vector", "cell").alias("low"),
    )
    rows = (
        embeddings.select(id_column, blocking_key, vector_column)
        .toDF("id", "cell", "vector")
        .withColumn("digest", fingerprint)
    )

    def compute() -> DataFrame:
        nodes = collapse_exact_duplicates(rows.where(isnotnull("cell")))
        summaries, recall = _find_links_with_recall_check(nodes, config)
        components = with_components(nodes.drop("cell", "vector"), summaries).select(
            "digest", "n_links", "component_id"
        )
        component_id = coalesce("component_id", "id")
        return lookup_join(
            rows.select("id", "digest"), components, "digest", "left"
        ).select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
            lit(recall).alias("audited_recall"),
        )

    return materialize_and_clean_up(embeddings.sparkSession, compute).withColumnRenamed(
        "id", id_column
    )


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's connected component, linking same-label vectors with cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def _find_links_with_recall_check(
    nodes: DataFrame, config: GraphSearchConfig
) -> tuple[DataFrame, float]:
    for _ in range(ATTEMPTS):
        sharded = materialize(
            cluster_shards(nodes, config.min_cosine, config.shard_size, config.overlap)
        )
        cliques = (
            sharded.where(isnotnull("clique"))
            .select("node", "copies", "clique")
            .distinct()
        )
        summaries = materialize(
            _search_shards(sharded, _build_merged_graph(sharded, config), config).union(
                summarise_clique_links(cliques)
            )
        )
        recall = _estimate_recall(nodes, summaries, config)
        if recall >= config.min_recall:
            return summaries, recall
        config = replace(
            config,
            overlap=2 * config.overlap,
            degree=2 * config.degree,
            beam=2 * config.beam,
        )
    raise RuntimeError(
        f"recall is {recall:.3f} after {ATTEMPTS} attempts; raise the overlap or the shard size"
    )


def _build_merged_graph(sharded: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Build a graph per shard and return each node's `neighbours`, merged across its `shards`."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        graph = build_graph(
            normalize_vectors(to_matrix(members)), config.degree, config.beam
        )
        neighbours = build_list_array(
            members["node"].to_numpy()[graph[graph >= 0]],
            sizes_to_offsets((graph >= 0).sum(axis=1)),
        )
        return members.select(["node", "shard"]).append_column("neighbours", neighbours)

    adjacency_lists = _group_by_shard(sharded).applyInArrow(
        build_shard_graph, "node long, shard long, neighbours array<long>"
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return adjacency_lists.groupBy("node").agg(
        merged_neighbours.alias("neighbours"), collect_set("shard").alias("shards")
    )


def _search_shards(
    sharded: DataFrame, graph: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Summarise the verified links outside cliques. A pair that shares several shards is counted only in the first."""

    def search_shard(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        vectors = rescale_vectors(to_matrix(members))
        neighbours, degrees = flatten_list_array(members["neighbours"])
        indices = np.minimum(np.searchsorted(nodes, neighbours), len(nodes) - 1)
        in_shard = nodes[indices] == neighbours
        subgraph = edges_to_adjacency(
            sizes_to_row_indices(degrees)[in_shard], indices[in_shard], len(nodes)
        )

        candidates = range_search(
            normalize_vectors(vectors),
            subgraph,
            config.min_cosine - SEARCH_TOLERANCE,
            config.beam,
        )
        no_prior_group = overlap_counts(members["earlier"], members["earlier"]) == 0
        left, right = np.nonzero(np.triu(candidates | candidates.T, 1) & no_prior_group)
        norms = np.linalg.norm(vectors, axis=1)
        is_match = (
            paired_dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= config.min_cosine
        )
        return summarise_links(members, left[is_match], right[is_match])

    members = (
        sharded.join(graph, "node")
        .withColumn("earlier", get_prior_groups("shards", "shard"))
        .drop("shards")
    )
    return _group_by_shard(members).applyInArrow(search_shard, LINK_SUMMARY_SCHEMA)


def _estimate_recall(
    nodes: DataFrame, summaries: DataFrame, config: GraphSearchConfig
) -> float:
    """Measure recall against brute force on a sample of nodes, returning the lower of the micro and macro averages."""
    all_nodes = nodes.select("node", "copies", "cell", "vector")
    sample = (
        nodes.orderBy("digest")
        .limit(config.audit_size)
        .select("node", "cell", "vector")
        .toArrow()
    )
    sample_cells = sample["cell"].to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[offset : offset + 2048]
            for batch in batches
            for offset in range(0, len(batch), 2048)
        ):
            cells = chunk["cell"].to_numpy()
            for cell in np.intersect1d(cells, sample_cells):
                queries = sample.filter(sample_cells == cell)
                candidates = chunk.filter(cells == cell)
                left = rescale_vectors(to_matrix(queries))
                right = rescale_vectors(to_matrix(candidates))
                ids = queries["node"].to_numpy()
                cosines = (
                    left
                    @ right.T
                    / np.outer(
                        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                    )
                )
                is_linked = (cosines >= config.min_cosine) & (
                    ids[:, None] != candidates["node"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "node": ids,
                        "expected": is_linked @ candidates["copies"].to_numpy(),
                    }
                )

    ground_truth = all_nodes.mapInArrow(count_links, "node long, expected long").where(
        "expected > 0"
    )
    retrieved = summaries.where(col("node").isin(sample["node"].to_pylist())).select(
        "node", "links"
    )
    comparison = (
        ground_truth.unionByName(retrieved, allowMissingColumns=True)
        .fillna(0)
        .groupBy("node")
        .sum("links", "expected")
    )
    counts = np.array(
        [(links, expected) for _, links, expected in comparison.collect() if expected]
        or [(1, 1)]
    )
    return float(
        min(
            counts[:, 0].sum() / counts[:, 1].sum(),
            (counts[:, 0] / counts[:, 1]).mean(),
        )
    )


def _group_by_shard(members: DataFrame) -> GroupedData:
    """Group by shard with an explicit partition count, since shards are compute-heavy relative to their size in bytes."""
    return members.repartition(shuffle_partitions(members), "shard").groupBy("shard")
