"""Connected components of similar pairs, computed without shuffling the pairs.

Near-duplicate searches compare nodes (distinct texts or vectors) in tiles of bounded size. Each tile
aggregates its pairs into one row per node, with the node's link count and its component root within
the tile. Those rows are enough to compute exact link counts and connected components.

A clique is a set of nodes proven to be pairwise linked. Its links are counted without a search, so the
cost of a large group of near duplicates is linear in its rows. A node belongs to at most one clique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    ranges,
    flatten_list_array,
)
from tillroll.operators.joins import lookup_join
from tillroll.storage.workspace import materialize

LINK_SUMMARY_SCHEMA = "node long, root long, links long"
# Approximate cost of scanning one posting list entry, measured in matrix multiplication steps.
SCAN_STEPS = 256
MATRIX_CELLS = 1 << 22


def deal_into_tiles(
    members: DataFrame, group: str, weight: Column, block_weight: int
) -> DataFrame:
    """Partition each group into blocks of about `block_weight` and replicate each member to every `tile` of its `block`.

    A tile pairs two blocks, or a block with itself. Any two members appear as a row and a column in exactly
    one tile, unless both are in the group's heaviest `clique`, whose blocks are not paired with each other.
    Weights are integers so that block counts are deterministic across task retries.
    """
    clique_weights = members.groupBy(group, "clique").agg(F.sum(weight).alias("weight"))
    heaviest = F.max(when(isnotnull("clique"), struct("weight", "clique"))).alias(
        "heaviest"
    )
    oversized_groups = (
        clique_weights.groupBy(group)
        .agg(F.sum("weight").alias("total"), heaviest)
        .where(col("total") > block_weight)
    )

    in_heaviest = col("clique") == col("heaviest.clique")
    heaviest_weight = zeroifnull("heaviest.weight")
    n_clique_blocks = ceil(heaviest_weight / block_weight)
    node_hash = xxhash64("node")
    n_other_blocks = greatest(
        ceil((col("total") - heaviest_weight) / block_weight), lit(1)
    )
    block = when(
        in_heaviest, n_other_blocks + pmod(node_hash, n_clique_blocks)
    ).otherwise(pmod(node_hash, n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_heaviest, n_other_blocks).otherwise(n_other_blocks + n_clique_blocks)
        - 1,
    )
    replicated = (
        lookup_join(members, oversized_groups, group, "left")
        .withColumn("block", block)
        .withColumn("other", explode(paired_blocks))
    )
    tile = shiftleft(least("block", "other"), 32) + greatest("block", "other")
    return replicated.select(*members.columns, "block", tile.alias("tile"))


def summarise_clique_links(members: DataFrame) -> DataFrame:
    """Summarise links within cliques as LINK_SUMMARY_SCHEMA, given one row per `node` with its `copies` and `clique`."""
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    links = (col("total") - col("copies")).alias("links")
    return (
        lookup_join(members, cliques, "clique")
        .select("node", "root", links)
        .where(col("links") > 0)
    )


def get_prior_groups(groups: str, group: str) -> Column:
    """Return a member's groups preceding `group`, plus its `clique`. A pair that shares any of these is counted there."""
    return array_compact(
        array_append(F.filter(groups, lambda other: other < col(group)), col("clique"))
    )


def tile_blocks(tile: int) -> tuple[int, int]:
    """Decode a tile id into its row block and column block."""
    return divmod(tile, 1 << 32)


def overlap_counts(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the intersection size of every left set with every right set using an inverted index.

    Short posting lists are scanned entry by entry. Long ones become columns of two indicator matrices,
    whose product counts them all at once.
    """
    (left_values, left_sizes), (right_values, right_sizes) = flatten_list_array(
        left
    ), flatten_list_array(right)
    codes, elements = pd.factorize(np.concatenate([left_values, right_values]))
    left_codes, right_codes = np.split(codes, [len(left_values)])
    left_sets = sizes_to_row_indices(left_sizes)
    right_sets = sizes_to_row_indices(right_sizes)
    lengths = np.bincount(right_codes, minlength=len(elements))
    is_long = np.bincount(
        left_codes, minlength=len(elements)
    ) * lengths * SCAN_STEPS > len(left) * len(right)

    scan_lengths = np.where(is_long, 0, lengths)[left_codes]
    counts = np.zeros((len(left), len(right)), np.int64)
    if scan_lengths.any():
        entries = right_sets[np.argsort(right_codes)][
            ranges(sizes_to_offsets(lengths)[left_codes], scan_lengths)
        ]
        np.add.at(
            counts.reshape(-1),
            np.repeat(left_sets, scan_lengths).astype(np.int64) * len(right) + entries,
            1,
        )

    code_to_column = np.where(is_long, np.cumsum(is_long) - 1, -1)
    n_columns = int(is_long.sum())
    chunk_width = MATRIX_CELLS // max(len(left), len(right), 1)

    def build_indicator_matrix(
        sets: np.ndarray, codes: np.ndarray, n_rows: int, offset: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, min(chunk_width, n_columns - offset)), np.float32)
        column = code_to_column[codes] - offset
        in_chunk = (column >= 0) & (column < chunk_width)
        matrix[sets[in_chunk], column[in_chunk]] = 1
        return matrix

    for offset in range(0, n_columns, chunk_width):
        product = (
            build_indicator_matrix(left_sets, left_codes, len(left), offset)
            @ build_indicator_matrix(right_sets, right_codes, len(right), offset).T
        )
        counts += product.astype(np.int32)
    return counts


def summarise_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarise links between rows of `members` as LINK_SUMMARY_SCHEMA.

    `members` must be sorted by `node` in ascending order and have a `copies` column.
    """
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[root[has_links]],
            "links": link_counts[has_links].astype(np.int64),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (a representative node id), given edges as two numeric columns.

    Each iteration merges every node into the node with the lowest sort key in its neighbourhood, which
    shrinks the graph by a constant factor when the order is random. The first iteration orders by node
    id, as tiles do, and so resolves most components. Every iteration is materialized to shared storage.
    """
    edges, mappings = edges.toDF("left", "right"), []
    while not mappings or not edges.isEmpty():

        def sort_key(node: str) -> Column:
            return xxhash64(node, lit(len(mappings))) if mappings else col(node)

        lower_node = when(sort_key("left") < sort_key("right"), col("left")).otherwise(
            col("right")
        )
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), lower_node.alias("lower")
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                min_by("lower", sort_key("lower")).alias("component")
            )
        )
        for side in ("left", "right"):
            edges = (
                lookup_join(edges, mapping.toDF(side, "merged"), side)
                .drop(side)
                .withColumnRenamed("merged", side)
            )
        remaining_edges = edges.where(col("left") != col("right"))
        canonical_edges = remaining_edges.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges = materialize(canonical_edges.distinct())
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def with_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add `n_links`, `component_id` and `leads` to nodes that have `first_id` and `copies`.

    `n_links` counts linked rows, including the node's own duplicates. `leads` marks the component's
    representative: the node with the smallest id, with nulls last and ties broken by the lowest `digest`.
    """
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(summaries.select("node", "root"))
    joined = nodes.join(degrees, "node", "left").join(components, "node", "left")
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "node"))
    )

    sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
    representatives = (
        labelled.where(isnotnull("links"))
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    representative = coalesce("leader", sort_key)
    return lookup_join(labelled, representatives, "component", "left").select(
        *nodes.columns,
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        representative["first_id"].alias("component_id"),
        (representative["digest"] == col("digest")).alias("leads"),
    )


def collapse_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Materialize one row per `digest`, with a `node` id, `first_id`, `copies` and the columns its duplicates share."""
    shared_aggs = (
        first(column).alias(column)
        for column in rows.columns
        if column not in ("id", "digest")
    )
    deduplicated = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), count("*").alias("copies"), *shared_aggs
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
