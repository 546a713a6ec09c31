"""Test the proximity graph search against a brute-force comparison of all vector pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_connected_components
from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df
from tillroll.llm import embedding_dedup
from tillroll.llm.cluster_shards import cluster_shards
from tillroll.llm.embedding_dedup import GraphSearchConfig, find_near_duplicate_vectors
from tillroll.llm.proximity_graph import build_graph, range_search, robust_prune
from tillroll.llm.vectors import normalize_vectors


def create_embeddings_df(spark, rows):
    return create_df(
        spark, "vec_id bigint, embedding array<double>, label int", rows
    ).coalesce(2)


def generate_test_vectors(num_pairs: int, cluster_size: int) -> np.ndarray:
    """Generate random vector pairs with similarities on both sides of the threshold, plus a fully connected cluster."""
    rng = np.random.default_rng(1)
    base, noise = (
        normalize_vectors(rng.normal(size=(count, 32)))
        for count in (num_pairs + 1, num_pairs + cluster_size)
    )
    neighbours = base[1:] + rng.uniform(0.1, 0.5, (num_pairs, 1)) * noise[:num_pairs]
    return np.vstack([base[1:], neighbours, base[0] + 0.1 * noise[num_pairs:]])


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_robust_prune_drops_occluded_neighbour():
    unit_vectors = normalize_vectors(
        np.array([[math.cos(angle), math.sin(angle)] for angle in (0, 0.1, 0.2, -0.5)])
    )
    assert robust_prune(
        unit_vectors, np.array([0]), np.array([[2, 0, 1, 1, -1, 3]]), 3
    ).tolist() == [[1, 3, -1]]


def test_range_search_is_not_limited_by_beam_width():
    vectors = normalize_vectors(generate_test_vectors(400, 300))
    graph = build_graph(vectors, degree=16, beam=24)
    expected_edges = exact_adjacency_matrix(vectors)
    true_positives = range_search(vectors, graph, 0.93, beam=24) & expected_edges
    assert graph.shape == (1100, 16)
    assert (
        true_positives[800:].sum() == 300 * 299
        and true_positives[:800].sum() >= 0.98 * expected_edges[:800].sum()
    )


def test_overlapping_shards_reach_high_recall_without_duplicate_edges(spark):
    vectors = generate_test_vectors(300, 150)
    expected_edges = exact_adjacency_matrix(vectors)
    ids = list(range(len(vectors)))
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    )
    actual = sorted(
        find_near_duplicate_vectors(
            embeddings_df, GraphSearchConfig(shard_size=128)
        ).collect()
    )
    expected = find_connected_components(
        ids, lambda left, right: expected_edges[left, right]
    )

    assert all(
        row.n_links <= degree and row.component_id >= component_id
        for row, (degree, component_id) in zip(actual, expected)
    )
    assert (
        sum(row.n_links for row in actual[:600])
        >= 0.95 * expected_edges[:600].sum()
        > 300
    )
    assert {(row.n_links, row.component_id) for row in actual[600:]} == {(149, 600)}
    recalls = [
        row.n_links / degree for row, (degree, _) in zip(actual, expected) if degree
    ]
    assert actual[0].audited_recall == pytest.approx(np.mean(recalls))


def test_counts_edges_in_partially_connected_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = np.eye(32)[0] + rng.uniform(0.02, 0.3, (400, 1)) * normalize_vectors(
        rng.normal(size=(400, 32))
    )
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    )
    rows = sorted(
        find_near_duplicate_vectors(
            embeddings_df, GraphSearchConfig(shard_size=128)
        ).collect()
    )
    actual_degrees = np.array([row.n_links for row in rows])
    expected_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (
        expected_degrees.min() < 399
        and (actual_degrees <= expected_degrees).all()
        and actual_degrees.sum() >= 0.999 * expected_degrees.sum()
    )


def test_total_shard_size_scales_linearly_for_dense_cluster(spark):
    nodes = [
        (node_id, 1, vector.tolist(), 0)
        for node_id, vector in enumerate(generate_test_vectors(20, 3000))
    ]
    nodes = create_df(
        spark, "node long, copies long, vector array<double>, cell long", nodes
    ).coalesce(2)
    shard_sizes = [
        row[1]
        for row in cluster_shards(nodes, 0.93, 128, overlap=2)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert 3040 <= sum(shard_sizes) < 2 * 3040 and max(shard_sizes) <= 160


def test_invalid_vectors_are_isolated_and_duplicates_are_connected(any_spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    isolated_rows = [
        *((vector, 1) for vector in invalid_vectors),
        *[([1.0, 0.0], None)] * 2,
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [([1.0, 0.0], 3), (make_unit_vector(0.93 - 1e-9), 3)]
    connected_rows = [
        (1, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    connected_rows += [(3, make_unit_vector(0.93 + 1e-9), 1)] * 2
    embeddings_df = create_embeddings_df(
        any_spark,
        [
            *connected_rows,
            *((vec_id, *row) for vec_id, row in enumerate(isolated_rows, 10)),
        ],
    )
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(embeddings_df, "id", "cell", "vector", "kept")
        ).drop("audited_recall"),
        [(vec_id, 4, 1, vec_id == 1) for vec_id, *_ in connected_rows]
        + [(vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(isolated_rows))],
    )


def test_raises_when_recall_stays_below_target(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 1)
    embeddings_df = create_embeddings_df(
        spark,
        [
            (vec_id, vector.tolist(), 1)
            for vec_id, vector in enumerate(generate_test_vectors(200, 0))
        ],
    )
    with pytest.raises(RuntimeError, match="recall is 0"):
        find_near_duplicate_vectors(embeddings_df, GraphSearchConfig(degree=1, beam=1))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
