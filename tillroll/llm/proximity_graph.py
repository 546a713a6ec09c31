"""Single-layer proximity graph with robust pruning over one shard's unit vectors (Vamana; Subramanya et al., 2019).

Vectors are float32. A graph is stored as a matrix with one adjacency list per row, padded
with -1. Search and pruning are vectorized over batches of nodes.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import sizes_to_offsets, ranges
from tillroll.llm.vectors import fit_centroids, paired_dot_products

# Prune an edge if an already selected neighbour is closer to its target by this factor.
ALPHA = 1.2
BUILD_BATCHES = 4
ENTRY_POINTS = 8
# Approximate number of array elements per batch when gathering vectors.
MAX_GATHER_SIZE = 1 << 21
# Each search candidate is packed into an int64 that sorts by distance: the distance bits, the node ID, and
# a low bit that stays set until the node is expanded. This sentinel sorts last and decodes to node -1.
NO_CANDIDATE = np.iinfo(np.int64).max - 1


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the node nearest each centroid. Multiple entry points keep one dense cluster from trapping every search."""
    return np.unique((vectors @ fit_centroids(vectors, ENTRY_POINTS).T).argmax(axis=0))


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert edges sorted by source into padded adjacency lists for `num_nodes` nodes."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), -1, np.int32)
    graph[sources, np.arange(len(sources)) - sizes_to_offsets(degrees)[sources]] = (
        targets
    )
    return graph


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Build a Vamana graph from a random one: search for each node, prune the results, then add and prune reverse edges."""
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    entry_points = find_medoids(vectors)
    graph = np.full((num_nodes, degree), -1, np.int32)
    strides = rng.permutation(num_nodes - 1)[:degree] + 1
    graph[:, : len(strides)] = (np.arange(num_nodes)[:, None] + strides) % num_nodes

    for nodes in np.array_split(
        rng.permutation(num_nodes), min(BUILD_BATCHES, num_nodes)
    ):
        candidates = greedy_search(vectors, graph, nodes, entry_points, beam)
        graph[nodes] = robust_prune(
            vectors, nodes, np.hstack([candidates, graph[nodes]]), degree
        )

        rows, cols = np.nonzero(graph[nodes] >= 0)
        sources = nodes[rows]
        targets = graph[nodes[rows], cols]
        order = np.lexsort((-paired_dot_products(vectors, sources, targets), targets))
        reverse_graph = edges_to_adjacency(targets[order], sources[order], num_nodes)[
            :, :degree
        ]
        unique_targets = np.unique(targets)
        graph[unique_targets] = robust_prune(
            vectors,
            unique_targets,
            np.hstack([reverse_graph[unique_targets], graph[unique_targets]]),
            degree,
        )
    return graph


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbours per node, repeatedly taking the nearest candidate and pruning those it occludes."""
    neighbours = np.full((len(nodes), degree), -1, np.int32)
    batch_size = max(
        1,
        MAX_GATHER_SIZE
        // (candidates.shape[1] * max(vectors.shape[1], candidates.shape[1])),
    )
    for start in range(0, len(nodes), batch_size):
        batch_nodes = nodes[start : start + batch_size]
        batch_candidates = candidates[start : start + batch_size]
        points = vectors.take(batch_candidates, axis=0)
        rows = np.arange(len(batch_nodes))
        # For unit vectors, cosine distance is half the squared Euclidean distance. Pruned candidates are set to infinity.
        distances = np.maximum(1 - (points @ vectors[batch_nodes, :, None])[:, :, 0], 0)
        cosines = points @ points.transpose(0, 2, 1)
        prune_thresholds = 1 - distances / ALPHA**2
        distances[
            (batch_candidates < 0) | (batch_candidates == batch_nodes[:, None])
        ] = np.inf
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            selected = np.where(
                distances[rows, nearest] < np.inf, batch_candidates[rows, nearest], -1
            )
            neighbours[start : start + batch_size, slot] = selected
            np.putmask(
                distances,
                (cosines[rows, nearest] > prune_thresholds)
                | (batch_candidates == selected[:, None]),
                np.inf,
            )
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the `beam` nearest nodes found for each query by repeatedly expanding the nearest unexpanded candidate.

    Each search starts from `entry_points` and from the query itself, since it is a node in the graph.
    """
    # Each query has one flag per node, plus an extra slot that the -1 padding indexes into.
    stride = len(vectors) + 1
    unvisited = np.ones(len(queries) * stride, bool)
    unvisited[stride - 1 :: stride] = False
    best = np.full((len(queries), beam), NO_CANDIDATE)

    rows = np.arange(len(queries))
    nodes = np.column_stack([np.tile(entry_points, (len(queries), 1)), queries])
    while len(rows):
        flag_idx = rows[:, None] * stride + nodes
        new_idx = np.flatnonzero(unvisited.take(flag_idx))
        unvisited[flag_idx.take(new_idx)] = False
        new_nodes = nodes.take(new_idx)
        candidates = np.full(nodes.shape, NO_CANDIDATE)
        distances = np.abs(
            1
            - paired_dot_products(
                vectors, queries[rows].take(new_idx // nodes.shape[1]), new_nodes
            )
        )
        candidates.put(
            new_idx,
            distances.view(np.int32).astype(np.int64) << 32 | new_nodes << 1 | 1,
        )
        best[rows] = active_beams = np.sort(
            np.hstack([best[rows], candidates]), axis=1
        )[:, :beam]

        nearest = (active_beams & 1).argmax(axis=1)
        has_unexpanded = best[rows, nearest] & 1 == 1
        rows = rows[has_unexpanded]
        nearest = nearest[has_unexpanded]
        best[rows, nearest] -= 1
        nodes = graph.take(_decode_node_ids(best[rows, nearest]), axis=0)
    return _decode_node_ids(best)


def range_search(
    vectors: np.ndarray, graph: np.ndarray, min_cosine: float, beam: int
) -> np.ndarray:
    """Return a square boolean matrix of the matches found for each node with similarity at least `min_cosine`.

    Greedy search locates the query's neighbourhood. From there, every in-range node is expanded, so
    the beam width does not limit the number of matches. This phase treats edges as undirected,
    because pruning leaves many nodes in dense clusters with no incoming edges.
    """
    num_nodes = len(vectors)
    all_nodes = np.arange(num_nodes)
    nearest = greedy_search(vectors, graph, all_nodes, find_medoids(vectors), beam)
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    adjacency[np.nonzero(graph >= 0)[0], graph[graph >= 0]] = True
    adjacency |= adjacency.T
    neighbours = np.nonzero(adjacency)[1]
    degrees = adjacency.sum(axis=1)
    offsets = sizes_to_offsets(degrees)

    in_range = np.zeros((num_nodes, num_nodes), bool)
    batch_size = max(1, MAX_GATHER_SIZE // max(len(neighbours), 1))
    for queries in np.split(all_nodes, range(batch_size, num_nodes, batch_size)):
        visited, reached = np.zeros((2, len(queries), num_nodes), bool)
        rows, cols = np.nonzero(nearest[queries] >= 0)
        nodes = nearest[queries[rows], cols]
        while len(rows):
            reached[rows, nodes] = True
            rows, nodes = np.divmod(np.flatnonzero(reached & ~visited), num_nodes)
            visited |= reached
            is_match = paired_dot_products(vectors, queries[rows], nodes) >= min_cosine
            rows, nodes = rows[is_match], nodes[is_match]
            in_range[queries[rows], nodes] = True
            rows = np.repeat(rows, degrees[nodes])
            nodes = neighbours[ranges(offsets[nodes], degrees[nodes])]
    return in_range


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates.astype(np.int32) >> 1
