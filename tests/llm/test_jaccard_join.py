"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    find_jaccard_components,
    find_connected_components,
    shingle_set,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df
from tillroll.llm import jaccard_join, links
from tillroll.llm.jaccard_join import (
    Similarity,
    choose_size_boundary,
    keep_one_per_class,
    find_similarity_components,
)
from tillroll.llm.shingles import compute_shingle_hashes


def make_word_range(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def generate_near_duplicates() -> list[tuple]:
    """Generate sets of every small size, a chain, a near-threshold cluster, a shared passage, and three variant groups."""
    rng = random.Random(1)
    base_words = prose(5, 100).split()
    texts = [make_word_range("grow", 0, num_words) for num_words in range(1, 40)]
    texts += [make_word_range("chain", start, start + 49) for start in range(0, 100, 5)]
    texts += [
        " ".join(
            word if rng.random() > 0.015 else rng.choice("xyz") for word in base_words
        )
        for _ in range(60)
    ]
    texts += [
        f"{prose(6, 60)} {prose(seed, 2 * seed - 199)}" for seed in range(100, 115)
    ]
    texts += [
        f"{make_word_range('near', 0, 44)} {make_word_range(f'own{variant}-', 0, 1)}"
        for variant in range(4)
    ]
    texts += [
        f"{make_word_range(prefix, 0, 44)} {make_word_range(f'own{variant}-', 0, 8)}"
        for prefix in ("far", "hub")
        for variant in range(4)
    ]
    texts += [make_word_range("hub", 0, 44), texts[-1], texts[-9]]
    texts += ["Same\tWORDS", "same words", "ÉCOLE", "école"]
    return list(zip(rng.sample(range(200, 900), len(texts)), texts))


def test_hashed_shingle_overlaps_match_exact_overlaps():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        text for _, text in generate_near_duplicates()
    ]
    hashed_sets = compute_shingle_hashes(pa.array(texts), 5)
    exact_sets = [shingle_set(text) for text in texts]
    assert links.overlap_counts(hashed_sets, hashed_sets).tolist() == [
        [len(left & right) for right in exact_sets] for left in exact_sets
    ]


def test_overlap_counts_handles_lists_exceeding_matrix_size_limit(monkeypatch):
    monkeypatch.setattr(links, "MATRIX_CELLS", 8)
    left = pa.array([list(range(20)), [3, 30], []])
    right = pa.array([list(range(10, 40)), [3]])
    assert links.overlap_counts(left, right).tolist() == [[10, 1], [1, 1], [0, 0]]


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(boundary=17, block_sets=8),
        Similarity(percent=40, width=2, boundary=1000),
    ],
    ids=["by cost", "split between small and large", "all small"],
)
def test_components_and_degrees_match_brute_force(spark, similarity):
    rows = EDGE_CASE_DOCS + generate_near_duplicates()
    result_df = find_similarity_components(
        with_conflicting_columns(documents(spark, rows), "id", "size", "key", "node"),
        similarity,
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_same_rows(
        result_df, find_jaccard_components(rows, similarity.percent, similarity.width)
    )


def test_threshold_is_inclusive_with_skewed_duplicates(spark_at_scale):
    rows = [
        (1, make_word_range("a", 0, 104)),
        (2, make_word_range("a", 0, 84)),
        (3, make_word_range("b", 0, 104)),
        (4, make_word_range("b", 0, 83)),
    ]
    duplicates = [(doc_id, make_word_range("b", 1, 105)) for doc_id in range(10, 310)]
    expected = [(1, 100, 1, 1), (2, 80, 1, 1), (3, 100, 3, 300), (4, 79, 4, 0)]
    result_df = find_similarity_components(documents(spark_at_scale, rows + duplicates))
    assert_same_rows(
        result_df, expected + [(doc_id, 100, 3, 300) for doc_id, _ in duplicates]
    )


def test_templated_documents_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_row_counts = []

    def spy_deal_into_tiles(*args):
        tiles_df = links.deal_into_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    def render_template(name_id: int, town_id: int) -> str:
        return f"{make_word_range('form', 0, 90)} name{name_id} {make_word_range('form', 90, 180)} town{town_id} {make_word_range('form', 180, 220)}"

    # The truncated documents match only some of the full-length ones.
    texts = [
        render_template(name_id, town_id)
        for name_id in range(20)
        for town_id in range(20)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                texts[0],
                *(
                    " ".join(texts[0].split()[:num_words])
                    for num_words in (188, 192, 196)
                ),
            ]
        )
    )
    monkeypatch.setattr(jaccard_join, "deal_into_tiles", spy_deal_into_tiles)
    assert_same_rows(
        find_similarity_components(documents(spark, rows), Similarity(block_sets=8)),
        find_jaccard_components(rows, 80, 5),
    )
    # Pairing all 50 blocks would replicate each set 50 times.
    assert tile_row_counts[0] < 6 * len(rows)


def test_keeps_exactly_one_row_per_component(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    expected = [
        (1, text_a + " end"),
        (5, text_b),
        (None, text_c),
        (7, ""),
        (8, ""),
        (9, None),
        (9, None),
    ]
    duplicates = [(2, text_a), (3, text_a), (None, text_a), (5, text_b), (None, text_c)]
    docs_df = with_conflicting_columns(
        documents(spark, duplicates + expected), "digest", "_digest", "_rank"
    )
    deduplicated_df = keep_one_per_class(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows([row[:2] for row in rows], expected)
    assert_columns_preserved(rows, "digest", "_digest", "_rank")


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_size_boundary_increases_with_scan_cost():
    sizes = np.arange(100.0)
    boundaries = [
        choose_size_boundary(sizes**2, sizes, scan_cost * sizes, 100)
        for scan_cost in (0.5, 9.5, 49.5, 500)
    ]
    assert boundaries == [1, 10, 50, 99]


def test_connected_components_handles_long_paths(spark):
    edges = {(node, node + 1) for node in range(60)} | {(70, 71), (72, 72)}
    nodes = sorted({node for edge in edges for node in edge})
    component_by_node = dict(
        links.connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    min_node_ids = [
        min(
            other
            for other in nodes
            if component_by_node[other] == component_by_node[node]
        )
        for node in nodes
    ]
    assert min_node_ids == [
        component_id
        for _, component_id in find_connected_components(
            nodes, lambda a, b: (nodes[a], nodes[b]) in edges
        )
    ]
