"""Tests that compare operators with brute-force results, covering plans for small tables and for large, skewed ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tillroll.operators import ordered
from tillroll.operators.chains import resolve_chains
from tillroll.operators.joins import (
    flag_mostly_unmatched,
    flag_unmatched,
    lookup_join,
    lookup_join_null_safe,
    flag_bloom_matches,
)
from tillroll.operators.latest import (
    first_per_key,
    latest_per_key,
    filter_newer_entries,
)
from tillroll.operators.overlaps import count_overlaps
from tillroll.operators.series import with_prior_year, fill_periods
from tillroll.operators.sizing import fits_broadcast, find_hot_keys
from tillroll.session import session_settings


def create_skewed_df(spark, num_rows: int = 3000):
    """Create a DataFrame of `id` and `key` in 20 partitions. Half the rows have key 0 and a few have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 101 END")
    return spark.range(num_rows, numPartitions=20).withColumn("key", key)


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(any_spark, how):
    df = create_skewed_df(any_spark, 600)
    lookup = create_df(
        any_spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (7, "c"), (500, "d"), (None, "e")],
    )
    assert_same_rows(lookup_join(df, lookup, "key", how), df.join(lookup, "key", how))


def test_lookup_join_matches_int_and_bigint_keys(spark_at_scale):
    df = create_skewed_df(spark_at_scale, 600)
    lookup = create_df(spark_at_scale, "key int", [(0,), (7,)])
    assert_same_rows(lookup_join(df, lookup, "key"), df.join(lookup, "key"))


def test_fits_broadcast_respects_size_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_find_hot_keys_returns_keys_exceeding_partition_size(spark, spark_at_scale):
    assert list(find_hot_keys(create_skewed_df(spark_at_scale), ["key"]).values()) == [
        3
    ]
    assert find_hot_keys(create_skewed_df(spark_at_scale), ["id"]) == {}
    assert find_hot_keys(create_skewed_df(spark), ["key"]) == {}


@pytest.fixture
def many_partitions(spark_at_scale):
    with session_settings(spark_at_scale, {"spark.sql.shuffle.partitions": "40"}):
        yield spark_at_scale


def test_lookup_join_spreads_hot_key_across_partitions(many_partitions):
    df = create_skewed_df(many_partitions)
    lookup = many_partitions.range(101).toDF("key")
    assert largest_partition_share(df.join(lookup, "key")) >= 0.5
    assert largest_partition_share(lookup_join(df, lookup, "key")) < 0.15


def test_lookup_join_spreads_hot_key_from_single_partition_on_either_side(
    many_partitions,
):
    skewed = create_skewed_df(many_partitions).coalesce(1)
    uniform = many_partitions.range(101).toDF("key")
    assert largest_partition_share(lookup_join(skewed, uniform, "key")) < 0.15
    assert largest_partition_share(lookup_join(uniform, skewed, "key")) < 0.15


def test_lookup_join_emits_each_pair_once_when_both_sides_are_skewed(spark_at_scale):
    df = create_skewed_df(spark_at_scale, 100)
    lookup = create_skewed_df(spark_at_scale, 60).withColumnRenamed("id", "other")
    assert_same_rows(lookup_join(df, lookup, "key"), df.join(lookup, "key"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    matched_ids = {
        row.id
        for row in flag_bloom_matches(spark.range(100_000), lookup, "id", "maybe")
        .where("maybe")
        .collect()
    }
    assert matched_ids >= set(range(0, 100_000, 10)) and len(matched_ids) < 10_010


def test_flagging_unmatched_rows_with_bloom_filter_is_exact(spark_at_scale):
    df = create_skewed_df(spark_at_scale, 600)
    lookup = create_df(spark_at_scale, "key bigint", [(7,), (7,), (None,), (0,)])
    assert_same_rows(
        flag_mostly_unmatched(df, lookup, "key", "unknown"),
        flag_unmatched(df, lookup, "key", "unknown"),
    )


def test_window_functions_spread_hot_key_across_partitions(many_partitions):
    numbered = ordered.with_window_columns(
        create_skewed_df(many_partitions), ["key"], ["id"], place=ordered.row_number()
    )
    assert largest_partition_share(numbered) < 0.15


def test_null_safe_lookup_join_distinguishes_null_positions_in_composite_key(any_spark):
    df = create_df(
        any_spark, "a string, b string", [("x", None), (None, "x"), (None, None)]
    )
    lookup = create_df(
        any_spark, "a string, b string, label int", [("x", None, 1), (None, None, 2)]
    )
    assert_same_rows(
        lookup_join_null_safe(df, lookup, ["a", "b"]), [("x", None, 1), (None, None, 2)]
    )


def test_flag_unmatched_preserves_row_count_and_never_matches_null(spark):
    df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    lookup = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert_same_rows(
        flag_unmatched(df, lookup, "key", "unknown"),
        [(1, False), (1, False), (2, True), (None, True)],
    )


def test_window_functions_match_brute_force(any_spark):
    df = create_skewed_df(any_spark, 600)
    value = col("id")
    actual = ordered.with_window_columns(
        df,
        ["key"],
        [-value],
        place=ordered.row_number(),
        soFar=ordered.running_sum(value),
        whole=ordered.group_sum(value),
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        rare=ordered.last_non_null(when(value % 400 == 0, value)),
    )
    groups, expected = defaultdict(list), []
    for row in sorted(df.collect(), reverse=True):
        groups[row.key].append(row.id)
    for key, ids in groups.items():
        padded = [None, *ids, None]
        for row_num, row_id in enumerate(ids, 1):
            last_non_null = min(
                (x for x in ids[:row_num] if x % 400 == 0), default=None
            )
            expected.append(
                (
                    row_id,
                    key,
                    row_num,
                    sum(ids[:row_num]),
                    sum(ids),
                    padded[row_num - 1],
                    padded[row_num + 1],
                    last_non_null,
                )
            )
    assert_same_rows(actual, expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark_at_scale):
    duplicates = spark_at_scale.range(200, numPartitions=8).select(
        lit("same").alias("key")
    )
    numbered = ordered.with_window_columns(
        duplicates, ["key"], ["key"], place=ordered.row_number()
    )
    assert sorted(row.place for row in numbered.collect()) == list(range(1, 201))


def test_asof_join_matches_brute_force(any_spark):
    rng = random.Random(1)
    rows, events = (
        [
            (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(30), None]), row_id)
            for row_id in range(size)
        ]
        for size in (200, 60)
    )
    expected = []
    for key, time, row_id in rows:
        candidates = [
            event[1:]
            for event in events
            if None not in (*event, time) and event[0] == key and event[1] <= time
        ]
        expected.append((key, time, row_id, max(candidates, default=None)))

    left = create_df(any_spark, "key int, time int, row int", rows)
    right = create_df(any_spark, "key int, time int, event int", events)
    assert_same_rows(
        ordered.asof_join(left, right, ["key"], "time", "event", into="match"), expected
    )


def test_latest_and_first_per_key_prefer_non_null_values(spark):
    df = create_df(
        spark,
        "key int, value string",
        [(1, None), (1, "B"), (1, "a"), (1, "a"), (2, None), (None, "c")],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["value"]), [(1, "a"), (2, None), (None, "c")]
    )
    assert_same_rows(first_per_key(df, "key", ["value"]), [(1, "B"), (2, None)])


def test_filter_newer_entries_drops_stale_and_already_applied_entries(any_spark):
    entries = create_df(
        any_spark, "key int, time int", [(1, 5), (1, 7), (2, 3), (3, 4), (4, 1)]
    )
    applied = create_df(
        any_spark, "key int, time int", [(1, 2), (1, 6), (2, 3), (3, 1), (3, 9), (5, 1)]
    )
    pending = filter_newer_entries(entries, applied, "key", ["time"])
    assert_same_rows(
        pending.select("key", "time", "before.time"), [(1, 7, 6), (4, 1, None)]
    )


def resolve_chain_end(successors: dict[str, str], node: str) -> tuple[str, bool]:
    path = []
    while node in successors and node not in path:
        path.append(node)
        node = successors[node]
    return (min(path[path.index(node) :]), True) if node in path else (node, False)


CHAINS = {
    "none": {},
    "long line": {node: node + 1 for node in range(300)},
    "long tail into a loop": {**{node: node + 1 for node in range(90)}, 90: 70},
    "own successor": {1: 1, 0: 1},
    "one successor for all": {**dict.fromkeys(range(1, 50), 0), 0: 99},
    "tangle": dict(zip(range(150), random.Random(3).choices(range(155), k=150))),
}


@pytest.mark.parametrize("shape", CHAINS)
def test_resolve_chains_matches_sequential_traversal(spark, shape):
    successors = {
        f"{node:03d}": f"{successor:03d}" for node, successor in CHAINS[shape].items()
    }
    actual = resolve_chains(
        create_df(spark, "node string, next string", successors.items())
    )
    assert_same_rows(
        actual, [(node, *resolve_chain_end(successors, node)) for node in successors]
    )


@pytest.mark.parametrize("matrix_cells", [2**24, 30])
def test_count_overlaps_matches_brute_force(spark, matrix_cells):
    rng = random.Random(2)
    sets = [rng.sample(range(-3, 12), rng.randint(1, 9)) for _ in range(120)]
    pair_counts = Counter(
        pair for members in sets for pair in product(members, repeat=2)
    )
    actual = count_overlaps(
        create_df(spark, "members array<bigint>", zip(sets)).coalesce(2), matrix_cells
    )
    assert_same_rows(actual, [(*pair, count) for pair, count in pair_counts.items()])


def test_fill_periods_fills_gaps_within_inferred_or_explicit_bounds(spark):
    totals = create_df(
        spark, "key string, week int, units int", [(None, 2, 5), (None, 4, None)]
    )
    expected_inferred = [(None, 2, 5, False), (None, 3, 0, True), (None, 4, 0, False)]
    assert_same_rows(
        fill_periods(totals, ["key"], "week", ["units"]), expected_inferred
    )
    expected_explicit = [(None, 1, 0, True), *expected_inferred, (None, 5, 0, True)]
    assert_same_rows(
        fill_periods(totals, ["key"], "week", ["units"], 1, 5), expected_explicit
    )


def test_with_prior_year_adds_previous_year_values(spark):
    totals = create_df(
        spark,
        "key string, year int, units int",
        [("a", 2023, 1), ("a", 2024, 2), ("a", None, 3)],
    )
    assert_same_rows(
        with_prior_year(totals, ["key"], "year", {"units": "prior"}),
        [
            ("a", 2023, 1, None),
            ("a", 2024, 2, 1),
            ("a", 2025, None, 2),
            ("a", None, 3, None),
        ],
    )
