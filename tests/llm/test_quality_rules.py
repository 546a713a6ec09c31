"""Tests for the quality rule cascade: exact metrics, rule ordering and short-circuiting."""

from __future__ import annotations

from pyspark.sql.functions import assert_true, col, lit

from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.test_query_plans import get_query_plan
from tillroll.llm.quality_rules import (
    MEASURES,
    RULES,
    Rule,
    CascadeStep,
    apply_quality_rules,
    filter_by_quality_rules,
    order_rules,
    plan_cascade,
)

DEFAULT_ORDER_CASCADE = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]


def make_distinct_words(count: int, prefix: str = "word") -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_edge_case_metrics_match_python_reference(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (200, "a b c x a b c d b c d"),
        (201, "ab c d a bc d"),
        (202, "#a* $%& |<>\n|<>\n|<>"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, docs), "words", "kept", "n_words"
    )
    result_df = apply_quality_rules(
        input_df, plan_cascade(input_df), report=list(MEASURES)
    )
    rows = result_df.collect()
    actual = [(row.doc_id, *(row[name] for name in MEASURES)) for row in rows]
    assert_same_rows(
        actual, [(doc_id, *compute_text_metrics(text)) for doc_id, text in docs]
    )
    assert_same_rows(
        [(row.doc_id,) for row in rows if row.kept],
        [(15,), (100,), (100,), (100,), (None,)],
    )
    assert_columns_preserved(rows, "words")
    assert "Python" not in get_query_plan(
        result_df
    ) and "Exchange" not in get_query_plan(result_df)


def test_hash_collisions_are_not_counted_as_repeated_phrases(spark):
    # This many phrases are enough to produce 32-bit hash collisions.
    [row] = apply_quality_rules(
        documents(spark, [(1, make_distinct_words(200_000))]),
        [],
        report=["n_repeat_words"],
    ).collect()
    assert (row.n_repeat_words, row.kept) == (0, True)


def test_each_rule_rejects_just_past_threshold_in_any_order(spark):
    expected_reasons = {
        make_distinct_words(50): None,
        make_distinct_words(49): "too_short",
        f"{make_distinct_words(25)} {make_distinct_words(50, 'other')} {make_distinct_words(25)}": None,
        f"{make_distinct_words(25)} {make_distinct_words(49, 'other')} {make_distinct_words(25)}": "repeated_phrases",
        make_distinct_words(50) + "#" * 5: None,
        make_distinct_words(50) + "#" * 6: "many_symbols",
        make_distinct_words(50, "muchtoolongword"): "odd_word_length",
        make_distinct_words(50) + "\nmenu" * 3: None,
        make_distinct_words(50) + "\nmenu" * 4: "repeated_lines",
    }
    docs = with_conflicting_columns(
        documents(spark, enumerate(expected_reasons)), "kept"
    )
    assert_same_rows(
        apply_quality_rules(docs, DEFAULT_ORDER_CASCADE).select("text", "rejected_by"),
        list(expected_reasons.items()),
    )
    passing_docs = docs.where(
        col("text").isin(
            [text for text, reason in expected_reasons.items() if reason is None]
        )
    )
    assert_same_rows(
        filter_by_quality_rules(docs, DEFAULT_ORDER_CASCADE[::-1]), passing_docs
    )


def test_cascade_short_circuits_on_first_rejection(spark):
    asserting_rule = Rule(
        "trap", lambda doc: assert_true(doc["n_words"] >= 50).isNotNull()
    )
    docs = documents(spark, [(1, "short"), (2, prose(1))])
    assert [
        row.doc_id
        for row in filter_by_quality_rules(
            docs, [DEFAULT_ORDER_CASCADE[0], CascadeStep(asserting_rule, 1.0, 0.0)]
        ).collect()
    ] == [2]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        Rule(name, lambda doc: lit(False))
        for name in ("dear", "cheap", "overlapping", "idle")
    ]
    outcome_counts = {
        (True, False, False, False): 40,
        (False, True, True, False): 20,
        (False, False, False, None): 40,
    }
    steps = order_rules(rules, [10.0, 1.0, 2.0, 0.5], outcome_counts)
    expected = [("cheap", 0.2), ("dear", 0.5), ("idle", 0.0), ("overlapping", 0.0)]
    assert [(step.rule.name, step.rejection) for step in steps] == expected


def test_plan_cascade_puts_only_rejecting_rule_first(spark):
    docs = documents(
        spark,
        [(doc_id, prose(doc_id) + "#" * 99 * (doc_id % 2)) for doc_id in range(200)],
    )
    first_step, *other_steps = plan_cascade(docs, sample_rows=100)
    assert (
        first_step.rule.name == "many_symbols"
        and 0.3 < first_step.rejection < 0.7
        and len(other_steps) == len(RULES) - 1
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert apply_quality_rules(empty_df, plan_cascade(empty_df)).collect() == []
