"""Test line deduplication against the plain Python reference implementation."""

from __future__ import annotations

from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_shared_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tillroll.llm.line_dedup import drop_shared_lines


def test_keeps_shared_line_in_lowest_doc_id_and_preserves_short_lines(spark):
    docs = [
        (
            2,
            "\tALL RIGHTS\r\nnine char\nown line, twice\nown line, twice\nÉCOLE NORMALE\n",
        ),
        (1, "All rights\nnine char\nall rights\nécole normale"),
        (3, "all rights"),
    ]
    expected = [
        (2, docs[0][1].partition("\n")[2], 6, 1),
        (*docs[1], 4, 0),
        (3, "", 1, 1),
    ]
    assert_same_rows(drop_shared_lines(documents(spark, docs)), expected)


def test_handles_edge_cases_and_skewed_lines(any_spark):
    rows = [
        *EDGE_CASE_DOCS,
        (99, EDGE_CASE_DOCS[15][1]),
        *((doc_id, f"text of {doc_id}\nthe same footer") for doc_id in range(200, 500)),
    ]
    docs_df = with_conflicting_columns(
        documents(any_spark, rows), "row", "_row", "_lost", "line", "n_lines"
    )
    actual = drop_shared_lines(docs_df).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual],
        remove_shared_lines(rows),
    )
    assert_columns_preserved(actual, "row", "_row", "_lost", "line")


def test_threshold_counts_distinct_documents_not_line_occurrences(spark):
    rows = [
        (1, "in two documents\n" * 3 + "in three of them"),
        (2, "in two documents\nin three of them"),
    ]
    rows += [rows[1], (3, "in three of them")]
    result_df = drop_shared_lines(
        documents(spark, rows), min_documents=3, keep_first=False
    )
    assert_same_rows(
        result_df, remove_shared_lines(rows, min_documents=3, keep_first=False)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
