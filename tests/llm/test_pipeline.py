"""Test the corpus pipeline end to end, checking each stage against injected test cases."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    gibberish,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = ("score", "kept", "n_lines", "digest", "length")
FOOTER = "A footer that is made up for the test"
ONE_LINE = prose(7, 300).replace("\n", " ")
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(100, 200)}
GIBBERISH_DOCS = {doc_id: gibberish(doc_id) for doc_id in range(200, 220)}
INJECTED_DOCS = [
    (1, None),
    (2, ""),
    (3, "buy now " * 100),
    (4, f"{prose(4)}\n{FOOTER}"),
    (5, f"{FOOTER.upper()}\n{prose(5)}"),
    (6, prose(4)),
    (7, ONE_LINE),
    (8, f"{ONE_LINE} more"),
    *[(9, prose(9))] * 2,
    (10, EDGE_CASE_TEXTS[-1]),
    (None, prose(11)),
]


def write_corpus(spark, data_dir, docs, labels) -> str:
    docs_df = create_df(
        spark,
        SCHEMA,
        [
            (doc_id, text, None, "made up", text and len(text) or 0)
            for doc_id, text in docs
        ],
    )
    with_conflicting_columns(docs_df.coalesce(2), *CONFLICTING_COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    labels = [(doc_id, 1) for doc_id in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id in GIBBERISH_DOCS
    ]
    docs = [*INJECTED_DOCS, *CLEAN_DOCS.items(), *GIBBERISH_DOCS.items()]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


def test_each_stage_removes_expected_cases_and_preserves_clean_documents(
    spark, corpus, monkeypatch
):
    stage_inputs = []

    def capture_inputs(stage):
        def wrapper(session, docs_df, sf_dir):
            stage_inputs.append((docs_df.dtypes, docs_df.collect()))
            return stage(session, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, corpus).collect()

    ids_by_stage = [{row.doc_id for row in rows} for _, rows in stage_inputs]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{1, 2, 3}, set(GIBBERISH_DOCS), set(), {8}]
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    cleaned_rows = stage_inputs[-1][1]
    text_by_id = {row.doc_id: row.text for row in cleaned_rows}
    assert len(cleaned_rows) == len(text_by_id) and all(
        row.n_chars == len(row.text) for row in cleaned_rows
    )
    assert (
        text_by_id.items()
        >= {
            **CLEAN_DOCS,
            4: f"{prose(4)}\n{FOOTER}",
            5: prose(5),
            6: "",
            10: EDGE_CASE_TEXTS[-1],
        }.items()
    )
    assert_columns_preserved(cleaned_rows, *CONFLICTING_COLUMNS)
    assert {row.doc_id for row in chunks} == set(text_by_id) and all(
        row.offset + row.length <= 2048 for row in chunks
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
