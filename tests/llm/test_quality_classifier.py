"""Tests for the compression-based quality classifier on unseen texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    gibberish,
    prose,
    with_conflicting_columns,
)
from tests.rows import create_df
from tillroll.llm import quality_classifier as classifier


@pytest.fixture(scope="module")
def model():
    texts = [*map(prose, range(10, 190)), *map(gibberish, range(30))]
    return classifier.fit_examples(
        [text.encode() for text in texts], [True] * 180 + [False] * 30
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables):
    labels = pq.read_table(sample_tables / "sf0.1" / "labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    rows = classifier.document_quality_scores(
        spark, str(sample_tables / "sf0.1")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )

    held_out = [
        (label_by_id[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in label_by_id
    ]
    y_true, y_pred, scores = np.array(held_out).T
    assert y_pred[y_true == 1].mean() >= 0.98 and y_pred[y_true == 0].mean() <= 0.05
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    data_dir = sample_tables / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = when(classifier.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert classifier.fit_corpus_model(
        spark, str(tmp_path)
    ) == classifier.fit_corpus_model(spark, str(data_dir))


def test_score_uses_full_text(model):
    texts = [
        prose(1, 2000),
        prose(1, 2000) + gibberish(99, 20_000),
        gibberish(99, 500) + prose(1, 20_000),
    ]
    assert (
        model.scores([text.encode() for text in texts]) >= classifier.THRESHOLD
    ).tolist() == [True, False, True]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = classifier.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS), "score"), model
    ).collect()
    expected = [
        (doc_id, float(model.scores([(text or "").encode()])[0]))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows([(row.doc_id, row.score) for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)
    assert_columns_preserved(rows)


def test_filter_preserves_input_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, prose(1)), (2, gibberish(99))]), "score", "_score"
    )
    assert_same_rows(
        classifier.filter_by_quality_score(docs, model), docs.where("doc_id = 1")
    )


def test_fit_drops_invalid_labels_and_caps_example_size(spark, monkeypatch):
    monkeypatch.setattr(
        classifier,
        "fit_examples",
        lambda texts, is_good, share: (sorted(zip(is_good, texts)), share),
    )
    docs = documents(
        spark,
        [
            *[(1, "good " * 9)] * 2,
            (2, "bad"),
            (3, "disputed"),
            (4, "unmarked"),
            (None, "no id"),
        ],
    )
    labels = [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (None, 0), (5, 0)]
    fit_args = classifier.fit(
        docs, create_df(spark, "doc_id bigint, quality int", labels), example_bytes=10
    )
    [(_, bad_text), (_, good_text)], share = fit_args
    assert (sorted(good_text), bad_text, share) == (sorted(b"good good "), b"bad", 0.5)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 1.0), ([True], 1.0), ([False], 0.0), ([True, False], 0.5)],
)
def test_degenerate_training_set_gives_constant_scores(labels, expected):
    scores = classifier.fit_examples([b""] * len(labels), labels).scores([b"", b"text"])
    assert scores.tolist() == pytest.approx([expected] * 2)


def test_single_positive_example_does_not_invert_scores():
    texts = [text.encode() for text in (prose(1), *map(gibberish, range(3)))]
    good_score, bad_score = classifier.fit_examples(
        texts, [True, False, False, False]
    ).scores(texts[:2])
    assert good_score >= bad_score


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        classifier.score(
            empty_df,
            classifier.fit(empty_df, create_df(spark, "doc_id long, quality int", [])),
        ).collect()
        == []
    )
