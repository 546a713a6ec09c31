"""Compression-based text quality classifier.

Two Zstandard dictionaries are trained, one on text labelled good and one on text labelled bad. A text's
margin is the bytes saved per input byte by using the good dictionary instead of the bad one. A logistic
regression, fitted on out-of-fold margins, converts the margin to a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillroll.llm.arrays import apply_in_chunks
from tillroll.llm.columns import unused_column_name, text_or_empty
from tillroll.llm.inputs import read_corpus_table
from tillroll.operators.latest import top_n_per_group

THRESHOLD = 0.7
# Limits on training examples per label and bytes per example: at most 32 MB in total.
EXAMPLES_PER_LABEL, EXAMPLE_BYTES = 2000, 8192
DICTIONARY_BYTES, SEGMENT_BYTES = 32 * 1024, 48
LEVEL = 3
FOLDS = 4
# Compress in blocks; otherwise, back-references within a long text would outweigh the dictionary.
BLOCK_BYTES = 512
# Weight of the prior, in bytes. Margins are smoothed towards the mean because short texts give noisy estimates.
PRIOR_BYTES = 128


@dataclass(frozen=True)
class CompressionModel:
    """Compression dictionaries and calibration parameters. Without dictionaries, the score is constant."""

    good: bytes = b""
    bad: bytes = b""
    usual_margin: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is good."""
        margins = _smoothed_margins(
            _compression_savings(texts, self.good, self.bad),
            _text_lengths(texts),
            self.usual_margin,
        )
        return _logistic(self.slope * margins + self.intercept)


def fit_examples(
    texts: Sequence[bytes], is_good: Sequence[bool], class_prior: float | None = None
) -> CompressionModel:
    """Fit on in-memory examples. For a stratified sample, set `class_prior` to the population's fraction of good texts.

    With no bad examples, every text scores 1; with only bad examples, every text scores 0.
    If there is too little data to fit a positive calibration slope, every text scores the class prior.
    """
    is_good = np.array(is_good, bool)
    if is_good.all() or not is_good.any():
        return CompressionModel(intercept=np.inf if is_good.all() else -np.inf)

    # Drop lines shared across texts: boilerplate would fill a dictionary and bias the score of any text containing it.
    line_doc_counts = Counter(
        line for text in set(texts) for line in set(text.splitlines())
    )
    cleaned_texts = [
        b"\n".join(line for line in text.splitlines() if line_doc_counts[line] == 1)
        for text in texts
    ]

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        good_texts, bad_texts = (
            [cleaned_texts[i] for i in np.flatnonzero(train_mask & (is_good == label))]
            for label in (True, False)
        )
        return _train_dictionary(good_texts), _train_dictionary(bad_texts)

    # Assign duplicates to the same fold to prevent train/test leakage.
    text_to_fold = {text: i % FOLDS for i, text in enumerate(dict.fromkeys(texts))}
    folds = np.array([text_to_fold[text] for text in texts])
    savings = np.zeros(len(texts))
    sizes = _text_lengths(texts)
    for fold in range(FOLDS):
        test_idx = np.flatnonzero(folds == fold)
        savings[test_idx] = _compression_savings(
            [texts[i] for i in test_idx], *train_dictionaries(folds != fold)
        )

    prior = is_good.mean() if class_prior is None else class_prior
    weights = np.where(
        is_good, prior / is_good.mean(), (1 - prior) / (1 - is_good.mean())
    )
    mean_margin = float(np.average(savings / np.maximum(sizes, 1), weights=weights))
    slope, intercept = _calibrate(
        _smoothed_margins(savings, sizes, mean_margin), is_good, weights
    )
    if slope <= 0:
        return CompressionModel(intercept=float(np.log(prior / (1 - prior))))
    return CompressionModel(
        *train_dictionaries(folds >= 0), mean_margin, slope, intercept
    )


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    examples_per_label: int = EXAMPLES_PER_LABEL,
    example_bytes: int = EXAMPLE_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> CompressionModel:
    """Fit on a deterministic sample of the documents labelled 1 (good) or 0 (bad) in `labels_df`.

    Samples at most `examples_per_label` documents per label, taking up to `example_bytes` from a
    pseudorandom offset in each. Labels that are null, conflict, or have no ID or matching document
    are dropped. Duplicate labels and document IDs are deduplicated.
    """
    valid_labels_df = (
        labels_df.select(id_column, col(label_column).cast("int"))
        .toDF("id", "label")
        .where(col("label").isin(0, 1))
    )
    label_range_df = valid_labels_df.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    matched_df = label_range_df.where("label = highest").join(
        docs_df.select(id_column).toDF("id").distinct(), "id", "left_semi"
    )
    label_counts = dict(matched_df.groupBy("label").count().collect())
    good_df, bad_df = (
        matched_df.where(col("label") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(examples_per_label)
        for label in (1, 0)
    )

    texts_df = docs_df.select(id_column, text_or_empty(text).cast("binary")).toDF(
        "id", "text"
    )
    start = pmod(
        xxhash64("id"), greatest(length("text") - example_bytes, lit(0)) + 1
    ).cast("int")
    sampled_df = texts_df.join(broadcast(good_df.union(bad_df)), "id")
    passages_df = sampled_df.select(
        "id", "label", substring("text", start + 1, example_bytes).alias("text")
    )
    rows = sorted(
        top_n_per_group(passages_df, ["id"], ["text"], 1, "rank")
        .select(xxhash64("id"), "label", "text")
        .collect()
    )
    class_prior = label_counts.get(1, 0) / max(sum(label_counts.values()), 1)
    return fit_examples(
        [bytes(row.text) for row in rows], [row.label == 1 for row in rows], class_prior
    )


def score(
    docs_df: DataFrame, model: CompressionModel, text: str = "text", into: str = "score"
) -> DataFrame:
    """Add or replace the `into` column with the probability that the full text is good. No shuffle is required.

    Returns one row per input row. The score depends only on the text, so identical texts score
    the same. Null or empty text gets the score of the mean margin.
    """

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(
            lambda chunk: pa.array(model.scores(chunk.to_pylist()), pa.float64()), texts
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and evaluate it twice.
    return docs_df.withColumn(
        into, quality_score.asNondeterministic()(text_or_empty(text).cast("binary"))
    )


def filter_by_quality_score(
    docs_df: DataFrame,
    model: CompressionModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return rows that score at least `threshold`, with their columns unchanged."""
    score_column = unused_column_name(docs_df, "_score")
    return (
        score(docs_df, model, text, score_column)
        .where(col(score_column) >= threshold)
        .drop(score_column)
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag a deterministic 25% of IDs as the holdout set for evaluation. Null IDs are never held out."""
    return (crc32(col(id_column).cast("string")) % 4).eqNullSafe(2)


def fit_corpus_model(spark: SparkSession, sf_dir: str) -> CompressionModel:
    """Fit a model on the documents and labels in `sf_dir`, excluding the holdout set."""
    return fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels").where(~is_held_out()),
    )


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality and flag those in the holdout set."""
    scored_df = score(
        read_corpus_table(spark, sf_dir, "documents"), fit_corpus_model(spark, sf_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary. Input that fits in one is too small to train on and is used as raw content."""
    blocks = [block for text in dict.fromkeys(texts) for block in _split_blocks(text)]
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=SEGMENT_BYTES, d=6, level=LEVEL
    ).as_bytes()


def _compression_savings(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> np.ndarray:
    def get_compressed_sizes(dictionary: bytes) -> np.ndarray:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(len(compress(block)) for block in _split_blocks(text))
                for text in texts
            ],
            float,
        )

    return get_compressed_sizes(bad_dict) - get_compressed_sizes(good_dict)


def _text_lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.array([len(text) for text in texts], float)


def _smoothed_margins(
    savings: np.ndarray, sizes: np.ndarray, mean_margin: float
) -> np.ndarray:
    return (savings + mean_margin * PRIOR_BYTES) / (sizes + PRIOR_BYTES)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    margins: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slope finite when the classes are separable."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    mean = margins.mean()
    std = max(margins.std(), 1e-9)
    features = np.column_stack([(margins - mean) / std, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(features @ coefs)
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - predicted)))
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std)
