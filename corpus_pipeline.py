"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and is
materialized as Parquet before the next begins. All but the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillroll.llm import (
    jaccard_join,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
)
from tillroll.llm.inputs import read_corpus_table, resolve_tokenizer_path
from tillroll.llm.tokens import tokenize_and_chunk
from tillroll.session import build_session
from tillroll.storage.workspace import materialize, materialize_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return quality_rules.filter_by_quality_rules(docs, quality_rules.plan_cascade(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the threshold. Null text is scored as empty; duplicate rows score the same.

    The model is trained on the labelled documents in `sf_dir`, since the quality rules leave few negative examples.
    """
    return quality_classifier.filter_by_quality_score(
        docs, quality_classifier.fit_corpus_model(spark, sf_dir)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute `n_chars` if present.

    Every row is retained, even if all its lines are removed. Null text stays null.
    """
    deduplicated_docs = line_dedup.drop_shared_lines(docs, report=False)
    if "n_chars" not in docs.columns:
        return deduplicated_docs
    return deduplicated_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. All rows with no words are retained."""
    return jaccard_join.keep_one_per_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    Null or empty text yields one chunk containing only the EOS token. Duplicate rows are packed once per occurrence.
    """
    capacity = packing.SequenceCapacity()
    chunks = tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(packing.TOKENIZER_FILE),
        capacity.longest_piece,
        packing.END_ID,
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), capacity)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, keeping the final table and cleaning up intermediate ones."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage) = STAGES
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.tables)).write.parquet(
        arguments.output
    )
