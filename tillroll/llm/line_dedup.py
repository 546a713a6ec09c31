"""Line-level deduplication of boilerplate shared across documents, such as menus, footers and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.columns import (
    WHITESPACE,
    ascii_lower,
    digest,
    let,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from tillroll.llm.inputs import read_corpus_table
from tillroll.operators.joins import lookup_join
from tillroll.storage.workspace import materialize, materialize_and_clean_up


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
    report: bool = True,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove shared lines from each text. With `report`, add `n_lines` (the original count) and `n_dropped`.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line with
    at least `min_chars` code points that occurs in `min_documents` or more documents is dropped
    everywhere, except in the document with the smallest id if `keep_first` is set.

    Each input row yields one output row. Other columns are preserved unless an output column has the
    same name. A null or empty text counts as one empty line and is left unchanged. Rows with the same
    id count as one document but are rewritten individually; this includes null ids, which sort last.

    Lines are counted as 16-byte digests with map-side aggregation. Texts are shuffled once, to join
    with the positions to drop, and no task holds more than one document's lines at a time.
    """
    content = text_or_empty(text)
    # Identical rows drop the same lines, so they can share a join key.
    row_key = struct(col(id_column).alias("id"), xxhash64(content).alias("content"))
    keyed = docs.select(row_key.alias("row"), content.alias("text"))
    dropped_positions = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_dropped_line_positions(
            keyed, min_documents, min_chars, keep_first
        ),
    )

    join_key = unused_column_name(docs, "_row")
    dropped_column = unused_column_name(docs, "_lost")
    # Only fully duplicated rows can skew this join, and adaptive query execution splits skewed partitions.
    joined = docs.withColumn(join_key, row_key).join(
        dropped_positions.toDF(join_key, dropped_column).hint("shuffle_hash"),
        join_key,
        "left",
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_column
        )
        rewritten = concat_ws(
            "\n", transform(retained_positions, lambda position: lines[position])
        )
        return struct(
            when(col(dropped_column).isNull(), col(text))
            .otherwise(rewritten)
            .alias(text),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(dropped_column), lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    result = let(split(content, "\n"), rebuild_text)
    return with_struct_fields(
        joined, result, [text, "n_lines", "n_dropped"] if report else [text]
    ).drop(join_key, dropped_column)


def _find_dropped_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """Return the `positions` of the lines to drop for each affected `row`."""
    exploded = docs.select(
        "row", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITESPACE))).where(
        length("line") >= min_chars
    )
    lines = materialize(
        trimmed.select(
            "row", "position", digest(ascii_lower(col("line"))).alias("line")
        )
    )

    line_doc_pairs = lines.select("line", "row.id").distinct()
    doc_frequencies = line_doc_pairs.groupBy("line").agg(
        count("*").alias("documents"), F.min("id").alias("first")
    )
    shared_lines = lookup_join(
        lines,
        doc_frequencies.where(col("documents") >= min_documents).drop("documents"),
        "line",
    )
    dropped_lines = (
        shared_lines.where(~col("row.id").eqNullSafe(col("first")))
        if keep_first
        else shared_lines
    )
    return dropped_lines.groupBy("row").agg(collect_set("position").alias("positions"))


def document_line_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many lines of each document duplicate an earlier document's, with a digest of the cleaned text."""
    cleaned = drop_shared_lines(read_corpus_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )
