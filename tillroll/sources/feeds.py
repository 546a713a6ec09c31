"""Streaming file sources that watch directories for new files."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.csv_lines import BYTE_ORDER_MARK
from tillroll.sources.exports import CSV_DIALECT
from tillroll.sources.layouts import Layout

FILES_PER_BATCH = 1_000

# By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Columns from `with_record_numbers` that must be retained to locate the headers later.
RECORD_POSITION_COLUMNS = ("fileId", "record")


class HeaderConditions(NamedTuple):
    """Predicates on `with_record_numbers` rows: the row is first in its file, and its file has an invalid header."""

    opens_file: Column
    in_faulty_file: Column


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream typed Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(layout.stored_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return (
        reader.options(**_NO_AGE_LIMIT_OPTIONS).parquet(input_dir).toDF(*layout.names)
    )


def read_csv_stream(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    files_per_batch: int = FILES_PER_BATCH,
    multi_line: bool = False,
) -> DataFrame:
    """Stream CSV files from a directory as string columns, plus a `source` metadata column.

    Headers are read as ordinary records, because Spark would either ignore an invalid header or fail
    the stream permanently. Pass each micro-batch through `validate_and_drop_headers`.
    """
    reader = spark.readStream.schema(layout.text_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    records_df = reader.options(**_NO_AGE_LIMIT_OPTIONS, **CSV_DIALECT).csv(
        input_dir, header=False, multiLine=multi_line
    )
    source = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
    )
    return records_df.withColumn("source", source)


def with_record_numbers(batch_df: DataFrame) -> DataFrame:
    """Add the `file` path, its hash `fileId` and an increasing `record` number to a `read_csv_stream` batch.

    Only a file's first split can contain its header, so rows from other splits get a null record number.
    """
    source = (
        col("source")
        if "source" in batch_df.columns
        else lit(None).cast("struct<file string, start bigint>")
    )
    position_columns = {
        "file": source["file"],
        "fileId": when(source.isNotNull(), xxhash64(source["file"])),
        "record": when(source["start"] == 0, monotonically_increasing_id()),
    }
    return batch_df.withColumns(position_columns)


def find_headers(records_df: DataFrame, layout: Layout) -> HeaderConditions:
    """Locate headers in `with_record_numbers` rows, in any order. Only valid header rows need their raw text."""
    normalized_values = (
        lower(btrim(name, lit(BYTE_ORDER_MARK))) for name in layout.names
    )
    is_header = reduce(
        and_,
        (
            value == field.stored
            for value, field in zip(normalized_values, layout.fields)
        ),
    )
    grouped_by_file = records_df.where(isnotnull("fileId")).groupBy("fileId")
    # Safe to collect: there is one row per file, and the number of files per batch is capped.
    file_stats = grouped_by_file.agg(
        F.min("record"), F.min(when(is_header, col("record")))
    ).collect()
    first_positions = [
        first_pos for _, first_pos, _ in file_stats if first_pos is not None
    ]
    invalid_file_ids = [
        file_id
        for file_id, first_pos, header_pos in file_stats
        if header_pos is None or header_pos != first_pos
    ]
    return HeaderConditions(
        _is_in("record", first_positions), _is_in("fileId", invalid_file_ids)
    )


def validate_and_drop_headers(
    batch_df: DataFrame, layout: Layout, headers: HeaderConditions | None = None
) -> DataFrame:
    """Drop the headers from a `read_csv_stream` batch and set `faultyFile` where a header does not match the layout.

    Rows from other sources have no header and are never flagged. Unless `headers` is provided,
    locating the headers takes an extra pass over the batch.
    """
    records_df = with_record_numbers(batch_df)
    headers = headers or find_headers(records_df, layout)
    invalid_file = when(headers.in_faulty_file, col("file"))
    return records_df.where(~headers.opens_file).select(
        *layout.names, invalid_file.alias("faultyFile")
    )


def _is_in(column: str, values: list[int]) -> Column:
    return col(column).isin(values).eqNullSafe(True) if values else lit(False)
