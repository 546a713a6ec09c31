"""Helpers for reading corpus tables and locating vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.parquet` from any file system that Spark can access."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable.

    Only the process that builds the job opens the file; the vocabulary is shipped to the executors with the tasks.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)
