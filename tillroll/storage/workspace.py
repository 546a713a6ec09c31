"""Working directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage.files import Storage, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize rows on shared storage to truncate lineage, get size statistics and survive executor loss.

    The table is deleted when the enclosing `scratch_space` exits. Outside of one it is kept, because
    DataFrames derived from it may be evaluated at any later time.
    """
    return write_table(rows, _scratch_path(rows.sparkSession), partition_by)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit. All results must be written out before then."""
    with Storage(spark).temporary_folder(_application_folder(spark)) as scratch_dir:
        token = _scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute()`, then delete any intermediate tables it materialized."""
    path = _scratch_path(spark)
    with scratch_space(spark):
        return write_table(compute(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for multiple writes and unpersist on exit. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _local_folder() -> str:
    """Return a temp directory for local mode, where all executors share this machine. Session config is unchanged."""
    return tempfile.mkdtemp(prefix="tillroll-")


def _scratch_path(spark: SparkSession) -> str:
    return f"{_scratch_folder.get() or _application_folder(spark)}/scratch-{uuid.uuid4().hex}"


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tillroll-{spark.sparkContext.applicationId}"
