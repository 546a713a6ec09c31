"""Deduplication and top-N selection by key. Each task keeps only its local top rows per key before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, struct

from tillroll.operators.joins import find_stored_by_key


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group sorted by `order_by`, with their 1-based rank in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a large group is never sent whole to one task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, sorting by `order_by` descending with nulls last."""
    return top_n_per_group(
        df, keys, [desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per non-null key, sorting by `order_by` ascending with nulls last."""
    keyed = df.where(col(key).isNotNull())
    return top_n_per_group(
        keyed, [key], [asc_nulls_last(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def filter_newer_entries(
    incoming: DataFrame, applied: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, unless `applied` already has the same or a later version.

    The `before` struct holds the latest applied row, which the incoming row supersedes, or null.
    `applied` is first filtered to the incoming keys, since it is usually far larger.
    """
    latest_incoming = latest_per_key(incoming, [key], order_by)
    latest_applied = latest_per_key(
        find_stored_by_key(applied, incoming, key), [key], order_by
    )
    before_images = latest_applied.select(key, struct(*applied.columns).alias("before"))
    is_newer = struct(*order_by) > struct(
        *(col("before")[column].alias(column) for column in order_by)
    )
    return latest_incoming.join(before_images, key, "left").where(
        col("before").isNull() | is_newer
    )
