"""Count pairwise co-occurrences of set members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of cells per matrix in a task. This is also the limit up to which float32 counts are exact.
MATRIX_CELLS = 2**24


def count_overlaps(sets: DataFrame, max_cells: int = MATRIX_CELLS) -> DataFrame:
    """Given one column of bigint sets, return `member`, `other` and `shared`, the number of sets containing both.

    Pairing a member with itself gives the number of sets that contain it. A self-join would emit
    every pair within every set. Instead, thousands of sets at a time are encoded as a binary
    incidence matrix, whose product with its transpose gives pre-aggregated co-occurrence counts.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            chunk_size = max(1, max_cells // max(1, len(column.flatten().unique())))
            for row_start in range(0, len(column), chunk_size):
                chunk = column.slice(row_start, chunk_size)
                members, member_indices = np.unique(
                    chunk.flatten().to_numpy(), return_inverse=True
                )
                incidence = np.zeros((len(chunk), len(members)), np.float32)
                incidence[
                    np.repeat(np.arange(len(chunk)), chunk.value_lengths().to_numpy()),
                    member_indices,
                ] = 1
                for col_start in range(0, len(members), chunk_size):
                    counts = (
                        incidence[:, col_start : col_start + chunk_size].T @ incidence
                    )
                    i, j = counts.nonzero()
                    arrays = [
                        members[col_start + i],
                        members[j],
                        counts[i, j].astype(np.int64),
                    ]
                    yield pa.record_batch(arrays, names=["member", "other", "shared"])

    partial_counts = sets.mapInArrow(
        count_cooccurrences, "member bigint, other bigint, shared bigint"
    )
    return partial_counts.groupBy("member", "other").agg(
        F.sum("shared").alias("shared")
    )
