"""Range-partition rows by an integer id, and find the ranges that contain given ids."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

MIN_ID = -(2**63)


def id_or_min(key: str) -> Column:
    """Cast the id to bigint for range comparisons, replacing null with `MIN_ID` because nulls sort first."""
    return coalesce(col(key).cast("bigint"), lit(MIN_ID))


def range_partition_by_id(
    df: DataFrame, key: str, partitions: int, range_col: str, max_ranges: int
) -> DataFrame:
    """Sort rows into at most `partitions` balanced partitions, adding their range number as `range_col`.

    Rows with the same id are co-located, while null ids are salted across partitions. Adjacent
    partitions share a range only if the number of ranges would otherwise exceed `max_ranges`.
    """
    null_salt = when(isnull(key), xxhash64(*df.columns, spark_partition_id()))
    partitioned = df.withColumn(range_col, null_salt).repartitionByRange(
        partitions, key, range_col
    )
    range_number = floor(spark_partition_id() / max(1, partitions / max_ranges))
    return partitioned.withColumn(range_col, range_number).sortWithinPartitions(
        range_col, key
    )


def find_matching_ranges(
    df: DataFrame, key: str, ranges: Mapping[str, Sequence[int]]
) -> list[str]:
    """Return the names of the inclusive (min, max) ranges that contain any id in `df`, without shuffling `df`."""
    if not ranges:
        return []
    names, (min_ids, max_ids) = (
        pa.array(list(ranges)),
        np.array(list(ranges.values()), np.int64).T,
    )

    def match_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch[0].to_numpy())
            yield pa.record_batch(
                {
                    "name": names.filter(
                        ids.searchsorted(max_ids, "right") > ids.searchsorted(min_ids)
                    )
                }
            )

    matches = df.select(id_or_min(key).alias("id")).mapInArrow(
        match_ranges, "name string"
    )
    return sorted(name for (name,) in matches.distinct().collect())
