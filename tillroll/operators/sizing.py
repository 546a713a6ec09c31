"""Size and skew checks used to choose a partitioning strategy for joins and windows.

These checks only affect the execution plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    desc,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from tillroll.storage.workspace import materialize

# Minimum row count for a hot key, regardless of its share of the data.
HOT_ROWS_SETTING = "spark.tillroll.hotKey.minRows"
DEFAULT_HOT_ROWS = 200_000
# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
SAMPLES_PER_HOT_KEY = 200

# Approximate ratio of shuffle size to columnar file size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 4

# On-disk input bytes allowed per task. Sales data expands about 50x in a hash table or a sort.
TASK_INPUT_SETTING = "spark.tillroll.task.inputBytes"
DEFAULT_TASK_INPUT = "4m"
# Cap on size-based partition counts. Only spark.sql.shuffle.partitions can exceed it.
MAX_SIZED_PARTITIONS = 100_000
# Adjacent rows compress well together, so repartition them in blocks of 2^8 rows.
RUN_BITS = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = _bytes_setting(df, "spark.sql.autoBroadcastJoinThreshold", "10m")
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    """Whether everything that `rows` reads is within spark.sql.adaptive.advisoryPartitionSizeInBytes.

    No key of so small an input can overload a task, so looking for skew would only cost time.
    """
    return _input_size(df) * SHUFFLE_EXPANSION_FACTOR <= bytes_per_task(df)


def bytes_per_task(df: DataFrame) -> int:
    """Return the session's advisory partition size in bytes."""
    return _bytes_setting(df, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if fits_one_task(df) else materialize(df)


def with_accurate_size(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is already a file scan. Spark greatly overestimates the size of derived tables."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return df if plan.nodeName() == "LogicalRelation" else materialize(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_input_size(df: DataFrame) -> int | None:
    """The partitions that keep each task's share of what `rows` reads within spark.tillroll.task.inputBytes.

    None where the tasks that Spark makes by itself are that small already, or the input's size is unknown.
    """
    input_bytes = _input_size(df)
    default_partitions = shuffle_partitions(df)
    if input_bytes >= _bytes_setting(
        df, "spark.sql.defaultSizeInBytes", str(2**63 - 1)
    ):
        return None
    required_partitions = math.ceil(
        input_bytes / _bytes_setting(df, TASK_INPUT_SETTING, DEFAULT_TASK_INPUT)
    )
    if required_partitions <= min(
        default_partitions, df.sparkSession.sparkContext.defaultParallelism
    ):
        return None
    return max(default_partitions, min(required_partitions, MAX_SIZED_PARTITIONS))


def repartition_by_size(df: DataFrame) -> DataFrame:
    """Repartition evenly using `partitions_for_input_size` before a partitioned write, which sorts each task's rows.

    Rows are assigned by position, so pass them as read from their files: a retried task must see the same order.
    """
    num_partitions = partitions_for_input_size(df)
    block_id = shiftright(monotonically_increasing_id(), RUN_BITS)
    return df.repartition(num_partitions, block_id) if num_partitions else df


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Supports null, composite and very long keys."""
    return xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> dict[int, int]:
    """Map the `key_hash` of each key too large for one shuffle partition to the number of partitions it needs.

    There are always fewer hot keys than partitions. Detection uses a sample of the key columns
    and only affects partitioning: results are the same whichever keys are reported.
    """
    if fits_one_task(df):
        return {}
    num_partitions = num_partitions or shuffle_partitions(df)
    min_rows = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / min_rows)

    sample = (
        df.select(*keys).sample(fraction, seed=0).select(key_hash(keys).alias("key"))
    )
    counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    threshold = max(counts.pop(None, 0) / num_partitions, min_rows * fraction)
    return {
        key: math.ceil(count / threshold)
        for key, count in counts.items()
        if count > threshold
    }


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed rows and hot-key rows. The latter is None if there are no hot keys."""
    hot_keys = find_hot_keys(df, keys, num_partitions)
    if not hot_keys:
        return df, None
    is_hot = key_hash(keys).isin(list(hot_keys))
    return df.where(~is_hot), df.where(is_hot)


def aggregate_per_key(
    df: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int | None,
) -> DataFrame:
    """Apply `agg_fn`, a high-cardinality aggregation that groups by `key` and other columns.

    With nearly as many groups as rows, map-side aggregation gains nothing and holds a task's whole input in memory.
    Rows are therefore shuffled once, by key. Only hot keys are aggregated on the map side.
    """
    non_skewed_df, hot_df = split_hot_keys(df, [key], num_partitions)
    agg_df = agg_fn(
        non_skewed_df.repartition(num_partitions, key)
        if num_partitions
        else non_skewed_df.repartition(key)
    )
    return agg_df if hot_df is None else agg_df.unionByName(agg_fn(hot_df))


def _input_size(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _bytes_setting(df: DataFrame, name: str, default: str) -> int:
    """Parse a size setting such as '64m' into bytes. Return -1 if a negative value disables it."""
    spark = df.sparkSession
    value = spark.conf.get(name, None) or default
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return -1 if value.startswith("-") else java_utils.byteStringAsBytes(value)
