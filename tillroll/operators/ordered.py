"""Window functions over groups that may be too large for one task.

A standard window sends a whole group to one task. Here, a group too large for one partition is
range-partitioned into consecutive slices instead. The window is evaluated on each slice
independently, and the results are combined with state carried over from one-row slice summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillroll.operators.sizing import shuffle_partitions, split_hot_keys
from tillroll.storage.workspace import materialize

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowFunction:
    """Compute the cumulative sum of a non-null column within the group, including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carried: local + coalesce(carried, lit(0)),
    )


def row_number() -> WindowFunction:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Compute the sum over all rows of the group."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carried: carried,
    )


def lag_value(value: Column) -> WindowFunction:
    """Get the previous row's value of a non-null column, or null for the group's first row."""
    return WindowFunction(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_value(value: Column) -> WindowFunction:
    """Get the next row's value of a non-null column, or null for the group's last row."""
    return WindowFunction(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def last_non_null(value: Column) -> WindowFunction:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    fold: Callable[[DataFrame], DataFrame] | None = None,
    **functions: WindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated per group sorted by `order_by` ascending, nulls first.

    `fold` pre-aggregates hot groups only, since its shuffle is not worth the cost for other groups.
    Detecting hot groups in a large input takes an extra scan of its keys, plus another scan of its
    rows if any are found, so `rows` should be materialized or cheap to recompute.
    """
    regular_rows, hot_rows = split_hot_keys(rows, group)
    windowed = _apply_window(regular_rows, group, order_by, functions)
    if hot_rows is None:
        return windowed
    return windowed.unionByName(
        _apply_sliced_window(
            fold(hot_rows) if fold else hot_rows, group, order_by, functions
        )
    )


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    into: str,
) -> DataFrame:
    """Attach to each row, as the struct `into`, the latest event with matching keys at or before the row's time.

    Both sides must have the `on` columns and `time_col`. Ties between simultaneous events go to the
    highest `tiebreak_col`. Null keys and times never match. To avoid a range join, rows and events
    are unioned into one sorted timeline and the latest event is forward-filled.
    """
    payload = struct(*(column for column in events.columns if column not in on))
    valid_events = events.dropna(subset=[*on, time_col]).select(
        *on, time_col, payload.alias("_event")
    )
    event = col("_event")
    timeline = rows.unionByName(valid_events, allowMissingColumns=True)
    matched = with_window_columns(
        timeline,
        on,
        [time_col, event.isNull(), event[tiebreak_col]],
        **{into: last_non_null(event)},
    )
    return matched.where(event.isNull()).drop("_event")


def _apply_window(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order_by)
    return rows.withColumns(
        {name: function.within(window) for name, function in functions.items()}
    )


def _apply_sliced_window(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    functions: Mapping[str, WindowFunction],
) -> DataFrame:
    # Append the input partition id to the sort key, so that even a run of tied rows can be split.
    keyed = rows.withColumns(
        {"_group": struct(*group), "_order": struct(*order_by, spark_partition_id())}
    )
    # Range bounds are sampled, so materialize the slices to give both downstream plans the same slice ids.
    partitions = shuffle_partitions(rows)
    partitioned = keyed.repartitionByRange(partitions, "_group", "_order")
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))

    slice_keys = ["_group", "_slice"]
    summaries = sliced.groupBy(*slice_keys).agg(
        *(
            function.summary(col("_order")).alias(name)
            for name, function in functions.items()
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carried = struct(
        *(
            function.carry(col(name), window).alias(name)
            for name, function in functions.items()
        )
    )
    # The shuffle partition count bounds the numbers of slices and hot groups, and so the broadcast size.
    carry_state = broadcast(summaries.select(*slice_keys, carried.alias("_carried")))

    # Set the partition count explicitly: similar rows compress so well that Spark would coalesce their partitions.
    joined = _apply_window(
        sliced.repartition(partitions, *slice_keys), slice_keys, ["_order"], functions
    ).join(carry_state, slice_keys)
    results = {
        name: function.combine(col(name), col("_carried")[name])
        for name, function in functions.items()
    }
    return joined.withColumns(results).select(*rows.columns, *functions)
