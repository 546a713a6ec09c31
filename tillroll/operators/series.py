"""Weekly, monthly and yearly time series. A series has one row per period, so the calendar bounds its length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def fill_periods(
    totals: DataFrame,
    keys: Sequence[str],
    period_col: str,
    measures: Sequence[str],
    first_period: Column | int | None = None,
    last_period: Column | int | None = None,
) -> DataFrame:
    """Fill gaps in each key's series from `first_period` to `last_period`, which default to the key's own bounds.

    Missing and null measures become 0, and `filled` flags the added rows. Each row is exploded to
    cover the gap after it, which avoids joining to a cross product of all keys and periods.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = col(period_col)
    start = (
        period
        if first_period is None
        else when(lag(period).over(window).isNull(), first_period).otherwise(period)
    )
    end = coalesce(
        lead(period).over(window) - 1,
        period if last_period is None else lit(last_period),
    )
    spans = totals.withColumns({"_start": start, "_end": end})
    is_filled = col("_period") != period
    return spans.withColumn("_period", explode(sequence("_start", "_end"))).select(
        *keys,
        col("_period").alias(period_col),
        *(
            coalesce(when(~is_filled, col(measure)), lit(0)).alias(measure)
            for measure in measures
        ),
        is_filled.alias("filled"),
    )


def with_prior_year(
    totals: DataFrame, keys: Sequence[str], year_col: str, prior_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row per key and year with values in that year or the prior year; the missing side is null.

    `prior_cols` maps each value column to the name of its prior-year column. Each row is exploded into
    its own year and the next, so the input is computed once rather than twice as in a self-join.
    """
    year_offsets = when(col(year_col).isNull(), array(lit(0))).otherwise(
        array(lit(0), lit(1))
    )
    offset = col("_ahead")
    exploded = totals.withColumn("_ahead", explode(year_offsets)).withColumn(
        year_col, col(year_col) + offset
    )
    return exploded.groupBy(*keys, year_col).agg(
        *(F.max(when(offset == 0, col(name))).alias(name) for name in prior_cols),
        *(
            F.max(when(offset == 1, col(name))).alias(prior_name)
            for name, prior_name in prior_cols.items()
        ),
    )
