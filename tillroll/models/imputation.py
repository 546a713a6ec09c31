"""Impute unit sales for weeks in which a store reported no sales."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
)

from tillroll.functions.measures import is_sale, sum_array, sum_columns
from tillroll.operators.calendar import days_with_week_index
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, materialize_and_clean_up


def impute_missing_weeks(
    sales: DataFrame, calendar: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Impute the units for each missing store-week as a store factor times a week factor.

    The factors are fitted to the observed weeks by iterative proportional fitting. Sales are
    read once and materialized as one row per store. Each iteration is a single pass over those
    rows with no shuffle, and only the week factors are carried between iterations.
    """
    dated_sales = join_days(
        sales.where(is_sale() & isnotnull("storeId")), days_with_week_index(calendar)
    )
    store_weeks = dated_sales.groupBy(
        "storeId", col("weekIndex").cast("int").alias("week")
    ).agg(*sum_columns("salesUnits"))
    stores = store_weeks.groupBy("storeId").agg(
        collect_list(struct("week", "salesUnits")).alias("cells")
    )
    stores = materialize(
        stores.select("storeId", col("cells.week").alias("weeks"), "cells.salesUnits")
    )

    previous_factors = week_factors = defaultdict(lambda: 1.0)
    for _ in range(num_iterations):
        previous_factors, week_factors = week_factors, _update_week_factors(
            stores, week_factors
        )
    exposure = sum_array(
        transform("weeks", lambda week: _lookup_week_factor(previous_factors, week))
    )
    missing_weeks = array_except(
        sequence(array_min("weeks"), array_max("weeks")), "weeks"
    )
    store_factors = stores.select(
        "storeId",
        (sum_array(col("salesUnits")) / exposure).alias("size"),
        missing_weeks.alias("silent"),
    )
    missing_store_weeks = store_factors.withColumn(
        "weekIndex", explode("silent")
    ).where(col("weekIndex").isin(list(week_factors)))
    estimate = col("size") * _lookup_week_factor(week_factors, col("weekIndex"))
    return missing_store_weeks.select(
        "storeId", "weekIndex", estimate.alias("estimatedUnits")
    )


def missing_store_week_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit sales for the weeks in which a store reported no sales."""
    tables = Warehouse(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: impute_missing_weeks(tables.sales(), tables.calendar())
    )


def _update_week_factors(
    stores: DataFrame, week_factors: Mapping[int, float]
) -> dict[int, float]:
    """Fit store factors given the week factors, then refit the week factors. Each task returns one row per week."""

    def sum_per_week(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sums = pd.DataFrame({"units": [], "exposure": []})
        for batch in batches:
            store_weeks = batch.explode(["weeks", "units"]).astype(
                {"weeks": int, "units": float}
            )
            store_totals = (
                store_weeks.assign(factor=store_weeks["weeks"].map(week_factors))
                .groupby(level=0)
                .sum()
            )
            store_weeks["exposure"] = store_totals["units"] / store_totals["factor"]
            partial_sums = partial_sums.add(
                store_weeks.groupby("weeks").sum(), fill_value=0
            )
        yield partial_sums.rename_axis("week").reset_index()

    observed = stores.select("weeks", col("salesUnits").alias("units"))
    units, exposure = Counter(), Counter()
    for row in observed.mapInPandas(
        sum_per_week, "week int, units double, exposure double"
    ).collect():
        units[row.week] += row.units
        exposure[row.week] += row.exposure
    return {week: units[week] / exposure[week] for week in units}


def _lookup_week_factor(week_factors: Mapping[int, float], week: Column) -> Column:
    factor_map = from_json(lit(json.dumps(week_factors)), "map<string, double>")
    return coalesce(factor_map[week.cast("string")], lit(1.0))
