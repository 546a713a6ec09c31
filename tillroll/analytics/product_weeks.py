"""Weekly sales time series per product.

Sales are pre-aggregated by product and week. This limits even the best-selling product to one row
per calendar week, so a product's entire series can safely be processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    transform,
)

from tillroll.functions.measures import MEASURES, is_sale, totals
from tillroll.functions.periods import WEEKS_PER_SEASON
from tillroll.operators.calendar import days_with_week_index
from tillroll.operators.series import fill_periods
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse


def aggregate_product_weeks(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum net sales and units by `productId` and `weekIndex`, omitting weeks with no rows for the product."""
    dated_sales = join_days(
        sales.where(isnotnull("productId")), days_with_week_index(calendar)
    )
    return dated_sales.groupBy("productId", "weekIndex").agg(*totals(*MEASURES))


def group_by_cohort_age(weekly_sales: DataFrame) -> DataFrame:
    """Aggregate weekly product sales by launch week (the product's first week) and weeks since launch."""
    with_launch_week = weekly_sales.withColumn(
        "launchWeek", F.min("weekIndex").over(Window.partitionBy("productId"))
    )
    cohort_totals = with_launch_week.groupBy(
        "launchWeek", (col("weekIndex") - col("launchWeek")).alias("ageWeeks")
    ).agg(count("*").alias("activeProducts"), *totals(*MEASURES))
    # Every product sells in its launch week, so the cohort size equals its maximum active product count.
    cohort_size = F.max("activeProducts").over(Window.partitionBy("launchWeek"))
    return cohort_totals.select(
        "launchWeek",
        "ageWeeks",
        cohort_size.alias("cohortProducts"),
        "activeProducts",
        *MEASURES,
    )


def find_outlier_weeks(weekly_sales: DataFrame, threshold: int = 5) -> DataFrame:
    """Return weeks whose units deviate from the median of the previous 13 weeks by more than `threshold` MADs.

    The MAD (`spread`) is the median absolute deviation of those weeks, floored at 1 for the comparison.
    """
    units = col("salesUnits")
    median = col("medianUnits")
    product_window = Window.partitionBy("productId")
    # Most products sell too little for any two weeks to differ by more than the threshold; drop them before densifying.
    units_range = greatest(F.max(units).over(product_window), lit(0)) - least(
        F.min(units).over(product_window), lit(0)
    )
    candidates = weekly_sales.withColumn("swing", units_range).where(
        col("swing") > threshold
    )
    dense_series = fill_periods(candidates, ["productId"], "weekIndex", ["salesUnits"])

    lookback_window = product_window.orderBy("weekIndex").rowsBetween(
        -WEEKS_PER_SEASON, -1
    )
    deviation = F.abs(units - median)
    return (
        dense_series.withColumn("quarter", collect_list(units).over(lookback_window))
        .where(size("quarter") == WEEKS_PER_SEASON)
        .withColumn("medianUnits", _median(col("quarter")))
        .where(deviation > threshold)
        .withColumn(
            "spread",
            _median(
                transform("quarter", lambda prior_units: F.abs(prior_units - median))
            ),
        )
        .where(deviation > threshold * col("spread"))
        .select("productId", "weekIndex", units, median, "spread")
    )


def densify_product_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series for each product, from its first week to its last."""
    warehouse = Warehouse(spark, data_dir)
    return fill_periods(
        aggregate_product_weeks(warehouse.sales(), warehouse.calendar()),
        ["productId"],
        "weekIndex",
        MEASURES,
    )


def launch_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into cohorts by first selling week and track each cohort's sales over time."""
    warehouse = Warehouse(spark, data_dir)
    return group_by_cohort_age(
        aggregate_product_weeks(
            warehouse.sales().where(is_sale()), warehouse.calendar()
        )
    )


def weekly_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a product's unit sales are outliers relative to the preceding quarter."""
    warehouse = Warehouse(spark, data_dir)
    return find_outlier_weeks(
        aggregate_product_weeks(warehouse.sales(), warehouse.calendar())
    )


def _median(season_values: Column) -> Column:
    return get(sort_array(season_values), WEEKS_PER_SEASON // 2)
