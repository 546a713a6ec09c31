"""Estimate intermittent demand rates with Croston's method (Croston, 1972)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from tillroll.analytics.product_weeks import aggregate_product_weeks
from tillroll.functions.measures import is_sale
from tillroll.sources.warehouse import Warehouse


def smooth_demand(weekly_sales: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Smooth each product's demand size and inter-demand interval separately, given its weeks with sales.

    Exponential smoothing is computed as a weighted sum: each week starts with weight `alpha` (1 for
    the first week), which decays by a factor of 1 - `alpha` for every later week with sales.
    """
    week = col("weekIndex")
    latest_first = Window.partitionBy("productId").orderBy(week.desc())
    with_intervals = weekly_sales.withColumns(
        {
            "interval": week - lead(week).over(latest_first),
            "laterWeeks": row_number().over(latest_first) - 1,
        }
    )
    weight = when(isnull("interval"), 1.0).otherwise(alpha) * F.pow(
        1 - alpha, "laterWeeks"
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value)

    demand = with_intervals.groupBy("productId").agg(
        count("*").cast("int").alias("sellingWeeks"),
        F.max(week).alias("lastWeek"),
        weighted_sum(col("salesUnits")).alias("demandSize"),
        weighted_sum(coalesce("interval", lit(1))).alias("demandInterval"),
    )
    return demand.withColumn("weeklyRate", col("demandSize") / col("demandInterval"))


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed weekly demand rate for each product, allowing for intermittent demand."""
    warehouse = Warehouse(spark, data_dir)
    return smooth_demand(
        aggregate_product_weeks(
            warehouse.sales().where(is_sale()), warehouse.calendar()
        )
    )
