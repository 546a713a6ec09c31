"""Timeliness checks for late-arriving or missing store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, when

from tillroll.functions.measures import total, totals
from tillroll.functions.periods import utc_epoch_day
from tillroll.operators.calendar import epoch_days, numbered_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse


def find_activity_gaps(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return gaps of at least `min_days` without sales rows between two active days of a known store."""
    days = numbered_days(calendar)
    active_days = join_days(sales, days).select("storeId", "dayNumber").distinct()
    known_store_days = lookup_join(
        active_days, stores.select("storeId").distinct(), "storeId", "left_semi"
    )

    day = col("dayNumber")
    next_active_day = lead(day).over(Window.partitionBy("storeId").orderBy(day))
    gaps = known_store_days.select(
        "storeId", (day + 1).alias("first"), (next_active_day - 1).alias("last")
    )
    gaps = gaps.withColumn("silentDays", col("last") - col("first") + 1).where(
        col("silentDays") >= min_days
    )
    for bound in ("first", "last"):
        gaps = lookup_join(
            gaps,
            days.select(day.alias(bound), col("dateId").alias(f"{bound}DateId")),
            bound,
        )
    return gaps.select("storeId", "firstDateId", "lastDateId", "silentDays")


def compute_load_lag_stats(
    sales: DataFrame, calendar: DataFrame, expected_lag_days: int = 1
) -> DataFrame:
    """Return late-arriving sales totals and the p99 and maximum load lag per store and year.

    The percentile is exact. It is computed from row counts per day of lag, which avoids sorting each store's sales.
    """
    dated_sales = join_days(sales.dropna(subset="storeId"), epoch_days(calendar))
    with_lag = dated_sales.withColumn(
        "lag", utc_epoch_day("loadedAt") - col("epochDay")
    )
    lag_counts = with_lag.groupBy("storeId", "year", "lag").agg(
        count("*").alias("rows"), *totals("netSales")
    )

    store_year_window = Window.partitionBy("storeId", "year")
    reaches_p99 = (
        F.sum("rows").over(store_year_window.orderBy("lag")) * 100
        >= F.sum("rows").over(store_year_window) * 99
    )
    is_late = col("lag") > expected_lag_days
    return (
        lag_counts.withColumn("covers99", reaches_p99)
        .groupBy("storeId", "year")
        .agg(
            total("rows").alias("salesRows"),
            total("rows", is_late).alias("lateRows"),
            total("netSales", is_late).alias("lateNetSales"),
            F.min(when(col("covers99"), col("lag"))).alias("p99LagDays"),
            F.max("lag").alias("maxLagDays"),
        )
    )


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of a week or more in which an active store reported no sales."""
    warehouse = Warehouse(spark, data_dir)
    return find_activity_gaps(
        warehouse.sales(), warehouse.calendar(), warehouse.stores()
    )


def late_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's load lag to help decide when a report can be considered final."""
    warehouse = Warehouse(spark, data_dir)
    return compute_load_lag_stats(warehouse.sales(), warehouse.calendar())
