"""Compute return rates and match returns to their most likely original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide, when

from tillroll.functions.keys import REPORT_GROUP_COLUMNS
from tillroll.functions.measures import is_return, is_sale
from tillroll.operators.calendar import report_days
from tillroll.operators.ordered import last_non_null, with_window_columns
from tillroll.operators.star_join import star_totals
from tillroll.sources.layouts import SALE_COLUMNS
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse

STORE_PRODUCT_KEY = ("storeId", "productId")


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return to the latest sale for the same store and product on or before its date, if any.

    This as-of match avoids a self-join: each day's sales are sorted before its returns, and the
    latest sale is forward-filled. Amounts are shuffled only for returns.
    """
    has_keys = (
        isnotnull("saleId")
        & isnotnull("storeId")
        & isnotnull("productId")
        & isnotnull("dateId")
    )
    eligible_rows = sales.where(is_return() | (is_sale() & has_keys)).select(
        *SALE_COLUMNS
    )
    timeline = eligible_rows.withColumn("netSales", when(is_return(), col("netSales")))
    matched = with_window_columns(
        timeline,
        STORE_PRODUCT_KEY,
        ["dateId", is_return(), "saleId"],
        fold=_deduplicate_daily_sales,
        matchedSaleId=last_non_null(when(is_sale(), col("saleId"))),
        matchedDateId=last_non_null(when(is_sale(), col("dateId"))),
    )
    return matched.where(is_return())


def split_gross_and_returns(star: Star) -> DataFrame:
    """Split each report group's net measures into gross sales and returns, both expressed as positive values."""
    amount = col("netSales")
    units = col("salesUnits").cast("bigint")
    measures = {
        "grossSales": when(is_sale(), amount),
        "refunds": when(is_return(), -amount),
        "soldUnits": when(is_sale(), units),
        "returnedUnits": when(is_return(), -units),
    }
    enriched_star = star.with_sales(star.sales.withColumns(measures))
    group_totals = star_totals(
        enriched_star, report_days(star.calendar), REPORT_GROUP_COLUMNS, list(measures)
    ).fillna(0, list(measures))
    return group_totals.withColumn(
        "returnRate", try_divide("returnedUnits", "soldUnits")
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the most recent sale of the same product in the same store."""
    return match_returns(Warehouse(spark, data_dir).sales())


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refunds, returned units and the unit return rate for each row of the yearly report."""
    return split_gross_and_returns(Warehouse(spark, data_dir).star())


def _deduplicate_daily_sales(timeline: DataFrame) -> DataFrame:
    """Keep all returns and only the highest `saleId` per store, product and day, since no other sale can match."""
    daily_groups = timeline.where(is_sale()).groupBy(*STORE_PRODUCT_KEY, "dateId")
    latest_sales = daily_groups.agg(
        F.max("saleId").alias("saleId"), lit(1).alias("salesUnits")
    )
    return timeline.where(is_return()).unionByName(
        latest_sales, allowMissingColumns=True
    )
