"""Product and store rankings. Amounts are rounded to cents before comparison, so that equal sums tie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, when, zeroifnull

from tillroll.functions.keys import REPORT_GROUP_COLUMNS
from tillroll.functions.measures import MEASURES, total
from tillroll.operators.calendar import report_days_with_year, report_days
from tillroll.operators.latest import top_n_per_group
from tillroll.operators.ordered import (
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)
from tillroll.operators.sizing import materialize_if_large
from tillroll.operators.star_join import join_days, star_totals, join_channels
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse


def rank_best_sellers(star: Star, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by net sales in each report group."""
    product_totals = star_totals(
        star, report_days(star.calendar), [*REPORT_GROUP_COLUMNS, "productId"]
    ).fillna(0, MEASURES)
    rounded_totals = product_totals.withColumn("netSales", F.round("netSales", 2))
    top_products = top_n_per_group(
        rounded_totals,
        REPORT_GROUP_COLUMNS,
        [desc("netSales"), "productId"],
        top_n,
        "position",
    )
    return top_products.select(
        *REPORT_GROUP_COLUMNS, "position", "productId", *MEASURES
    )


def assign_abc_classes(
    sales: DataFrame, calendar: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by descending yearly revenue: A until the cumulative share reaches `a_percent`, B until `b_percent`."""
    dated_sales = join_days(
        sales.dropna(subset="productId"), report_days_with_year(calendar)
    )
    revenue = dated_sales.groupBy("year", "productId").agg(
        F.round(F.sum("netSales"), 2).alias("netSales")
    )
    # Decimals keep the running total exact, so products on a class boundary are classified correctly.
    # Amounts that overflow the decimal type are summed separately as doubles.
    amount = col("netSales")
    decimal_amount = amount.try_cast("decimal(24, 2)")
    exact_amount = zeroifnull(decimal_amount)
    overflow_amount = when(decimal_amount.isNull(), amount).otherwise(0.0)
    ranked = with_window_columns(
        materialize_if_large(revenue.where(amount > 0)),
        ["year"],
        [-amount, "productId"],
        position=row_number(),
        centsSoFar=running_sum(exact_amount),
        allCents=group_sum(exact_amount),
        beyondSoFar=running_sum(overflow_amount),
        allBeyond=group_sum(overflow_amount),
    )

    def is_preceding_share_below(percent: int) -> Column:
        exact_diff = (col("centsSoFar") - exact_amount) * 100 - col(
            "allCents"
        ) * percent
        return (
            exact_diff.cast("double")
            + (
                (col("beyondSoFar") - overflow_amount) * 100
                - col("allBeyond") * percent
            )
            < 0
        )

    cumulative_share = (col("centsSoFar") + col("beyondSoFar")) / (
        col("allCents") + col("allBeyond")
    )
    abc_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    classified = ranked.withColumns(
        {"cumulativeShare": cumulative_share, "abcClass": abc_class}
    )
    return classified.select(
        "year", "productId", "netSales", "position", "cumulativeShare", "abcClass"
    )


def rank_stores(sales: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores by net sales within each channel and year (`place`), with the prior year's rank (`priorPlace`)."""
    dated_sales = join_days(sales, report_days_with_year(calendar))
    store_totals = dated_sales.groupBy("year", "storeId").agg(
        F.round(total("netSales"), 2).alias("netSales")
    )
    with_channel = join_channels(store_totals, stores)
    rank_window = Window.partitionBy("year", "channel").orderBy(desc("netSales"))
    prior_year_window = (
        Window.partitionBy("channel", "storeId").orderBy("year").rangeBetween(-1, -1)
    )
    ranked = with_channel.select(
        "year",
        "channel",
        "storeId",
        "netSales",
        rank().over(rank_window).alias("place"),
    )
    return ranked.withColumn("priorPlace", F.max("place").over(prior_year_window))


def top_products_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each report group."""
    return rank_best_sellers(Warehouse(spark, data_dir).star())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by yearly revenue and classify them as A, B or C by cumulative share."""
    warehouse = Warehouse(spark, data_dir)
    return assign_abc_classes(warehouse.sales(), warehouse.calendar())


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within their channel for each year, including the prior year's rank."""
    warehouse = Warehouse(spark, data_dir)
    return rank_stores(warehouse.sales(), warehouse.calendar(), warehouse.stores())
