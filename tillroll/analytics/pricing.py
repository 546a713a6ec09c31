"""Revenue impact of pricing: price-volume bridge and markdowns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tillroll.functions.measures import is_priced_sale, total
from tillroll.functions.periods import integer_divide
from tillroll.operators.calendar import (
    comparable_years,
    report_days_with_year,
    report_days,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import latest_per_key
from tillroll.operators.series import with_prior_year
from tillroll.operators.star_join import joined_totals, star_totals
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse

# Tolerance for the floating-point error left when effects cancel out.
AMOUNT_EPSILON = 1e-6


def compute_revenue_bridge(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose the year-over-year revenue change into four additive effects, per year and division."""
    dimensions = {"dateId": report_days_with_year(calendar), "productId": products}
    product_totals = joined_totals(
        sales.where(is_priced_sale()), dimensions, ["year", "division", "productId"]
    )
    prior_cols = {"netSales": "priorNetSales", "salesUnits": "priorUnits"}
    year_over_year = with_prior_year(
        product_totals, ["division", "productId"], "year", prior_cols
    )

    amount, units, prior_amount, prior_units = map(
        col, (*prior_cols, *prior_cols.values())
    )
    components = {
        "priorNetSales": prior_amount,
        "netSales": amount,
        "volumeEffect": (units - prior_units) * prior_amount / prior_units,
        "priceEffect": amount - units * prior_amount / prior_units,
        "newEffect": when(prior_amount.isNull(), amount),
        "lostEffect": when(amount.isNull(), -prior_amount),
    }
    agg_exprs = (
        _zero_if_negligible(total(expr)).alias(name)
        for name, expr in components.items()
    )
    bridge = year_over_year.groupBy("year", "division").agg(*agg_exprs)
    return lookup_join(bridge, comparable_years(calendar), "year", "left_semi")


def compute_regular_prices(priced_sales: DataFrame) -> DataFrame:
    """Return each product's most frequent `price` as `regularPrice`, breaking ties by the highest price."""
    price_counts = priced_sales.groupBy("productId", "price").count()
    modal_prices = latest_per_key(price_counts, ["productId"], ["count", "price"])
    return modal_prices.select("productId", col("price").alias("regularPrice"))


def compute_markdowns(star: Star) -> DataFrame:
    """Sum the units sold below the regular price and the markdown amount, per year, channel and division."""
    cents = floor(col("netSales") * 100 + 0.5)
    priced_sales = star.sales.where(is_priced_sale()).withColumn(
        "price", integer_divide(cents, col("salesUnits"))
    )
    # Add the regular price to the product dimension, so sales are joined on productId once instead of twice.
    priced_star = replace(
        star,
        sales=priced_sales,
        products=lookup_join(
            star.products, compute_regular_prices(priced_sales), "productId"
        ),
    )
    group_cols = ["year", "channel", "division"]
    units_by_price = star_totals(
        priced_star,
        report_days(star.calendar),
        [*group_cols, "regularPrice", "price"],
        ["salesUnits"],
    )

    units = col("salesUnits")
    discount = col("regularPrice") - col("price")
    return units_by_price.groupBy(*group_cols).agg(
        total(units).alias("salesUnits"),
        total(units, discount > 0).alias("markdownUnits"),
        (total(discount.cast("double") * units, discount > 0) / 100).alias(
            "markdownAmount"
        ),
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each division's yearly change in revenue into volume, price, new products and lost products."""
    warehouse = Warehouse(spark, data_dir)
    return compute_revenue_bridge(
        warehouse.sales(), warehouse.calendar(), warehouse.products()
    )


def markdown_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's regular price and measure how much was sold below it."""
    return compute_markdowns(Warehouse(spark, data_dir).star())


def _zero_if_negligible(amount: Column) -> Column:
    return when(F.abs(amount) > AMOUNT_EPSILON, amount).otherwise(0.0)
