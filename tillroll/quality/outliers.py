"""Per-product outlier detection for unit prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillroll.functions.measures import is_priced_sale, unit_price
from tillroll.functions.periods import integer_divide
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered import group_sum, with_window_columns, running_sum
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.layouts import SALE_COLUMNS
from tillroll.sources.warehouse import Warehouse


def compute_price_stats(priced_sales: DataFrame) -> DataFrame:
    """Return each product's `sales` count, `lowest` and `highest` unit price, and exact `medianPrice`.

    The median is computed from cumulative counts of distinct prices, so no task holds all of a product's sales.
    """
    price, count, cumulative_count, total_count = map(
        col, ("unitPrice", "count", "upTo", "sales")
    )
    price_counts = materialize_if_large(
        priced_sales.groupBy("productId", "unitPrice").count()
    )
    ranked = with_window_columns(
        price_counts,
        ["productId"],
        ["unitPrice"],
        upTo=running_sum(count),
        sales=group_sum(count),
    )

    def price_at_rank(rank: Column) -> Column:
        return F.min(when(cumulative_count >= rank, price))

    median = (
        price_at_rank(integer_divide(total_count + 1, 2)) / 2
        + price_at_rank(integer_divide(total_count, 2) + 1) / 2
    )
    return ranked.groupBy("productId").agg(
        F.sum(count).alias("sales"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        median.alias("medianPrice"),
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 10, min_sales: int = 5
) -> DataFrame:
    """Return sales priced over `factor` times above or below the median of a product with at least `min_sales` sales."""
    valid_sales = sales.where(is_priced_sale() & isnotnull("productId"))
    priced_sales = valid_sales.select(*SALE_COLUMNS, unit_price().alias("unitPrice"))

    def is_outlier(price_col: str) -> Column:
        return (col(price_col) > col("medianPrice") * factor) | (
            col(price_col) < col("medianPrice") / factor
        )

    # Few products have any outlier, and only those are joined back to the sales.
    outlier_products = compute_price_stats(priced_sales).where(
        (col("sales") >= min_sales) & (is_outlier("lowest") | is_outlier("highest"))
    )
    with_median = lookup_join(
        priced_sales, outlier_products.select("productId", "medianPrice"), "productId"
    )
    return with_median.where(is_outlier("unitPrice")).select(
        *priced_sales.columns, "medianPrice"
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose unit price is far from the product's median, such as amounts entered in cents."""
    return find_price_outliers(Warehouse(spark, data_dir).sales())
