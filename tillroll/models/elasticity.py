"""Estimate the price elasticity of units per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log, regr_sxx, regr_sxy, when

from tillroll.functions.measures import is_priced_sale, sum_columns, unit_price
from tillroll.operators.joins import lookup_join
from tillroll.sources.warehouse import Warehouse

# Below this variation in log price, the slope would only fit rounding noise.
MIN_VARIATION = 1e-6


def estimate_category_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log units on log price per category, with product fixed effects.

    A single pass computes each product's centred sums of squares and cross-products. These are
    additive across products, so the means never have to be joined back to the sales.
    """
    log_price = log(unit_price())
    log_units = log("salesUnits")
    moments = (
        sales.where(is_priced_sale())
        .groupBy("productId")
        .agg(
            count("*").alias("salesRows"),
            regr_sxx(log_units, log_price).alias("variation"),
            regr_sxy(log_units, log_price).alias("covariation"),
        )
    )
    slope = when(
        F.sum("variation") >= MIN_VARIATION, F.sum("covariation") / F.sum("variation")
    )
    return (
        lookup_join(
            products.select("productId", "category").distinct(), moments, "productId"
        )
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            *sum_columns("salesRows"),
            F.round(slope, 8).alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category from within-product price variation."""
    tables = Warehouse(spark, data_dir)
    return estimate_category_elasticities(tables.sales(), tables.products())
