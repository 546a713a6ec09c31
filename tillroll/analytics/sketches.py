"""Approximate aggregations using mergeable, bounded-size sketches.

The product counts shuffle only sketches. The quantiles need each sale's division first, so they
shuffle the sales when the products table is too large to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from tillroll.functions.measures import sum_columns
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.star_join import join_dimensions, join_days
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder, write_table

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# An estimate's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# Per-task frequent-items sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def build_product_sketches(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute the exact `salesRows` count and an HLL `sketch` of products sold per year, channel and week."""
    dated_sales = join_days(sales.where(isnotnull("productId")), report_days(calendar))
    enriched_sales = lookup_join(
        dated_sales,
        stores.groupBy("storeId", "channel").agg(count("*").alias("salesRows")),
        "storeId",
    )
    sketch = hll_sketch_agg(xxhash64("productId"), REGISTER_BITS)
    return enriched_sales.groupBy("year", "channel", "weekTag").agg(
        *sum_columns("salesRows"), sketch.alias("sketch")
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per week and per year (week tag 'ALL') using only the sketches."""
    yearly_sketches = sketches.groupBy("year", "channel").agg(
        *sum_columns("salesRows"), hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = sketches.unionByName(
        yearly_sketches.withColumn("weekTag", lit("ALL"))
    )
    return all_sketches.withColumn(
        "approxProducts", hll_sketch_estimate("sketch")
    ).drop("sketch")


def estimate_amount_quantiles(star: Star) -> DataFrame:
    """Estimate the median and upper percentiles of positive amounts per year, channel and division."""
    group_columns = ["year", "channel", "division"]
    enriched_sales = join_dimensions(
        star.where(col("netSales") > 0), report_days(star.calendar), group_columns
    )
    estimates = percentile_approx(
        "netSales", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return enriched_sales.groupBy(*group_columns).agg(
        count("*").alias("salesRows"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_frequent_products(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find, in one pass, every product with at least `min_share` of the rows and none below half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the rows. It is sized
    to keep the error within `min_share` / 8, and the threshold is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(3.5 * 8 / min_share)
    sales_with_group = sales.where(isnotnull("productId")).withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    )
    sketches = sales_with_group.groupBy("group").agg(
        expr(f"approx_top_k_accumulate(productId, {num_counters})").alias("sketch"),
        count("*").alias("totalRows"),
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches to combine.
    summary = sketches.groupBy(lit(True)).agg(
        top_items.alias("top"), *sum_columns("totalRows")
    )
    products = summary.select(
        inline("top").alias("productId", "approxRows"), "totalRows"
    )
    return products.where(col("approxRows") >= 0.75 * min_share * col("totalRows"))


def approx_distinct_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches of the products sold per channel and week, and estimate weekly and yearly distinct counts."""
    tables = Warehouse(spark, data_dir)
    sketches = build_product_sketches(
        tables.sales(), tables.calendar(), tables.stores()
    )
    return estimate_distinct_products(
        write_table(sketches, output or new_folder(spark, "sketches"))
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per year, channel and division."""
    return estimate_amount_quantiles(Warehouse(spark, data_dir).star())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products in the sales rows without counting every product."""
    return estimate_frequent_products(Warehouse(spark, data_dir).sales())
