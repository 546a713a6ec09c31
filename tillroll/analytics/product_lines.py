"""Sales aggregated by product line: the products linked by a chain of replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tillroll.functions.measures import totals
from tillroll.operators.chains import resolve_chains
from tillroll.operators.latest import latest_per_key
from tillroll.operators.ordered import group_sum, with_window_columns
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.layouts import CHANGE_ORDER
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize_and_clean_up


def aggregate_product_lines(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each sold product with its final successor, its net sales and its product line's total net sales."""
    latest_changes = latest_per_key(
        changes.select("productId", "replacedBy", *CHANGE_ORDER),
        ["productId"],
        CHANGE_ORDER,
    )
    edges = (
        latest_changes.where(isnotnull("replacedBy"))
        .select("productId", "replacedBy")
        .toDF("node", "next")
    )
    final_successors = resolve_chains(edges).withColumnRenamed("node", "productId")

    product_totals = (
        sales.where(isnotnull("productId"))
        .groupBy("productId")
        .agg(*totals("netSales"))
    )
    resolved_products = product_totals.join(
        final_successors, "productId", "left"
    ).select(
        "productId",
        coalesce("end", "productId").alias("finalProductId"),
        coalesce("reachesLoop", lit(False)).alias("reachesLoop"),
        "netSales",
    )
    line_total = group_sum(col("netSales"))
    return with_window_columns(
        materialize_if_large(resolved_products),
        ["finalProductId"],
        ["productId"],
        lineNetSales=line_total,
    )


def product_successor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replacement chains to their final successor and sum sales per product line."""
    warehouse = Warehouse(spark, data_dir)
    return materialize_and_clean_up(
        spark,
        lambda: aggregate_product_lines(warehouse.sales(), warehouse.product_changes()),
    )
