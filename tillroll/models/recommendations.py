"""Recommend products that a store has never sold.

A store's affinity for a category is its lift: the category's share of the store's units relative
to its share across all stores. A product's score is its popularity times that affinity, which
estimates the product's expected share of the store's units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.measures import is_sale, totals
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import top_n_per_group
from tillroll.operators.ordered import group_sum, with_window_columns, row_number
from tillroll.operators.sizing import materialize_if_large
from tillroll.reports.yearly import cleanse_dimension
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, materialize_and_clean_up

# Smoothing prior: each store gets this many units of average affinity, so a few sales carry little weight.
PRIOR_UNITS = 100

# Each product is ranked in two groups (the `shelf` column): its category and the whole catalogue.
# Categories are upper-cased, so these sentinel values cannot collide with them.
CATALOGUE = "catalogue"
NO_CATEGORY = "no category"


def recommend_products(
    sales: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return, for each known store, the exact `top_n` known products by `score` that it has never sold.

    This avoids a cross join of stores and products. All stores rank the products within a group
    identically, so only a store's highest-ranked unsold products in each group are candidates.
    The catalogue group covers all categories in which the store has no sales.
    """
    return materialize_and_clean_up(
        sales.sparkSession,
        lambda: _select_top_recommendations(sales, stores, products, top_n),
    )


def store_assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each store ten products it has never sold, using category affinities learned from units sold."""
    warehouse = Warehouse(spark, data_dir)
    return recommend_products(
        warehouse.sales(), warehouse.stores(), warehouse.products()
    )


def _select_top_recommendations(
    sales: DataFrame, stores: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    # Each product or rank has at most one row per known store, so none of these joins can have a hot key.
    store_ids = stores.where(isnotnull("storeId")).select("storeId").distinct()
    known_store_sales = lookup_join(
        sales.where(is_sale()), stores.select("storeId"), "storeId", "left_semi"
    )
    units_sold = materialize_if_large(
        known_store_sales.groupBy("storeId", "productId").agg(
            F.sum("salesUnits").alias("units")
        )
    )
    observation = Observation()
    rankings = materialize(
        _rank_products_in_groups(units_sold, products).observe(
            observation, F.max("shelfUnits").alias("units")
        )
    )
    sold_ranks = units_sold.join(
        rankings.select("productId", "shelf", "place", "shelfUnits"), "productId"
    )
    summary = _find_unsold_ranks(
        sold_ranks, store_ids.withColumn("shelf", lit(CATALOGUE)), top_n
    )

    # Union each store's group totals with its candidates, so that two windows can propagate the totals to them.
    unsold_ranks = summary.select(
        "storeId", "shelf", explode("freePlaces").alias("place")
    )
    candidates = unsold_ranks.join(rankings, ["shelf", "place"]).select(
        "storeId", "category", "productId", "productUnits"
    )
    group_totals = summary.select(
        "storeId", col("shelf").alias("category"), "units", "shelfUnits"
    )
    catalogue_units = when(col("category") == CATALOGUE, col("units"))
    combined = (
        candidates.unionByName(group_totals, allowMissingColumns=True)
        .repartition("storeId")
        .distinct()
    )
    combined = combined.withColumn(
        "storeUnits", F.max(catalogue_units).over(Window.partitionBy("storeId"))
    )
    store_share = F.max(try_divide("units", "shelfUnits")).over(
        Window.partitionBy("storeId", "category")
    )
    candidates = combined.withColumn("ownShare", zeroifnull(store_share)).where(
        isnotnull("productId")
    )

    total_units = observation.get.get("units") or 0
    affinity = (col("ownShare") * total_units + PRIOR_UNITS) / (
        col("storeUnits") + PRIOR_UNITS
    )
    scored = candidates.withColumn(
        "score", affinity * col("productUnits") / max(total_units, 1)
    )
    recommendations = top_n_per_group(
        scored, ["storeId"], [desc("score"), "productId"], top_n, "position"
    )
    return recommendations.select("storeId", "position", "productId", "score")


def _rank_products_in_groups(units_sold: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by `productUnits` per category and overall, adding rank `place` and group total `shelfUnits`."""
    product_dim = cleanse_dimension(products, "productId", ["category"]).fillna(
        {"category": NO_CATEGORY}
    )
    popularity = product_dim.join(
        units_sold.groupBy("productId").agg(F.sum("units").alias("productUnits")),
        "productId",
        "left",
    )
    popularity = materialize_if_large(popularity.fillna({"productUnits": 0}))
    units = col("productUnits")
    exploded = popularity.withColumn(
        "shelf", explode(array("category", lit(CATALOGUE)))
    )
    return with_window_columns(
        exploded,
        ["shelf"],
        [-units, "productId"],
        place=row_number(),
        shelfUnits=group_sum(units),
    )


def _find_unsold_ranks(
    sold_ranks: DataFrame, default_groups: DataFrame, top_n: int
) -> DataFrame:
    """Return, per store and group, the `units` sold and the first `top_n` ranks whose product the store has not sold.

    The n-th unsold rank is n plus the number of sold ranks preceded by fewer than n unsold ranks.
    """
    group_keys = ["storeId", "shelf"]
    numbered = with_window_columns(
        materialize_if_large(sold_ranks.drop("productId")),
        group_keys,
        ["place"],
        taken=row_number(),
    )
    unsold_before = col("place") - col("taken")
    unsold_ranks = array(
        *(n + count_if(unsold_before < n) for n in range(1, top_n + 1))
    )
    grouped = numbered.unionByName(default_groups, allowMissingColumns=True).groupBy(
        *group_keys
    )
    return grouped.agg(
        *totals("units"),
        F.max("shelfUnits").alias("shelfUnits"),
        unsold_ranks.alias("freePlaces"),
    )
