"""Suggested corrections for source system owners: malformed ids, inconsistent spellings and invalid calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, ltrim, trim

from tillroll.functions.keys import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillroll.functions.measures import totals
from tillroll.functions.text import normalize_text, empty_to_null
from tillroll.operators.calendar import find_invalid_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import top_n_per_group
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.layouts import PRODUCTS, SALES
from tillroll.sources.warehouse import Warehouse


def find_malformed_product_ids(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return unknown product ids that match exactly one known id, ignoring surrounding spaces and leading zeros."""
    known_ids = products.select("productId").distinct()
    sales_by_product = sales.groupBy("productId").agg(
        count("*").alias("salesRows"), *totals("netSales")
    )
    unmatched = sales_by_product.join(
        known_ids, "productId", "left_anti"
    ).withColumnRenamed("productId", "writtenId")
    candidates = known_ids.groupBy(_normalize_id("productId")).agg(
        F.min("productId").alias("productId"), count("*").alias("ids")
    )
    normalized = materialize_if_large(unmatched.select("*", _normalize_id("writtenId")))
    repaired = lookup_join(normalized, candidates.where(col("ids") == 1), "stem")
    return repaired.select("writtenId", "productId", "salesRows", "netSales")


def find_inconsistent_spellings(
    dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return values that differ only in case or surrounding spaces from the most frequent variant, `usualSpelling`."""
    unpivoted = dimension.unpivot([], list(attributes), "attribute", "spelling")
    spelling_counts = unpivoted.groupBy("attribute", "spelling").agg(
        count("*").alias("dimensionRows")
    )
    spellings = materialize_if_large(
        spelling_counts.withColumn("meaning", normalize_text("spelling"))
    )
    group_cols = ["attribute", "meaning"]
    most_frequent = top_n_per_group(
        spellings, group_cols, [desc("dimensionRows"), "spelling"], 1, "rank"
    )
    joined = lookup_join(
        spellings,
        most_frequent.select(*group_cols, col("spelling").alias("usualSpelling")),
        group_cols,
    )
    inconsistent = joined.where(col("spelling") != col("usualSpelling"))
    return inconsistent.select(
        "attribute", "spelling", "usualSpelling", "dimensionRows"
    )


def invalid_day_impact(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each invalid calendar day with totals of the sales that the reports drop or misattribute as a result."""
    sales_by_day = sales.groupBy("dateId").agg(
        count("*").alias("salesRows"), *totals("netSales")
    )
    return (
        find_invalid_days(calendar)
        .drop("dayOfMonth")
        .join(sales_by_day, "dateId", "left")
        .fillna(0, ["salesRows", "netSales"])
    )


def product_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported product ids with missing leading zeros or extra spaces, and the sales a fix would recover."""
    warehouse = Warehouse(spark, data_dir)
    return find_malformed_product_ids(
        SALES.typed(warehouse.raw_sales()), PRODUCTS.typed(warehouse.raw_products())
    )


def attribute_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and product attribute spellings that split report rows, each with its most frequent variant."""
    warehouse = Warehouse(spark, data_dir)
    store_repairs = find_inconsistent_spellings(warehouse.stores(), STORE_ATTRIBUTES)
    return store_repairs.unionByName(
        find_inconsistent_spellings(warehouse.products(), PRODUCT_ATTRIBUTES)
    )


def calendar_day_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days without a valid year or week, with values inferred from neighbouring days and the affected sales."""
    warehouse = Warehouse(spark, data_dir)
    return invalid_day_impact(warehouse.sales(), warehouse.calendar())


def _normalize_id(id_col: str) -> Column:
    """Strip surrounding spaces and leading zeros from an id, as a spreadsheet would. Empty results become null."""
    return empty_to_null(ltrim(trim(id_col), lit("0"))).alias("stem")
