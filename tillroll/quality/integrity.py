"""Referential integrity and uniqueness checks: how unknown, duplicate and colliding keys affect the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from tillroll.functions.keys import KEY_ATTRIBUTES, REPORT_HEADER_COLUMNS, unique_key
from tillroll.functions.measures import COUNT_AND_MEASURES, total, totals
from tillroll.functions.periods import WEEKS_PER_YEAR
from tillroll.operators.joins import (
    flag_unmatched,
    lookup_join,
    prefilter_by_keys,
    flag_bloom_matches,
)
from tillroll.operators.sizing import fits_broadcast, materialize_if_large
from tillroll.operators.star_join import joined_totals
from tillroll.reports.yearly import yearly_totals
from tillroll.sources.layouts import SALE_COLUMNS
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, materialize_and_clean_up

# Maps each flag column added by `flag_unknown_keys` to its rejection reason.
UNKNOWN_KEYS = {
    "unknownDate": "unknown_date",
    "unknownStore": "unknown_store",
    "unknownProduct": "unknown_product",
}
JOIN_OUTCOMES = (
    "unknown_date",
    "bad_week",
    "unknown_store",
    "unknown_product",
    "reported",
)


class SalesLostError(ValueError):
    """Raised when a report would drop more than the allowed fraction of sales rows."""


def flag_unknown_keys(star: Star) -> DataFrame:
    """Add the `unknownDate`, `unknownStore` and `unknownProduct` flags, keeping one row per sale."""
    # Join products first: that join is the most likely to shuffle, and this keeps the other flags out of the shuffle.
    flagged = flag_unmatched(star.sales, star.products, "productId", "unknownProduct")
    flagged = flag_unmatched(flagged, star.calendar, "dateId", "unknownDate")
    return flag_unmatched(flagged, star.stores, "storeId", "unknownStore")


def find_orphan_sales(star: Star) -> DataFrame:
    """Return the sales with at least one foreign key that is missing from its dimension.

    If the product dimension is too large to broadcast, it is anti-joined with the distinct sold ids first. A Bloom
    filter of the few unknown ids then selects candidate sales during the scan, so no other sales are shuffled.
    """
    flagged = flag_unmatched(
        star.sales.select(*SALE_COLUMNS), star.calendar, "dateId", "unknownDate"
    )
    flagged = flag_unmatched(flagged, star.stores, "storeId", "unknownStore")
    if not fits_broadcast(star.products.select("productId")):
        unknown_ids = (
            star.sales.select("productId")
            .distinct()
            .join(star.products, "productId", "left_anti")
        )
        flagged = materialize(
            flag_bloom_matches(flagged, unknown_ids, "productId", "suspect").where(
                "suspect or unknownDate or unknownStore"
            )
        )
    flagged = flag_unmatched(flagged, star.products, "productId", "unknownProduct")
    return flagged.where(" or ".join(UNKNOWN_KEYS)).select(*SALE_COLUMNS, *UNKNOWN_KEYS)


def find_duplicate_keys(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return each duplicate dimension key with its sales row count and the extra revenue from join fan-out."""
    variant_counts = dimension.dropna(subset=key).groupBy(*dimension.columns).count()
    key_counts = variant_counts.groupBy(key).agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )
    duplicates = materialize_if_large(key_counts.where(col("copies") > 1))
    sales_by_key = (
        prefilter_by_keys(sales, duplicates, key)
        .groupBy(key)
        .agg(count("*").alias("salesRows"), *totals("netSales"))
    )
    extra_net_sales = col("netSales") * (col("copies") - 1)
    joined = duplicates.join(sales_by_key, key, "left").fillna(
        0, ["salesRows", "netSales"]
    )
    return joined.select(
        key, "copies", "variants", "salesRows", extra_net_sales.alias("extraNetSales")
    )


def reconcile_losses(star: Star) -> DataFrame:
    """Return row counts, amounts and units per report join outcome, plus the fan-out from duplicate keys."""
    in_report = col("weekNumber").between(1, WEEKS_PER_YEAR).eqNullSafe(True)
    dimensions = {
        "dateId": star.calendar.withColumn("inReport", in_report),
        "storeId": star.stores.groupBy("storeId").agg(count("*").alias("stores")),
        "productId": star.products.groupBy("productId").agg(
            count("*").alias("products")
        ),
    }
    sales_with_count = star.sales.withColumn("salesRows", lit(1))
    match_totals = joined_totals(
        sales_with_count,
        dimensions,
        ["inReport", "stores", "products"],
        COUNT_AND_MEASURES,
        how="left",
    )
    outcome = (
        when(isnull("inReport"), "unknown_date")
        .when(~col("inReport"), "bad_week")
        .when(isnull("stores"), "unknown_store")
        .when(isnull("products"), "unknown_product")
        .otherwise("reported")
    )
    extra_copies = when(outcome == "reported", col("stores") * col("products") - 1)

    def summarize_outcome(name: str, weight: Column) -> Column:
        metrics = (
            total(weight * col(metric)).alias(metric) for metric in COUNT_AND_MEASURES
        )
        return struct(lit(name).alias("fate"), *metrics)

    summaries = [
        *(
            summarize_outcome(name, (outcome == name).cast("int"))
            for name in JOIN_OUTCOMES
        ),
        summarize_outcome("multiplied", extra_copies),
    ]
    return match_totals.agg(array(*summaries).alias("lines")).select(inline("lines"))


def enforce_loss_threshold(star: Star, max_loss_ratio: float) -> dict[str, int]:
    """Return the total and dropped sales row counts; raise `SalesLostError` if the loss exceeds `max_loss_ratio`."""
    row_counts = dict(reconcile_losses(star).select("fate", "salesRows").collect())
    total_rows = sum(row_counts[outcome] for outcome in JOIN_OUTCOMES)
    lost_rows = total_rows - row_counts["reported"]
    if lost_rows > max_loss_ratio * total_rows:
        causes = ", ".join(
            f"{row_counts[outcome]} {outcome}"
            for outcome in JOIN_OUTCOMES
            if outcome != "reported" and row_counts[outcome]
        )
        raise SalesLostError(
            f"the report would leave out {lost_rows} of {total_rows} sales: {causes}"
        )
    return {"salesRows": total_rows, "lostRows": lost_rows}


def find_key_collisions(yearly: DataFrame) -> DataFrame:
    """Return the rows of yearly totals that share a business key, with the `cause`: 'case' or 'structure'."""
    keyed = materialize_if_large(
        yearly.withColumn("uniqueKey", unique_key()).select(
            *REPORT_HEADER_COLUMNS, "netSales"
        )
    )
    normalized_parts = struct("year", *map(upper, KEY_ATTRIBUTES))
    cause = when(F.min(normalized_parts) == F.max(normalized_parts), "case").otherwise(
        "structure"
    )
    shared_keys = (
        keyed.groupBy("uniqueKey")
        .agg(count("*").alias("sharedBy"), cause.alias("cause"))
        .where("sharedBy > 1")
    )
    collisions = lookup_join(keyed, shared_keys, "uniqueKey")
    return collisions.select(
        *REPORT_HEADER_COLUMNS,
        "sharedBy",
        "cause",
        zeroifnull("netSales").alias("netSales"),
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that the reports drop because their date, store or product is unknown."""
    return materialize_and_clean_up(
        spark, lambda: find_orphan_sales(Warehouse(spark, data_dir).star())
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate store and product keys with the extra revenue that each causes in a join."""
    warehouse = Warehouse(spark, data_dir)
    store_duplicates = find_duplicate_keys(
        warehouse.sales(), warehouse.stores(), "storeId"
    ).withColumn("dimension", lit("store"))
    product_duplicates = find_duplicate_keys(
        warehouse.sales(), warehouse.products(), "productId"
    ).withColumn("dimension", lit("product"))
    return store_duplicates.unionByName(
        product_duplicates, allowMissingColumns=True
    ).select(
        "dimension",
        "storeId",
        "productId",
        "copies",
        "variants",
        "salesRows",
        "extraNetSales",
    )


def report_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded sales with the report's grand total."""
    return reconcile_losses(Warehouse(spark, data_dir).star())


def business_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys that map to more than one report row."""
    return find_key_collisions(yearly_totals(Warehouse(spark, data_dir).star()))
