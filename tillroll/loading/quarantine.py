"""Load valid sales and quarantine invalid rows with a rejection reason."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tillroll.concurrency import run_concurrently
from tillroll.operators.sizing import (
    aggregate_per_key,
    repartition_by_size,
    partitions_for_input_size,
)
from tillroll.sources.layouts import SALE_COLUMNS, SALES
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder, write_table

SALE_KEYS = ("saleId", "storeId", "dateId", "productId")


def validate_sales_export(raw_sales: DataFrame) -> DataFrame:
    """Cast and validate a sales export. Invalid rows get a `reason` and keep their `original` text."""
    reason = (
        when(col("original.saleId").rlike(r"(?i)\AsaleId\z"), "header")
        .when(col("badNumber"), "bad_number")
        .when(reduce(or_, map(isnull, SALE_KEYS)), "missing_key")
    )
    validated = SALES.typed_with_original(raw_sales).withColumn("reason", reason)
    return validated.select(
        *SALE_COLUMNS,
        "reason",
        when(isnotnull("reason"), col("original")).alias("original"),
    )


def load_export(raw_sales: DataFrame, folder: str) -> DataFrame:
    """Write the `route=accepted` and `route=quarantine` partitions under `folder`, and return the rows of both.

    A single job writes both, so the export is read once and every row lands in exactly one of them.
    """
    route = when(isnull("reason"), "accepted").otherwise("quarantine")
    return write_table(
        validate_sales_export(raw_sales).withColumn("route", route), folder, ["route"]
    )


def get_latest_versions(sales: DataFrame) -> DataFrame:
    """Return the most recently loaded row per sale id, with counts of its `copies` and distinct `versions`.

    Ties are broken by the greatest values in column order, so the result is deterministic.
    Nearly all ids are unique, so map-side aggregation would not help: rows are shuffled once,
    by id, with the partition count based on input size. Only rows with a hot key are
    pre-aggregated per version.
    """
    return aggregate_per_key(
        sales.where(isnotnull("saleId")),
        "saleId",
        _aggregate_versions,
        partitions_for_input_size(sales),
    )


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sales export to the schema used by the reports. Empty or unparseable values become null."""
    return SALES.typed(Warehouse(spark, data_dir).raw_sales())


def sales_load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the sales export, load the valid rows and quarantine the rest."""
    loaded = load_export(
        repartition_by_size(Warehouse(spark, data_dir).raw_sales()),
        output or new_folder(spark, "load"),
    )
    return loaded.select(*SALE_COLUMNS, "reason")


def sales_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of each sale to `sales`, and the rows without an id to `quarantine`."""
    sales = Warehouse(spark, data_dir).sales()
    folder = output or new_folder(spark, "deduplicated")
    rows_by_table = {
        "sales": get_latest_versions(sales),
        "quarantine": sales.where(isnull("saleId")).withColumn(
            "reason", lit("missing_key")
        ),
    }
    latest, _ = run_concurrently(
        spark,
        lambda name: write_table(rows_by_table[name], f"{folder}/{name}"),
        rows_by_table,
    )
    return latest


def _aggregate_versions(sales: DataFrame) -> DataFrame:
    versions = sales.groupBy(*SALE_COLUMNS).agg(
        F.max("loadedAt").alias("loadedAt"), count("*").alias("copies")
    )
    latest = versions.groupBy("saleId").agg(
        F.max(struct("loadedAt", *SALE_COLUMNS[1:])).alias("latest"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    return latest.select("*", "latest.*").select(
        *SALE_COLUMNS, "loadedAt", "copies", "versions"
    )
