"""Load the sales export and repair product ids corrupted by spreadsheet formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, ltrim, trim, when

from tillroll.operators.joins import lookup_join
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.layouts import SALE_COLUMNS, SALES
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import (
    materialize,
    new_folder,
    scratch_space,
    write_table,
)


def resolve_unknown_ids(export: DataFrame, products: DataFrame) -> DataFrame:
    """Return each exported `productId` not in `products`, with its `salesRows`, `outcome` and repaired id (`mended`).

    The outcome is 'repaired' if exactly one known id matches, ignoring leading zeros and surrounding
    spaces, 'ambiguous' if several do, and 'unknown' otherwise. Only distinct ids are shuffled.
    """
    known_ids = products.select("productId").distinct()
    exported_ids = (
        export.where(col("productId") != "")
        .groupBy("productId")
        .agg(count("*").alias("salesRows"))
    )
    unknown_ids = materialize_if_large(
        exported_ids.join(known_ids, "productId", "left_anti").select(
            "*", _normalized_product_id()
        )
    )
    candidates = known_ids.groupBy(_normalized_product_id()).agg(
        F.min("productId").alias("mended"), count("*").alias("ids")
    )
    match_count = col("ids")
    return lookup_join(unknown_ids, candidates, "core", "left").select(
        "productId",
        "salesRows",
        when(match_count == 1, "repaired")
        .when(match_count > 1, "ambiguous")
        .otherwise("unknown")
        .alias("outcome"),
        when(match_count == 1, col("mended")).alias("mended"),
    )


def repair_product_ids(export: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Cast all rows and repair their ids, adding `exportedProductId` and `outcome` (which may also be 'missing' or 'known')."""
    typed = export.select(
        *SALES.typed_columns(), col("productId").alias("exportedProductId")
    )
    outcome = coalesce(
        "outcome", when(isnull("productId"), "missing").otherwise("known")
    )
    joined = lookup_join(typed, resolutions.drop("salesRows"), "productId", "left")
    repaired = joined.withColumns(
        {"outcome": outcome, "productId": coalesce("mended", "productId")}
    )
    return repaired.select(*SALE_COLUMNS, "exportedProductId", "outcome")


def product_id_repairs_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export with repaired product ids to `sales`, and the unresolved ids to `review`."""
    tables = Warehouse(spark, data_dir)
    folder = output or new_folder(spark, "mended")
    export = tables.raw_sales()
    with scratch_space(spark):
        resolutions = materialize(resolve_unknown_ids(export, tables.products()))
        write_table(
            resolutions.where(isnull("mended")).drop("mended"), f"{folder}/review"
        )
        return write_table(repair_product_ids(export, resolutions), f"{folder}/sales")


def _normalized_product_id() -> Column:
    """Strip surrounding spaces and leading zeros from the product id; return null if the rest has any non-digits."""
    trimmed_id = trim("productId")
    return when(trimmed_id.rlike(r"\A[0-9]+\z"), ltrim(trimmed_id, lit("0"))).alias(
        "core"
    )
