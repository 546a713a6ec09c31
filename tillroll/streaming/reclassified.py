"""Weekly totals maintained from two streams: sales and product changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull

from tillroll.functions.bookings import (
    EXACT_AMOUNT_TYPE,
    encode_exact_amount,
    decode_exact_amount,
)
from tillroll.functions.keys import PRODUCT_ATTRIBUTES
from tillroll.functions.measures import COUNT_AND_MEASURES, MEASURES, totals
from tillroll.loading.products import ProductTable
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import filter_newer_entries
from tillroll.operators.star_join import join_days
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.feeds import FILES_PER_BATCH, read_parquet_stream
from tillroll.sources.layouts import CHANGE_ORDER, PRODUCT_CHANGES, PRODUCTS, SALES
from tillroll.storage.workspace import materialize
from tillroll.streaming.base import StreamJob

WEEK_KEYS = ("year", "weekTag")
MEASURES_SCHEMA = (
    f"magnitude int, salesRows bigint, netSales {EXACT_AMOUNT_TYPE}, salesUnits bigint"
)


def union_streams(sales_df: DataFrame, product_changes_df: DataFrame) -> DataFrame:
    """Union the two streams. Product changes are identified by a non-null `changeId`."""
    return sales_df.unionByName(product_changes_df, allowMissingColumns=True)


class ReclassifiedTotals(StreamJob):
    """Aggregates sales by each product's latest classification, including late-arriving products.

    The `sold` table stores totals per product and week. Changes reassign those totals without rereading sales.
    """

    reads = SALES
    schema = f"year int, weekTag string, division string, gender string, category string, {MEASURES_SCHEMA}"

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder)
        self.days = report_days(calendar)
        self.first_products = products
        self.products = ProductTable(spark, f"{folder}/products")
        product_totals_schema = (
            f"productId string, year int, weekTag string, {MEASURES_SCHEMA}"
        )
        self.sold = StoredTable(
            spark,
            f"{folder}/sold",
            product_totals_schema,
            BucketSpec.of_hashes("productId"),
        )

    def watch(self, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream Parquet files from the `sales` and `product_changes` subfolders."""
        sales_df = read_parquet_stream(
            self.spark, f"{folder}/sales", SALES, files_per_batch
        )
        changes_df = read_parquet_stream(
            self.spark, f"{folder}/product_changes", PRODUCT_CHANGES, files_per_batch
        )
        return union_streams(sales_df, changes_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add new sales under their existing classification, then reclassify all sales of changed products.

        The product table is updated last, so a replay computes the same deltas.
        """
        self.products.start_from(self.first_products)
        products_df = self.products.table.read()
        changes_df = batch_df.where(isnotnull("changeId")).select(
            *PRODUCT_CHANGES.names
        )
        pending_df = materialize(
            filter_newer_entries(changes_df, products_df, "productId", CHANGE_ORDER)
        )
        sales_df = join_days(
            batch_df.where(isnull("changeId") & isnotnull("productId")), self.days
        )
        batch_totals = sales_df.withColumns(
            encode_exact_amount(col("netSales"))
        ).groupBy("productId", *WEEK_KEYS, "magnitude")
        batch_totals = materialize(
            batch_totals.agg(count("*").alias("salesRows"), *totals(*MEASURES))
        )

        reclassified_df = materialize(
            lookup_join(
                self.sold.find(pending_df).unionByName(batch_totals),
                pending_df,
                "productId",
            )
        )
        previous_attributes = {name: col("before")[name] for name in PRODUCT_ATTRIBUTES}
        negated_measures = {name: -col(name) for name in COUNT_AND_MEASURES}
        totals_df = self.table.read()
        for deltas_df in (
            lookup_join(batch_totals, products_df.select(*PRODUCTS.names), "productId"),
            reclassified_df.where(isnotnull("before")).withColumns(
                previous_attributes | negated_measures
            ),
            reclassified_df,
        ):
            totals_df = totals_df.unionByName(deltas_df.select(*totals_df.columns))
        totals_df = totals_df.groupBy(*WEEK_KEYS, *PRODUCT_ATTRIBUTES, "magnitude").agg(
            *totals(*COUNT_AND_MEASURES)
        )
        self.table.overwrite(totals_df.where(col("salesRows") > 0), batch_id)
        self.sold.append(batch_totals, batch_id)
        self.products.record(pending_df)

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the table of weekly product totals with its lookup key."""
        return {self.sold: "productId"}

    def result(self) -> DataFrame:
        """Return the current totals, with amounts decoded to doubles to match other outputs."""
        decoded_df = self.table.read().withColumn("netSales", decode_exact_amount())
        return decoded_df.groupBy(*WEEK_KEYS, *PRODUCT_ATTRIBUTES).agg(
            *totals(*COUNT_AND_MEASURES)
        )
