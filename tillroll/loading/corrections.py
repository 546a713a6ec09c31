"""Merge point-of-sale inserts, corrections and voids, and compute the resulting report restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillroll.functions.keys import REPORT_GROUP_COLUMNS
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import flag_mostly_unmatched
from tillroll.operators.latest import latest_per_key, filter_newer_entries
from tillroll.operators.star_join import star_totals
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.layouts import CHANGE_ORDER, SALE_COLUMNS, SALES
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import (
    materialize,
    new_folder,
    scratch_space,
    materialize_and_clean_up,
)


def is_insert() -> Column:
    """Return a predicate for changes that insert a new sale."""
    return col("changeType") == "insert"


def is_void(change_type: str = "changeType") -> Column:
    """Return a predicate for changes that void (delete) a sale."""
    return col(change_type) == "delete"


class AppliedChangeLog:
    """A log of applied changes, including voids, that prevents older changes from overwriting them."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"changeId bigint, changeType string, changedAt timestamp, {SALES.schema}"
        )
        self.table = StoredTable(spark, path, schema, BucketSpec.of_ids("saleId"))

    def due(self, changes: DataFrame) -> DataFrame:
        """Return each sale's latest change if it is newer than any logged one, with the previous change as `before`."""
        incoming = changes.select(*self.table.schema.names)
        return materialize(
            filter_newer_entries(
                incoming, self.table.near(incoming), "saleId", CHANGE_ORDER
            )
        )

    def record(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append the applied changes to the log."""
        self.table.append(changes, batch_id)


class SalesTable:
    """The stored sales table. `changeId` identifies the change that produced a row, and is null for the initial load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark,
            f"{folder}/sales",
            f"{SALES.schema}, changeId bigint",
            BucketSpec.of_ids("saleId"),
        )
        self.applied = AppliedChangeLog(spark, f"{folder}/applied")

    def start_from(self, sales: DataFrame) -> None:
        """Load the initial sales, unless the table already exists."""
        if not self.table.version:
            self.table.append(sales.withColumn("changeId", lit(None)))

    def merge(self, changes: DataFrame) -> None:
        """Apply each sale's latest change as an upsert or delete of all its rows. Only affected id buckets are rewritten.

        If interrupted, retry with the same changes.
        """
        with scratch_space(self.table.spark):
            pending = self.applied.due(changes)
            if not pending.isEmpty():
                self.table.replace(pending.select("saleId"), pending.where(~is_void()))
                self.applied.record(pending)


def compute_restatements(star: Star, changes: DataFrame) -> DataFrame:
    """Return before and after values for the weekly totals whose net sales or units the changes alter.

    Both are computed in one pass, as the unchanged rows plus the removed or added rows. The unchanged
    rows are summed once, so floating-point error cannot make an unaffected total appear changed.
    """
    flagged = flag_mostly_unmatched(
        star.sales.select(*SALE_COLUMNS), changes, "saleId", "stays"
    )
    existing_sales = flagged.select(
        *SALE_COLUMNS, when(col("stays"), "stays").otherwise("withdrawn").alias("part")
    )
    upserts = latest_per_key(changes, ["saleId"], CHANGE_ORDER).where(~is_void())
    added_sales = upserts.select(*SALE_COLUMNS, lit("added").alias("part"))
    part_measures = {
        f"{part}_{measure}": when(col("part") == part, col(measure))
        for part in ("stays", "withdrawn", "added")
        for measure in ("netSales", "salesUnits")
    }
    combined = star.with_sales(
        existing_sales.unionByName(added_sales).withColumns(part_measures)
    )
    totals = star_totals(
        combined,
        report_days(star.calendar),
        [*REPORT_GROUP_COLUMNS, "weekTag"],
        list(part_measures),
    ).fillna(0, list(part_measures))
    comparison = totals.select(
        *REPORT_GROUP_COLUMNS,
        "weekTag",
        F.round(col("stays_netSales") + col("withdrawn_netSales"), 2).alias(
            "netSalesBefore"
        ),
        F.round(col("stays_netSales") + col("added_netSales"), 2).alias(
            "netSalesAfter"
        ),
        (col("stays_salesUnits") + col("withdrawn_salesUnits")).alias("unitsBefore"),
        (col("stays_salesUnits") + col("added_salesUnits")).alias("unitsAfter"),
    )
    return comparison.where(
        "netSalesBefore != netSalesAfter or unitsBefore != unitsAfter"
    )


def sales_merge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge point-of-sale inserts, corrections and voids into the stored sales table."""
    warehouse = Warehouse(spark, data_dir)
    sales = SalesTable(spark, output or new_folder(spark, "merged"))
    sales.start_from(warehouse.sales())
    sales.merge(warehouse.sale_changes())
    return sales.table.read()


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published weekly figures that change once point-of-sale corrections are applied."""
    warehouse = Warehouse(spark, data_dir)
    return materialize_and_clean_up(
        spark, lambda: compute_restatements(warehouse.star(), warehouse.sale_changes())
    )
