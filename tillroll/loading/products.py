"""The product dimension: current state, version history and point-in-time sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, unix_micros, when

from tillroll.functions.keys import PRODUCT_ATTRIBUTES
from tillroll.functions.measures import COUNT_AND_MEASURES, MEASURES, total, totals
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import flag_mostly_unmatched
from tillroll.operators.latest import (
    first_per_key,
    latest_per_key,
    filter_newer_entries,
)
from tillroll.operators.ordered import (
    asof_join,
    lead_value,
    with_window_columns,
    lag_value,
    row_number,
)
from tillroll.operators.sizing import materialize_if_large
from tillroll.operators.star_join import join_days
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.layouts import CHANGE_ORDER, PRODUCTS
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import (
    materialize,
    new_folder,
    scratch_space,
    materialize_and_clean_up,
    write_table,
)

# Sentinel start time of a product's initial version, in microseconds. Sorts before any timestamp.
MIN_VALID_FROM = -(2**63)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return one row per product, keeping the one whose attributes sort first alphabetically."""
    return first_per_key(products, "productId", PRODUCT_ATTRIBUTES)


class ProductTable:
    """Stored table with one row per product. `origin` is 'kept', 'updated' or 'inserted'."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PRODUCTS.schema}, replacedBy string, changedAt timestamp, origin string, changeId bigint"
        self.table = StoredTable(spark, path, schema, BucketSpec.of_hashes("productId"))

    def start_from(self, products: DataFrame) -> None:
        """Load the initial product snapshot, unless the table already exists."""
        if not self.table.version:
            defaults = {
                "origin": lit("kept"),
                **dict.fromkeys(("replacedBy", *CHANGE_ORDER), lit(None)),
            }
            self.table.append(deduplicate_products(products).withColumns(defaults))

    def upsert(self, changes: DataFrame) -> None:
        """Apply each product's latest change if it is newer than the stored row."""
        with scratch_space(self.table.spark):
            self.record(
                materialize(
                    filter_newer_entries(
                        changes, self.table.near(changes), "productId", CHANGE_ORDER
                    )
                )
            )

    def record(self, pending: DataFrame) -> None:
        """Write the pending changes returned by `filter_newer_entries`."""
        origin = when(col("before.origin") != "inserted", "updated").otherwise(
            "inserted"
        )
        if not pending.isEmpty():
            self.table.replace(pending, pending.withColumn("origin", origin))


def build_classification_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product classifications. Each numbered version is valid until the next starts."""
    classification = struct(*PRODUCT_ATTRIBUTES)
    deduplicated_changes = latest_per_key(
        changes, ["productId", "changedAt"], ["changeId"]
    )
    updates = deduplicated_changes.select(
        *PRODUCTS.names, col("changedAt").alias("validFrom")
    )
    states = materialize_if_large(
        updates.unionByName(deduplicate_products(products), allowMissingColumns=True)
    )

    with_previous = with_window_columns(
        states, ["productId"], ["validFrom"], before=lag_value(classification)
    )
    version_starts = materialize_if_large(
        with_previous.where(~classification.eqNullSafe(col("before"))).drop("before")
    )
    next_start = lead_value(col("validFrom"))
    versions = with_window_columns(
        version_starts,
        ["productId"],
        ["validFrom"],
        version=row_number(),
        validTo=next_start,
    )
    return versions.select(
        "productId",
        col("version").cast("int"),
        *PRODUCT_ATTRIBUTES,
        "validFrom",
        "validTo",
    )


def point_in_time_totals(
    sales: DataFrame, calendar: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute yearly totals by product classification as of each sale's load time."""
    initial = deduplicate_products(products).withColumn("moment", lit(MIN_VALID_FROM))
    updates = changes.select(
        *PRODUCTS.names, unix_micros("changedAt").alias("moment"), "changeId"
    )
    states = updates.unionByName(initial, allowMissingColumns=True)

    dated_sales = join_days(sales.dropna(subset="productId"), report_days(calendar))
    group_keys = ["productId", "year", "moment"]
    facts = dated_sales.select("productId", "year", "loadedAt", *MEASURES)
    flagged = flag_mostly_unmatched(facts, changes, "productId", "unchanged")
    # Load time is irrelevant for a product that never changed, so its sales aggregate to one row per year.
    as_of_time = when(col("unchanged"), MIN_VALID_FROM).otherwise(
        unix_micros("loadedAt")
    )
    timestamped = flagged.withColumns({"moment": as_of_time, "salesRows": lit(1)})
    load_totals = materialize_if_large(
        timestamped.groupBy(*group_keys).agg(*totals(*COUNT_AND_MEASURES))
    )
    classified = asof_join(
        load_totals, states, ["productId"], "moment", "changeId", into="state"
    ).where(isnotnull("state"))
    return classified.groupBy(
        "year", *(f"state.{name}" for name in PRODUCT_ATTRIBUTES)
    ).agg(
        *totals(*MEASURES),
        total("salesRows", isnotnull("state.changeId")).alias("changedRows"),
    )


def products_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored product table."""
    tables = Warehouse(spark, data_dir)
    products = ProductTable(spark, output or new_folder(spark, "products"))
    products.start_from(tables.products())
    products.upsert(tables.product_changes())
    return products.table.read().drop("changeId")


def product_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each product's classification history, with the validity period of each version."""
    tables = Warehouse(spark, data_dir)
    history = build_classification_history(tables.products(), tables.product_changes())
    return write_table(history, output or new_folder(spark, "versions"))


def yearly_totals_as_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time yearly totals, which are unaffected by later product reclassifications."""
    tables = Warehouse(spark, data_dir)
    inputs = (
        tables.sales(),
        tables.calendar(),
        tables.products(),
        tables.product_changes(),
    )
    return materialize_and_clean_up(spark, lambda: point_in_time_totals(*inputs))
