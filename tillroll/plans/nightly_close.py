"""Nightly close: publish settled sales, current products and their weekly report as a single release."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillroll.functions.keys import (
    PRODUCT_ATTRIBUTES,
    REPORT_HEADER_COLUMNS,
    REPORT_GROUP_COLUMNS,
)
from tillroll.functions.measures import COUNT_AND_MEASURES, sum_columns
from tillroll.loading.corrections import is_void
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import flag_unmatched, lookup_join_null_safe
from tillroll.operators.latest import first_per_key, latest_per_key, top_n_per_group
from tillroll.operators.star_join import star_totals
from tillroll.quality.integrity import UNKNOWN_KEYS, find_orphan_sales
from tillroll.reports.weekly import nest_weeks, weeks_to_arrays
from tillroll.sources.layouts import CHANGE_ORDER, PRODUCTS, SALE_COLUMNS
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.files import Storage, staging_path_for, escape_glob
from tillroll.storage.workspace import (
    materialize,
    new_folder,
    scratch_space,
    write_table,
)

ROWS_FILE = "_rows.json"


def settled_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per sale id, or its latest loaded row if it has none. Voided sales are dropped."""
    versions = sales.where(isnotnull("saleId")).unionByName(
        changes, allowMissingColumns=True
    )
    latest = latest_per_key(
        versions, ["saleId"], [*CHANGE_ORDER, "loadedAt", *SALE_COLUMNS[1:]]
    )
    return latest.where(~is_void().eqNullSafe(True)).select(*SALE_COLUMNS)


def current_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per product, or its first row in attribute order if it has none."""
    versions = products.where(isnotnull("productId")).unionByName(
        changes, allowMissingColumns=True
    )
    sort_order = [*map(desc, CHANGE_ORDER), *map(asc_nulls_last, PRODUCT_ATTRIBUTES)]
    return top_n_per_group(versions, ["productId"], sort_order, 1, "rank").select(
        *PRODUCTS.names
    )


class NightlyClose:
    """Publishes the `sales`, `products`, `quarantine` and `report` tables atomically under `release`.

    Each completed stage is checkpointed under `_staged` with its input and output row counts,
    so rerunning with the same folder resumes an interrupted run without repeating those stages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.release = f"{folder}/release"
        self._staged = f"{folder}/_staged"
        self._storage = Storage(spark)

    def run(
        self, star: Star, sale_changes: DataFrame, product_changes: DataFrame
    ) -> DataFrame:
        """Build the release if it does not exist yet, and return its report."""
        if not self._storage.exists(self.release):
            sales = self._stage("sales", settled_sales, star.sales, sale_changes)
            products = self._stage(
                "products", current_products, star.products, product_changes
            )
            settled_star = Star(
                sales,
                star.calendar,
                first_per_key(star.stores, "storeId", ["channel"]),
                products,
            )
            self._stage(
                "quarantine",
                lambda raw_sales, _: _find_rejected_rows(raw_sales, settled_star),
                star.sales,
                sales,
            )
            self._stage(
                "report", lambda _: _report_with_row_counts(settled_star), sales
            )
            self._storage.move(self._staged, self.release)
        return self._read(f"{self.release}/report")

    def _stage(
        self, name: str, transform: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        path = f"{self._staged}/{name}"
        temp_path = staging_path_for(self._staged)
        if not self._storage.exists(path):
            with scratch_space(self.spark):
                written_df = write_table(transform(*inputs), temp_path)
            row_counts = {
                "entered": sum(df.count() for df in inputs),
                "left": written_df.count(),
            }
            self._storage.create_text(
                f"{temp_path}/{ROWS_FILE}", json.dumps(row_counts)
            )
            self._storage.move(temp_path, path)
        return self._read(path)

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(path))


def nightly_close_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the sale and product changes, then publish both tables with their report. Runs are resumable."""
    warehouse = Warehouse(spark, data_dir)
    nightly_close = NightlyClose(spark, output or new_folder(spark, "close"))
    return weeks_to_arrays(
        nightly_close.run(
            warehouse.star(), warehouse.sale_changes(), warehouse.product_changes()
        )
    )


def _find_rejected_rows(raw_sales: DataFrame, settled_star: Star) -> DataFrame:
    """Return rows with no sale id and settled sales excluded from the report, each once with its `reason`."""
    missing_id_sales = raw_sales.where(isnull("saleId")).select(
        *SALE_COLUMNS, lit("missing_sale_id").alias("reason")
    )
    excluded_days = settled_star.calendar.join(
        report_days(settled_star.calendar), "dateId", "left_anti"
    )
    sales = flag_unmatched(settled_star.sales, excluded_days, "dateId", "weekIsSound")
    invalid_week_sales = sales.where("not weekIsSound").select(
        *SALE_COLUMNS, lit("bad_week")
    )
    reason_col = coalesce(
        *(when(col(flag), reason) for flag, reason in UNKNOWN_KEYS.items())
    )
    orphan_sales = find_orphan_sales(
        settled_star.with_sales(sales.where("weekIsSound"))
    ).select(*SALE_COLUMNS, reason_col)
    return missing_id_sales.union(invalid_week_sales).union(orphan_sales)


def _report_with_row_counts(settled_star: Star) -> DataFrame:
    star_with_counts = settled_star.with_sales(
        settled_star.sales.withColumn("salesRows", lit(1))
    )
    weekly_totals = star_totals(
        star_with_counts,
        report_days(settled_star.calendar),
        [*REPORT_GROUP_COLUMNS, "weekNumber"],
        COUNT_AND_MEASURES,
    )
    weekly_totals = materialize(weekly_totals)
    report = lookup_join_null_safe(
        nest_weeks(weekly_totals),
        weekly_totals.groupBy(*REPORT_GROUP_COLUMNS).agg(*sum_columns("salesRows")),
        REPORT_GROUP_COLUMNS,
    )
    return report.select(*REPORT_HEADER_COLUMNS, "salesRows", "dataRows")
