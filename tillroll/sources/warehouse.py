"""Reader for the warehouse directory, which stores each input table as NAME.parquet."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.sources import layouts
from tillroll.sources.layouts import Layout
from tillroll.sources.star import Dimensions, Star


@dataclass(frozen=True)
class Warehouse:
    """Reads input tables with canonical column names. Raises `MissingColumnError` if a column is missing."""

    spark: SparkSession
    folder: str

    def star(self) -> Star:
        """Read the loaded sales and their dimensions."""
        return Star(
            *self._opened(self.sales, self.calendar, self.stores, self.products)
        )

    def dimensions(self) -> Dimensions:
        """Read the calendar, store and product dimensions."""
        return Dimensions(*self._opened(self.calendar, self.stores, self.products))

    def exported_dimensions(self) -> Dimensions:
        """Read the dimensions from their raw exports and cast them to their declared types."""
        return Dimensions(
            layouts.CALENDAR.typed(self.raw_calendar()),
            layouts.STORES.typed(self.raw_stores()),
            layouts.PRODUCTS.typed(self.raw_products()),
        )

    def sales(self) -> DataFrame:
        """Read one row per loaded sale or return, typed but not cleaned. `loadedAt` is never null."""
        return self._declared("sale_history", layouts.SALE_HISTORY)

    def calendar(self) -> DataFrame:
        """Read the calendar, one row per day. `dateId` is unique and increases with the date."""
        return self._declared("calendar_days", layouts.CALENDAR)

    def stores(self) -> DataFrame:
        """Read the store dimension. Ids may be null or duplicated."""
        return self._declared("stores", layouts.STORES)

    def products(self) -> DataFrame:
        """Read the product dimension with no change events applied. Ids may be null or duplicated."""
        return self._declared("products", layouts.PRODUCTS)

    def sale_files(self) -> DataFrame:
        """Read one row per sales file delivery, including its full contents. `fileId` is unique."""
        return self._declared("sale_files", layouts.SALE_FILES)

    def sale_changes(self) -> DataFrame:
        """Read the point-of-sale log of inserts, updates and deletes. Rows sharing a `changeId` are duplicates."""
        return self._declared("sale_changes", layouts.SALE_CHANGES)

    def product_changes(self) -> DataFrame:
        """Read the product change log. Rows sharing a `changeId` are duplicates."""
        return self._declared("product_changes", layouts.PRODUCT_CHANGES)

    def product_plans(self) -> DataFrame:
        """Read buyers' weekly targets per product and retail year, including earlier submissions."""
        return self._declared("product_plans", layouts.PRODUCT_PLANS)

    def job_specs(self) -> DataFrame:
        """Read the job specifications, one JSON string per requested report."""
        return self._declared("job_specs", layouts.JOB_SPECS)

    def raw_sales(self) -> DataFrame:
        """Read the sales export as raw strings."""
        return self._checked("raw_sales", layouts.SALES)

    def raw_calendar(self) -> DataFrame:
        """Read the calendar export as raw strings."""
        return self._checked("raw_calendar", layouts.CALENDAR)

    def raw_stores(self) -> DataFrame:
        """Read the store export as raw strings."""
        return self._checked("raw_stores", layouts.STORES)

    def raw_products(self) -> DataFrame:
        """Read the product export. All product columns are strings, so this is the same table as `products`."""
        return self._checked("products", layouts.PRODUCTS)

    def path(self, table_name: str) -> str:
        """Return a table's path, which may be a file or a directory."""
        return f"{self.folder}/{table_name}.parquet"

    def _opened(self, *readers: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.spark, lambda reader: reader(), readers)

    def _declared(self, table_name: str, layout: Layout) -> DataFrame:
        return read_typed(self.spark, layout, self.path(table_name))

    def _checked(self, table_name: str, layout: Layout) -> DataFrame:
        return layout.pick(self.spark.read.parquet(self.path(table_name)))


def read_typed(spark: SparkSession, layout: Layout, *paths: str) -> DataFrame:
    """Read Parquet files with the layout's names and types. Raises `MissingColumnError` if a column is missing.

    The check requires reading a footer, because an explicit schema would fill a missing column with nulls.
    """
    df = layout.pick(spark.read.parquet(*paths))
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.data_type}) AS {field.name}"
            for field in layout.fields
        )
    )
