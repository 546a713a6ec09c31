"""The star schema used by all reports, with the column names and types defined in `layouts`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class Star:
    """The sales fact table and its three dimension tables."""

    sales: DataFrame
    calendar: DataFrame
    stores: DataFrame
    products: DataFrame

    def with_sales(self, sales: DataFrame) -> Star:
        """Return a copy with the given sales and the same dimensions."""
        return Star(sales, self.calendar, self.stores, self.products)

    def where(self, condition: Column) -> Star:
        """Return a copy with the sales filtered by `condition`."""
        return self.with_sales(self.sales.where(condition))


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables, for jobs that receive their sales later."""

    calendar: DataFrame
    stores: DataFrame
    products: DataFrame

    def with_sales(self, sales: DataFrame) -> Star:
        """Build a `Star` from these dimensions and the given sales."""
        return Star(sales, self.calendar, self.stores, self.products)
