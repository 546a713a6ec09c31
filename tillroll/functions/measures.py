"""Aggregations and predicates for sales amounts and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, try_divide, when

MEASURES = ("netSales", "salesUnits")
COUNT_AND_MEASURES = ("salesRows", *MEASURES)

# Measure labels used in the nested rows of reports and plans.
MEASURE_LABELS = {"netSales": "Net Sales", "salesUnits": "Sales Units"}

HALF_A_CENT = 0.005


def total(column: str | Column, condition: Column | None = None) -> Column:
    """Sum a column over the rows matching the optional `condition`, returning 0 if there are no values."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def totals(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no values."""
    return [total(name).alias(name) for name in column_names]


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no values."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_array(values: Column) -> Column:
    """Sum an array of doubles, skipping nulls."""
    return aggregate(
        values, lit(0.0), lambda acc, value: acc + coalesce(value, lit(0.0))
    )


def is_sale() -> Column:
    """Check whether the row is a sale (positive units)."""
    return col("salesUnits") > 0


def is_return() -> Column:
    """Check whether the row is a return (negative units)."""
    return col("salesUnits") < 0


def is_priced_sale() -> Column:
    """Check whether the row is a sale with a positive amount, and therefore has a unit price."""
    return is_sale() & (col("netSales") > 0)


def unit_price() -> Column:
    """Return net sales per unit, or null if the units are zero or null."""
    return try_divide("netSales", "salesUnits")
