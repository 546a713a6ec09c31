"""Input table schemas: source column names, the canonical names used by jobs, and data types."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tillroll.functions.periods import WEEK_TAGS
from tillroll.functions.text import empty_to_null, parse


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


class Field(NamedTuple):
    """A column definition: lowercase name in source files, canonical name and data type."""

    stored: str
    name: str
    data_type: str


@dataclass(frozen=True)
class Layout:
    """The schema of an input table, whose data may arrive typed or as raw strings."""

    title: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """The canonical column names used by jobs."""
        return tuple(field.name for field in self.fields)

    @property
    def stored_schema(self) -> str:
        """The DDL schema of typed source files."""
        return ", ".join(f"{field.stored} {field.data_type}" for field in self.fields)

    @property
    def schema(self) -> str:
        """The DDL schema with canonical column names."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        """The all-string DDL schema of a raw export."""
        return ", ".join(f"{name} string" for name in self.names)

    def pick(self, df: DataFrame) -> DataFrame:
        """Select and rename the source columns, ignoring order and case. Raises if any are missing."""
        available_columns = {column.lower(): column for column in df.columns}
        missing_columns = [
            field.stored
            for field in self.fields
            if field.stored not in available_columns
        ]
        if missing_columns:
            raise MissingColumnError(
                f"the {self.title} table lacks: {', '.join(missing_columns)}"
            )
        return df.select(
            *(available_columns[field.stored] for field in self.fields)
        ).toDF(*self.names)

    def typed_columns(self) -> list[Column]:
        """Return expressions that cast each string column to its type. Empty or unparseable values become null."""
        return [
            parse(col(field.name), field.data_type).alias(field.name)
            for field in self.fields
        ]

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Cast a raw export's columns to their declared types."""
        return raw_df.select(*self.typed_columns())

    def typed_with_original(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return typed columns, raw values in `original`, `extra_columns` and a `badNumber` flag for failed casts."""
        cast_failures = (
            col(field.name).isNull()
            & empty_to_null(col("original")[field.name]).isNotNull()
            for field in self.fields
            if field.data_type != "string"
        )
        typed_df = raw_df.select(
            *self.typed_columns(), struct(*self.names).alias("original"), *extra_columns
        )
        return typed_df.withColumn("badNumber", reduce(or_, cast_failures, lit(False)))


SALES = Layout(
    "sales",
    (
        Field("saleid", "saleId", "bigint"),
        Field("netsales", "netSales", "double"),
        Field("salesunits", "salesUnits", "int"),
        Field("storeid", "storeId", "bigint"),
        Field("dateid", "dateId", "bigint"),
        Field("productid", "productId", "string"),
    ),
)
CALENDAR = Layout(
    "calendar",
    (
        Field("datekey", "dateId", "bigint"),
        Field("datecalendarday", "dayOfMonth", "int"),
        Field("datecalendaryear", "year", "int"),
        Field("weeknumberofseason", "weekNumber", "int"),
    ),
)
STORES = Layout(
    "store",
    (
        Field("storeid", "storeId", "bigint"),
        Field("channel", "channel", "string"),
        Field("country", "country", "string"),
    ),
)
PRODUCTS = Layout(
    "product",
    (
        Field("productid", "productId", "string"),
        Field("division", "division", "string"),
        Field("gender", "gender", "string"),
        Field("category", "category", "string"),
    ),
)
SALE_HISTORY = Layout(
    "sale history", (*SALES.fields, Field("loaded_at", "loadedAt", "timestamp"))
)
SALE_FILES = Layout(
    "sale files",
    (
        Field("file_id", "fileId", "bigint"),
        Field("file_name", "fileName", "string"),
        Field("received_at", "receivedAt", "timestamp"),
        Field("csv_text", "csvText", "string"),
    ),
)
SALE_CHANGES = Layout(
    "sale changes",
    (
        Field("change_id", "changeId", "bigint"),
        Field("change_type", "changeType", "string"),
        *SALES.fields,
        Field("changed_at", "changedAt", "timestamp"),
        Field("logged_at", "loggedAt", "timestamp"),
    ),
)
PRODUCT_CHANGES = Layout(
    "product changes",
    (
        Field("change_id", "changeId", "bigint"),
        *PRODUCTS.fields,
        Field("replaced_by", "replacedBy", "string"),
        Field("changed_at", "changedAt", "timestamp"),
    ),
)
_PLAN_WEEK_FIELDS_DDL = ", ".join(f"{tag.lower()}: double" for tag in WEEK_TAGS)
PRODUCT_PLANS = Layout(
    "product plans",
    (
        Field("plan_id", "planId", "bigint"),
        Field("productid", "productId", "string"),
        Field("plan_year", "planYear", "int"),
        Field("submitted_at", "submittedAt", "timestamp"),
        Field(
            "datarows",
            "dataRows",
            f"array<struct<datarowid: string, datarow: struct<{_PLAN_WEEK_FIELDS_DDL}>>>",
        ),
    ),
)
JOB_SPECS = Layout(
    "job specifications",
    (
        Field("spec_id", "specId", "bigint"),
        Field("spec_text", "specText", "string"),
    ),
)

SALE_COLUMNS = SALES.names

# Change events are applied in this order, regardless of when they arrive.
CHANGE_ORDER = ("changedAt", "changeId")
