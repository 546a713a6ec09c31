"""Helpers for building small DataFrames and files from inline test rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.periods import WEEK_TAGS
from tillroll.sources import layouts
from tillroll.sources.layouts import Layout
from tillroll.sources.star import Star

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
PLAN_WEEKS_TYPE = pa.struct([(tag.lower(), pa.float64()) for tag in WEEK_TAGS])
PLAN_ROWS_TYPE = pa.list_(
    pa.struct([("datarowid", pa.string()), ("datarow", PLAN_WEEKS_TYPE)])
)

CALENDAR = [(1, 1, 2024, 3), (2, 8, 2024, 4), (3, 1, 2025, 3)]
STORES = [(10, "Shop", "NL"), (11, "Shop", "DE"), (12, "Online", "NL")]
PRODUCTS = [
    ("001", "SHOES", "YOUTH", "TRAIL"),
    ("002", "SHOES", "YOUTH", "TRAIL"),
    ("003", "GEAR", "ADULT", "SWIM"),
]


def at(hours: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours, **more)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow so it has size statistics, which one built from a Python list lacks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_star(
    spark: SparkSession, sales, calendar=CALENDAR, stores=STORES, products=PRODUCTS
) -> Star:
    """Create a small star schema. Sales rows have six columns, or seven with the load timestamp."""
    layout = (
        layouts.SALE_HISTORY
        if sales and len(sales[0]) == len(layouts.SALE_HISTORY.fields)
        else layouts.SALES
    )
    return Star(
        create_df(spark, layout.schema, sales),
        create_df(spark, layouts.CALENDAR.schema, calendar),
        create_df(spark, layouts.STORES.schema, stores),
        create_df(spark, layouts.PRODUCTS.schema, products),
    )


def write_parquet(
    path: Path, layout: Layout, rows: Iterable[Sequence], as_text: bool = False
) -> None:
    """Write rows to a Parquet file using the layout's stored column names."""
    types = (
        pa.string() if as_text else ARROW_TYPES.get(field.data_type, PLAN_ROWS_TYPE)
        for field in layout.fields
    )
    schema = pa.schema(zip((field.stored for field in layout.fields), types))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_spec_json(
    base_path="in",
    path="out",
    granularity="Weekly",
    file_format="json",
    files=None,
    **members,
) -> str:
    """Return a job spec as JSON, with `members` adding or overriding top-level keys."""
    spec = {
        "input": {"LocalInput": {"basePath": str(base_path), **(files or {})}},
        "granularity": (
            {granularity: {}} if isinstance(granularity, str) else granularity
        ),
        "output": {"LocalOutput": {"path": str(path), "format": file_format}},
    }
    return json.dumps(spec | members)


def read_data_files(directory: Path) -> dict[str, bytes]:
    """Recursively read the part files in a directory and return their contents keyed by relative path."""
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in sorted(directory.rglob("part-*"))
    }
