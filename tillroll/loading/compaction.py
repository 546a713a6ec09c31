"""Compact the sales table in id order, so that a correction rewrites only the files that may contain its sale."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.loading.corrections import SalesTable
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder

# Target number of files per table, unless the rows per file would fall outside the bounds below.
DEFAULT_FILE_COUNT = 16
MIN_FILE_ROWS, MAX_FILE_ROWS = 1000, 2_000_000


def target_file_count(row_count: int) -> int:
    """Return the target number of files for a table with `row_count` rows."""
    return max(
        1,
        math.ceil(
            row_count
            / min(max(row_count / DEFAULT_FILE_COUNT, MIN_FILE_ROWS), MAX_FILE_ROWS)
        ),
    )


def compact_sales(sales: SalesTable) -> list[str]:
    """Atomically rewrite the table into evenly sized files of consecutive sale ids.

    After the commit, the replaced files that were written through `sales` are deleted.
    Files from earlier runs are retained, and their folders are returned for the table's operator to handle.
    """
    sales.table.compact_by_id(target_file_count(sales.table.count()))
    return sales.table.drop_replaced()


def with_file_positions(df: DataFrame) -> DataFrame:
    """Add the source `fileName` and zero-based `rowInFile` to rows read from Parquet."""
    file_name, row_index = (
        map(col, ("_metadata.file_name", "_metadata.row_index"))
        if df.inputFiles()
        else [lit(None)] * 2
    )
    return df.select(
        "*",
        file_name.cast("string").alias("fileName"),
        row_index.cast("bigint").alias("rowInFile"),
    )


def sales_table_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge point-of-sale changes into the sales table, then compact it into evenly sized files ordered by sale id."""
    warehouse = Warehouse(spark, data_dir)
    sales = SalesTable(spark, output or new_folder(spark, "compacted"))
    sales.start_from(warehouse.sales())
    sales.merge(warehouse.sale_changes())
    compact_sales(sales)
    return with_file_positions(sales.table.read())
