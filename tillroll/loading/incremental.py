"""Incrementally maintain a table of weekly sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    raise_error,
    year,
)

from tillroll.functions.keys import (
    REPORT_HEADER_COLUMNS,
    REPORT_HEADER_SCHEMA,
    REPORT_GROUP_COLUMNS,
    unique_key,
)
from tillroll.functions.measures import COUNT_AND_MEASURES, totals
from tillroll.functions.periods import utc_epoch_day
from tillroll.operators.calendar import report_days
from tillroll.operators.star_join import star_totals
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.layouts import SALE_HISTORY
from tillroll.sources.star import Dimensions, Star
from tillroll.sources.warehouse import Warehouse, read_typed
from tillroll.storage.files import escape_glob
from tillroll.storage.workspace import materialize, new_folder, scratch_space

SCHEMA = (
    f"{REPORT_HEADER_SCHEMA}, weekTag string, "
    "netSales double, salesUnits bigint, salesRows bigint, lastLoadedAt timestamp"
)
LEDGER_SCHEMA = "path string, length bigint, modificationTime timestamp, run int"
FILE_IDENTITY_COLUMNS = ["path", "length", "modificationTime"]
# Batch id = run * BATCHES_PER_RUN + quarter. The id with no quarter added marks the run as complete.
BATCHES_PER_RUN = 10**8


class InputChangedError(RuntimeError):
    """An already processed file was modified or deleted, so the stored totals no longer match the input."""


class WeeklyTotals:
    """Totals per report row and week. Late-arriving sales update past weeks, and each file is counted exactly once.

    Processed files are tracked in a ledger rather than by a watermark, so the remainder of a
    partial load, or a late delivery for an earlier quarter, is handled like any other new file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = StoredTable(spark, path, SCHEMA, BucketSpec.of_years())
        self.ledger = StoredTable(spark, f"{path}/ledger", LEDGER_SCHEMA)

    def catch_up(self, sales_path: str, dimensions: Dimensions) -> None:
        """Process new Parquet files at `sales_path`, in one batch per UTC quarter of load time.

        Processed files are not read again; modifying or deleting one raises `InputChangedError`.
        An interrupted run is completed first, resuming from its first uncommitted batch.
        """
        if self.table.version and not self.ledger.version:
            raise InputChangedError(
                f"{self.table.path} does not say which files it counts; build the totals anew"
            )
        source_files = (
            self.spark.read.format("binaryFile")
            .load(sales_path)
            .select(*FILE_IDENTITY_COLUMNS)
        )
        if self.ledger.version:
            if (
                missing := self.ledger.read()
                .join(source_files, FILE_IDENTITY_COLUMNS, "left_anti")
                .first()
            ):
                raise InputChangedError(
                    f"{missing.path} has changed since it was counted; build the totals anew"
                )
            self._finish_run(dimensions)
        new_files = source_files.join(
            self.ledger.read(), FILE_IDENTITY_COLUMNS, "left_anti"
        )
        if not new_files.isEmpty():
            self.ledger.append(
                new_files.withColumn("run", lit(self.ledger.version + 1))
            )
            self._finish_run(dimensions)

    def _finish_run(self, dimensions: Dimensions) -> None:
        run_id = self.ledger.version
        if self.table.is_done(run_id * BATCHES_PER_RUN):
            return
        paths = [
            escape_glob(row.path)
            for row in self.ledger.read().where(col("run") == run_id).collect()
        ]
        with scratch_space(self.spark):
            star = dimensions.with_sales(read_typed(self.spark, SALE_HISTORY, *paths))
            increments = materialize(
                _aggregate_by_load_quarter(star), partition_by=["quarter"]
            )
            for (quarter,) in sorted(increments.select("quarter").distinct().collect()):
                self._upsert(
                    increments.where(col("quarter") == quarter).drop("quarter"),
                    run_id * BATCHES_PER_RUN + quarter,
                )
        self.table.mark_done(run_id * BATCHES_PER_RUN)

    def _upsert(self, increments: DataFrame, batch_id: int) -> None:
        def merge_totals(existing: DataFrame) -> DataFrame:
            grouped = existing.unionByName(increments).groupBy(
                *REPORT_HEADER_COLUMNS, "weekTag"
            )
            return grouped.agg(
                *totals(*COUNT_AND_MEASURES),
                F.max("lastLoadedAt").alias("lastLoadedAt"),
            )

        self.table.rewrite(increments, merge_totals, batch_id)


def weekly_totals_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored weekly totals one load quarter at a time. Rerun with the same `output` to resume."""
    tables = Warehouse(spark, data_dir)
    weekly_totals = WeeklyTotals(spark, output or new_folder(spark, "weekly-totals"))
    weekly_totals.catch_up(tables.path("sale_history"), tables.dimensions())
    return weekly_totals.table.read()


def _aggregate_by_load_quarter(star: Star) -> DataFrame:
    """Aggregate sales by report row, week and load `quarter` (for example, 20243 for Q3 2024)."""
    load_date = date_from_unix_date(utc_epoch_day("loadedAt"))
    quarter = coalesce(
        year(load_date) * 10 + F.quarter(load_date),
        raise_error("a sale has no load time"),
    )
    sales = star.sales.withColumns(
        {"quarter": quarter, "salesRows": lit(1), "lastLoadedAt": col("loadedAt")}
    )
    group_keys = [*REPORT_GROUP_COLUMNS, "weekTag", "quarter"]
    aggregated = star_totals(
        star.with_sales(sales),
        report_days(star.calendar),
        group_keys,
        COUNT_AND_MEASURES,
        ["lastLoadedAt"],
    )
    return aggregated.withColumn("uniqueKey", unique_key())
