"""Streaming jobs for sales reporting, ingestion and deduplication."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.measures import MEASURES, totals
from tillroll.quality.integrity import UNKNOWN_KEYS, flag_unknown_keys
from tillroll.reports.weekly import WEEKLY_SCHEMA, sum_reports, weekly_report
from tillroll.sinks.stored_table import BucketSpec, StoredTable
from tillroll.sources.feeds import (
    FILES_PER_BATCH,
    RECORD_POSITION_COLUMNS,
    read_csv_stream,
    find_headers,
    with_record_numbers,
    validate_and_drop_headers,
)
from tillroll.sources.layouts import SALE_COLUMNS, SALES
from tillroll.sources.star import Dimensions
from tillroll.storage.workspace import cached, materialize
from tillroll.streaming.base import StreamJob


class LiveWeeklyReport(StreamJob):
    """Incrementally updates the nested weekly report by adding each batch's aggregates to the stored rows."""

    reads = SALES
    schema = WEEKLY_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder, BucketSpec.of_years())
        self.dimensions = dimensions

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pivot only this batch and merge its totals into the stored report by business key."""
        batch_report_df = materialize(
            weekly_report(self.dimensions.with_sales(batch_df))
        )
        self.table.rewrite(
            batch_report_df,
            lambda stored_df: sum_reports(stored_df, batch_report_df),
            batch_id,
        )


class SalesIntake(StreamJob):
    """Validates raw sales records and appends each to either the typed table or the quarantine table."""

    reads = SALES
    schema = SALES.schema

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        super().__init__(spark, folder)
        self.dimensions = dimensions
        quarantine_schema = f"{SALES.schema}, outcome string, original struct<{SALES.text_schema}>, faultyFile string"
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", quarantine_schema)

    def watch(
        self,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        multi_line: bool = False,
    ) -> DataFrame:
        """Stream CSV files from a folder. `multi_line` allows line breaks inside quoted values."""
        return read_csv_stream(
            self.spark, folder, self.reads, files_per_batch, multi_line
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append valid rows and quarantine the rest with their first error: bad header, missing value or unknown key.

        A bad header makes every value in the file unreliable, so its rows keep only their raw text and file name.
        The batch is reread for that text only if it contains such a file.
        """
        typed_df = SALES.typed_with_original(
            with_record_numbers(batch_df), *RECORD_POSITION_COLUMNS
        )
        flagged_df = flag_unknown_keys(self.dimensions.with_sales(typed_df))
        rejection_reason = coalesce(
            when(reduce(or_, map(isnull, SALE_COLUMNS)), "missing_value"),
            *(when(col(flag), reason) for flag, reason in UNKNOWN_KEYS.items()),
        )
        raw_record = when(rejection_reason.isNotNull(), col("original")).alias(
            "original"
        )
        with cached(
            flagged_df.select(
                *SALE_COLUMNS,
                rejection_reason.alias("outcome"),
                raw_record,
                *RECORD_POSITION_COLUMNS,
            )
        ) as checked_df:
            # Header rows fail the numeric casts, so they are rejected and keep their raw text. Finding them also
            # populates the cache, which both appends would otherwise compute.
            headers = find_headers(
                checked_df.select("original.*", *RECORD_POSITION_COLUMNS), SALES
            )
            valid_file_rows_df = checked_df.where(
                ~headers.opens_file & ~headers.in_faulty_file
            )
            invalid_file_rows_df = validate_and_drop_headers(
                batch_df, SALES, headers
            ).where(isnotnull("faultyFile"))
            bad_header_df = invalid_file_rows_df.withColumns(
                {"outcome": lit("bad_header"), "original": struct(*SALE_COLUMNS)}
            )
            rejected_df = valid_file_rows_df.where(isnotnull("outcome"))
            rows_by_table = {
                self.table: valid_file_rows_df.where(isnull("outcome")),
                self.quarantine: rejected_df.unionByName(
                    bad_header_df.drop(*SALE_COLUMNS), allowMissingColumns=True
                ),
            }
            run_concurrently(
                self.spark,
                lambda table: table.append(rows_by_table[table], batch_id),
                rows_by_table,
            )

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the tables of accepted and quarantined sales with their lookup keys."""
        return {self.table: "saleId", self.quarantine: "saleId"}

    def result(self) -> DataFrame:
        """Return row counts, amounts and units by sale date and outcome for accepted and quarantined sales."""
        accepted_df = self.table.read().withColumn("outcome", lit("accepted"))
        combined_df = accepted_df.unionByName(
            self.quarantine.read().drop("original", "faultyFile")
        )
        return combined_df.groupBy("dateId", "outcome").agg(
            count("*").alias("salesRows"), *totals(*MEASURES)
        )


class SalesDeduplicator(StreamJob):
    """Emits each version of a sale once, no matter how late a duplicate arrives.

    Rows without a sale ID cannot be deduplicated and are always emitted. The output table doubles as
    the deduplication state, as a state store would hold a second copy of every sale on executor disks.
    """

    reads = SALES
    schema = SALES.schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, BucketSpec.of_ids("saleId"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate within the batch and against stored rows with the same sale IDs in a single aggregation."""
        sales_df = batch_df.select(*SALE_COLUMNS)
        keyed_df = sales_df.where(isnotnull("saleId"))
        stored_df = self.table.find(keyed_df)
        combined_df = keyed_df.withColumn("isNew", lit(True)).unionByName(
            stored_df.withColumn("isNew", lit(False))
        )
        new_df = (
            combined_df.groupBy(*SALE_COLUMNS)
            .agg(every("isNew").alias("isNew"))
            .where("isNew")
            .drop("isNew")
        )
        self.table.append(
            new_df.unionByName(sales_df.where(isnull("saleId"))), batch_id
        )

    def appended_tables(self) -> dict[StoredTable, str]:
        """Return the deduplicated sales table with its lookup key."""
        return {self.table: "saleId"}
