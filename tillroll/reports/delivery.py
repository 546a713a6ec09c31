"""Report delivery: one file per key, in every supported format, or as a reconciled weekly and yearly pair."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    substring_index,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.keys import REPORT_HEADER_COLUMNS
from tillroll.functions.measures import HALF_A_CENT, MEASURES, sum_array, total, totals
from tillroll.reports.weekly import (
    nest_weeks,
    weekly_report,
    weekly_totals,
    weeks_to_arrays,
)
from tillroll.reports.yearly import lay_out_years, restore_measure_names
from tillroll.session import default_settings
from tillroll.sinks.report_files import FLAT_FORMATS, NESTED_FORMATS, ReportFiles
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.files import Storage, staging_path_for
from tillroll.storage.workspace import materialize, new_folder

READABLE_NAME_LENGTH = 80
# On local disks, Hadoop would otherwise write a hidden checksum file for each of the many small files.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Amounts match if they are within half a cent, or within the floating-point error of very large sums.
RELATIVE_TOLERANCE = 1e-9


class ReportMismatchError(RuntimeError):
    """Raised when the written weekly and yearly reports have different totals."""


def write_per_key(report: DataFrame, sink: ReportFiles) -> DataFrame:
    """Write one partition directory with a single data file per `uniqueKey`, and read the report back.

    Keys may contain any character and exceed file name limits, so each directory is named with a readable
    prefix and a hash of the full key. The key itself is preserved in the records.
    """
    spark = report.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    key_prefix = F.left(
        regexp_replace("uniqueKey", "[^A-Z0-9_]+", "-"), lit(READABLE_NAME_LENGTH)
    )
    keyed = report.withColumn("key", concat_ws("-", key_prefix, sha2("uniqueKey", 256)))
    # The cost is dominated by opening files rather than data volume, so small partitions must not be coalesced.
    replace(sink, options={**NO_CHECKSUM_FILES, **sink.options}).write(
        keyed.repartition(parallelism, "key"), "key"
    )
    # By default, partition discovery would launch a task per directory just to list a single file.
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    ):
        return sink.read(spark, report.schema)


def roll_up_weeks(report: DataFrame) -> DataFrame:
    """Sum the weeks in each row of a nested report, and count those with non-zero units as `activeWeeks`."""
    amounts, units = (
        col("dataRows")[index]["dataRow"] for index in range(len(MEASURES))
    )
    rollup_cols = {
        "netSales": sum_array(amounts),
        "salesUnits": sum_array(units),
        "activeWeeks": size(F.filter(units, lambda x: x != 0)),
    }
    return weeks_to_arrays(report).withColumns(rollup_cols).drop("dataRows")


def row_totals(report: DataFrame) -> DataFrame:
    """Return each row of a delivered weekly or yearly report with its total `netSales` and integer `salesUnits`."""
    with_totals = (
        roll_up_weeks(report)
        if "dataRows" in report.columns
        else restore_measure_names(report)
    )
    return with_totals.withColumn("salesUnits", col("salesUnits").cast("bigint"))


def build_weekly_and_yearly(star: Star) -> tuple[DataFrame, DataFrame]:
    """Build the weekly and yearly reports from a single pass over the sales."""
    totals_by_week = materialize(weekly_totals(star))
    return nest_weeks(totals_by_week), lay_out_years(totals_by_week)


def write_all_formats(
    weekly: DataFrame, yearly: DataFrame, output_dir: str
) -> DataFrame:
    """Write each report in every format that supports its schema, and return summary metrics of the written files."""

    def write_and_summarize(target: tuple[str, str]) -> DataFrame:
        granularity, file_format = target
        sink = ReportFiles(
            f"{output_dir}/{granularity.lower()}-{file_format}", file_format
        )
        written = sink.deliver(weekly if granularity == "Weekly" else yearly)
        return row_totals(written).agg(
            lit(granularity).alias("granularity"),
            lit(file_format).alias("format"),
            count("*").alias("reportRows"),
            count_distinct("uniqueKey").alias("distinctKeys"),
            total(length("uniqueKey")).alias("keyCharacters"),
            *totals(*MEASURES),
        )

    targets = [
        *(("Weekly", fmt) for fmt in NESTED_FORMATS),
        *(("Yearly", fmt) for fmt in FLAT_FORMATS),
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(weekly.sparkSession, write_and_summarize, targets),
    )


def compare_reports(weekly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Compare weekly and yearly totals row by row. `agrees` is false for rows missing from either report."""
    join_key = struct(*REPORT_HEADER_COLUMNS).alias("row")
    weekly_rows = roll_up_weeks(weekly).select(
        join_key,
        col("netSales").alias("weeklyNetSales"),
        col("salesUnits").alias("weeklyUnits"),
        "activeWeeks",
    )
    year_totals = struct(
        col("netSales").alias("yearlyNetSales"), col("salesUnits").alias("yearlyUnits")
    )
    yearly_rows = restore_measure_names(yearly).select(
        join_key, year_totals.alias("yearly")
    )
    totals_match = (
        col("activeWeeks").isNotNull()
        & col("yearly").isNotNull()
        & (col("weeklyUnits") == zeroifnull("yearly.yearlyUnits"))
        & _amounts_match(col("weeklyNetSales"), zeroifnull("yearly.yearlyNetSales"))
    )
    return weekly_rows.join(yearly_rows, "row", "full").select(
        "row.*",
        "weeklyNetSales",
        "weeklyUnits",
        "activeWeeks",
        "yearly.*",
        totals_match.alias("agrees"),
    )


def publish_reports(weekly: DataFrame, yearly: DataFrame, output_dir: str) -> DataFrame:
    """Publish `output_dir`/weekly and `output_dir`/yearly together, only if their written totals match.

    Both are written to a hidden staging directory and published with a single rename. Reports that are
    already published are left unchanged. Returns the comparison of the published files.
    """
    spark = weekly.sparkSession
    storage = Storage(spark)

    def get_targets(root: str) -> list[tuple[ReportFiles, DataFrame]]:
        return [
            (ReportFiles(f"{root}/weekly", "json"), weekly),
            (ReportFiles(f"{root}/yearly", "csv"), yearly),
        ]

    def read_and_compare(root: str) -> DataFrame:
        return compare_reports(
            *(sink.read(spark, report.schema) for sink, report in get_targets(root))
        )

    if not storage.exists(output_dir):
        staging_path = staging_path_for(output_dir)
        run_concurrently(
            spark, lambda target: ReportFiles.write(*target), get_targets(staging_path)
        )
        mismatch_count = read_and_compare(staging_path).where("not agrees").count()
        if mismatch_count:
            raise ReportMismatchError(
                f"{mismatch_count} rows differ; nothing was published, and the files are in {staging_path}"
            )
        storage.move(staging_path, output_dir)
    return read_and_compare(output_dir)


def weekly_report_file_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly report as one JSON file per business key, and return each file's row count and totals."""
    report = weekly_report(Warehouse(spark, data_dir).star())
    sink = ReportFiles(output or new_folder(spark, "weekly-by-key"), "json")
    written = write_per_key(report, sink).withColumn(
        "fileName", substring_index("_metadata.file_path", "/", -2)
    )
    per_file = roll_up_weeks(written).groupBy("uniqueKey", "fileName")
    return per_file.agg(count("*").alias("reportRows"), *totals(*MEASURES))


def report_format_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both reports in every supported format and read them back, returning metrics to verify the round trip."""
    return write_all_formats(
        *build_weekly_and_yearly(Warehouse(spark, data_dir).star()),
        output or new_folder(spark, "formats"),
    )


def weekly_yearly_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the weekly and yearly reports together after reconciling their written totals."""
    return publish_reports(
        *build_weekly_and_yearly(Warehouse(spark, data_dir).star()),
        output or new_folder(spark, "pair"),
    )


def _amounts_match(left: Column, right: Column) -> Column:
    tolerance = greatest(F.abs(left), F.abs(right)) * RELATIVE_TOLERANCE
    return F.abs(left - right) < greatest(tolerance, lit(HALF_A_CENT))
