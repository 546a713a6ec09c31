"""Yearly report of net sales and units per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct, zeroifnull

from tillroll.functions.keys import (
    KEY_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    REPORT_HEADER_COLUMNS,
    REPORT_GROUP_COLUMNS,
    unique_key,
)
from tillroll.functions.measures import (
    COUNT_AND_MEASURES,
    MEASURE_LABELS,
    MEASURES,
    sum_columns,
    totals,
)
from tillroll.functions.text import normalize_text
from tillroll.operators.calendar import report_days
from tillroll.operators.latest import first_per_key
from tillroll.operators.star_join import joined_totals, star_totals
from tillroll.sinks.report_files import ReportFiles
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder

# Column names of the measures in the yearly report output.
MEASURE_DISPLAY_NAMES = {"netSales": "Net Sales", "salesUnits": "Sales (Units)"}
UNKNOWN = "UNKNOWN"


def yearly_totals(star: Star) -> DataFrame:
    """Sum net sales and units per report row. Only weeks 1 to 52 are included, to match the weekly totals."""
    return star_totals(star, report_days(star.calendar), REPORT_GROUP_COLUMNS)


def yearly_report(star: Star) -> DataFrame:
    """Build the yearly report in its output schema."""
    return lay_out_years(yearly_totals(star))


def lay_out_years(partial_totals: DataFrame) -> DataFrame:
    """Roll up totals of any finer grain to yearly report rows and apply the display names."""
    yearly_df = partial_totals.groupBy(*REPORT_GROUP_COLUMNS).agg(
        *sum_columns(*MEASURES)
    )
    report = yearly_df.select(
        unique_key().alias("uniqueKey"),
        *PRODUCT_ATTRIBUTES,
        "channel",
        "year",
        *MEASURES,
    )
    return report.withColumnsRenamed(MEASURE_DISPLAY_NAMES)


def restore_measure_names(report: DataFrame) -> DataFrame:
    """Rename a yearly report's measures from their display names back to `netSales` and `salesUnits`."""
    return report.withColumnsRenamed(
        {
            display_name: measure
            for measure, display_name in MEASURE_DISPLAY_NAMES.items()
        }
    )


def to_labelled_rows(yearly_df: DataFrame) -> DataFrame:
    """Reshape yearly totals to the weekly report's structure, with one labelled value per measure."""
    measure_structs = (
        struct(
            lit(label).alias("dataRowId"),
            zeroifnull(measure).cast("double").alias("value"),
        )
        for measure, label in MEASURE_LABELS.items()
    )
    return yearly_df.withColumn("uniqueKey", unique_key()).select(
        *REPORT_HEADER_COLUMNS, array(*measure_structs).alias("dataRows")
    )


def cleanse_dimension(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Normalize the text attributes and deduplicate the dimension by key."""
    return first_per_key(
        dimension.select(
            key, *(normalize_text(name).alias(name) for name in attributes)
        ),
        key,
        attributes,
    )


def cleansed_totals(star: Star) -> DataFrame:
    """Compute yearly totals that count every sale exactly once, filling missing attributes with UNKNOWN."""
    dimensions = {
        "dateId": star.calendar,
        "storeId": cleanse_dimension(star.stores, "storeId", ["channel"]),
        "productId": cleanse_dimension(star.products, "productId", PRODUCT_ATTRIBUTES),
    }
    sales_df = star.sales.withColumn("salesRows", lit(1))
    joined_df = joined_totals(
        sales_df, dimensions, REPORT_GROUP_COLUMNS, COUNT_AND_MEASURES, how="left"
    )
    yearly_df = (
        joined_df.fillna(UNKNOWN, KEY_ATTRIBUTES)
        .groupBy(*REPORT_GROUP_COLUMNS)
        .agg(*totals(*COUNT_AND_MEASURES))
    )
    return yearly_df.withColumn("uniqueKey", unique_key()).select(
        *REPORT_HEADER_COLUMNS, *COUNT_AND_MEASURES
    )


def yearly_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly report for the warehouse sales, with display names, without writing it."""
    return yearly_report(Warehouse(spark, data_dir).star())


def yearly_report_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the yearly totals as JSON, using the weekly report's labelled-row structure."""
    report = to_labelled_rows(yearly_totals(Warehouse(spark, data_dir).star()))
    return ReportFiles(output or new_folder(spark, "yearly-rows"), "json").deliver(
        report
    )


def yearly_report_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly report that merges spelling variants and never drops or double-counts a sale."""
    return cleansed_totals(Warehouse(spark, data_dir).star())
