"""The monthly sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.keys import (
    REPORT_HEADER_COLUMNS,
    REPORT_GROUP_COLUMNS,
    unique_key,
)
from tillroll.functions.measures import MEASURES
from tillroll.functions.periods import MONTHS_PER_YEAR
from tillroll.operators.calendar import month_days
from tillroll.operators.series import fill_periods
from tillroll.operators.star_join import star_totals
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse


def monthly_totals(star: Star) -> DataFrame:
    """Return totals for all twelve months of every report row, zero-filling months without sales."""
    totals_by_month = star_totals(
        star, month_days(star.calendar), [*REPORT_GROUP_COLUMNS, "month"]
    ).withColumn("uniqueKey", unique_key())
    return fill_periods(
        totals_by_month, REPORT_HEADER_COLUMNS, "month", MEASURES, 1, MONTHS_PER_YEAR
    ).drop("filled")


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report, inferring months from the day of month."""
    return monthly_totals(Warehouse(spark, data_dir).star())
