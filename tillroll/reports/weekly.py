"""The weekly report: 52 zero-filled weeks of net sales and units for every business key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    lit,
    lpad,
    posexplode,
    upper,
)

from tillroll.functions.keys import (
    KEY_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    REPORT_HEADER_COLUMNS,
    REPORT_HEADER_SCHEMA,
    REPORT_GROUP_COLUMNS,
    unique_key,
)
from tillroll.functions.measures import MEASURE_LABELS, MEASURES, sum_columns
from tillroll.functions.periods import WEEK_TAGS, WEEKS_PER_YEAR, week_tag
from tillroll.operators.calendar import report_days, retail_days, with_seasons
from tillroll.operators.series import fill_periods
from tillroll.operators.star_join import star_totals
from tillroll.sinks.report_files import ReportFiles
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder

WEEKS = range(1, WEEKS_PER_YEAR + 1)
_WEEK_FIELDS_DDL = ", ".join(f"{tag} double" for tag in WEEK_TAGS)
WEEKLY_SCHEMA = f"{REPORT_HEADER_SCHEMA}, dataRows array<struct<dataRowId string, dataRow struct<{_WEEK_FIELDS_DDL}>>>"


def weekly_totals(star: Star) -> DataFrame:
    """Aggregate net sales and units by report row and `weekNumber` in a single pass over the sales."""
    return star_totals(
        star, report_days(star.calendar), [*REPORT_GROUP_COLUMNS, "weekNumber"]
    )


def weekly_report(star: Star) -> DataFrame:
    """Build the nested weekly report. Equal week numbers are summed across seasons; see `with_retail_calendar`."""
    return nest_weeks(weekly_totals(star))


def with_retail_calendar(star: Star) -> Star:
    """Replace the calendar with inferred retail years and weeks, so that all 52 weeks can be populated."""
    days = retail_days(star.calendar).withColumnsRenamed(
        {"retailYear": "year", "retailWeek": "weekNumber"}
    )
    return replace(star, calendar=days)


def nest_weeks(totals: DataFrame, label: str = "dataRowId") -> DataFrame:
    """Pivot weekly totals into report rows whose `dataRows` array holds each measure's label and W1 to W52.

    The only shuffle is by `uniqueKey`, so spelling variants that share a key end up in the same file.
    """
    keyed = totals.withColumn("uniqueKey", unique_key()).repartition("uniqueKey")
    pivoted = (
        keyed.groupBy(*REPORT_HEADER_COLUMNS)
        .pivot("weekNumber", list(WEEKS))
        .agg(*sum_columns(*MEASURES))
    )
    data_rows = _build_data_rows(
        lambda measure_index, week: f"coalesce(double(`{week}_{MEASURES[measure_index]}`), 0D)",
        label,
    )
    return pivoted.select(*REPORT_HEADER_COLUMNS, data_rows)


def sum_reports(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two nested reports element-wise."""
    data_rows = _build_data_rows(
        lambda measure_index, week: f"sum(dataRows[{measure_index}].dataRow.W{week})"
    )
    return left.unionByName(right).groupBy(*REPORT_HEADER_COLUMNS).agg(data_rows)


def _build_data_rows(
    value_sql: Callable[[int, int], str], label: str = "dataRowId"
) -> Column:
    """Build the `dataRows` column. `value_sql` returns the SQL expression for a given measure index and week."""

    def build_measure_struct(measure_index: int) -> str:
        week_fields = ", ".join(
            f"'W{week}', {value_sql(measure_index, week)}" for week in WEEKS
        )
        return f"named_struct('{label}', '{MEASURE_LABELS[MEASURES[measure_index]]}', 'dataRow', named_struct({week_fields}))"

    return expr(
        f"array({', '.join(map(build_measure_struct, range(len(MEASURES))))})"
    ).alias("dataRows")


def weeks_to_arrays(report: DataFrame, label: str = "dataRowId") -> DataFrame:
    """Convert each `dataRow` of a nested report from a struct of 52 fields to an array of 52 values."""
    week_fields = ", ".join(f"measure.dataRow.{tag}" for tag in WEEK_TAGS)
    transform_sql = f"transform(dataRows, measure -> named_struct('{label}', measure.{label}, 'dataRow', array({week_fields})))"
    return report.withColumn("dataRows", expr(transform_sql))


def to_wide_format(report: DataFrame) -> DataFrame:
    """Flatten a nested report to one row per measure with the columns W1 to W52."""
    return report.select(*REPORT_HEADER_COLUMNS, inline("dataRows")).select(
        *REPORT_HEADER_COLUMNS, "dataRowId", "dataRow.*"
    )


def to_long_format(report: DataFrame) -> DataFrame:
    """Explode a nested report to one row per measure and week."""
    measures = weeks_to_arrays(report).select(
        *REPORT_HEADER_COLUMNS, inline("dataRows")
    )
    exploded = measures.select(
        *REPORT_HEADER_COLUMNS,
        "dataRowId",
        posexplode("dataRow").alias("offset", "value"),
    )
    return exploded.select(
        *REPORT_HEADER_COLUMNS,
        "dataRowId",
        week_tag(col("offset") + 1).alias("weekTag"),
        "value",
    )


def unnest_weeks(report: DataFrame) -> DataFrame:
    """Convert a nested report back to weekly totals; the inverse of `nest_weeks`."""
    measure_arrays = (
        col("dataRows")[index]["dataRow"].alias(measure)
        for index, measure in enumerate(MEASURES)
    )
    with_arrays = weeks_to_arrays(report).select(*REPORT_GROUP_COLUMNS, *measure_arrays)
    exploded = with_arrays.select(
        *REPORT_GROUP_COLUMNS, posexplode(arrays_zip(*MEASURES)).alias("offset", "week")
    )
    return exploded.select(
        *REPORT_GROUP_COLUMNS, (col("offset") + 1).alias("weekNumber"), "week.*"
    )


def to_consumer_documents(totals: DataFrame) -> DataFrame:
    """Format weekly totals for downstream systems: year labels such as 'RY24', upper-case attributes and `rowId`."""
    year_label = concat(
        lit("RY"), lpad(F.abs(col("year") % 100).cast("string"), 2, "0")
    )
    relabelled = totals.withColumns(
        {"year": year_label, **{name: upper(name) for name in KEY_ATTRIBUTES}}
    )
    return nest_weeks(relabelled, "rowId").select(
        "uniqueKey", *PRODUCT_ATTRIBUTES, "channel", "year", "dataRows"
    )


def weekly_report_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested weekly report from the loaded sales without writing it."""
    return weekly_report(Warehouse(spark, data_dir).star())


def weekly_report_season(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly report as JSON, using inferred retail weeks."""
    report = weekly_report(with_retail_calendar(Warehouse(spark, data_dir).star()))
    return weeks_to_arrays(
        ReportFiles(output or new_folder(spark, "weekly-season"), "json").deliver(
            report
        )
    )


def weekly_report_flat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly report as wide-format CSV with 52 week columns."""
    wide_report = to_wide_format(weekly_report_nested(spark, data_dir))
    return ReportFiles(output or new_folder(spark, "weekly-sheet"), "csv").deliver(
        wide_report
    )


def weekly_report_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly report as JSON and read it back in long format, with one row per measure and week."""
    sink = ReportFiles(output or new_folder(spark, "weekly"), "json")
    return to_long_format(sink.deliver(weekly_report_nested(spark, data_dir)))


def consumption_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weekly report as JSON documents in the schema that downstream systems expect."""
    documents = to_consumer_documents(weekly_totals(Warehouse(spark, data_dir).star()))
    return weeks_to_arrays(
        ReportFiles(output or new_folder(spark, "documents"), "json").deliver(
            documents
        ),
        "rowId",
    )


def densify_key_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 52 weeks of every report row. `filled` distinguishes weeks without sales from those that net to 0."""
    totals = weekly_totals(Warehouse(spark, data_dir).star()).withColumn(
        "uniqueKey", unique_key()
    )
    dense_weeks = fill_periods(
        totals, REPORT_HEADER_COLUMNS, "weekNumber", MEASURES, 1, WEEKS_PER_YEAR
    )
    return dense_weeks.select(
        *REPORT_HEADER_COLUMNS,
        week_tag("weekNumber").alias("weekTag"),
        *MEASURES,
        "filled",
    )


def calendar_season_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar day with its inferred season, retail year and retail week."""
    return with_seasons(Warehouse(spark, data_dir).calendar()).withColumn(
        "weekTag", week_tag("retailWeek")
    )
