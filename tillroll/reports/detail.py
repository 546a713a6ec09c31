"""Detail reports at store, product and individual sale grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tillroll.functions.keys import (
    PRODUCT_ATTRIBUTES,
    REPORT_HEADER_COLUMNS,
    REPORT_GROUP_COLUMNS,
    STORE_ATTRIBUTES,
    unique_key,
)
from tillroll.functions.measures import MEASURES, sum_columns
from tillroll.operators.calendar import report_days
from tillroll.operators.joins import lookup_join_null_safe
from tillroll.operators.sizing import (
    fits_broadcast,
    repartition_by_size,
    materialize_if_large,
    partitions_for_input_size,
)
from tillroll.operators.star_join import (
    aggregate_sales,
    filter_by_divisions,
    join_dimensions,
    join_days,
    star_totals,
)
from tillroll.sources.layouts import SALE_COLUMNS
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder, write_table


def store_product_totals(
    sales: DataFrame, calendar: DataFrame, period_cols: Sequence[str]
) -> DataFrame:
    """Aggregate net sales and units by store, product and the calendar columns in `period_cols`."""
    days = report_days(calendar)
    group_cols = ["storeId", *period_cols, "productId"]
    return aggregate_sales(
        sales,
        group_cols,
        lambda df: join_days(df, days)
        .groupBy(*group_cols)
        .agg(*sum_columns(*MEASURES)),
    )


def drill_down(star: Star) -> DataFrame:
    """Break down each report row by store and product, with each combination's `unitShare` of the row total."""
    details = materialize_if_large(
        star_totals(
            star,
            report_days(star.calendar),
            [*REPORT_GROUP_COLUMNS, "storeId", "productId"],
        )
    )
    # Join the totals instead of using a window to avoid skew: one report row can account for most of the detail rows.
    group_totals = (
        details.groupBy(*REPORT_GROUP_COLUMNS)
        .agg(F.sum("salesUnits").alias("rowUnits"))
        .withColumn("uniqueKey", unique_key())
    )
    return lookup_join_null_safe(
        details,
        group_totals,
        REPORT_GROUP_COLUMNS,
        partitions=partitions_for_input_size(details),
    ).select(
        *REPORT_HEADER_COLUMNS,
        "storeId",
        "productId",
        *MEASURES,
        try_divide("salesUnits", "rowUnits").alias("unitShare"),
    )


def enrich_sales(star: Star) -> DataFrame:
    """Enrich each reported sale with its calendar, store and product attributes and its business key."""
    attributes = [
        "dayOfMonth",
        "year",
        "weekTag",
        *STORE_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
    ]
    enriched = join_dimensions(star, report_days(star.calendar), attributes)
    return enriched.select(*SALE_COLUMNS, *attributes, unique_key().alias("uniqueKey"))


def store_week_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales and units per store, week and product."""
    warehouse = Warehouse(spark, data_dir)
    return store_product_totals(
        warehouse.sales(), warehouse.calendar(), ["year", "weekTag"]
    )


def store_year_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales and units per store, year and product."""
    warehouse = Warehouse(spark, data_dir)
    return store_product_totals(warehouse.sales(), warehouse.calendar(), ["year"])


def yearly_store_product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each row of the yearly report by store and product."""
    return drill_down(Warehouse(spark, data_dir).star())


def enriched_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized Parquet table of sales with all their attributes, partitioned by year."""
    star = Warehouse(spark, data_dir).star()
    # If the product dimension is too large to broadcast, the shuffle join already redistributes the sales.
    if fits_broadcast(star.products):
        star = star.with_sales(repartition_by_size(star.sales.select(*SALE_COLUMNS)))
    # Each task writes its own files: a shuffle by year would put a whole year into one task.
    return write_table(
        enrich_sales(star), output or new_folder(spark, "enriched"), ["year"]
    )


def division_sales_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    divisions: Sequence[str] = ("SHOES", "GEAR"),
) -> DataFrame:
    """Write the individual sales of the given divisions as Parquet; an empty list keeps every sale."""
    warehouse = Warehouse(spark, data_dir)
    extract = filter_by_divisions(
        warehouse.sales().select(*SALE_COLUMNS), warehouse.products(), divisions
    )
    return write_table(extract, output or new_folder(spark, "extract"))
