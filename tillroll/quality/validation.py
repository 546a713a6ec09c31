"""Data quality checks and profiling for the four raw exports, run before any processing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, length, lit, struct, when

from tillroll.functions.keys import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillroll.functions.measures import MEASURES, total, totals
from tillroll.functions.periods import WEEKS_PER_YEAR
from tillroll.functions.text import is_padded
from tillroll.operators.star_join import joined_totals
from tillroll.sources import layouts
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import new_folder, write_table


def check_exports(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate the raw string-typed exports and return `failedRows` and `totalRows` per table and check."""
    star = Star(
        layouts.SALES.typed_with_original(sales),
        layouts.CALENDAR.typed_with_original(calendar),
        layouts.STORES.typed_with_original(stores),
        layouts.PRODUCTS.typed(products),
    )
    numeric_checks = {"bad_number": col("badNumber")}
    sales_checks = {**numeric_checks, "missing_measure": _any_of(map(isnull, MEASURES))}
    foreign_key_checks = {
        "unknown_date": star.calendar.select("dateId"),
        "unknown_store": star.stores.select("storeId"),
        "unknown_product": star.products.select("productId"),
    }
    calendar_checks = {
        **numeric_checks,
        "bad_week": isnull("weekNumber")
        | ~col("weekNumber").between(1, WEEKS_PER_YEAR),
        "missing_year": isnull("year"),
    }
    results = [
        _count_failures(
            "raw_sales", star.sales, "saleId", sales_checks, **foreign_key_checks
        ),
        _count_failures("raw_calendar", star.calendar, "dateId", calendar_checks),
        _count_failures(
            "raw_stores",
            star.stores,
            "storeId",
            {**numeric_checks, **_attribute_checks(STORE_ATTRIBUTES)},
        ),
        _count_failures(
            "products",
            star.products,
            "productId",
            _attribute_checks(PRODUCT_ATTRIBUTES),
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def profile_text(df: DataFrame) -> DataFrame:
    """Return one row per string column with its null, distinct and padded counts, lengths and most frequent value.

    The input is scanned once, and all statistics are derived from the value counts.
    """
    value, row_count = col("value"), col("count")
    value_counts = (
        df.unpivot([], df.columns, "columnName", "value")
        .groupBy("columnName", "value")
        .count()
    )
    profile = value_counts.groupBy("columnName").agg(
        total(row_count).alias("totalRows"),
        total(row_count, value.isNull()).alias("nullRows"),
        count(value).alias("distinctValues"),
        total(row_count, is_padded(value)).alias("paddedRows"),
        total(row_count, value.rlike(r"\A[0-9]++\z")).alias("digitRows"),
        F.min(length(value)).alias("minLength"),
        F.max(length(value)).alias("maxLength"),
        F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
            "topValue"
        ),
        F.max(when(value.isNotNull(), row_count)).alias("topRows"),
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("columnName")
    )
    count_cols = [
        "totalRows",
        "nullRows",
        "distinctValues",
        "paddedRows",
        "digitRows",
        "topRows",
    ]
    return column_names.join(profile, "columnName", "left").fillna(0, count_cols)


def validate_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the four exports and write the number of rows that fail each check."""
    warehouse = Warehouse(spark, data_dir)
    results = check_exports(
        warehouse.raw_sales(),
        warehouse.raw_calendar(),
        warehouse.raw_stores(),
        warehouse.raw_products(),
    )
    return write_table(results, output or new_folder(spark, "checks"))


def raw_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the sales export to detect format changes before loading."""
    return profile_text(
        Warehouse(spark, data_dir)
        .raw_sales()
        .toDF(*(field.stored for field in layouts.SALES.fields))
    )


def _count_failures(
    table_name: str,
    rows: DataFrame,
    key: str,
    checks: Mapping[str, Column],
    **foreign_key_checks: DataFrame,
) -> DataFrame:
    """Count the rows that fail each check or have a null or duplicate key.

    `foreign_key_checks` maps check names to single-column DataFrames of valid values for the same column in `rows`.
    """
    checks = {"missing_key": isnull(key), **checks}
    lookups = {
        valid_keys.columns[0]: valid_keys.distinct().withColumn(name, lit(False))
        for name, valid_keys in foreign_key_checks.items()
    }
    check_names = [*checks, *foreign_key_checks]
    check_results = joined_totals(
        rows.withColumns({**checks, "rows": lit(1)}),
        lookups,
        check_names,
        ["rows"],
        how="left",
    )
    failures = check_results.fillna(True, list(foreign_key_checks)).select(
        col("rows").alias("totalRows"),
        *(when(col(name), col("rows")).alias(name) for name in check_names),
    )
    duplicates = (
        rows.groupBy(key).agg(count(key).alias("count")).where(col("count") > 1)
    )
    partial_counts = failures.unionByName(
        duplicates.select(col("count").alias("repeated_key")), allowMissingColumns=True
    )
    counts = partial_counts.agg(*totals(*partial_counts.columns))
    return counts.unpivot("totalRows", None, "checkName", "failedRows").select(
        lit(table_name).alias("tableName"), "checkName", "failedRows", "totalRows"
    )


def _attribute_checks(attributes: Sequence[str]) -> dict[str, Column]:
    return {
        "missing_attribute": _any_of(map(isnull, attributes)),
        "untrimmed_attribute": _any_of(is_padded(col(name)) for name in attributes),
    }


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
