"""Plan-versus-actual comparison and store allocation for buyers' weekly plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    get,
    isnotnull,
    map_from_entries,
    row_number,
    struct,
    transform,
    zeroifnull,
)

from tillroll.functions.measures import (
    MEASURE_LABELS,
    MEASURES,
    is_sale,
    sum_array,
    sum_columns,
)
from tillroll.functions.periods import WEEK_TAGS, integer_divide
from tillroll.operators.calendar import retail_days
from tillroll.operators.joins import prefilter_by_keys
from tillroll.operators.latest import latest_per_key
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse

PLAN_KEY_COLUMNS = ["productId", "planYear"]


def get_latest_targets(plans: DataFrame) -> DataFrame:
    """Return the latest plan per product and year, with `amountTargets` and `unitTargets` as 52-week arrays."""

    def get_measure_row(measure: str) -> Column:
        return get(
            F.filter(
                "dataRows", lambda row: row["datarowid"] == MEASURE_LABELS[measure]
            ),
            0,
        )["datarow"]

    def build_week_array_sql(struct_col: str) -> str:
        return f"array({', '.join(f'coalesce({struct_col}.{tag.lower()}, 0D)' for tag in WEEK_TAGS)})"

    latest_plans = latest_per_key(plans, PLAN_KEY_COLUMNS, ["submittedAt", "planId"])
    targets = latest_plans.select(
        *PLAN_KEY_COLUMNS,
        "planId",
        get_measure_row("netSales").alias("amounts"),
        get_measure_row("salesUnits").alias("units"),
    )
    return targets.selectExpr(
        *PLAN_KEY_COLUMNS,
        "planId",
        f"{build_week_array_sql('amounts')} AS amountTargets",
        f"{build_week_array_sql('units')} AS unitTargets",
    )


def compare_plans_to_actuals(
    plans: DataFrame, sales: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return planned and actual totals per plan; `weeklyUnitGap` sums the absolute weekly deviations from target."""
    days = retail_days(calendar).withColumnRenamed("retailYear", "planYear")
    weekly_actuals = (
        join_days(prefilter_by_keys(sales, plans, "productId"), days)
        .groupBy(*PLAN_KEY_COLUMNS, "retailWeek")
        .agg(*sum_columns(*MEASURES))
    )
    units_by_week = map_from_entries(collect_list(struct("retailWeek", "salesUnits")))
    yearly_actuals = weekly_actuals.groupBy(*PLAN_KEY_COLUMNS).agg(
        *sum_columns(*MEASURES), units_by_week.alias("sold")
    )

    weekly_deviations = transform(
        "unitTargets",
        lambda target, offset: F.abs(target - zeroifnull(col("sold")[offset + 1])),
    )
    return (
        get_latest_targets(plans)
        .join(yearly_actuals, PLAN_KEY_COLUMNS, "left")
        .select(
            *PLAN_KEY_COLUMNS,
            "planId",
            sum_array(col("amountTargets")).alias("plannedNetSales"),
            zeroifnull("netSales").alias("actualNetSales"),
            sum_array(col("unitTargets")).alias("plannedUnits"),
            zeroifnull("salesUnits").alias("actualUnits"),
            sum_array(weekly_deviations).alias("weeklyUnitGap"),
        )
    )


def allocate_plans(plans: DataFrame, sales: DataFrame) -> DataFrame:
    """Allocate each plan's units to stores in proportion to units sold, using the largest remainder method."""
    planned_units = get_latest_targets(plans).select(
        *PLAN_KEY_COLUMNS, floor(sum_array(col("unitTargets"))).alias("planned")
    )
    valid_sales = prefilter_by_keys(
        sales.where(is_sale() & isnotnull("storeId")), plans, "productId"
    )
    store_units = (
        valid_sales.groupBy("productId", "storeId")
        .agg(F.sum("salesUnits").alias("soldUnits"))
        .join(planned_units, "productId")
    )

    # Each window partition has one row per store. Decimals keep quotas and remainders exact beyond the bigint range.
    plan_window = Window.partitionBy(*PLAN_KEY_COLUMNS)
    numerator = col("planned").cast("decimal(19, 0)") * col("soldUnits")
    total_units = col("whole")
    quotas = store_units.withColumn(
        "whole", F.sum("soldUnits").over(plan_window)
    ).where(col("planned") > 0)
    quotas = quotas.withColumns(
        {
            "quota": integer_divide(numerator, total_units),
            "remainder": (numerator % total_units).cast("bigint"),
        }
    )
    unallocated_units = col("planned") - F.sum("quota").over(plan_window)
    gets_extra_unit = (
        row_number().over(plan_window.orderBy(desc("remainder"), "storeId"))
        <= unallocated_units
    )
    allocated_units = col("quota") + gets_extra_unit.cast("int")
    return quotas.select(
        *PLAN_KEY_COLUMNS,
        "storeId",
        "soldUnits",
        allocated_units.alias("allocatedUnits"),
    )


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers' weekly plans with actual sales, per product and retail year."""
    warehouse = Warehouse(spark, data_dir)
    return compare_plans_to_actuals(
        warehouse.product_plans(), warehouse.sales(), warehouse.calendar()
    )


def plan_store_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each product's planned yearly units to its stores, in whole units that sum exactly to the plan."""
    warehouse = Warehouse(spark, data_dir)
    return allocate_plans(warehouse.product_plans(), warehouse.sales())
