"""Year-to-date and year-over-year sales trends on the retail calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tillroll.functions.keys import KEY_ATTRIBUTES
from tillroll.functions.measures import HALF_A_CENT, MEASURES, sum_columns, totals
from tillroll.functions.periods import SEASONS_PER_YEAR, WEEKS_PER_YEAR
from tillroll.operators.calendar import retail_days
from tillroll.operators.joins import lookup_join_null_safe
from tillroll.operators.series import with_prior_year, fill_periods
from tillroll.operators.star_join import join_days, star_totals, join_channels
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse

SERIES_KEY_COLUMNS = ("retailYear", *KEY_ATTRIBUTES)
RETAIL_WEEK_COLUMNS = ("retailYear", "retailWeek")


def compute_year_to_date(star: Star) -> DataFrame:
    """Fill each series to all 52 retail weeks and add running totals and a four-week moving average."""
    weekly_totals = star_totals(
        star, retail_days(star.calendar), [*SERIES_KEY_COLUMNS, "retailWeek"]
    )
    dense_weeks = fill_periods(
        weekly_totals, SERIES_KEY_COLUMNS, "retailWeek", MEASURES, 1, WEEKS_PER_YEAR
    ).drop("filled")
    ytd_window = Window.partitionBy(*SERIES_KEY_COLUMNS).orderBy("retailWeek")
    return dense_weeks.withColumns(
        {
            "netSalesToDate": F.sum("netSales").over(ytd_window),
            "unitsToDate": F.sum("salesUnits").over(ytd_window),
            "fourWeekAverage": avg("netSales").over(
                ytd_window.rowsBetween(-3, Window.currentRow)
            ),
        }
    )


def compare_weeks_to_prior_year(star: Star) -> DataFrame:
    """Compare each key's weekly totals with the prior year's, keeping only retail weeks in the calendar."""
    days = retail_days(star.calendar)
    prior_columns = {"netSales": "priorNetSales", "salesUnits": "priorUnits"}
    weekly_totals = star_totals(star, days, [*RETAIL_WEEK_COLUMNS, *KEY_ATTRIBUTES])
    yoy_totals = with_prior_year(
        weekly_totals, ["retailWeek", *KEY_ATTRIBUTES], "retailYear", prior_columns
    )
    valid_weeks = lookup_join_null_safe(
        yoy_totals,
        days.select(*RETAIL_WEEK_COLUMNS).distinct(),
        RETAIL_WEEK_COLUMNS,
        "left_semi",
    )
    measure_columns = [*prior_columns, *prior_columns.values()]
    unit_ratio = when(col("priorUnits") > 0, col("salesUnits") / col("priorUnits"))
    return valid_weeks.fillna(0, measure_columns).select(
        *RETAIL_WEEK_COLUMNS,
        *KEY_ATTRIBUTES,
        *measure_columns,
        unit_ratio.alias("unitRatio"),
    )


def compute_comparable_store_growth(
    sales: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute growth per retail year and channel for stores with sales in all eight seasons of the two years."""
    season_totals = (
        join_days(sales, retail_days(calendar))
        .groupBy("storeId", "retailYear", "season")
        .agg(*sum_columns("netSales"))
    )
    by_store = season_totals.repartition("storeId")
    yearly_totals = by_store.groupBy("storeId", "retailYear").agg(
        count("*").alias("seasons"), *sum_columns("netSales")
    )
    prior_columns = {"netSales": "priorNetSales", "seasons": "priorSeasons"}
    yoy_totals = with_prior_year(
        yearly_totals, ["storeId"], "retailYear", prior_columns
    )
    comparable_stores = yoy_totals.where(
        col("seasons") + col("priorSeasons") == 2 * SEASONS_PER_YEAR
    )
    by_channel = join_channels(comparable_stores, stores).groupBy(
        "retailYear", "channel"
    )
    channel_totals = by_channel.agg(
        count("*").alias("comparableStores"), *totals("netSales", "priorNetSales")
    )
    prior_sales = col("priorNetSales")
    return channel_totals.withColumn(
        "salesRatio", when(prior_sales >= HALF_A_CENT, col("netSales") / prior_sales)
    )


def weekly_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date totals and a four-week moving average per business key and retail week."""
    return compute_year_to_date(Warehouse(spark, data_dir).star())


def weekly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business key's retail week with the same week of the prior year."""
    return compare_weeks_to_prior_year(Warehouse(spark, data_dir).star())


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth per channel, including only stores that traded throughout both years."""
    tables = Warehouse(spark, data_dir)
    return compute_comparable_store_growth(
        tables.sales(), tables.calendar(), tables.stores()
    )
