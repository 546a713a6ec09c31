"""Seasonal forecast of weekly units, backtested on the most recent weeks.

Weekly units are modelled as the product of four factors, all estimated from earlier weeks:

* the number of calendar days in the week;
* overall daily units at that time of year, which captures peaks such as Christmas;
* the category's share of overall units around that time of year;
* the level of the series relative to the first three, weighted towards recent weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from tillroll.functions.measures import is_sale, total
from tillroll.functions.periods import WEEKS_PER_SEASON, WEEKS_PER_YEAR
from tillroll.functions.text import normalize_text
from tillroll.operators.calendar import days_with_week_index
from tillroll.operators.joins import lookup_join, lookup_join_null_safe
from tillroll.operators.series import fill_periods
from tillroll.operators.star_join import joined_totals
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize

SERIES_KEYS = ("division", "category")

# A category's share is averaged over this many weeks on either side.
SHARE_WINDOW_RADIUS = 3
# Weight, in units, of the prior that shrinks this share towards the category's full-year share.
SHARE_PRIOR_UNITS = 50
# Half-life, in weeks, of the exponential weights used to estimate the level.
LEVEL_HALF_LIFE = 13


def backtest_forecast(
    sales: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    horizon: int = WEEKS_PER_SEASON,
) -> DataFrame:
    """Forecast the calendar's last `horizon` weeks per division and category, training on the preceding weeks.

    Each row also includes the actual units and a baseline: the mean of the last 13 training weeks.
    """
    week = col("weekIndex")
    units = col("salesUnits")
    is_training = col("age") >= 0
    days = days_with_week_index(calendar)
    dimensions = {"dateId": days, "productId": products}
    weekly_units = joined_totals(
        sales.where(is_sale()),
        dimensions,
        [*SERIES_KEYS, "weekIndex", "weekCount"],
        ["salesUnits"],
    )
    weeks = days.groupBy(week, (col("weekCount") - horizon - week).alias("age")).agg(
        count("*").alias("days")
    )
    grid = lookup_join(
        fill_periods(
            weekly_units, SERIES_KEYS, "weekIndex", ["salesUnits"], 1, col("weekCount")
        ),
        weeks,
        "weekIndex",
    )
    grid = materialize(
        grid.withColumns(
            {"phase": week % WEEKS_PER_YEAR, "family": normalize_text("category")}
        )
    )

    with_seasonality = lookup_join_null_safe(
        grid,
        _estimate_seasonality(grid.where(is_training)),
        ["family", "phase"],
        "left",
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    # Fall back to the mean seasonal factor for weeks of the year that have no training data.
    mean_seasonal_factor = avg(when(is_training, col("shape"))).over(series_window)
    with_seasonality = with_seasonality.withColumn(
        "expected", col("days") * coalesce("shape", mean_seasonal_factor)
    )
    recency_weight = when(is_training, F.pow(0.5, col("age") / LEVEL_HALF_LIFE))
    level = try_divide(
        F.sum(recency_weight * units).over(series_window),
        F.sum(recency_weight * col("expected")).over(series_window),
    )
    last_quarter_units = F.sum(
        when(is_training & (col("age") < WEEKS_PER_SEASON), units)
    ).over(series_window)
    fitted = with_seasonality.withColumns(
        {"level": level, "baselineUnits": last_quarter_units / WEEKS_PER_SEASON}
    )
    forecast = col("level") * col("expected")
    return fitted.where(~is_training & (col("level") > 0)).select(
        *SERIES_KEYS,
        week,
        units.alias("actualUnits"),
        "baselineUnits",
        forecast.alias("forecastUnits"),
    )


def weekly_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal demand and forecast 13 weeks of units per division and category."""
    tables = Warehouse(spark, data_dir)
    return backtest_forecast(tables.sales(), tables.calendar(), tables.products())


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate a seasonal factor (`shape`), proportional to daily units, per category (`family`) and week of year (`phase`)."""
    weekly_totals = history.groupBy("phase", "weekIndex", "days").agg(
        total("salesUnits").alias("units")
    )
    overall_totals = weekly_totals.groupBy("phase").agg(
        F.sum("units").alias("allUnits"), F.sum("days").alias("days")
    )
    category_totals = lookup_join(
        history.groupBy("family", "phase").agg(total("salesUnits").alias("units")),
        overall_totals,
        "phase",
    )

    category_window = Window.partitionBy("family")
    annual_share = try_divide(
        F.sum("units").over(category_window), F.sum("allUnits").over(category_window)
    )
    # Replicate the year three times so that the rolling window wraps around the year boundary.
    padded = category_totals.withColumn("lap", explode(lit([-1, 0, 1])))
    rolling_window = category_window.orderBy(
        col("phase") + col("lap") * WEEKS_PER_YEAR
    ).rangeBetween(-SHARE_WINDOW_RADIUS, SHARE_WINDOW_RADIUS)
    expected_units = annual_share * F.sum("allUnits").over(rolling_window)
    lift = (F.sum("units").over(rolling_window) + SHARE_PRIOR_UNITS) / (
        expected_units + SHARE_PRIOR_UNITS
    )
    seasonal_factors = padded.withColumn("shape", lift * col("allUnits") / col("days"))
    return seasonal_factors.where(col("lap") == 0).select("family", "phase", "shape")
