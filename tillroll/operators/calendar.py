"""Derive weeks, seasons and months from a calendar that only gives the week of season and the day of month.

The calendar has one row per day (about 37,000 per century) regardless of sales volume. Unlike
data derived from sales, it is therefore safe to sort in an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    lag,
    last,
    lit,
    make_date,
    row_number,
    try_add,
    unix_date,
    when,
)

from tillroll.functions.periods import (
    MONTHS_PER_YEAR,
    SEASONS_PER_YEAR,
    WEEKS_PER_SEASON,
    WEEKS_PER_YEAR,
    week_tag,
)


def report_days(calendar: DataFrame) -> DataFrame:
    """Return the days covered by reports (weeks 1 to 52) with their `weekTag`."""
    return calendar.where(col("weekNumber").between(1, WEEKS_PER_YEAR)).withColumn(
        "weekTag", week_tag("weekNumber")
    )


def report_days_with_year(calendar: DataFrame) -> DataFrame:
    """Return `dateId` and `year` for report days with a non-null year."""
    return report_days(calendar).where(col("year").isNotNull()).select("dateId", "year")


def unambiguous_days(calendar: DataFrame) -> DataFrame:
    """Filter an exported calendar to weeks 1 to 13, then drop days whose `dateId` is null or has conflicting weeks."""
    by_date = Window.partitionBy("dateId")
    week = col("weekNumber")
    valid_days = calendar.where(_is_valid_season_week() & isnotnull("dateId"))
    return (
        valid_days.withColumn(
            "_agrees", F.min(week).over(by_date) == F.max(week).over(by_date)
        )
        .where("_agrees")
        .drop("_agrees")
    )


def with_seasons(calendar: DataFrame) -> DataFrame:
    """Add `season` (1 to 4), `retailYear` and `retailWeek` (1 to 52); null for days outside weeks 1 to 13.

    The calendar starts in the first season of its earliest year, and a new season begins
    whenever the week number decreases.
    """
    in_season = _is_valid_season_week()
    week = when(in_season, col("weekNumber"))
    prev_week = last(week, ignorenulls=True).over(
        _day_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = calendar.withColumns(
        {
            "_starts": week < prev_week,
            "_firstYear": F.min(when(in_season, col("year"))).over(_all_days_window()),
        }
    )
    indexed = flagged.withColumn(
        "_seasons", when(in_season, _running_count("_starts", _day_order_window()))
    )
    season_index = col("_seasons") % SEASONS_PER_YEAR
    return indexed.select(
        *calendar.columns,
        (season_index + 1).alias("season"),
        (col("_firstYear") + (col("_seasons") / SEASONS_PER_YEAR).cast("int")).alias(
            "retailYear"
        ),
        (season_index * WEEKS_PER_SEASON + week).alias("retailWeek"),
    )


def retail_days(calendar: DataFrame) -> DataFrame:
    """Return `dateId`, `season`, `retailYear` and `retailWeek` for days in weeks 1 to 13."""
    return (
        with_seasons(calendar)
        .where(_is_valid_season_week())
        .select("dateId", "season", "retailYear", "retailWeek")
    )


def days_with_week_index(calendar: DataFrame) -> DataFrame:
    """Return `dateId`, `weekIndex` and `weekCount` (the maximum index) for days in weeks 1 to 13.

    The index starts at 1 and does not reset between seasons or years.
    """
    week = col("weekNumber")
    flagged = calendar.where(_is_valid_season_week()).withColumn(
        "_starts", week != lag(week).over(_day_order_window())
    )
    indexed = flagged.select(
        "dateId",
        (_running_count("_starts", _day_order_window()) + 1).alias("weekIndex"),
    )
    return indexed.withColumn("weekCount", F.max("weekIndex").over(_all_days_window()))


def month_days(calendar: DataFrame) -> DataFrame:
    """Return `dateId`, `year` and `month`. Within a year, a new month begins whenever the day of month decreases."""
    by_year = Window.partitionBy("year").orderBy("dateId")
    day = col("dayOfMonth")
    flagged = calendar.dropna(subset=["year", "dayOfMonth"]).withColumn(
        "_starts", day < lag(day).over(by_year)
    )
    months = flagged.select(
        "dateId", "year", (_running_count("_starts", by_year) + 1).alias("month")
    )
    return months.where(col("month") <= MONTHS_PER_YEAR)


def numbered_days(calendar: DataFrame) -> DataFrame:
    """Return `dateId` and a 1-based `dayNumber` that is consecutive even where `dateId` has gaps."""
    return calendar.select(
        "dateId", row_number().over(_day_order_window()).alias("dayNumber")
    )


def epoch_days(calendar: DataFrame) -> DataFrame:
    """Return `dateId`, `year` and `epochDay`, assuming consecutive dates from 1 January of the earliest year."""
    first_day = unix_date(
        make_date(F.min("year").over(_all_days_window()), lit(1), lit(1))
    )
    return calendar.select(
        "dateId",
        "year",
        (first_day + row_number().over(_day_order_window()) - 1).alias("epochDay"),
    )


def comparable_years(calendar: DataFrame) -> DataFrame:
    """Return each `year` whose previous year is also in the calendar."""
    return (
        calendar.select("year")
        .dropna()
        .intersect(calendar.select(try_add("year", lit(1))))
    )


def find_invalid_days(calendar: DataFrame) -> DataFrame:
    """Return days that lack a year or a valid week (1 to 13), with imputed `likelyYear` and `likelyWeek`.

    Valid values are kept. Others are imputed from the nearest valid value on each side, or null if those differ.
    """

    def impute(valid_value: Column) -> Column:
        forward_fill = last(valid_value, ignorenulls=True).over(_day_order_window())
        backward_fill = last(valid_value, ignorenulls=True).over(
            Window.orderBy(desc("dateId"))
        )
        return when(forward_fill == backward_fill, forward_fill)

    year = col("year")
    week = when(_is_valid_season_week(), col("weekNumber"))
    imputed = calendar.withColumns(
        {"likelyYear": impute(year), "likelyWeek": impute(week)}
    )
    return imputed.where(year.isNull() | week.isNull())


def _is_valid_season_week() -> Column:
    return col("weekNumber").between(1, WEEKS_PER_SEASON)


def _day_order_window() -> WindowSpec:
    return Window.orderBy("dateId")


def _all_days_window() -> WindowSpec:
    return _day_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _running_count(flag_col: str, window: WindowSpec) -> Column:
    return count_if(flag_col).over(window).cast("int")
