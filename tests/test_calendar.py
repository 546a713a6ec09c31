"""Tests for deriving seasons, week indexes and months from the calendar."""

from __future__ import annotations

from tests.comparison import assert_same_rows
from tests.rows import create_df
from tillroll.operators import calendar
from tillroll.sources.layouts import CALENDAR


def create_calendar_df(spark, weeks):
    """Create a calendar with one day per given week number, in reverse date order."""
    return create_df(
        spark,
        CALENDAR.schema,
        reversed([(date_id, 1, 2023, week) for date_id, week in enumerate(weeks)]),
    )


def test_reports_cover_weeks_1_to_52(spark):
    days = calendar.report_days(create_calendar_df(spark, [None, 0, 1, 52, 53]))
    assert_same_rows(days.select("dateId", "weekTag"), [(2, "W1"), (3, "W52")])


def test_season_starts_when_week_decreases_and_year_rolls_over_after_four(spark):
    days = calendar.with_seasons(create_calendar_df(spark, [2, 13, 1, 13, 2, 1, 13, 1]))
    actual = [
        tuple(row)
        for row in days.orderBy("dateId")
        .select("retailYear", "season", "retailWeek")
        .collect()
    ]
    assert actual[:4] == [(2023, 1, 2), (2023, 1, 13), (2023, 2, 14), (2023, 2, 26)]
    assert actual[4:] == [(2023, 3, 28), (2023, 4, 40), (2023, 4, 52), (2024, 1, 1)]


def test_invalid_weeks_get_null_retail_week_and_do_not_start_season(spark):
    days = calendar.with_seasons(create_calendar_df(spark, [5, 99, 5, 0, None, 6]))
    assert [row.retailWeek for row in days.orderBy("dateId").collect()] == [
        5,
        None,
        5,
        None,
        None,
        6,
    ]


def test_week_index_continues_across_seasons(spark):
    days = calendar.days_with_week_index(
        create_calendar_df(spark, [12, 12, 53, 12, 13, 1])
    )
    assert_same_rows(days, [(0, 1, 3), (1, 1, 3), (3, 1, 3), (4, 2, 3), (5, 3, 3)])


def test_month_starts_when_day_of_month_decreases(spark):
    rows = [
        (1, 30, 2023, 1),
        (2, None, 2023, 1),
        (3, 2, 2023, 1),
        (4, 1, None, 1),
        (5, 1, 2024, 1),
    ]
    months = calendar.month_days(create_df(spark, CALENDAR.schema, rows))
    assert_same_rows(months, [(1, 2023, 1), (3, 2023, 2), (5, 2024, 1)])


def test_months_beyond_12_are_dropped(spark):
    descending_days = create_df(
        spark,
        CALENDAR.schema,
        [(date_id, 20 - date_id, 2023, 1) for date_id in range(14)],
    )
    assert sorted(
        row.month for row in calendar.month_days(descending_days).collect()
    ) == list(range(1, 13))


def test_comparable_years_require_prior_year(spark):
    days = create_df(
        spark,
        CALENDAR.schema,
        [
            (date_id, 1, year, 1)
            for date_id, year in enumerate([2020, 2021, 2021, 2023, None])
        ],
    )
    assert_same_rows(calendar.comparable_years(days), [(2021,)])
