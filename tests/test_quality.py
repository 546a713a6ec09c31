"""Tests for data quality checks, with hand-computed expected results."""

from __future__ import annotations

from tests.comparison import assert_same_rows
from tests.rows import at, create_df, create_star
from tillroll.quality.change_log import find_suspicious_changes
from tillroll.quality.repairs import invalid_day_impact
from tillroll.sources import layouts


def test_invalid_day_is_imputed_only_when_both_neighbours_agree(spark):
    # Intentionally invalid test data.
    days = [
        (None, 2),
        (2023, 2),
        (2023, 99),
        (2023, None),
        (2023, 2),
        (None, 52),
        (2024, 3),
        (None, 3),
        (2024, 3),
    ]
    calendar = [(date_id, 1, year, week) for date_id, (year, week) in enumerate(days)]
    sales = [
        (1, amount, 1, 10, date_id, "001")
        for amount, date_id in [(5.0, 2), (5.0, 2), (None, 3), (9.0, 4), (9.0, None)]
    ]
    star = create_star(spark, sales, calendar[::-1])
    assert_same_rows(
        invalid_day_impact(star.sales, star.calendar),
        [
            (0, None, 2, None, 2, 0, 0.0),
            (2, 2023, 99, 2023, 2, 2, 10.0),
            (3, 2023, None, 2023, 2, 1, 0.0),
            (5, None, 52, None, None, 0, 0.0),
            (7, None, 3, 2024, 3, 0, 0.0),
        ],
    )


def test_each_suspicious_change_is_reported_once(any_spark):
    valid_changes = [
        (1, "insert", 1, 0),
        (2, "update", 1, 1),
        (3, "delete", 1, 2),
        (4, "update", 2, 0),
    ]
    suspicious_changes = {
        (5, "delete", 1, 3): (3, "change_after_void"),
        (6, "insert", 1, 4): (5, "insert_after_void"),
        (7, "insert", 1, 4): (6, "repeated_insert"),
        (8, "insert", 3, 0): (None, "repeated_insert"),
        (9, "delete", 2, 0): (4, "same_moment"),
        (10, "update", 4, 0): (None, "unknown_sale"),
    }
    change_log = [
        (change_id, change_type, sale_id, *[None] * 5, at(hour), at(99))
        for change_id, change_type, sale_id, hour in [
            *suspicious_changes,
            *valid_changes,
        ]
        * 2
    ]
    sales = create_star(
        any_spark, [(sale_id, 1.0, 1, 10, 1, "001") for sale_id in (2, 3, 3, None)]
    ).sales
    actual = find_suspicious_changes(
        create_df(any_spark, layouts.SALE_CHANGES.schema, change_log), sales
    )
    assert_same_rows(
        actual.select("changeId", "previousChangeId", "finding"),
        [(change[0], *finding) for change, finding in suspicious_changes.items()],
    )
