"""Threshold and tie-breaking tests for quality checks and analytics, with hand-computed expected values."""

from __future__ import annotations

from tests.comparison import assert_same_rows
from tests.rows import at, create_df, create_star
from tillroll.analytics.assortment import count_rolling_distinct_products
from tillroll.analytics.planning import allocate_plans
from tillroll.analytics.pricing import compute_markdowns, compute_revenue_bridge
from tillroll.analytics.product_weeks import find_outlier_weeks
from tillroll.analytics.rankings import assign_abc_classes, rank_stores
from tillroll.analytics.returns import match_returns
from tillroll.models.smoothing import smooth_demand
from tillroll.quality.outliers import find_price_outliers
from tillroll.quality.repairs import find_malformed_product_ids
from tillroll.quality.timeliness import find_activity_gaps
from tillroll.sources.layouts import PRODUCT_PLANS

PRODUCT_WEEKS_SCHEMA = "productId string, weekIndex int, salesUnits bigint"


def sale(amount=1.0, units=1, store=10, day=1, product="001", sale_id=1) -> tuple:
    return sale_id, amount, units, store, day, product


def test_activity_gap_requires_seven_inactive_days_between_sales(spark):
    calendar = [(day, 1, None, None) for day in range(0, 400, 10)]
    star = create_star(spark, [sale(day=day) for day in (100, 170, 250)], calendar)
    assert_same_rows(
        find_activity_gaps(star.sales, star.calendar, star.stores), [(10, 180, 240, 7)]
    )


def test_price_outlier_requires_five_sales_and_over_10x_deviation_from_median(spark):
    prices_by_product = {
        "even": [0.99, 1.0, 8.0, 12.0, 100.0, 100.5],
        "few": [1.0, 1.0, 1.0, 500.0],
    }
    sales = create_star(
        spark,
        [
            sale(price, product=product)
            for product, prices in prices_by_product.items()
            for price in prices
        ],
    ).sales
    assert_same_rows(
        find_price_outliers(sales).select("unitPrice", "medianPrice"),
        [(0.99, 10.0), (100.5, 10.0)],
    )


def test_product_id_repair_requires_unique_match(spark):
    products = [
        (product_id, None, None, None)
        for product_id in ("0012", "0012", "034", "0034", "000")
    ]
    star = create_star(
        spark,
        [
            sale(product=product_id)
            for product_id in ("12", "12", " 0012", "0012", "34", " ")
        ],
        products=products,
    )
    repairs = find_malformed_product_ids(star.sales, star.products)
    assert_same_rows(repairs, [("12", "0012", 2, 2.0), (" 0012", "0012", 1, 1.0)])


def test_abc_class_uses_cumulative_share_of_preceding_products(spark):
    revenue = {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.05, "e": 0.05, "f": 0.0}
    star = create_star(
        spark, [sale(amount, product=product) for product, amount in revenue.items()]
    )
    classes = assign_abc_classes(star.sales, star.calendar).select(
        "productId", "position", "abcClass"
    )
    assert_same_rows(classes, zip("abcde", range(1, 6), "AABBC"))


def test_stores_with_equal_rounded_revenue_share_rank(spark):
    stores = [(store_id, "Shop", "NL") for store_id in (10, 11, 12)]
    star = create_star(
        spark,
        [sale(0.1), sale(0.2), sale(0.3, store=11), sale(0.29, store=12)],
        stores=stores,
    )
    ranks = rank_stores(star.sales, star.calendar, star.stores).select(
        "storeId", "place"
    )
    assert_same_rows(ranks, [(10, 1), (11, 1), (12, 3)])


def test_return_matches_latest_sale_as_of_return_date(any_spark):
    sales = [
        sale(day=day, sale_id=sale_id)
        for sale_id, day in [(90, 1), (7, 2), (8, 2), (None, 2), (9, 3), (5, None)]
    ]
    returns = [
        sale(units=-1, day=day, sale_id=sale_id)
        for sale_id, day in [(1, 2), (2, 0), (3, None)]
    ]
    null_store_rows = [
        sale(store=None, sale_id=6),
        sale(units=-1, store=None, sale_id=4),
    ]
    matches = match_returns(
        create_star(any_spark, sales + returns + null_store_rows).sales
    )
    unmatched = [(sale_id, None, None) for sale_id in (2, 3, 4)]
    assert_same_rows(
        matches.select("saleId", "matchedSaleId", "matchedDateId"),
        [(1, 8, 2), *unmatched],
    )


def test_revenue_bridge_effects_sum_to_total_change(spark):
    sales = [
        sale(100.0, 10),
        sale(180.0, 15, day=3),
        sale(30.0, product="002"),
        sale(7.0, day=3, product="003"),
    ]
    star = create_star(spark, sales)
    assert_same_rows(
        compute_revenue_bridge(star.sales, star.calendar, star.products),
        [
            (2025, "SHOES", 130.0, 180.0, 50.0, 30.0, 0.0, -30.0),
            (2025, "GEAR", 0.0, 7.0, 0.0, 0.0, 7.0, 0.0),
        ],
    )


def test_regular_price_tie_break_prefers_higher_price(spark):
    sales = [sale(10.0), sale(20.01, 2, store=99), sale(8.0), sale(24.0, 3), sale(11.0)]
    assert_same_rows(
        compute_markdowns(create_star(spark, sales)),
        [(2024, "Shop", "SHOES", 6, 4, 8.0)],
    )


def test_rolling_product_count_uses_13_week_window(spark):
    calendar = [(week, 1, 2024, (week - 1) % 13 + 1) for week in range(1, 19)]
    star = create_star(
        spark, [sale(day=2), sale(day=4), sale(day=2, product="002")], calendar
    )
    weeks = (
        count_rolling_distinct_products(star.sales, star.calendar)
        .orderBy("weekIndex")
        .collect()
    )
    assert [week.trailingProducts for week in weeks] == [0, *[2] * 13, 1, 1, 0, 0]


def test_outlier_week_requires_13_prior_weeks_and_deviation_over_5x_spread(spark):
    units_by_product = {
        "young": {1: 1, 13: 99},
        "on the limit": {1: 1, 14: 5},
        "beyond": {1: 1, 14: 6},
        "paused": {**dict.fromkeys(range(1, 14), 20), 15: 20},
    }
    weeks = create_df(
        spark,
        PRODUCT_WEEKS_SCHEMA,
        [
            (product, *week)
            for product, weekly_units in units_by_product.items()
            for week in weekly_units.items()
        ],
    )
    assert_same_rows(
        find_outlier_weeks(weeks), [("beyond", 14, 6, 0, 0), ("paused", 14, 0, 20, 0)]
    )


def test_leftover_units_are_allocated_by_largest_remainder_then_lowest_store_id(spark):
    plans = create_df(
        spark,
        PRODUCT_PLANS.schema,
        [(1, "001", 2025, at(), [("Sales Units", {"w1": 4.5, "w52": 1.25})])],
    )
    sales = create_star(
        spark,
        [
            sale(units=units, store=store)
            for store, units in {1: 1, 2: 1, 3: 4, 4: 1}.items()
        ],
    ).sales
    assert_same_rows(
        allocate_plans(plans, sales).select("storeId", "allocatedUnits"),
        [(1, 1), (2, 1), (3, 3), (4, 0)],
    )


def test_demand_smoothing_matches_recurrence(spark):
    weeks = create_df(
        spark, PRODUCT_WEEKS_SCHEMA, [("a", 9, 30), ("a", 2, 10), ("a", 6, 20)]
    )
    size = 0.9 * (0.9 * 10 + 0.1 * 20) + 0.1 * 30
    interval = 0.9 * (0.9 * 1 + 0.1 * 4) + 0.1 * 3
    assert_same_rows(
        smooth_demand(weeks), [("a", 3, 9, size, interval, size / interval)]
    )
