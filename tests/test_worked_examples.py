"""End-to-end job tests on synthetic rows with hand-computed results, covering ties, nulls, duplicates and boundaries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables
from tests.rows import CALENDAR, PRODUCTS, STORES, at
from tillroll.catalog import JOBS

EXAMPLES: dict[str, tuple[dict, list]] = {}


def register_example(name: str, expected: list, **tables) -> None:
    """Register a test case's input tables and expected rows. The first word of `name` is the job to run."""
    EXAMPLES[name] = tables, expected


def sale(
    amount, units=1, store=10, day=1, product="001", sale_id=1, loaded=at()
) -> tuple:
    return sale_id, amount, units, store, day, product, loaded


def product_change(change_id, product, hour, division=None, successor=None) -> tuple:
    return change_id, product, division, None, None, successor, at(hour)


def make_calendar_days(*weeks: int) -> list[tuple]:
    """Build calendar rows starting at day 1 of 2024, with one day per given week number."""
    return [(day, day, 2024, week) for day, week in enumerate(weeks, 1)]


# Days 1 and 2 are in weeks 3 and 4, day 4 is in week 52, and day 5 in week 53 is excluded from the reports.
# Store 11 is duplicated, so its sale is counted twice. The online sale has only null measures.
REPORT_TABLES = {
    "calendar_days": [*CALENDAR, (4, 2, 2024, 52), (5, 3, 2024, 53)],
    "stores": [*STORES, STORES[1]],
    "products": [*PRODUCTS[:2], ("003", "Gear", None, " Swim")],
    "sale_history": [
        sale(10.0),
        sale(2.5, 2, store=11, product="002"),
        sale(4.0, day=2),
        sale(-4.0, -1, day=2),
        sale(7.0, None, day=4),
        sale(None, None, store=12, product="003"),
        sale(100.0, day=5),
        sale(200.0, store=99),
        sale(400.0, product="1"),
        sale(800.0, day=None, store=None, product=None),
    ],
}
SHOES = ("2024_SHOP_SHOES_YOUTH_TRAIL", 2024, "SHOES", "YOUTH", "TRAIL", "Shop")
GEAR = ("2024_ONLINE_GEAR_ SWIM", 2024, "Gear", None, " Swim", "Online")
WEEKS = range(1, 53)
EXPECTED_REPORT_CELLS = {
    (*SHOES, "Net Sales"): {3: 15.0, 52: 7.0},
    (*SHOES, "Sales Units"): {3: 5.0},
    (*GEAR, "Net Sales"): {},
    (*GEAR, "Sales Units"): {},
}
EXPECTED_WEEKLY_TOTALS = {
    SHOES: {3: (15.0, 5, False), 4: (0.0, 0, False), 52: (7.0, 0, False)},
    GEAR: {3: (0.0, 0, False)},
}
# The day of month drops from 8 to 2 on day 4, starting a new month. Monthly totals include days from any week.
EXPECTED_MONTHLY_TOTALS = {SHOES: {1: (15.0, 5), 2: (107.0, 1)}, GEAR: {}}

register_example(
    "weekly_report_flat",
    [
        (*row, *(cells.get(week, 0.0) for week in WEEKS))
        for row, cells in EXPECTED_REPORT_CELLS.items()
    ],
    **REPORT_TABLES,
)
register_example(
    "weekly_report_long",
    [
        (*row, f"W{week}", cells.get(week, 0.0))
        for row, cells in EXPECTED_REPORT_CELLS.items()
        for week in WEEKS
    ],
    **REPORT_TABLES,
)
register_example(
    "yearly_report_rows",
    [
        (*SHOES, [("Net Sales", 22.0), ("Sales Units", 5.0)]),
        (*GEAR, [("Net Sales", 0.0), ("Sales Units", 0.0)]),
    ],
    **REPORT_TABLES,
)
register_example(
    "monthly_report",
    [
        (*row, month, *totals.get(month, (0.0, 0)))
        for row, totals in EXPECTED_MONTHLY_TOTALS.items()
        for month in range(1, 13)
    ],
    **REPORT_TABLES,
)
register_example(
    "densify_key_weeks",
    [
        (*row, f"W{week}", *totals.get(week, (0.0, 0, True)))
        for row, totals in EXPECTED_WEEKLY_TOTALS.items()
        for week in WEEKS
    ],
    **REPORT_TABLES,
)
register_example(
    "yearly_store_product_drilldown",
    [
        (*SHOES, 10, "001", 17.0, 1, 0.2),
        (*SHOES, 11, "002", 5.0, 4, 0.8),
        (*GEAR, 12, "003", None, None, None),
    ],
    **REPORT_TABLES,
)
register_example(
    "report_format_round_trip",
    [
        (report, fmt, 2, 2, 49, 22.0, 5)
        for report in ("Weekly", "Yearly")
        for fmt in ("json", "parquet", "orc")
    ]
    + [("Yearly", "csv", 2, 2, 49, 22.0, 5)],
    **REPORT_TABLES,
)
register_example(
    "enriched_sales",
    [
        (
            1,
            None,
            2,
            10,
            2,
            "001",
            8,
            2024,
            "W4",
            "Shop",
            "NL ",
            "a",
            None,
            None,
            "2024_SHOP_A",
        )
    ]
    * 2
    + [
        (
            1,
            None,
            2,
            10,
            2,
            "001",
            8,
            2024,
            "W4",
            "Shop",
            "NL ",
            "b",
            None,
            "",
            "2024_SHOP_B_",
        )
    ]
    * 2,
    sale_history=[sale(None, 2, day=2), sale(1.0, day=9)],
    stores=[(10, "Shop", "NL ")] * 2,
    products=[("001", "a", None, None), ("001", "b", None, "")],
)
register_example(
    "orphan_sales",
    [
        (1, 200.0, 1, 99, 1, "001", False, True, False),
        (1, 400.0, 1, 10, 1, "1", False, False, True),
        (1, 800.0, 1, None, None, None, True, True, True),
    ],
    **REPORT_TABLES,
)
register_example(
    "report_loss_reconciliation",
    [
        ("unknown_date", 1, 800.0, 1),
        ("bad_week", 1, 100.0, 1),
        ("unknown_store", 1, 200.0, 1),
        ("unknown_product", 1, 400.0, 1),
        ("reported", 6, 19.5, 3),
        ("multiplied", 1, 2.5, 2),
    ],
    **REPORT_TABLES,
)
register_example(
    "hierarchy_subtotals",
    [
        (0, None, None, None, None, None, 22.0, 5, 3, None),
        (1, 2024, None, None, None, None, 22.0, 5, 3, 1.0),
        (2, 2024, "Shop", None, None, None, 22.0, 5, 2, 1.0),
        (3, 2024, "Shop", "SHOES", None, None, 22.0, 5, 2, 1.0),
        (4, 2024, "Shop", "SHOES", "YOUTH", None, 22.0, 5, 2, 1.0),
        (5, 2024, "Shop", "SHOES", "YOUTH", "TRAIL", 22.0, 5, 2, 1.0),
        (2, 2024, "Online", None, None, None, 0.0, 0, 1, 0.0),
        (3, 2024, "Online", "Gear", None, None, 0.0, 0, 1, None),
        (4, 2024, "Online", "Gear", None, None, 0.0, 0, 1, None),
        (5, 2024, "Online", "Gear", None, " Swim", 0.0, 0, 1, None),
    ],
    **REPORT_TABLES,
)
register_example(
    "country_channel_cube",
    [
        (
            2024,
            country,
            None,
            division,
            country is None,
            all_channels,
            division is None,
            7.0,
            3,
            2,
        )
        for country in ("NL", None)
        for all_channels in (False, True)
        for division in ("SHOES", None)
    ],
    sale_history=[sale(1.0), sale(2.0), sale(4.0, store=11)],
    stores=[(10, None, "NL  "), (11, None, " nl")],
)
register_example(
    "duplicate_dimension_keys",
    [("store", 10, None, 3, 2, 3, 10.0), ("product", None, "002", 2, 1, 0, 0.0)],
    sale_history=[sale(2.5), sale(2.5, day=None), sale(None)],
    stores=[
        (10, "Shop", None),
        (10, "Shop", None),
        (10, "shop", None),
        (None, "x", "x"),
        (None, "x", "x"),
    ],
    products=[*PRODUCTS, PRODUCTS[1]],
)
register_example(
    "business_key_collisions",
    [
        ("2024_SHOP_A_B", 2024, "A", "B", None, "Shop", 2, "structure", 1.0),
        ("2024_SHOP_A_B", 2024, "A", None, "B", "Shop", 2, "structure", 2.0),
        ("2024_SHOP_C", 2024, "C", None, None, "Shop", 2, "case", 3.0),
        ("2024_SHOP_C", 2024, "c", None, None, "Shop", 2, "case", 0.0),
    ],
    sale_history=[
        sale(amount, product=key)
        for key, amount in zip("12345", (1.0, 2.0, 3.0, None, 5.0))
    ],
    products=[
        ("1", "A", "B", None),
        ("2", "A", None, "B"),
        *zip("345", ("C", "c", "C "), [None] * 3, [None] * 3),
    ],
)
register_example(
    "attribute_spelling_repairs",
    [("channel", "SHOP ", "Shop", 1), ("division", "gear", "Gear", 1)],
    stores=[(1, "Shop", None), (2, "Shop", None), (3, "SHOP ", None)],
    products=[("1", "gear", None, None), ("2", "Gear", None, None)],
)

# Deliberately malformed test data.
RAW_SALES = [
    ("1", "2.5", "1", "10", "1", None),
    (" 01", "n/a", "1", "10", "7", None),
    ("", "2.5", "3.5", "é", "1", None),
    ("2", None, "3.5", None, "7", None),
]
FAILED_CHECKS = {
    ("raw_sales", 4): {
        **{"missing_key": 1, "repeated_key": 2, "bad_number": 3, "missing_measure": 3},
        **{"unknown_date": 2, "unknown_store": 2, "unknown_product": 4},
    },
    ("raw_calendar", 3): {
        "missing_key": 1,
        "repeated_key": 2,
        "bad_number": 1,
        "bad_week": 2,
        "missing_year": 1,
    },
    ("raw_stores", 1): {
        **{"missing_key": 0, "repeated_key": 0, "bad_number": 0},
        **{"missing_attribute": 1, "untrimmed_attribute": 1},
    },
    ("products", 3): {
        "missing_key": 0,
        "repeated_key": 0,
        "missing_attribute": 0,
        "untrimmed_attribute": 0,
    },
}
register_example(
    "validate_inputs",
    [
        (table, *check, row_count)
        for (table, row_count), checks in FAILED_CHECKS.items()
        for check in checks.items()
    ],
    raw_sales=RAW_SALES,
    raw_calendar=[
        ("1", "1", "2024", "52"),
        ("+1", "1", "", "53"),
        ("x", "1", "2024", None),
    ],
    raw_stores=[("010", "", "NL ")],
)
register_example(
    "raw_sales_profile",
    [
        ("saleid", 4, 0, 4, 1, 2, 0, 3, "", 1),
        ("netsales", 4, 1, 2, 0, 0, 3, 3, "2.5", 2),
        ("salesunits", 4, 0, 2, 0, 2, 1, 3, "1", 2),
        ("storeid", 4, 1, 2, 0, 2, 1, 2, "10", 2),
        ("dateid", 4, 0, 2, 0, 4, 1, 1, "1", 2),
        ("productid", 4, 4, 0, 0, 0, None, None, None, 0),
    ],
    raw_sales=RAW_SALES,
)
EXPECTED_ID_REPAIRS = {
    "7": ("007", "repaired"),
    " 0 ": ("00", "repaired"),
    "08": ("08", "known"),
    "8": ("8", "ambiguous"),
}
EXPECTED_ID_REPAIRS |= {
    "+7": ("+7", "unknown"),
    " ": (" ", "unknown"),
    "": (None, "missing"),
    None: (None, "missing"),
}
register_example(
    "product_id_repairs_load",
    [
        (1, None, 3, 4, 5, product, raw_id, outcome)
        for raw_id, (product, outcome) in EXPECTED_ID_REPAIRS.items()
    ],
    raw_sales=[("1", "n/a", "3", "4", "5", raw_id) for raw_id in EXPECTED_ID_REPAIRS],
    products=[
        (key, None, None, None) for key in ("007", "007", "00", "08", "008 ", None)
    ],
)

# Day 1 is 1 January 2024, 60 days before the base timestamp of `at`.
register_example(
    "late_sales_profile",
    [(10, 2024, 100, 2, 6.0, 2, 60), (99, 2024, 1, 1, 0.0, 59, 59)],
    sale_history=[sale(1.0, loaded=at(days=-58, microseconds=-1))] * 98
    + [
        sale(2.0, loaded=at(days=-58)),
        sale(4.0),
        sale(None, store=99, day=2),
        sale(8.0, store=None),
        sale(8.0, day=9),
    ],
)
register_example(
    "sales_deduplicate",
    [(1, 2.0, 1, 10, 1, "001", at(1), 4, 3), (2, None, 1, 10, 1, "001", at(), 2, 1)],
    sale_history=[
        sale(9.0),
        sale(2.0),
        sale(2.0, loaded=at(1)),
        sale(None, 5, loaded=at(1)),
        sale(1.0, sale_id=None),
    ]
    + [sale(None, sale_id=2)] * 2,
)
register_example(
    "sale_files_ledger",
    [
        (1, "a", 1, "superseded", None, 2),
        (2, "a", 2, "empty", None, 0),
        (3, "b", 1, "copy", 4, 2),
        (4, "c", 1, "current", None, 2),
        (5, "A", 1, "current", None, 3),
        (6, "d", 1, "empty", None, 0),
    ],
    sale_files=list(
        zip(
            range(1, 7),
            "aabcAd",
            map(at, (0, 0, 2, 1, 3, 4)),
            ("é", None, "é", "é", "é\n", ""),
        )
    ),
)

RECLASSIFICATION_TABLES = {
    "products": [("001", None, None, None), ("001", "SHOES", None, None)],
    "product_changes": [
        product_change(1, "001", 1, "SHOES"),
        product_change(2, "001", 2, "LOST"),
        *[product_change(3, "001", 2, "GEAR")] * 2,
        product_change(4, "new", 5),
    ],
}
register_example(
    "product_versions",
    [
        ("001", 1, "SHOES", None, None, None, at(2)),
        ("001", 2, "GEAR", None, None, at(2), None),
        ("new", 1, None, None, None, at(5), None),
    ],
    **RECLASSIFICATION_TABLES,
)
register_example(
    "yearly_totals_as_classified",
    [
        (2024, "SHOES", None, None, 3.0, 2, 1),
        (2024, "GEAR", None, None, 4.0, 1, 1),
        (2024, *[None] * 3, 0.0, 1, 1),
    ],
    sale_history=[
        sale(1.0),
        sale(2.0, loaded=at(2, microseconds=-1)),
        sale(4.0, store=None, loaded=at(2)),
        sale(8.0, product="new", loaded=at(4)),
        sale(None, product="new", loaded=at(5)),
    ],
    **RECLASSIFICATION_TABLES,
)
register_example(
    "product_successor_totals",
    [
        ("a", "z", False, 1.0, 3.0),
        ("b", "z", False, 2.0, 3.0),
        ("c", "x", True, 0.0, 0.0),
        ("d", "d", False, 8.0, 8.0),
    ],
    sale_history=[
        sale(amount, product=key)
        for key, amount in zip([*"abcd", None], (1.0, 2.0, None, 8.0, 16.0))
    ],
    product_changes=[
        product_change(change_id, product, 0, successor=successor)
        for change_id, (product, successor) in enumerate(
            ["ab", "bz", "cy", "yx", "xy", "da", ("d", None)]
        )
    ],
)

# Day 1 is in the first season. The week number decreases on each later day, which starts a new season.
EIGHT_SEASON_CALENDAR = make_calendar_days(9, 8, 7, 6, 5, 4, 3, 2)
SERIES_KEY = ("Shop", "SHOES", "YOUTH", "TRAIL")
register_example(
    "season_channel_mix",
    [
        (2024, 1, "SHOES", "Shop", 1.0, 3, 0.75),
        (2024, 1, "SHOES", "Online", 0.0, 1, 0.25),
        (2025, 1, "SHOES", "Shop", 4.0, 1, None),
        (2025, 1, "SHOES", "Online", -4.0, -1, None),
    ],
    sale_history=[
        sale(1.0, 3),
        sale(None, store=12),
        sale(4.0, day=5),
        sale(-4.0, -1, store=12, day=5),
    ],
    calendar_days=EIGHT_SEASON_CALENDAR,
)
register_example(
    "like_for_like_growth",
    [(2025, "Shop", 1, 26.0, 10.0, 2.6), (2025, "Online", 1, 0.0, 0.0, None)],
    sale_history=[sale(float(day), day=day, product=None) for day in range(1, 9)]
    + [sale(50.0, store=11, day=day) for day in range(2, 9)]
    + [sale(None, store=store, day=day) for store in (12, 99) for day in range(1, 9)],
    stores=[*STORES, STORES[0]],
    calendar_days=EIGHT_SEASON_CALENDAR,
)
EXPECTED_RUNNING_TOTALS = {
    1: (6.0, 1, 6.0, 1, 6.0),
    2: (0.0, 0, 6.0, 1, 3.0),
    3: (3.0, 2, 9.0, 3, 3.0),
    4: (0.0, 0, 9.0, 3, 2.25),
}
register_example(
    "weekly_running_totals",
    [
        (
            2024,
            *SERIES_KEY,
            week,
            *EXPECTED_RUNNING_TOTALS.get(
                week, (0.0, 0, 9.0, 3, 0.75 if week < 7 else 0.0)
            ),
        )
        for week in WEEKS
    ],
    sale_history=[sale(6.0), sale(1.5, day=2), sale(1.5, day=2), sale(99.0, day=3)],
    calendar_days=make_calendar_days(1, 3, 14),
)
# Days 1 to 3 and 7 to 9 are retail weeks 1, 2 and 9 of two consecutive years.
register_example(
    "weekly_year_over_year",
    [
        (2024, 1, *SERIES_KEY, 8.0, 4, 0.0, 0, None),
        (2024, 2, *SERIES_KEY, -1.0, -1, 0.0, 0, None),
        (2025, 1, *SERIES_KEY, 3.0, 1, 8.0, 4, 0.25),
        (2025, 2, *SERIES_KEY, 0.0, 0, -1.0, -1, None),
    ],
    sale_history=[sale(8.0, 4), sale(-1.0, -1, day=2), sale(3.0, day=7)],
    calendar_days=make_calendar_days(1, 2, 9, 8, 7, 6, 1, 2, 9),
)

# Days 1 and 2 are the first week, and days 3 and 4 the second and third.
WEEKLY_SALES_TABLES = {
    "calendar_days": make_calendar_days(13, 13, 1, 2),
    "sale_history": [
        *[sale(1.0, product="a")] * 2,
        sale(None, day=4, product="a"),
        sale(4.0, day=2, product="b"),
        sale(-8.0, -1, product="c"),
        sale(8.0, day=3, product="c"),
        sale(16.0, product=None),
    ],
}
register_example(
    "launch_cohorts",
    [(1, 0, 2, 2, 6.0, 3), (1, 2, 2, 1, 0.0, 1), (2, 0, 1, 1, 8.0, 1)],
    **WEEKLY_SALES_TABLES,
)
register_example(
    "densify_product_weeks",
    [
        ("a", 1, 2.0, 2, False),
        ("a", 2, 0.0, 0, True),
        ("a", 3, 0.0, 1, False),
        ("b", 1, 4.0, 1, False),
        ("c", 1, -8.0, -1, False),
        ("c", 2, 8.0, 1, False),
    ],
    **WEEKLY_SALES_TABLES,
)
# Store 2 sells three times as much as store 1 in their overlapping weeks. No store has data for week 3.
register_example(
    "missing_store_week_estimates",
    [(1, 2, 5.0)],
    sale_history=[
        sale(1.0, units, 2, day) for day, units in {1: 300, 2: 15, 4: 600, 5: 3}.items()
    ]
    + [sale(1.0, units, 1, day) for day, units in {1: 100, 2: -1, 4: 200}.items()],
    calendar_days=make_calendar_days(1, 2, 3, 4, 5),
)
register_example(
    "top_products_per_key",
    [
        (2024, "Shop", None, None, None, rank, product, amount, 1)
        for rank, (product, amount) in enumerate(
            zip("Bacde", (5.0, 5.0, 1.0, 0.0, -1.0)), 1
        )
    ],
    sale_history=[
        sale(amount, product=key)
        for key, amount in zip("aBcdef", (5.004, 5.0, 1.0, None, -1.0, -2.0))
    ],
    products=[(key, None, None, None) for key in "aBcdef"],
)
register_example(
    "product_abc_classes beyond any decimal",
    [
        (2024, "a", 9e22, 1, 0.9, "A"),
        (2024, "b", 1e22, 2, 1.0, "B"),
        (2024, "c", 0.01, 3, 1.0, "C"),
    ],
    sale_history=[
        sale(amount, product=key)
        for key, amount in zip("abcd", (9e22, 1e22, 0.01, 0.004))
    ],
)
register_example(
    "assortment_changes",
    [(10, 2025, 1, 2, 1), (99, 2025, 0, 0, 1)],
    sale_history=[sale(1.0, product=key) for key in "aab"]
    + [sale(1.0, day=3, product=key) for key in [*"acd", None]]
    + [sale(-1.0, -1, day=3, product="b"), sale(1.0, store=99), sale(1.0, store=None)],
)
register_example(
    "store_assortment_neighbours",
    [(1, 1, 2, 1, 0.5), (1, 2, 3, 1, 0.5), (2, 1, 1, 1, 0.5), (3, 1, 1, 1, 0.5)],
    sale_history=[
        sale(1.0, store=store, day=None, product=key)
        for store, key in zip((1, 1, 1, 2, 3, 4), "aababc")
    ]
    + [sale(-1.0, -1, store=4, product="a"), sale(1.0, store=None, product="a")],
)
register_example(
    "plan_versus_actual",
    [("001", 2024, 2, 30.0, 6.0, 5.0, 3, 4.0), ("002", 2024, 3, 0.0, 0.0, 0.0, 0, 0.0)],
    sale_history=[sale(4.0, 2), sale(2.0, day=2)],
    calendar_days=make_calendar_days(1, 2),
    product_plans=[
        (1, "001", 2024, at(), [{"datarowid": "Net Sales", "datarow": {"w1": 999.0}}]),
        (
            *(2, "001", 2024, at()),
            [
                {"datarowid": "Sales Units", "datarow": {"w1": 4.0, "w52": 1.0}},
                {"datarowid": "Sales Units", "datarow": {"w1": 99.0}},
                {"datarowid": "Net Sales", "datarow": {"w2": 30.0}},
            ],
        ),
        (3, "002", 2024, at(), None),
    ],
)
register_example(
    "return_rates",
    [
        (2024, *SERIES_KEY, 40.0, 10.0, 4, 1, 0.25),
        (2025, *SERIES_KEY, 0.0, 0.0, 0, 2, None),
    ],
    sale_history=[
        sale(20.0, 2),
        sale(20.0, 2),
        sale(-10.0, -1),
        sale(5.0, 0),
        sale(None, -2, day=3),
    ],
)
# Halving the price quadruples the units sold, regardless of the product's price level.
register_example(
    "price_elasticity",
    [("TRAIL", 2, 4, -2.0), ("SWIM", 1, 2, None)],
    sale_history=[
        sale(10.0),
        sale(20.0, 4),
        sale(-5.0, -1),
        sale(0.0),
        sale(3.0, product="x"),
    ]
    + [sale(600.0, 2, product="002"), sale(1200.0, 8, product="002")]
    + [sale(5.0, product="003"), sale(10.0, 2, product="003")],
    products=[*PRODUCTS, PRODUCTS[0]],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single job this small leaves most cores idle."""

    def run_example(name: str, data_dir) -> list:
        return JOBS[name.split()[0]](
            spark, write_tables(data_dir, **EXAMPLES[name][0])
        ).collect()

    selected = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
