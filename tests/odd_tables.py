"""Generate a full set of small tables covering edge cases and data quality problems.

All values are synthetic, and the invalid ones are intentional. The data is skewed: one store,
one product, one sale and one file name each account for about a third of their table's rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from tests.rows import CALENDAR, PRODUCTS, STORES, make_spec_json, write_parquet
from tillroll.functions.csv_lines import BYTE_ORDER_MARK
from tillroll.functions.periods import WEEK_TAGS
from tillroll.sources import layouts

LAYOUTS = {
    "raw_sales": layouts.SALES,
    "raw_calendar": layouts.CALENDAR,
    "raw_stores": layouts.STORES,
    "products": layouts.PRODUCTS,
    "sale_history": layouts.SALE_HISTORY,
    "calendar_days": layouts.CALENDAR,
    "stores": layouts.STORES,
    "sale_files": layouts.SALE_FILES,
    "sale_changes": layouts.SALE_CHANGES,
    "product_changes": layouts.PRODUCT_CHANGES,
    "product_plans": layouts.PRODUCT_PLANS,
    "job_specs": layouts.JOB_SPECS,
}

DAYS = 800
START = datetime(2023, 1, 1, tzinfo=timezone.utc)
PRODUCT_IDS = [f"{i:05d}" for i in range(1, 41)]
STORE_IDS = list(range(1, 11))

CHANNELS = ["Shop", "SHOP", "Shop ", "Online", "", None]
COUNTRIES = ["NL", "nl  ", "DE", " ", None]
DIVISIONS = ["SHOES", "SHOES", "Shoes", "GEAR", " GEAR", "CLOTHING", None]
GENDERS = ["YOUTH", "YOUTH", "ADULT", None]
CATEGORIES = [
    "TRAIL",
    "trail",
    "YOUTH_TRAIL",
    'a "b", c/d',
    "été 見本",
    "two\nlines",
    "back\\",
    "n" * 600,
    "",
    None,
]
MALFORMED_NUMBERS = [
    "",
    " ",
    "n/a",
    "3.5",
    "1,5",
    "€5",
    "1e3",
    "NaN",
    "1e999",
    "7\t",
    "9" * 20,
    "0x10",
    "1d",
    None,
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all tables with deterministic edge-case data and return the directory path."""
    return _write(folder, _TestDataGenerator().tables())


def write_tables(folder: Path, **rows) -> str:
    """Write the given tables, plus any default dimension tables not overridden, and return the directory path."""
    for name, table_rows in (
        {"calendar_days": CALENDAR, "stores": STORES, "products": PRODUCTS} | rows
    ).items():
        write_parquet(
            folder / f"{name}.parquet",
            LAYOUTS[name],
            table_rows,
            as_text=name.startswith("raw_"),
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write an empty version of every table and return the directory path."""
    return _write(folder, dict.fromkeys(LAYOUTS, ()))


def _write(folder: Path, tables: dict) -> str:
    for name, rows in tables.items():
        write_parquet(
            folder / f"{name}.parquet",
            LAYOUTS[name],
            rows,
            as_text=name.startswith("raw_"),
        )
    return str(folder)


class _TestDataGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def tables(self) -> dict[str, list[tuple]]:
        calendar = [self.day(day_offset) for day_offset in range(DAYS)]
        stores = [
            (store_id, self.pick(CHANNELS), self.pick(COUNTRIES))
            for store_id in [*STORE_IDS[:-1], 1, 2, None]
        ]
        products = [
            (product_id, *self.description())
            for product_id in [*PRODUCT_IDS[:-2], *PRODUCT_IDS[:3], "", None]
        ]
        sales = [self.sale() for _ in range(3000)]
        return {
            "calendar_days": self.shuffled(calendar),
            "stores": self.with_repeats(stores),
            "products": self.with_repeats(products),
            "sale_history": self.with_repeats(
                [(*sale, self.load_time(sale)) for sale in sales]
            ),
            "raw_calendar": self.with_repeats(
                [tuple(map(self.text, day)) for day in calendar]
            ),
            "raw_stores": self.with_repeats(
                [(self.text(store_id), *attributes) for store_id, *attributes in stores]
            ),
            "raw_sales": self.with_repeats(
                [*map(self.raw_sale, sales[:1500]), layouts.SALE_COLUMNS, (None,) * 6]
            ),
            "sale_files": self.deliveries(),
            "sale_changes": self.with_repeats(
                [self.sale_change(change_id) for change_id in range(400)]
            ),
            "product_changes": self.with_repeats(
                [self.product_change(change_id) for change_id in range(90)]
            ),
            "product_plans": [self.plan(plan_id) for plan_id in range(60)],
            "job_specs": [
                (1, make_spec_json()),
                (2, None),
                (3, make_spec_json(granularity="Yearly", divisions=["GEAR"])),
            ],
        }

    def day(self, day_offset: int) -> tuple:
        calendar_date = date(2023, 1, 1) + timedelta(days=day_offset)
        week = (
            self.pick([0, 52, 53, 99, None])
            if self.chance(0.03)
            else (day_offset // 7 + 1) % 13 + 1
        )
        return (
            self.date_id(day_offset),
            self.maybe(calendar_date.day),
            self.maybe(calendar_date.year),
            week,
        )

    def date_id(self, day_offset: int) -> int:
        return 5000 + 2 * day_offset

    def description(self) -> tuple:
        return self.pick(DIVISIONS), self.pick(GENDERS), self.pick(CATEGORIES)

    def sale(self) -> tuple:
        units = self.pick([1, 1, 1, 2, 3, 12, 0, -1, -2])
        price = self.pick([19.95] * 12 + [24.5] * 4 + [9.99, 9.99, 0.0, 0.5, 1995.0])
        date_id = self.date_id(self.random.randrange(DAYS)) + self.chance(0.02)
        sale_id = self.hot(range(1, 1500))
        store_id = self.hot(STORE_IDS)
        product_id = self.hot(PRODUCT_IDS)
        return tuple(
            map(
                self.maybe,
                (
                    sale_id,
                    round(units * price, 2),
                    units,
                    store_id,
                    date_id,
                    product_id,
                ),
            )
        )

    def load_time(self, sale: tuple) -> datetime:
        day_offset = ((sale[4] or self.date_id(0)) - self.date_id(0)) // 2
        return START + timedelta(
            days=day_offset + self.pick([1] * 8 + [0, 2, 95]),
            hours=self.pick([0, 1, 23]),
        )

    def text(self, number: float | None) -> str | None:
        if number is None or self.chance(0.04):
            return self.pick(MALFORMED_NUMBERS)
        return self.pick(["{}"] * 7 + [" {} ", "{:+}", "{:08}"]).format(number)

    def raw_sale(self, sale: tuple) -> tuple:
        *numeric_values, product_id = sale
        if product_id and self.chance(0.06):
            product_id = self.pick([product_id.lstrip("0"), f"{product_id} ", ""])
        return (*map(self.text, numeric_values), product_id)

    def deliveries(self) -> list[tuple]:
        file_contents = [self.csv_text() for _ in range(30)] + [
            None,
            "",
            "\n",
            ",".join(layouts.SALE_COLUMNS),
        ]
        file_names = [f"drop/{i}.csv" for i in range(200)]
        return [
            (file_id, self.hot(file_names), self.moment(5), self.pick(file_contents))
            for file_id in range(90)
        ]

    def csv_text(self) -> str:
        header = self.shuffled(
            [*layouts.SALE_COLUMNS, *self.pick([[], [], [], ["note"], ["SALEID"]])]
        )
        header = header[self.chance(0.1) :]
        lines = [
            ",".join(self.pick([name, name.upper(), f'"{name}"']) for name in header)
        ]
        for _ in range(12):
            values = dict(zip(layouts.SALE_COLUMNS, self.raw_sale(self.sale())))
            fields = [values.get(name, 'said "no", twice') or "" for name in header]
            line = ",".join(
                '"' + field.replace('"', '""') + '"' if self.chance(0.6) else field
                for field in fields
            )
            lines.append(
                self.pick([line] * 10 + ["", f"{line},", f'"{line}', line[:9]])
            )
        line_ending = self.pick(["\n", "\r\n"])
        return (
            self.pick(["", BYTE_ORDER_MARK])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )

    def sale_change(self, change_id: int) -> tuple:
        operation = self.pick(["insert", "insert", "update", "delete"])
        _, amount, units, store_id, date_id, product_id = self.sale()
        values = (
            (None, None, store_id, None, None)
            if operation == "delete"
            else (amount, units, store_id, date_id, product_id)
        )
        changed_at = self.moment(40)
        return (
            change_id,
            operation,
            self.hot([*range(1, 60), *range(9000, 9040)]),
            *values,
            changed_at,
            changed_at + timedelta(1),
        )

    def product_change(self, change_id: int) -> tuple:
        successor_id = self.pick([*PRODUCT_IDS, "unsold"]) if self.chance(0.8) else None
        return (
            change_id,
            self.hot([*PRODUCT_IDS, "new"]),
            *self.description(),
            successor_id,
            self.moment(20, step_hours=480),
        )

    def plan(self, plan_id: int) -> tuple:
        def make_weekly_values() -> dict | None:
            return self.maybe(
                {
                    tag.lower(): self.pick([0.0, 1.0, 2.5, -1.0, None])
                    for tag in WEEK_TAGS
                }
            )

        labels = self.random.choices(
            ["Net Sales", "Sales Units", "Sales Units", "sales units", None],
            k=plan_id % 5,
        )
        rows = [
            self.maybe({"datarowid": label, "datarow": make_weekly_values()})
            for label in labels
        ]
        return (
            plan_id,
            self.hot(PRODUCT_IDS),
            self.pick([2023, 2024, 2031]),
            self.moment(2),
            self.maybe(rows),
        )

    def moment(self, days: int, step_hours: int = 12) -> datetime:
        """Return a random timestamp from a small set, so that many are equal or exactly a day apart."""
        return START + timedelta(hours=step_hours * self.random.randrange(2 * days))

    def hot(self, values):
        return values[0] if self.chance(1 / 3) else self.pick(values)

    def maybe(self, value):
        return None if self.chance(0.03) else value

    def with_repeats(self, rows: list) -> list:
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 10 + 1))

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def pick(self, values):
        return self.random.choice(values)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
