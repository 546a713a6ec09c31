"""Tests for jobs that publish several mutually consistent tables: the star schema load and the nightly close."""

from __future__ import annotations

import json

from tests.comparison import assert_same_rows
from tests.rows import CALENDAR, at, read_data_files, create_df, create_star
from tests.stops import stopped_before
from tillroll.loading.star_schema import StarSchema, star_schema_load
from tillroll.plans.nightly_close import NightlyClose
from tillroll.sources import layouts


def test_surrogate_keys_are_stable_and_placeholders_are_backfilled(any_spark, tmp_path):
    sales = [(1, 2.0, 1, 10, 1, "new"), (2, None, 3, None, 1, "new")]
    stores = [(10, None, "NL"), (10, "Shop", "NL"), (None, "Ghost", "NL")]
    star_schema = StarSchema(any_spark, str(tmp_path))
    star_schema.load(create_star(any_spark, sales, CALENDAR[:1], stores, []))
    initial = star_schema.summary().collect()
    assert_same_rows(
        [row[:2] + row[3:] for row in initial],
        [
            ("date", "1", False, ["1", "2024", "3"], 2, 2.0, 4),
            ("date", None, True, None, 0, 0.0, 0),
            ("store", "10", False, ["Shop", "NL"], 1, 2.0, 1),
            ("store", None, True, None, 1, 0.0, 3),
            ("product", "new", True, None, 2, 2.0, 4),
            ("product", None, True, None, 0, 0.0, 0),
        ],
    )

    with stopped_before("/sales/versions/"):
        star_schema.load(
            create_star(
                any_spark,
                [],
                CALENDAR,
                [],
                [("new", "GEAR", None, None), ("a", None, None, None)],
            )
        )
    updated = {row[:2]: row for row in star_schema.summary().collect()}
    assert all(
        updated[row[:2]].memberKey == row.memberKey and updated[row[:2]][5:] == row[5:]
        for row in initial
    )
    assert (
        len({(row.dimension, row.memberKey) for row in updated.values()})
        == len(updated)
        == 9
    )
    assert (
        updated["product", "new"].attributes == ["GEAR", None, None]
        and not updated["store", "10"].placeholder
    )


def test_empty_exports_produce_only_null_key_members(spark, empty_dir):
    members = star_schema_load(spark, empty_dir).select(
        "dimension", "naturalKey", "salesRows"
    )
    assert_same_rows(
        members, [(name, None, 0) for name in ("date", "store", "product")]
    )


def test_interrupted_close_publishes_nothing_and_resumes_after_completed_stages(
    spark, tmp_path
):
    sales = [
        (1, 1.0, 1),
        (1, 2.0, 1),
        (2, 4.0, 1),
        (3, 8.0, 9),
        (4, 16.0, 4),
        (None, 32.0, 1),
    ]
    sale_history = [
        (sale_id, amount, 1, 10, day, "001", at()) for sale_id, amount, day in sales
    ]
    inputs = (
        create_star(spark, sale_history, [*CALENDAR, (4, 1, 2024, 53)]),
        create_df(
            spark,
            layouts.SALE_CHANGES.schema,
            [(1, "delete", 2, *[None] * 5, at(), at())],
        ),
        create_df(
            spark,
            layouts.PRODUCT_CHANGES.schema,
            [(1, "001", "GEAR", None, None, None, at())],
        ),
    )
    with stopped_before("/report$"):
        NightlyClose(spark, str(tmp_path)).run(*inputs)
    staged_files = read_data_files(tmp_path / "_staged")
    release_dir = tmp_path / "release"
    assert staged_files and not release_dir.exists()

    report = NightlyClose(spark, str(tmp_path)).run(*inputs)
    assert_same_rows(
        report.selectExpr("division", "salesRows", "dataRows[0].dataRow.W3"),
        [("GEAR", 1, 2.0)],
    )
    assert staged_files.items() <= read_data_files(release_dir).items()
    quarantined_df = spark.read.parquet(str(release_dir / "quarantine")).select(
        "saleId", "reason"
    )
    assert_same_rows(
        quarantined_df,
        [(None, "missing_sale_id"), (3, "unknown_date"), (4, "bad_week")],
    )
    assert json.loads((release_dir / "sales" / "_rows.json").read_text()) == {
        "entered": 7,
        "left": 3,
    }
