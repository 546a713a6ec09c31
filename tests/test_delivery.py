"""Tests for report output: lossless round trips, per-key files, reconciled publishing and the yearly archive."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, count

from tests.comparison import assert_same_rows
from tests.rows import CALENDAR, read_data_files, create_df, create_star
from tests.stops import stopped_before
from tillroll.functions.measures import MEASURES, totals
from tillroll.reports import delivery
from tillroll.reports.archive import YearlyArchive
from tillroll.reports.detail import division_sales_extract, enriched_sales
from tillroll.reports.weekly import consumption_documents, weekly_report_nested
from tillroll.reports.yearly import restore_measure_names, yearly_report_totals
from tillroll.sinks.report_files import FLAT_FORMATS, ReportFiles
from tillroll.sources.warehouse import Warehouse

SALES = [(1, 10.0, 1, 10, 1, "001"), (2, 5.0, 2, 12, 3, "003")]

# Synthetic strings that file writers and readers commonly alter.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a "b", c',
    "#1",
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "été 見本 🎽",
]


@pytest.mark.parametrize("file_format", FLAT_FORMATS)
def test_strings_and_numbers_round_trip_in_every_format(spark, tmp_path, file_format):
    rows = [(text, 0.1 + 0.2, 2**62 + 1, text) for text in EDGE_CASE_STRINGS] + [
        (None,) * 4
    ]
    report = create_df(
        spark,
        "first string, `Net Sales` double, `Sales (Units)` bigint, last string",
        rows,
    ).coalesce(1)
    written_df = ReportFiles(str(tmp_path / "odd [name]"), file_format).deliver(report)
    assert [tuple(row) for row in written_df.collect()] == rows


def test_rows_with_same_key_are_written_to_same_file(spark_at_scale, odd_dir, tmp_path):
    ReportFiles(str(tmp_path / "out"), "json").write(
        weekly_report_nested(spark_at_scale, odd_dir)
    )
    keys_per_file = [
        {json.loads(line)["uniqueKey"] for line in content.splitlines()}
        for content in read_data_files(tmp_path).values()
    ]
    assert len(keys_per_file) > 1
    assert set(Counter(key for keys in keys_per_file for key in keys).values()) == {1}


def test_writes_exactly_one_file_per_key_for_arbitrary_keys(spark, odd_dir, tmp_path):
    manifest = delivery.weekly_report_file_per_key(
        spark, odd_dir, str(tmp_path / "out")
    )
    files = read_data_files(tmp_path / "out")
    keys_by_file = {
        name: [json.loads(line)["uniqueKey"] for line in content.splitlines()]
        for name, content in files.items()
    }
    assert keys_by_file == {
        row.fileName: [row.uniqueKey] * row.reportRows for row in manifest.collect()
    }

    yearly_totals = restore_measure_names(
        yearly_report_totals(spark, odd_dir)
    ).withColumn("salesUnits", col("salesUnits") * 1.0)
    assert_same_rows(
        manifest.drop("fileName"),
        yearly_totals.groupBy("uniqueKey").agg(count("*"), *totals(*MEASURES)),
    )


def test_consumption_documents_have_all_fields_in_order(spark, odd_dir, tmp_path):
    columns = consumption_documents(spark, odd_dir, str(tmp_path / "out")).columns
    documents = [
        json.loads(line)
        for content in read_data_files(tmp_path).values()
        for line in content.splitlines()
    ]
    assert {tuple(document) for document in documents} == {tuple(columns)}
    row_lengths = {
        (row["rowId"], len(row["dataRow"]))
        for document in documents
        for row in document["dataRows"]
    }
    assert row_lengths == {("Net Sales", 52), ("Sales Units", 52)}


def test_enriched_sales_are_partitioned_by_year_including_null(
    spark, odd_dir, tmp_path
):
    enriched_sales(spark, odd_dir, str(tmp_path / "out"))
    years = sorted(
        path.name.removeprefix("year=") for path in (tmp_path / "out").glob("year=*")
    )
    assert years == ["2023", "2024", "2025", "__HIVE_DEFAULT_PARTITION__"]


def test_extract_with_empty_division_filter_returns_all_sales(spark, odd_dir):
    all_sales = Warehouse(spark, odd_dir).sales().drop("loadedAt")
    assert_same_rows(division_sales_extract(spark, odd_dir, divisions=[]), all_sales)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda report: report.withColumn("Net Sales", col("Net Sales") + 0.01),
        lambda report: report.withColumn("Sales (Units)", col("Sales (Units)") + 1),
        lambda report: report.where("year = 2024"),
    ],
    ids=["amount", "units", "missing row"],
)
def test_mismatched_reports_are_not_published(spark, tmp_path, spoil):
    weekly, yearly = delivery.build_weekly_and_yearly(create_star(spark, SALES))
    with pytest.raises(delivery.ReportMismatchError):
        delivery.publish_reports(weekly, spoil(yearly), str(tmp_path / "pair"))
    assert not (tmp_path / "pair").exists()


def test_publish_reports_is_atomic_and_idempotent(spark, tmp_path):
    reports = delivery.build_weekly_and_yearly(create_star(spark, SALES))
    output_dir = tmp_path / "pair"
    with stopped_before("/pair$"):
        delivery.publish_reports(*reports, str(output_dir))
    assert not output_dir.exists()

    assert [
        row.agrees
        for row in delivery.publish_reports(*reports, str(output_dir)).collect()
    ] == [True, True]
    published_files = read_data_files(output_dir)
    delivery.publish_reports(*reports, str(output_dir))
    assert read_data_files(output_dir) == published_files


def test_rebuild_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    sales = [*SALES, (3, 1.0, 1, 10, 4, "001")]
    calendar = [*CALENDAR, (4, 1, None, 1)]
    archive = YearlyArchive(spark, str(tmp_path / "archive"))
    archive.create(create_star(spark, sales, calendar))
    other_partition_files = {
        name: content
        for name, content in read_data_files(tmp_path).items()
        if "year=2024" not in name
    }

    doubled_star = create_star(spark, sales * 2, calendar)
    with stopped_before("/year=2024$"):
        archive.rebuild(doubled_star, 2024)
    assert_same_rows(
        archive.read().select("year", "netSales"),
        [(2024, 10.0), (2025, 5.0), (None, 1.0)],
    )
    for _ in range(2):
        archive.rebuild(doubled_star, 2024)
        assert_same_rows(
            archive.read().select("year", "netSales"),
            [(2024, 20.0), (2025, 5.0), (None, 1.0)],
        )
    assert other_partition_files.items() <= read_data_files(tmp_path).items()


def test_rebuild_clears_partition_with_no_remaining_sales(spark, tmp_path):
    archive = YearlyArchive(spark, str(tmp_path / "archive"))
    archive.create(create_star(spark, SALES))
    archive.rebuild(create_star(spark, SALES[1:]), 2024)
    assert_same_rows(archive.read().select("year"), [(2025,)])
