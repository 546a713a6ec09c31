"""Tests for load jobs: stored output, idempotency and recovery from interruptions."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows
from tests.rows import PRODUCTS, at, create_df, create_star, write_parquet
from tests.stops import stopped_before
from tillroll.loading.corrections import SalesTable, compute_restatements
from tillroll.loading.deliveries import FileLoader, parse_deliveries
from tillroll.loading.incremental import InputChangedError, WeeklyTotals
from tillroll.loading.products import ProductTable
from tillroll.loading.quarantine import load_export, sales_deduplicate
from tillroll.quality.validation import validate_inputs
from tillroll.sources import layouts
from tillroll.sources.star import Dimensions
from tillroll.sources.warehouse import Warehouse

HEADER = "saleId,netSales,salesUnits,storeId,dateId,productId"
SALES = [
    (1, 10.0, 1, 10, 1, "001"),
    (1, 11.0, 1, 10, 1, "001"),
    (2, 20.0, 1, 10, 1, "001"),
    (None, 5.0, 1, 10, 1, "x"),
]


def sale_changes(spark, *entries):
    """Build a change log from (change ID, type, sale ID, amount, hour) tuples, all with `dateId` 2."""
    rows = [
        (change_id, change_type, sale_id, amount, 1, 10, 2, "001", at(hour), at(99))
        for change_id, change_type, sale_id, amount, hour in entries
    ]
    return create_df(spark, layouts.SALE_CHANGES.schema, rows)


def test_export_rows_are_accepted_or_quarantined_with_raw_values(spark, tmp_path):
    # Intentionally malformed test data.
    reasons_by_row = {
        (
            "SALEID",
            "netSales",
            "salesUnits",
            "storeId",
            "dateId",
            "productId",
        ): "header",
        ("2", "1,50", "1", None, "1", "001"): "bad_number",
        ("3", "1.5", " ", "1", "1", "001"): "bad_number",
        ("4", "1.5", "1", "1", "1", ""): "missing_key",
    }
    export = create_df(
        spark,
        layouts.SALES.text_schema,
        [(" +01", "", None, "7", "8", " 001"), *reasons_by_row],
    )
    load_export(export, str(tmp_path / "load"))

    accepted, quarantine = (
        spark.read.parquet(f"{tmp_path}/load/route={route}")
        for route in ("accepted", "quarantine")
    )
    assert_same_rows(
        accepted.select(*layouts.SALE_COLUMNS), [(1, None, None, 7, 8, " 001")]
    )
    assert {
        tuple(row.original): row.reason for row in quarantine.collect()
    } == reasons_by_row


def test_validation_rejects_export_with_missing_column(spark, tmp_path):
    create_df(spark, "saleid string", [("1",)]).write.parquet(
        str(tmp_path / "raw_sales.parquet")
    )
    with pytest.raises(layouts.MissingColumnError, match="netsales"):
        validate_inputs(spark, str(tmp_path))


def test_typed_table_with_missing_column_is_rejected(spark, odd_dir, tmp_path):
    renamed = spark.read.parquet(f"{odd_dir}/sale_history.parquet").withColumnRenamed(
        "netsales", "amount"
    )
    renamed.write.parquet(str(tmp_path / "sale_history.parquet"))
    with pytest.raises(
        layouts.MissingColumnError, match="sale history table lacks: netsales"
    ):
        Warehouse(spark, str(tmp_path)).sales()


def test_sales_with_null_id_are_quarantined(spark, odd_dir, tmp_path):
    sales_deduplicate(spark, odd_dir, str(tmp_path))
    null_id_sales = Warehouse(spark, odd_dir).sales().where("saleId is null")
    assert not null_id_sales.isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("reason"), null_id_sales
    )


@pytest.mark.parametrize("step", ["/sales/versions/", "/applied/versions/"])
def test_interrupted_merge_is_atomic_and_retry_is_idempotent(spark, tmp_path, step):
    sales = SalesTable(spark, str(tmp_path))
    sales.start_from(create_df(spark, layouts.SALES.schema, SALES))
    changes = sale_changes(
        spark,
        (1, "update", 1, 12.0, 5),
        (2, "delete", 2, None, 5),
        (3, "update", 3, None, 5),
    )
    initial_rows = [(*sale[:2], None) for sale in SALES]
    merged_rows = [(1, 12.0, 1), (3, None, 3), (None, 5.0, None)]

    with stopped_before(step):
        sales.merge(changes)
    assert_same_rows(
        sales.table.read().select("saleId", "netSales", "changeId"),
        merged_rows if "applied" in step else initial_rows,
    )

    sales.merge(changes)
    version = sales.table.version
    sales.merge(changes)
    assert sales.table.version == version
    assert_same_rows(
        sales.table.read().select("saleId", "netSales", "changeId"), merged_rows
    )


def test_stale_change_does_not_restore_deleted_sale(spark, tmp_path):
    sales = SalesTable(spark, str(tmp_path))
    sales.merge(sale_changes(spark, (1, "delete", 1, None, 5)))
    sales.merge(sale_changes(spark, (9, "insert", 1, 10.0, 4)))
    assert sales.table.read().isEmpty()
    sales.merge(sale_changes(spark, (2, "insert", 1, 30.0, 5)))
    assert_same_rows(sales.table.read().select("saleId", "netSales"), [(1, 30.0)])


def test_sale_date_change_restates_old_and_new_weeks(spark):
    restatements = compute_restatements(
        create_star(spark, SALES), sale_changes(spark, (1, "update", 2, 20.0, 0))
    )
    assert_same_rows(
        restatements.select(restatements.columns[-5:]),
        [("W3", 41.0, 21.0, 3, 2), ("W4", 0.0, 20.0, 0, 1)],
    )


def test_newer_delivery_replaces_file_and_rerun_is_idempotent(spark, tmp_path):
    # Intentionally malformed test data.
    first_batch = [
        (1, "a.csv", at(0), f'{HEADER}\n1,1,1,1,1,p\n\n2,1,1\n3,"1,1,1,1,p\n'),
        (2, "b.csv", at(0), "saleId,netSales\n4,1\n"),
        (3, "c.csv", at(0), None),
        (
            4,
            "d.csv",
            at(0),
            "PRODUCTID,note,dateId,storeId,salesUnits,netSales,saleId\r\np,x,1,1,1,1,5\r\n",
        ),
    ]
    second_batch = [
        (5, "a.csv", at(1), f"{HEADER}\n\n6,1,1,1,1,p"),
        (6, "d.csv", at(-1), HEADER),
    ]
    loader = FileLoader(spark, str(tmp_path))
    rejected_files = [(2, 1, "bad_header"), (3, 1, "empty_file")]

    loader.load(create_df(spark, layouts.SALE_FILES.schema, first_batch))
    assert_same_rows(
        loader.sales.read().select("fileId", "lineNumber", "saleId"),
        [(1, 2, 1), (4, 2, 5)],
    )
    rejected_rows = [
        (1, 4, "wrong_field_count"),
        (1, 5, "bad_quoting"),
        *rejected_files,
    ]
    assert_same_rows(
        loader.quarantine.read().select("fileId", "lineNumber", "reason"), rejected_rows
    )

    all_files = create_df(spark, layouts.SALE_FILES.schema, first_batch + second_batch)
    with stopped_before("/loaded/versions/"):
        loader.load(all_files)
    loader.load(all_files)
    version = loader.sales.version
    loader.load(all_files)
    assert loader.sales.version == version
    assert_same_rows(
        loader.sales.read().select("fileId", "lineNumber", "saleId"),
        [(5, 3, 6), (4, 2, 5)],
    )
    assert_same_rows(
        loader.quarantine.read().select("fileId", "lineNumber", "reason"),
        rejected_files,
    )


@pytest.mark.parametrize("lines_per_block", [1, 7])
def test_large_file_is_parsed_in_parallel_with_line_numbers_preserved(
    spark, lines_per_block
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    # Intentionally malformed test data. Each valid line uses its line number as its sale ID.
    malformed_lines = {7: "", 8: "cut,off"}
    line_numbers = range(2, 141)
    large_csv = "\r\n".join(
        [
            HEADER,
            *(
                malformed_lines.get(number, f"{number},1,1,1,1,p")
                for number in line_numbers
            ),
        ]
    )
    contents = [
        large_csv,
        f"{HEADER}\n2,1,1,1,1,p",
        large_csv.replace("saleId", "other"),
        None,
    ]
    files = create_df(
        session,
        layouts.SALE_FILES.schema,
        [(file_id, "x", at(), text) for file_id, text in enumerate(contents)],
    )

    lines = parse_deliveries(files, lines_per_block)
    valid_rows = [
        (0, number, number) for number in line_numbers if number not in malformed_lines
    ]
    assert_same_rows(
        lines.where("reason is null").select("fileId", "lineNumber", "saleId"),
        [*valid_rows, (1, 2, 2)],
    )
    rejected_rows = [
        (0, 8, "wrong_field_count"),
        (2, 1, "bad_header"),
        (3, 1, "empty_file"),
    ]
    assert_same_rows(
        lines.where("reason is not null").select("fileId", "lineNumber", "reason"),
        rejected_rows,
    )
    assert (
        len(
            {
                partition_id
                for file_id, partition_id in lines.select(
                    "fileId", spark_partition_id()
                ).collect()
                if file_id == 0
            }
        )
        == 4
    )


def test_product_upsert_skips_stale_changes_and_preserves_origin(spark, tmp_path):
    def create_changes(*entries):
        rows = [
            (hour, product_id, division, None, None, None, at(hour))
            for product_id, division, hour in entries
        ]
        return create_df(spark, layouts.PRODUCT_CHANGES.schema, rows)

    products = ProductTable(spark, str(tmp_path))
    products.start_from(create_df(spark, layouts.PRODUCTS.schema, PRODUCTS[:2]))
    products.upsert(create_changes(("001", "GEAR", 5), ("new", "GEAR", 6)))
    for _ in range(2):
        products.upsert(create_changes(("001", "STALE", 4), ("new", "EXTRAS", 7)))
    assert products.table.version == 3
    assert_same_rows(
        products.table.read().select("productId", "division", "origin"),
        [
            ("001", "GEAR", "updated"),
            ("002", "SHOES", "kept"),
            ("new", "EXTRAS", "inserted"),
        ],
    )


class IncrementalLoadHarness:
    """Write sales files for a single week, with amounts 1, 2, 4 and so on, and aggregate them incrementally."""

    def __init__(self, spark, folder):
        star = create_star(spark, [])
        self.spark = spark
        self.folder = folder
        self.amounts = (2.0**exponent for exponent in count())
        self.dimensions = Dimensions(star.calendar, star.stores, star.products)

    def deliver(self, name: str, *load_times) -> None:
        sales = [
            (1, next(self.amounts), 1, 10, 1, "001", loaded_at)
            for loaded_at in load_times
        ]
        write_parquet(self.folder / "sales" / name, layouts.SALE_HISTORY, sales)

    def totals(self) -> WeeklyTotals:
        return WeeklyTotals(self.spark, str(self.folder / "totals"))

    def catch_up(self) -> None:
        self.totals().catch_up(str(self.folder / "sales"), self.dimensions)

    def figures(self):
        return (
            self.totals()
            .table.read()
            .select("weekTag", "netSales", "salesRows", "lastLoadedAt")
        )


def test_weekly_totals_resume_from_first_uncommitted_quarter(spark, tmp_path):
    harness = IncrementalLoadHarness(spark, tmp_path)
    end_of_march = at(days=31, microseconds=-1)
    harness.deliver("first", end_of_march, at(days=31), at(days=310))
    with stopped_before(r"/totals/versions/0+2\.json"):
        harness.catch_up()
    assert_same_rows(harness.figures(), [("W3", 1.0, 1, end_of_march)])

    harness.deliver("meanwhile", end_of_march)
    harness.catch_up()
    version = harness.totals().table.version
    harness.catch_up()
    assert harness.totals().table.version == version
    assert_same_rows(harness.figures(), [("W3", 15.0, 4, at(days=310))])


def test_split_loads_and_late_arriving_quarters_are_counted_exactly_once(
    spark, tmp_path
):
    harness = IncrementalLoadHarness(spark, tmp_path)
    deliveries = {
        "half": at(days=1),
        "other half": at(days=1),
        "late": at(days=-200),
        "next": at(days=2),
    }
    for row_count, (name, loaded_at) in enumerate(deliveries.items(), 1):
        harness.deliver(name, loaded_at)
        harness.catch_up()
        assert_same_rows(
            harness.figures(),
            [("W3", 2.0**row_count - 1, row_count, max(loaded_at, at(days=1)))],
        )


def test_file_modified_after_processing_is_rejected(spark, tmp_path):
    harness = IncrementalLoadHarness(spark, tmp_path)
    harness.deliver("load", at())
    harness.catch_up()
    harness.deliver("load", at(), at())
    with pytest.raises(InputChangedError, match="has changed since it was counted"):
        harness.catch_up()
