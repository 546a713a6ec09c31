"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import hashlib
import io
import re
from contextlib import redirect_stdout

import pytest

from tests.comparison import assert_same_rows
from tests.rows import CALENDAR, STORES, at, write_parquet
from tests.work import measure_execution
from tillroll.analytics.rankings import top_products_per_key
from tillroll.analytics.returns import return_matching
from tillroll.loading.corrections import report_restatement
from tillroll.loading.deliveries import parse_deliveries
from tillroll.loading.products import yearly_totals_as_classified
from tillroll.loading.quarantine import get_latest_versions
from tillroll.operators.star_join import joined_totals, restrict_star_to_divisions
from tillroll.quality.integrity import orphan_sales
from tillroll.reports.weekly import weekly_report, weekly_report_nested
from tillroll.reports.yearly import yearly_report_totals
from tillroll.sources import layouts
from tillroll.sources.exports import Exports, read_exports
from tillroll.sources.warehouse import Warehouse

REPORTS = [weekly_report_nested, yearly_report_totals]
MANY_SALES, MANY_PRODUCTS = 100_000, 2000


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_sales_scan_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*netsales.*)>", plan)


@pytest.mark.parametrize("report", REPORTS)
def test_report_scans_sales_once_with_column_pruning(any_spark, odd_dir, report):
    plan = get_query_plan(report(any_spark, odd_dir))
    assert get_sales_scan_schemas(plan) == [
        "netsales:double,salesunits:int,storeid:bigint,dateid:bigint,productid:string"
    ]
    assert not re.search("CartesianProduct|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize("report", REPORTS)
def test_building_report_reads_no_rows(spark, odd_dir, report):
    assert measure_execution(spark, lambda: report(spark, odd_dir)).rows_read == 0


def test_dimensions_are_broadcast_only_when_small(spark, spark_at_scale, odd_dir):
    assert (
        get_plan_operators(get_query_plan(weekly_report_nested(spark, odd_dir))).count(
            "BroadcastHashJoin"
        )
        == 3
    )
    assert "Broadcast" not in get_query_plan(
        weekly_report_nested(spark_at_scale, odd_dir)
    )


def test_sales_are_aggregated_before_shuffle_join_with_large_dimension(
    spark_at_scale, odd_dir
):
    operators = get_plan_operators(
        get_query_plan(yearly_report_totals(spark_at_scale, odd_dir))
    )
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_skewed_dimension_key_is_salted(spark_at_scale):
    sales = spark_at_scale.range(6).selectExpr("id % 3 AS productId", "id AS units")
    products = spark_at_scale.range(100).selectExpr(
        "if(id = 0, 0L, 1L) AS productId", "id AS category"
    )
    totals = joined_totals(sales, {"productId": products}, ["category"], ["units"])
    assert "_tableSalt" in get_query_plan(totals)
    assert_same_rows(totals, [(0, 3), *((category, 5) for category in range(1, 100))])


def test_division_and_week_filters_are_pushed_down(spark, odd_dir):
    report = weekly_report(
        restrict_star_to_divisions(Warehouse(spark, odd_dir).star(), ["GEAR", "SHOES"])
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", get_query_plan(report)))
    assert (
        "In(division, [GEAR,SHOES])" in pushed_filters
        and "LessThanOrEqual(weeknumberofseason,52)" in pushed_filters
    )


def test_report_prunes_export_columns_and_casts_each_key_once(spark, tmp_path):
    for layout in (layouts.SALES, layouts.CALENDAR, layouts.STORES, layouts.PRODUCTS):
        (tmp_path / f"{layout.title}.csv").write_text(
            ",".join(field.stored for field in layout.fields)
        )
    plan = get_query_plan(weekly_report(read_exports(spark, Exports(str(tmp_path)))))
    assert get_sales_scan_schemas(plan) == [
        "netsales:string,salesunits:string,storeid:string,dateid:string,productid:string"
    ]
    assert plan.count("try_cast(trim(dateid#") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 5, Partial" in get_query_plan(
        top_products_per_key(spark, odd_dir)
    )


def test_return_matching_and_deduplication_use_one_scan_and_one_shuffle(spark, odd_dir):
    for df in (
        return_matching(spark, odd_dir),
        get_latest_versions(Warehouse(spark, odd_dir).sales()),
    ):
        operators = get_plan_operators(get_query_plan(df))
        assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_parse_deliveries_splits_text_into_lines_once(spark, odd_dir):
    plan = get_query_plan(parse_deliveries(Warehouse(spark, odd_dir).sale_files()))
    assert plan.count("split(replace(") == 1


@pytest.fixture(scope="module")
def many_sales(spark, tmp_path_factory):
    """Return a session and a data directory where only the calendar and stores are small enough to broadcast.

    One in 100 products is missing from the product dimension.
    """
    data_dir = tmp_path_factory.mktemp("many")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    sale_exprs = [
        "id",
        "1D",
        "1",
        "10L",
        "1L",
        f"md5(string(id % {MANY_PRODUCTS}))",
        "timestamp_seconds(id)",
    ]
    sales = session.range(MANY_SALES, numPartitions=1).selectExpr(*sale_exprs)
    sales.toDF(*(field.stored for field in layouts.SALE_HISTORY.fields)).write.parquet(
        f"{data_dir}/sale_history.parquet"
    )
    product_ids = [
        hashlib.md5(b"%d" % i).hexdigest() for i in range(MANY_PRODUCTS) if i % 100
    ]
    voids = [
        (key, "delete", key, *[None] * 5, at(), at())
        for key in range(0, MANY_SALES, 40)
    ]
    product_changes = [
        (i, key, "GEAR", None, None, None, at())
        for i, key in enumerate(product_ids[:40])
    ]
    write_parquet(
        data_dir / "products.parquet",
        layouts.PRODUCTS,
        [(key, "SHOES", None, None) for key in product_ids],
    )
    write_parquet(data_dir / "calendar_days.parquet", layouts.CALENDAR, CALENDAR)
    write_parquet(data_dir / "stores.parquet", layouts.STORES, STORES)
    write_parquet(data_dir / "sale_changes.parquet", layouts.SALE_CHANGES, voids)
    write_parquet(
        data_dir / "product_changes.parquet", layouts.PRODUCT_CHANGES, product_changes
    )
    return session, str(data_dir)


@pytest.mark.parametrize("job", [return_matching, yearly_totals_as_classified])
def test_large_sales_table_is_scanned_for_hot_keys_at_most_once(many_sales, job):
    metrics = measure_execution(many_sales[0], lambda: job(*many_sales).collect())
    assert MANY_SALES <= metrics.rows_read < 2.5 * MANY_SALES


@pytest.mark.parametrize("job", [orphan_sales, report_restatement])
def test_flagging_few_sales_avoids_full_shuffle(many_sales, job):
    metrics = measure_execution(many_sales[0], lambda: job(*many_sales).collect())
    assert (
        0 < metrics.rows_shuffled < MANY_SALES / 4
        and metrics.rows_read < 2.5 * MANY_SALES
    )
