"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import rand

from tests.comparison import assert_same_rows, query_views
from tillroll.analytics import sketches
from tillroll.analytics.sampling import draw_stratified_sample, stratified_audit_sample
from tillroll.sources.warehouse import Warehouse

STRATA_SQL = """
    SELECT DISTINCT storeId, year, saleId FROM sales JOIN days USING (dateId)
    WHERE storeId IS NOT NULL AND year IS NOT NULL AND saleId IS NOT NULL
"""


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_tables, odd_dir, empty_dir) -> str:
    return {
        "sample": str(sample_tables / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }[request.param]


def query_grouped_values(sql: str, data_dir: str) -> dict[tuple, list]:
    """Run a query and return the sorted values of its last column, grouped by the other columns."""
    groups = defaultdict(list)
    for *key, value in query_views(sql, data_dir):
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_distinct_product_estimates_are_within_five_percent(spark, data_dir):
    sold_products_sql = """
        SELECT year, channel, unnest([weekTag, 'ALL']), productId
        FROM sales JOIN report_days USING (dateId) JOIN stores USING (storeId) WHERE productId IS NOT NULL
    """
    products = query_grouped_values(sold_products_sql, data_dir)
    rows = sketches.approx_distinct_products(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(ids)) for key, ids in products.items()]
    )
    for row in rows:
        assert row.approxProducts == pytest.approx(
            len(set(products[row[:3]])), rel=0.05, abs=2
        )


def test_stored_sketches_are_compact_and_usable_without_source_data(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    date_id = warehouse.calendar().where("weekNumber = 1").first().dateId
    sales = spark.range(300_000).selectExpr(
        "string(id) AS productId", "3 AS storeId", f"{date_id} AS dateId"
    )
    sketches.build_product_sketches(
        sales, warehouse.calendar(), warehouse.stores()
    ).write.parquet(str(tmp_path / "sketches"))

    stored = spark.read.parquet(str(tmp_path / "sketches"))
    assert len(stored.first().sketch) < 17_000
    estimates = [
        row.approxProducts
        for row in sketches.estimate_distinct_products(stored).collect()
    ]
    assert estimates == pytest.approx([300_000, 300_000], rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = query_grouped_values(
        "SELECT year, channel, division, netSales FROM reported_sales WHERE netSales > 0",
        data_dir,
    )
    rows = sketches.approx_sale_value_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(values)) for key, values in amounts.items()],
    )
    for row in rows:
        values = amounts[row[:3]]
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * len(values) + 1
                and upper_rank >= (quantile - 0.002) * len(values) - 1
            )


def assert_frequency_estimates(rows, counts: Counter) -> None:
    total = counts.total()
    reported_ids = {row.productId for row in rows}
    assert len(reported_ids) == len(rows)
    assert {
        product_id for product_id, count in counts.items() if count >= 0.002 * total
    } <= reported_ids
    for row in rows:
        assert row.totalRows == total and counts[row.productId] >= 0.001 * total
        assert abs(row.approxRows - counts[row.productId]) <= 0.001 * total


def test_frequent_products_are_found(spark, data_dir):
    counts = query_views(
        "SELECT productId, count(*) FROM sales WHERE productId IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    assert_frequency_estimates(
        sketches.approx_frequent_products(spark, data_dir).collect(),
        Counter(dict(counts)),
    )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 500 = 0 THEN 'barely' WHEN id % 1100 = 1 THEN 'not quite' WHEN id % 3 = 0 THEN 'hot' END"
    sales = spark.range(200_000, numPartitions=4).selectExpr(
        f"coalesce({product_expr}, string(id)) AS productId"
    )
    counts = Counter(sales.toArrow()["productId"].to_pylist())
    assert_frequency_estimates(
        sketches.estimate_frequent_products(sales).collect(), counts
    )


def test_every_stratum_is_sampled_without_replacement(spark, data_dir):
    strata = query_grouped_values(STRATA_SQL, data_dir)
    samples = defaultdict(list)
    for row in sorted(stratified_audit_sample(spark, data_dir).collect()):
        samples[row[:2]].append(row)
    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        sale_ids = strata[stratum]
        sample_size = min(len(strata[stratum]), 20)
        assert [row.drawNumber for row in rows] == list(range(1, sample_size + 1))
        assert len({row.saleId for row in rows} & set(sale_ids)) == sample_size
        assert {(row.stratumSales, row.weight) for row in rows} == {
            (len(sale_ids), len(sale_ids) / sample_size)
        }


def test_sample_is_unbiased_and_independent_of_row_order(spark, sample_tables):
    warehouse = Warehouse(spark, str(sample_tables / "sf0.01"))
    strata = query_grouped_values(STRATA_SQL, warehouse.folder)
    rows = draw_stratified_sample(warehouse.sales(), warehouse.calendar()).collect()
    assert (
        0.48
        < mean(
            (strata[row[:2]].index(row.saleId) + 0.5) / row.stratumSales for row in rows
        )
        < 0.52
    )

    shuffled = warehouse.sales().repartition(3).sortWithinPartitions(rand(1))
    assert sorted(
        draw_stratified_sample(shuffled, warehouse.calendar()).collect()
    ) == sorted(rows)
