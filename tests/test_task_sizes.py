"""Tests that stages buffering individual sales in memory scale by task count rather than task size."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql
from tests.rows import write_parquet
from tests.work import max_task_output_rows
from tillroll.loading import quarantine
from tillroll.operators.sizing import HOT_ROWS_SETTING
from tillroll.plain_sql import load_job_sql
from tillroll.reports import detail
from tillroll.session import session_settings
from tillroll.sources import layouts

TASK_INPUT_BYTES_KEY = "spark.tillroll.task.inputBytes"
SALES = 40_000
PRODUCTS = 2003
STORES = 47
TASKS = 20
JOBS = [
    detail.yearly_store_product_drilldown,
    detail.store_week_product_totals,
    quarantine.sales_deduplicate,
    detail.enriched_sales,
    quarantine.sales_load_quarantine,
]


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Return a data directory with skewed sales in a single file.

    A third of the rows are duplicates of one sale. The rest each have a unique store and product pair.
    """
    data_dir = tmp_path_factory.mktemp("large")
    ids = spark.range(SALES, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS sale", "id"
    )
    sale_exprs = [
        "sale",
        "1D",
        "1",
        f"sale % {STORES}",
        "sale % 2",
        f"string(sale % {PRODUCTS})",
        "timestamp_seconds(id)",
    ]
    sales = ids.selectExpr(*sale_exprs).toDF(
        *(field.stored for field in layouts.SALE_HISTORY.fields)
    )
    sales.write.parquet(f"{data_dir}/sale_history.parquet")
    raw_sales = sales.select(
        *(sales[field.stored].cast("string") for field in layouts.SALES.fields)
    )
    raw_sales.write.parquet(f"{data_dir}/raw_sales.parquet")
    products = [(str(key), "SHOES", None, None) for key in range(PRODUCTS)]
    write_parquet(data_dir / "products.parquet", layouts.PRODUCTS, products)
    write_parquet(
        data_dir / "calendar_days.parquet",
        layouts.CALENDAR,
        [(0, 1, 2024, 1), (1, 2, None, 1)],
    )
    write_parquet(
        data_dir / "stores.parquet",
        layouts.STORES,
        [(key, "Shop", "NL") for key in range(STORES)],
    )
    return data_dir


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "4k"], ids=["few products", "many products"]
)
@pytest.mark.parametrize("job", JOBS)
def test_rows_per_task_stay_bounded_under_skew(
    spark, large_dir, tmp_path, job, broadcast_limit
):
    input_bytes = sum(
        file.stat().st_size for file in large_dir.glob("sale_history.parquet/*.parquet")
    )
    session = spark.newSession()
    session.conf.set(TASK_INPUT_BYTES_KEY, str(input_bytes // TASKS))
    session.conf.set(HOT_ROWS_SETTING, str(SALES // TASKS))
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    # Read materialized results back with one file per partition, regardless of the core count.
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    max_task_rows = max_task_output_rows(
        session,
        lambda: job(session, str(large_dir)).write.parquet(str(tmp_path / "out")),
    )
    assert 0 < max_task_rows < 4 * SALES / TASKS


@pytest.mark.parametrize("job", JOBS)
def test_small_task_size_does_not_change_results(any_spark, odd_dir, job):
    with session_settings(any_spark, {TASK_INPUT_BYTES_KEY: "1k"}):
        assert_matches_sql(job(any_spark, odd_dir), load_job_sql(job), odd_dir)
