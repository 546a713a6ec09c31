"""Tests that each job matches its reference SQL query on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillroll.catalog import JOBS
from tillroll.plain_sql import load_job_sql

JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if load_job_sql(job))

# Jobs whose results cannot be expressed in SQL. Each has dedicated tests.
JOBS_WITHOUT_SQL = {
    "approx_distinct_products",
    "approx_frequent_products",
    "approx_sale_value_quantiles",
    "job_spec_batch_run",
    "job_spec_decode",
    "missing_division_prediction",
    "product_season_clusters",
    "sales_table_compaction",
    "star_schema_load",
    "store_assortment_recommendations",
    "stratified_audit_sample",
    "weekly_report_file_per_key",
    "weekly_report_nested",
    "weekly_units_forecast",
}


def start_concurrent_comparisons(request, setups):
    """Run a fixture's selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare(name: str, setup: str) -> None:
        session, data_dir = setups[setup]
        assert_matches_sql(
            JOBS[name](session, data_dir), load_job_sql(JOBS[name]), data_dir
        )

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    cases = [(params["name"], params["setup"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_made_up_tables(request, spark, spark_at_scale, odd_dir, empty_dir):
    setups = {
        "odd": (spark, odd_dir),
        "odd_at_scale": (spark_at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }
    yield from start_concurrent_comparisons(request, setups)


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample_tables):
    yield from start_concurrent_comparisons(
        request, {"sample": (spark, str(sample_tables / "sf0.001"))}
    )


@pytest.mark.parametrize("setup", ["odd", "odd_at_scale", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_synthetic_data(on_made_up_tables, name, setup):
    on_made_up_tables[name, setup].result()


@pytest.mark.parametrize("setup", ["sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_data(on_the_sample, name, setup):
    on_the_sample[name, setup].result()
