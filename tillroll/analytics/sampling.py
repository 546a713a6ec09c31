"""Stratified sampling of sales for audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, least, lit, xxhash64

from tillroll.operators.latest import top_n_per_group
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse

STRATUM_COLUMNS = ["storeId", "year"]


def draw_stratified_sample(
    sales: DataFrame, calendar: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` distinct sales per store and year, each with its sampling `weight`.

    Sales are ranked by a seeded hash, so the sample is independent of row order and partitioning.
    """
    dated_sales = join_days(
        sales.where(isnotnull("storeId") & isnotnull("saleId")),
        calendar.where(isnotnull("year")),
    )
    population = dated_sales.select(*STRATUM_COLUMNS, "saleId").distinct()
    sample_hash = xxhash64(lit(seed), *STRATUM_COLUMNS, "saleId")
    sample = top_n_per_group(
        population, STRATUM_COLUMNS, [sample_hash, "saleId"], sample_size, "drawNumber"
    )
    stratum_sizes = population.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratumSales")
    )
    weight = col("stratumSales") / least("stratumSales", lit(sample_size))
    return sample.join(stratum_sizes, STRATUM_COLUMNS).select(
        *STRATUM_COLUMNS, "drawNumber", "saleId", "stratumSales", weight.alias("weight")
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of sales per store and year, with weights for extrapolating findings."""
    tables = Warehouse(spark, data_dir)
    return draw_stratified_sample(tables.sales(), tables.calendar())
