"""Rollups and cubes. Sales are pre-aggregated, so only the aggregated rows are expanded per grouping level."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    isnull,
    lag,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from tillroll.functions.keys import REPORT_GROUP_COLUMNS
from tillroll.functions.measures import MEASURES, total, totals
from tillroll.operators.calendar import report_days, retail_days
from tillroll.operators.ordered import group_sum, with_window_columns
from tillroll.operators.sizing import materialize_if_large
from tillroll.operators.star_join import star_totals
from tillroll.sources.star import Star
from tillroll.sources.warehouse import Warehouse

# Maps each cube dimension to the flag column that is true when the dimension is rolled up.
CUBE_FLAGS = {
    "country": "allCountries",
    "channel": "allChannels",
    "division": "allDivisions",
}


def compute_key_subtotals(star: Star) -> DataFrame:
    """Compute subtotals for the first `depth` business key levels, with each row's share of its parent's units."""
    product_totals = star_totals(
        star, report_days(star.calendar), [*REPORT_GROUP_COLUMNS, "productId"]
    )
    subtotals = _roll_up_totals(product_totals)
    depth, units = col("depth"), col("salesUnits")
    parent_key = struct(
        *(
            when(depth > level, col(name)).alias(name)
            for level, name in enumerate(REPORT_GROUP_COLUMNS, 1)
        )
    )
    with_parent_key = materialize_if_large(subtotals.withColumn("parent", parent_key))
    with_parent_units = with_window_columns(
        with_parent_key,
        ["depth", "parent"],
        REPORT_GROUP_COLUMNS,
        parentUnits=group_sum(units),
    )
    unit_share = when(depth > 0, try_divide(units, "parentUnits"))
    return with_parent_units.select(
        "depth",
        *REPORT_GROUP_COLUMNS,
        *MEASURES,
        "products",
        unit_share.alias("unitShare"),
    )


def build_market_cube(star: Star) -> DataFrame:
    """Compute yearly totals and selling-store counts for every grouping set of country, channel and division."""
    normalized_star = replace(
        star, stores=star.stores.withColumn("country", upper(trim("country")))
    )
    store_totals = star_totals(
        normalized_star, report_days(star.calendar), ["year", *CUBE_FLAGS, "storeId"]
    )
    grouping_sets = [
        ("year", *subset)
        for size in range(len(CUBE_FLAGS) + 1)
        for subset in combinations(CUBE_FLAGS, size)
    ]
    return store_totals.groupingSets(grouping_sets, "year", *CUBE_FLAGS).agg(
        *((grouping(name) == 1).alias(flag) for name, flag in CUBE_FLAGS.items()),
        *totals(*MEASURES),
        count_distinct("storeId").alias("sellingStores"),
    )


def compute_channel_shares(star: Star) -> DataFrame:
    """Compute totals per retail year, season, division and channel, with each channel's share of the units."""
    group_columns = ["retailYear", "season", "division"]
    channel_totals = star_totals(
        star, retail_days(star.calendar), [*group_columns, "channel"]
    ).fillna(0, MEASURES)
    total_units = F.sum("salesUnits").over(Window.partitionBy(*group_columns))
    return channel_totals.withColumn("unitShare", try_divide("salesUnits", total_units))


def hierarchy_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly report with subtotals at every level of the business key and a grand total."""
    return compute_key_subtotals(Warehouse(spark, data_dir).star())


def country_channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals for every combination of country, channel and division."""
    return build_market_cube(Warehouse(spark, data_dir).star())


def season_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per inferred season and division, with each channel's share of the units."""
    return compute_channel_shares(Warehouse(spark, data_dir).star())


def _roll_up_totals(product_totals: DataFrame) -> DataFrame:
    """Roll up the totals and the exact distinct `products` count at every `depth`.

    A distinct count would shuffle each product's rows once per depth. Instead, the rows are sorted by
    key, and each counts its product from the first level at which it differs from the previous row.
    """
    previous_key = lag(struct(*REPORT_GROUP_COLUMNS)).over(
        Window.partitionBy("productId").orderBy(*REPORT_GROUP_COLUMNS)
    )
    changed_levels = (
        when(~col(name).eqNullSafe(col("before")[name]), level)
        for level, name in enumerate(REPORT_GROUP_COLUMNS, 1)
    )
    first_changed_level = coalesce(when(isnull("before"), 0), *changed_levels)
    partial_totals = (
        product_totals.withColumn("before", previous_key)
        .groupBy(*REPORT_GROUP_COLUMNS, first_changed_level.alias("countsFrom"))
        .agg(count("*").alias("products"), *totals(*MEASURES))
    )
    depth = len(REPORT_GROUP_COLUMNS) - bit_count(grouping_id())
    counts_by_depth = array(
        *(
            total("products", col("countsFrom") <= level)
            for level in range(len(REPORT_GROUP_COLUMNS) + 1)
        )
    )
    return partial_totals.rollup(*REPORT_GROUP_COLUMNS).agg(
        depth.alias("depth"),
        *totals(*MEASURES),
        counts_by_depth[depth].alias("products"),
    )
