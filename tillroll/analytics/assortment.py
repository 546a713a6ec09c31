"""Product assortment analysis per store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillroll.functions.measures import is_sale, totals
from tillroll.functions.periods import WEEKS_PER_SEASON
from tillroll.operators.calendar import (
    comparable_years,
    report_days_with_year,
    days_with_week_index,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import top_n_per_group
from tillroll.operators.overlaps import count_overlaps
from tillroll.operators.series import with_prior_year, fill_periods
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse


def compute_assortment_turnover(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the products retained, added and dropped since the prior year, per store and year."""
    selling_years = _get_selling_periods(
        join_days(_filter_valid_sales(sales), report_days_with_year(calendar)), "year"
    )
    yearly_counts = selling_years.groupBy("storeId", "year").agg(
        count("*").alias("products"),
        count_if(col("before") == col("year") - 1).alias("kept"),
    )
    year_over_year = with_prior_year(
        yearly_counts,
        ["storeId"],
        "year",
        {"products": "priorProducts", "kept": "priorKept"},
    ).fillna(0)
    return lookup_join(
        year_over_year, comparable_years(calendar), "year", "left_semi"
    ).select(
        "storeId",
        "year",
        col("kept").alias("keptProducts"),
        (col("products") - col("kept")).alias("addedProducts"),
        (col("priorProducts") - col("kept")).alias("droppedProducts"),
    )


def count_rolling_distinct_products(
    sales: DataFrame, calendar: DataFrame, window_weeks: int = WEEKS_PER_SEASON
) -> DataFrame:
    """Return exact distinct product counts per store, for each calendar week and its trailing `window_weeks`.

    To avoid exploding each sale into every window that contains it, each week with sales emits
    two deltas for its product: +1 in the first week not covered by an earlier sale, and -1 when
    it leaves the window. A running sum of the deltas gives the count.
    """
    week = col("weekIndex")
    selling_weeks = _get_selling_periods(
        join_days(_filter_valid_sales(sales), days_with_week_index(calendar)),
        "weekIndex",
        "weekCount",
    )
    entry_week = greatest(week, col("before") + window_weeks)
    intervals = selling_weeks.groupBy(
        "storeId", "weekCount", week, entry_week.alias("enters")
    ).count()

    def make_event(event_week: Column, sold_flag: int, delta: int) -> Column:
        product_count = col("count")
        return struct(
            event_week.alias("weekIndex"),
            (product_count * sold_flag).alias("weekProducts"),
            (product_count * delta).alias("change"),
        )

    events = array(
        make_event(week, 1, 0),
        make_event(col("enters"), 0, 1),
        make_event(week + window_weeks, 0, -1),
    )
    events_in_range = intervals.select("storeId", "weekCount", inline(events)).where(
        week <= col("weekCount")
    )
    deltas = events_in_range.groupBy("storeId", "weekCount", week).agg(
        *totals("weekProducts", "change")
    )
    dense_series = fill_periods(
        deltas,
        ["storeId"],
        "weekIndex",
        ["weekProducts", "change"],
        1,
        col("weekCount"),
    )
    rolling_count = F.sum("change").over(Window.partitionBy("storeId").orderBy(week))
    return dense_series.select(
        "storeId", week, "weekProducts", rolling_count.alias("trailingProducts")
    )


def find_similar_stores(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each store's `top_n` nearest neighbours by exact Jaccard similarity of their assortments."""
    store_sets = (
        _filter_valid_sales(sales)
        .groupBy("productId")
        .agg(collect_set("storeId").alias("stores"))
        .select("stores")
    )
    overlaps = count_overlaps(store_sets).toDF(
        "storeId", "neighbourId", "sharedProducts"
    )

    overlap_size = col("sharedProducts")
    is_self_pair = col("storeId") == col("neighbourId")
    store_size, neighbour_size = (
        F.max(when(is_self_pair, overlap_size)).over(Window.partitionBy(key))
        for key in ("storeId", "neighbourId")
    )
    scored = overlaps.withColumn("other", neighbour_size).withColumn(
        "similarity", overlap_size / (store_size + col("other") - overlap_size)
    )
    neighbours = top_n_per_group(
        scored.where(~is_self_pair),
        ["storeId"],
        [desc("similarity"), "neighbourId"],
        top_n,
        "position",
    )
    return neighbours.select(
        "storeId", "position", "neighbourId", "sharedProducts", "similarity"
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that each store retained, added and dropped year over year."""
    warehouse = Warehouse(spark, data_dir)
    return compute_assortment_turnover(warehouse.sales(), warehouse.calendar())


def rolling_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products sold in a trailing 13-week window, per store and week."""
    warehouse = Warehouse(spark, data_dir)
    return count_rolling_distinct_products(warehouse.sales(), warehouse.calendar())


def store_assortment_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stores with the most similar assortment for each store."""
    return find_similar_stores(Warehouse(spark, data_dir).sales())


def _filter_valid_sales(sales: DataFrame) -> DataFrame:
    return sales.where(is_sale() & isnotnull("storeId") & isnotnull("productId"))


def _get_selling_periods(
    dated_sales: DataFrame, period_col: str, *extra_cols: str
) -> DataFrame:
    """Return one row per store, product and period with sales; `before` is the previous period with sales."""
    periods = dated_sales.groupBy("storeId", "productId", *extra_cols).agg(
        sort_array(collect_set(period_col)).alias("periods")
    )
    exploded = periods.select("*", posexplode("periods").alias("offset", period_col))
    return exploded.select(
        "storeId",
        *extra_cols,
        period_col,
        get("periods", col("offset") - 1).alias("before"),
    )
