"""Joins between the sales fact table and its dimensions.

Joins are inner joins unless stated otherwise: unmatched sales are dropped, and a sale whose
key is duplicated in a dimension is counted once per matching row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tillroll.functions.measures import MEASURES, sum_columns
from tillroll.operators.joins import lookup_join, salted_join
from tillroll.operators.sizing import (
    fits_broadcast,
    aggregate_per_key,
    partitions_for_input_size,
)
from tillroll.sources.star import Star


def filter_by_divisions(
    df: DataFrame, products: DataFrame, divisions: Sequence[str]
) -> DataFrame:
    """Keep rows whose product has a record that exactly matches any of `divisions`, or all rows if it is empty."""
    if not divisions:
        return df
    product_ids = (
        products.where(col("division").isin(list(divisions)))
        .select("productId")
        .distinct()
    )
    return lookup_join(df, product_ids, "productId", "left_semi").select(*df.columns)


def restrict_star_to_divisions(star: Star, divisions: Sequence[str]) -> Star:
    """Restrict a report to `divisions`. Filtering the products is enough and avoids an extra join on sales."""
    return replace(
        star, products=filter_by_divisions(star.products, star.products, divisions)
    )


def join_days(sales: DataFrame, days: DataFrame) -> DataFrame:
    """Join sales to the given days, adding their calendar columns."""
    return lookup_join(sales, days, "dateId")


def join_channels(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Join each row to every distinct `channel` of its store, dropping rows with unknown stores."""
    return lookup_join(df, stores.select("storeId", "channel").distinct(), "storeId")


def join_dimensions(
    star: Star, days: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per sale and matching day, store and product, with the requested dimension attributes."""
    df = star.sales
    num_partitions = partitions_for_input_size(star.sales)
    for key, dimension in _dimensions_by_join_key(star, days).items():
        df = lookup_join(
            df,
            dimension.select(key, *_available_attributes(dimension, key, attributes)),
            key,
            partitions=num_partitions,
        )
    return df


def star_totals(
    star: Star,
    days: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str] = MEASURES,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `joined_totals` over the date, store and product dimensions."""
    return joined_totals(
        star.sales, _dimensions_by_join_key(star, days), group_cols, measures, max_cols
    )


def joined_totals(
    sales: DataFrame,
    dimensions: dict[str, DataFrame],
    group_cols: Sequence[str],
    measures: Sequence[str] = MEASURES,
    max_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join sales to `dimensions`, then sum `measures` (null if all null) and take the maximum of each of `max_cols`.

    `dimensions` maps each join key to its table, and `group_cols` may include columns from any of them.
    With `how="left"`, unmatched sales are kept with null attributes.

    Duplicate dimension rows are collapsed into one weighted row, so they never cause join fan-out.
    If a dimension is too large to broadcast, sales are pre-aggregated by join key and output group,
    so a best seller shuffles no more rows than any other product. In an inner join,
    a key with very many distinct dimension rows is salted across several tasks.
    """
    return aggregate_sales(
        sales,
        group_cols,
        lambda df: _weighted_totals(
            df, dimensions, group_cols, measures, max_cols, how
        ),
    )


def aggregate_sales(
    sales: DataFrame,
    group_cols: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `agg_fn`, an aggregation that groups by `group_cols`, to the sales.

    Grouping by store and product yields nearly as many groups as rows. In that case, large inputs
    are first repartitioned by product, with a partition count based on their size.
    """
    num_partitions = (
        partitions_for_input_size(sales)
        if {"storeId", "productId"} <= set(group_cols)
        else None
    )
    return (
        aggregate_per_key(sales, "productId", agg_fn, num_partitions)
        if num_partitions
        else agg_fn(sales)
    )


def _weighted_totals(
    sales: DataFrame,
    dimensions: dict[str, DataFrame],
    group_cols: Sequence[str],
    measures: Sequence[str],
    max_cols: Sequence[str],
    how: str,
) -> DataFrame:
    agg_exprs = [
        *sum_columns(*measures),
        *(F.max(column).alias(column) for column in max_cols),
    ]
    df = sales
    for index, (key, dimension) in enumerate(dimensions.items()):
        weights = _count_dimension_rows(dimension, key, group_cols)
        if fits_broadcast(weights):
            df = df.join(broadcast(weights), key, how)
        else:
            required_cols = {*group_cols, *list(dimensions)[index:]}
            pre_aggregated = df.groupBy(
                *(column for column in df.columns if column in required_cols)
            ).agg(*agg_exprs)
            df = salted_join(pre_aggregated, weights, [key], how, even_rows=True)
        weighted_measures = {
            measure: col(measure) * coalesce("_copies", lit(1)) for measure in measures
        }
        df = df.withColumns(weighted_measures).drop("_copies")
    return df.groupBy(*group_cols).agg(*agg_exprs)


def _dimensions_by_join_key(star: Star, days: DataFrame) -> dict[str, DataFrame]:
    return {"dateId": days, "storeId": star.stores, "productId": star.products}


def _available_attributes(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> list[str]:
    return [
        column for column in dimension.columns if column != key and column in attributes
    ]


def _count_dimension_rows(
    dimension: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    return dimension.groupBy(
        key, *_available_attributes(dimension, key, attributes)
    ).agg(count("*").alias("_copies"))
