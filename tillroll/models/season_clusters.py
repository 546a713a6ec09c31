"""Cluster products by sales seasonality."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    isnotnull,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillroll.functions.measures import is_sale, sum_array, total
from tillroll.functions.periods import WEEKS_PER_YEAR, integer_divide
from tillroll.operators.calendar import retail_days
from tillroll.operators.sizing import shuffle_partitions
from tillroll.operators.star_join import join_days
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, materialize_and_clean_up

WEEKS_PER_PERIOD = 4
PERIODS_PER_YEAR = WEEKS_PER_YEAR // WEEKS_PER_PERIOD

SEEDING_PROFILES, SEEDING_DRAWS = 2000, 32
# Fitting stops at the iteration limit, or once every centroid coordinate moves by less than this tolerance.
MAX_ROUNDS, SETTLED_SHIFT = 10, 0.01
# Scale factor for summing shares as fixed-point integers.
PRECISION = 2**24


def build_seasonal_profiles(
    sales: DataFrame, calendar: DataFrame, min_units: int = 20
) -> DataFrame:
    """Build a `profile` of unit shares over the year's 13 four-week periods per product with at least `min_units`."""
    days = retail_days(calendar).withColumn(
        "period", integer_divide(col("retailWeek") - 1, WEEKS_PER_PERIOD)
    )
    units = total("salesUnits")
    shares = (
        total("salesUnits", col("period") == period) / units
        for period in range(PERIODS_PER_YEAR)
    )
    by_product = join_days(
        sales.where(is_sale() & isnotnull("productId")), days
    ).groupBy("productId")
    profiles = by_product.agg(
        units.alias("salesUnits"), array(*shares).alias("profile")
    )
    return profiles.where(col("salesUnits") >= min_units)


def cluster_profiles(
    profiles: DataFrame, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add the k-means `cluster` of each profile. Clusters are numbered in order of their peak period.

    Centroids are initialized from a sample taken in seeded hash order. Each iteration then sums all
    profiles per cluster in fixed-point arithmetic, so the result does not depend on partitioning.
    """
    materialized = materialize(
        profiles.repartition(shuffle_partitions(profiles), "productId")
    )
    sample = (
        materialized.orderBy(xxhash64(lit(seed), "productId"), "productId")
        .select("profile")
        .take(SEEDING_PROFILES)
    )
    if not sample:
        return materialized.withColumn("cluster", lit(0))
    centroids = _init_centroids(
        np.array([row.profile for row in sample]), clusters, seed
    )

    scaled_sums = [
        F.sum((col("profile")[period] * PRECISION).cast("bigint"))
        for period in range(centroids.shape[1])
    ]
    for _ in range(MAX_ROUNDS):
        stats = sorted(
            materialized.groupBy(_nearest_centroid(centroids))
            .agg(F.count("*"), *scaled_sums)
            .collect()
        )
        previous, centroids = centroids, np.array(
            [np.array(sums) / (count * PRECISION) for _, count, *sums in stats]
        )
        if (
            previous.shape == centroids.shape
            and np.abs(centroids - previous).max() < SETTLED_SHIFT
        ):
            break
    peak_order = np.lexsort((centroids.max(axis=1), centroids.argmax(axis=1)))
    return materialized.withColumn("cluster", _nearest_centroid(centroids[peak_order]))


def product_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into eight clusters by their sales seasonality over the retail year."""
    warehouse = Warehouse(spark, data_dir)
    return materialize_and_clean_up(
        spark,
        lambda: cluster_profiles(
            build_seasonal_profiles(warehouse.sales(), warehouse.calendar())
        ),
    )


def _init_centroids(profiles: np.ndarray, clusters: int, seed: int) -> np.ndarray:
    """Run greedy k-means++: sample candidates weighted by squared distance and pick the one that minimizes inertia."""
    rng = np.random.default_rng(seed)
    centroids = [profiles[0]]
    distances = ((profiles - profiles[0]) ** 2).sum(axis=1)
    while len(centroids) < clusters and distances.any():
        candidates = rng.choice(profiles, SEEDING_DRAWS, p=distances / distances.sum())
        candidate_distances = np.minimum(
            distances, ((profiles - candidates[:, None]) ** 2).sum(axis=2)
        )
        best_index = candidate_distances.sum(axis=1).argmin()
        centroids.append(candidates[best_index])
        distances = candidate_distances[best_index]
    return np.array(centroids)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to `profile`, breaking ties by lowest index."""

    def indexed_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(centroid, "profile", lambda x, y: (x - y) * (x - y))
        return struct(sum_array(squared_diffs).alias("distance"), index.alias("number"))

    centroid_array = from_json(
        lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return array_min(transform(centroid_array, indexed_distance))["number"]
