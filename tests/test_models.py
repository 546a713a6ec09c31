"""Tests for fitted models: holdout accuracy, absence of data leakage and exact results where guaranteed."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, xxhash64

from tests.comparison import assert_same_rows, query_views
from tests.rows import create_df
from tillroll.functions.measures import is_sale
from tillroll.models import divisions, forecast, recommendations, season_clusters
from tillroll.operators.calendar import days_with_week_index
from tillroll.sources.warehouse import Warehouse

FEATURES_SCHEMA = "productId string, meanPrice double, logPrice double, knownDivision string, gender string, category string"
HOLDOUT_WEEKS_SQL = """
    WITH weeks AS (SELECT DISTINCT weekIndex, max(weekIndex) OVER () - weekIndex AS age FROM retail_days),
    sold AS (
        FROM sales JOIN retail_days USING (dateId) JOIN products USING (productId) JOIN weeks USING (weekIndex)
        WHERE salesUnits > 0
    )
    SELECT division, category, weeks.weekIndex,
           coalesce(sum(salesUnits) FILTER (sold.age = weeks.age), 0)::BIGINT,
           coalesce(sum(salesUnits) FILTER (sold.age BETWEEN 13 AND 25), 0) / 13
    FROM sold, weeks WHERE weeks.age < 13
    GROUP BY division, category, weeks.weekIndex HAVING max(sold.age) >= 13
"""
PERIOD_UNITS_SQL = """
    SELECT productId, (retailWeek - 1) // 4, sum(salesUnits) FROM sales JOIN retail_days USING (dateId)
    WHERE salesUnits > 0 AND productId IS NOT NULL GROUP BY ALL
"""
PRICES_AND_DIVISIONS_SQL = """
    FROM (SELECT productId, sum(netSales) / sum(salesUnits) FROM priced_sales GROUP BY ALL)
    JOIN (
        SELECT productId, CASE WHEN count(DISTINCT known) = 1 THEN min(known) END
        FROM (SELECT productId, nullif(upper(trim(division, ' ')), '') AS known FROM products) GROUP BY ALL
    ) USING (productId)
"""


@pytest.fixture(scope="module")
def large_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.1")


@pytest.mark.parametrize(
    "job",
    [
        forecast.weekly_units_forecast,
        season_clusters.product_season_clusters,
        divisions.missing_division_prediction,
        recommendations.store_assortment_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_forecast_beats_baseline_on_holdout_weeks(spark, large_dir):
    rows = forecast.weekly_units_forecast(spark, large_dir).collect()
    forecast_error = sum(abs(row.forecastUnits - row.actualUnits) for row in rows)
    assert (
        0
        < forecast_error
        <= 0.85 * sum(abs(row.baselineUnits - row.actualUnits) for row in rows)
    )


def test_every_series_with_history_gets_finite_non_negative_forecast(spark, odd_dir):
    rows = forecast.weekly_units_forecast(spark, odd_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], query_views(HOLDOUT_WEEKS_SQL, odd_dir)
    )
    assert all(0 <= row.forecastUnits < math.inf for row in rows)


def test_holdout_sales_do_not_leak_into_forecast(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    holdout_start = (
        days_with_week_index(warehouse.calendar())
        .where("weekIndex > weekCount - 13")
        .agg(F.min("dateId"))
        .first()[0]
    )
    inflated_sales = warehouse.sales().withColumn(
        "salesUnits", expr(f"if(dateId >= {holdout_start}, 1000, salesUnits)")
    )
    forecasts = (
        forecast.backtest_forecast(
            sales, warehouse.calendar(), warehouse.products()
        ).drop("actualUnits")
        for sales in (warehouse.sales(), inflated_sales)
    )
    assert_same_rows(*forecasts)


def test_clusters_explain_substantial_profile_variance(spark, large_dir):
    rows = season_clusters.product_season_clusters(spark, large_dir).collect()
    profiles = np.array([row.profile for row in rows])
    clusters = np.array([row.cluster for row in rows])

    def sum_squared_errors(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(clusters) == set(range(8))
    assert sum(
        sum_squared_errors(profiles[clusters == cluster]) for cluster in range(8)
    ) <= 0.65 * sum_squared_errors(profiles)


def test_profiles_are_exact_and_clusters_do_not_depend_on_partitioning(
    spark, spark_at_scale, odd_dir
):
    units_by_product = {}
    for product, period, units_sold in query_views(PERIOD_UNITS_SQL, odd_dir):
        units_by_product.setdefault(product, [0] * 13)[period] = units_sold
    expected = [
        (key, sum(series), [units / sum(series) for units in series])
        for key, series in units_by_product.items()
        if sum(series) >= 20
    ]

    rows = season_clusters.product_season_clusters(spark, odd_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert_same_rows(
        season_clusters.product_season_clusters(spark_at_scale, odd_dir), rows
    )


def test_clustering_uses_multiple_partitions(spark_at_scale):
    profiles = [(str(i), [i / 40, 1 - i / 40]) for i in range(40)]
    profiles = create_df(
        spark_at_scale, "productId string, profile array<double>", profiles
    ).coalesce(1)
    assert (
        season_clusters.cluster_profiles(profiles, clusters=2).rdd.getNumPartitions()
        > 1
    )


def test_clusters_are_numbered_by_peak_period_with_fewer_profiles_than_clusters(spark):
    profiles = create_df(
        spark,
        "productId string, profile array<double>",
        [("a", [0, 1]), ("b", [1, 0]), ("c", [1, 0])],
    )
    assert_same_rows(
        season_clusters.cluster_profiles(profiles).drop("profile"),
        [("a", 1), ("b", 0), ("c", 0)],
    )


def test_division_prediction_meets_accuracy_threshold(spark, large_dir):
    rows = (
        divisions.missing_division_prediction(spark, large_dir)
        .where("knownDivision is not null")
        .collect()
    )
    assert (
        sum(row.predictedDivision == row.knownDivision for row in rows)
        >= 0.8 * len(rows)
        > 0
    )


def test_every_sold_product_is_assigned_a_known_division(any_spark, odd_dir):
    rows = divisions.missing_division_prediction(any_spark, odd_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], query_views(PRICES_AND_DIVISIONS_SQL, odd_dir)
    )
    assert {row.predictedDivision for row in rows} <= {
        row.knownDivision for row in rows
    } - {None}


def test_product_label_does_not_leak_into_its_prediction(spark):
    majority_class_rows = [
        (str(i), 1.0, 0.0, "SHOES", "YOUTH", "TRAIL") for i in range(30)
    ]
    features = create_df(
        spark,
        FEATURES_SCHEMA,
        [*majority_class_rows, ("unique", 9000.0, 9.1, "BOATS", "CREW", "SAIL")],
    )
    assert {
        row.predictedDivision for row in divisions.predict_divisions(features).collect()
    } == {"SHOES"}


def test_labelled_products_that_all_hash_to_one_fold_still_get_predictions(spark):
    ids = (
        spark.range(400)
        .selectExpr("string(id) AS id")
        .where(pmod(xxhash64("id"), divisions.NUM_FOLDS) == 3)
        .take(34)
    )
    features = create_df(
        spark,
        FEATURES_SCHEMA,
        [(row.id, 1.0, 0.0, "SHOES", "YOUTH", "TRAIL") for row in ids],
    )
    assert [
        row.predictedDivision for row in divisions.predict_divisions(features).collect()
    ] == ["SHOES"] * 34


def test_division_prediction_supports_many_classes(spark):
    feature_rows = [
        (f"{label}-{i}", 1.0, 0.0, f"D{label}", "", f"C{label}")
        for label in range(60)
        for i in range(12)
    ]
    rows = divisions.predict_divisions(
        create_df(spark, FEATURES_SCHEMA, feature_rows)
    ).collect()
    assert len(rows) == 720 and all(
        row.predictedDivision == row.knownDivision for row in rows
    )


def score_unsold_products(data_dir: str) -> dict[int, dict[str, float]]:
    """Compute reference scores for every product that each store has never sold."""
    stores = [
        store
        for (store,) in query_views(
            "SELECT DISTINCT storeid FROM stores WHERE storeid NOTNULL", data_dir
        )
    ]
    categories_sql = "SELECT productid, min(nullif(upper(trim(category, ' ')), '')) FROM products GROUP BY ALL"
    categories = {
        product: category
        for product, category in query_views(categories_sql, data_dir)
        if product is not None
    }
    sold_pairs = set()
    product_units = Counter()
    category_units = Counter()
    store_units = Counter()
    store_category_units = Counter()
    for store, product, units in query_views(
        "SELECT storeId, productId, salesUnits FROM sales", data_dir
    ):
        if store in stores and product in categories and (units or 0) > 0:
            sold_pairs.add((store, product))
            product_units[product] += units
            category_units[categories[product]] += units
            store_units[store] += units
            store_category_units[store, categories[product]] += units

    def score(store: int, product: str) -> float:
        category = categories[product]
        total_units = product_units.total()
        prior = recommendations.PRIOR_UNITS
        scaled_units = (
            store_category_units[store, category]
            * total_units
            / category_units[category]
            if category_units[category]
            else 0
        )
        return (
            (scaled_units + prior)
            / (store_units[store] + prior)
            * product_units[product]
            / total_units
        )

    return {
        store: {
            key: score(store, key)
            for key in categories
            if (store, key) not in sold_pairs
        }
        for store in stores
    }


def assert_recommends_top_unsold(spark, data_dir: str) -> None:
    scores = score_unsold_products(data_dir)
    rows = recommendations.store_assortment_recommendations(spark, data_dir).collect()
    expected = [
        (store, position, score)
        for store, store_scores in scores.items()
        for position, score in enumerate(
            sorted(store_scores.values(), reverse=True)[:10], 1
        )
    ]
    assert_same_rows([(row.storeId, row.position, row.score) for row in rows], expected)
    assert_same_rows(
        [
            (row.storeId, row.position, scores[row.storeId][row.productId])
            for row in rows
        ],
        expected,
    )
    assert len({(row.storeId, row.productId) for row in rows}) == len(rows)


def test_recommendations_match_brute_force_on_edge_cases(any_spark, odd_dir):
    assert_recommends_top_unsold(any_spark, odd_dir)


def test_recommendations_match_brute_force_on_sample_data(spark, sample_tables):
    assert_recommends_top_unsold(spark, str(sample_tables / "sf0.01"))


def test_category_affinity_beats_popularity_baseline_on_holdout_products(
    spark, large_dir, monkeypatch
):
    warehouse = Warehouse(spark, large_dir)
    is_holdout = xxhash64("storeId", "productId") % 5 == 0

    def count_hits() -> int:
        recommended = recommendations.recommend_products(
            warehouse.sales().where(~is_holdout),
            warehouse.stores(),
            warehouse.products(),
        )
        return recommended.join(
            warehouse.sales().where(is_holdout & is_sale()),
            ["storeId", "productId"],
            "left_semi",
        ).count()

    hits_with_affinity = count_hits()
    monkeypatch.setattr(recommendations, "PRIOR_UNITS", 10**15)
    assert hits_with_affinity > 1.1 * count_hits()
