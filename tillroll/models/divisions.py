"""Predict the division of products whose division is missing or unreliable.

The model is naive Bayes on log price, gender and category. It needs only counts and sums,
so the models for all cross-validation folds are fitted in one aggregation.
Each product is scored only against the most frequent divisions among similar products. Dirty data
with high division cardinality therefore adds no work per product, yet any division can be predicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.measures import is_priced_sale, sum_columns, unit_price
from tillroll.functions.text import normalize_text
from tillroll.operators.joins import lookup_join
from tillroll.operators.latest import top_n_per_group
from tillroll.operators.sizing import materialize_if_large
from tillroll.sources.warehouse import Warehouse
from tillroll.storage.workspace import materialize, materialize_and_clean_up

NUM_FOLDS = 5
ATTRIBUTES = ("gender", "category")
# Number of top divisions taken as candidates from each group that a product belongs to.
NUM_CANDIDATES = 5

# Prior variance of the log price, weighted as one pseudo-observation per division.
PRIOR_VARIANCE = 0.25
# Additive smoothing: an attribute value unseen in a division counts as this many products.
SMOOTHING_PSEUDOCOUNT = 0.5


def build_product_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return price and attribute features per sold product, with a `knownDivision` label if its records agree on one."""
    sales_by_product = sales.where(is_priced_sale()).groupBy("productId")
    prices = sales_by_product.agg(
        (F.sum("netSales") / F.sum("salesUnits")).alias("meanPrice"),
        avg(log(unit_price())).alias("logPrice"),
    )
    division = normalize_text("division")
    product_attributes = products.groupBy("productId").agg(
        when(F.min(division) == F.max(division), F.min(division)).alias(
            "knownDivision"
        ),
        *(
            coalesce(F.min(normalize_text(name)), lit("")).alias(name)
            for name in ATTRIBUTES
        ),
    )
    return prices.join(product_attributes, "productId")


def predict_divisions(features: DataFrame) -> DataFrame:
    """Return an out-of-fold `predictedDivision` for every product."""
    products = _assign_folds(materialize(features))
    labelled = products.where(isnotnull("knownDivision")).withColumnRenamed(
        "knownDivision", "predictedDivision"
    )
    log_price = col("logPrice")
    class_size = col("members")

    moments = _out_of_fold_sums(
        labelled, [], members=lit(1), first=log_price, second=log_price * log_price
    )
    mean = col("first") / class_size
    variance = (col("second") - col("first") * mean + PRIOR_VARIANCE) / (class_size + 1)
    candidates = lookup_join(
        _with_candidate_divisions(products, labelled),
        moments,
        ["fold", "predictedDivision"],
        "left",
    )
    score = (
        log(class_size) - log(variance) / 2 - F.pow(log_price - mean, 2) / variance / 2
    )

    for name in ATTRIBUTES:
        value_counts = _out_of_fold_sums(labelled, [name], **{f"{name}Count": lit(1)})
        candidates = lookup_join(
            candidates, value_counts, ["fold", "predictedDivision", name], "left"
        )
        score += log(
            (zeroifnull(f"{name}Count") + SMOOTHING_PSEUDOCOUNT) / (class_size + 1)
        )

    # Round the score so that floating-point summation order cannot break a tie between divisions.
    predictions = top_n_per_group(
        candidates,
        ["productId"],
        [F.round(score, 6).desc(), "predictedDivision"],
        1,
        "rank",
    )
    return predictions.select(
        "productId", "meanPrice", "knownDivision", "predictedDivision"
    )


def missing_division_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's division from its prices and attributes."""
    tables = Warehouse(spark, data_dir)
    return materialize_and_clean_up(
        spark,
        lambda: predict_divisions(
            build_product_features(tables.sales(), tables.products())
        ),
    )


def _assign_folds(products: DataFrame) -> DataFrame:
    """Assign folds by hash, but separate the first and last labelled products so that every fold has training data."""
    product_id = col("productId")
    min_id, max_id = (
        products.where(isnotnull("knownDivision"))
        .agg(F.min(product_id), F.max(product_id))
        .first()
    )
    hash_fold = pmod(xxhash64(product_id), lit(NUM_FOLDS)).cast("int")
    return products.withColumn(
        "fold",
        when(product_id == min_id, 0)
        .when(product_id == max_id, 1)
        .otherwise(hash_fold),
    )


def _with_candidate_divisions(products: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return one row per product and candidate `predictedDivision`.

    Candidates are the most frequent divisions overall and among products with the same price bucket, attributes or both.
    """
    price_bucket = floor(2 * col("logPrice"))
    grouping_sets = ([], [price_bucket], ATTRIBUTES, [price_bucket, *ATTRIBUTES])
    group_hash = explode(
        array(
            *(
                xxhash64(lit(index), *columns)
                for index, columns in enumerate(grouping_sets)
            )
        )
    )
    counts = _out_of_fold_sums(
        labelled.withColumn("group", group_hash), ["group"], members=lit(1)
    )
    top_divisions = top_n_per_group(
        counts,
        ["fold", "group"],
        [desc("members"), "predictedDivision"],
        NUM_CANDIDATES,
        "rank",
    )
    candidates = lookup_join(
        products.withColumn("group", group_hash),
        top_divisions,
        ["fold", "group"],
        "left",
    )
    return materialize_if_large(
        candidates.select(*products.columns, "predictedDivision").distinct()
    )


def _out_of_fold_sums(
    labelled: DataFrame, group_keys: list[str], **values: Column
) -> DataFrame:
    """For each `fold`, sum `values` by division and `group_keys` over the products in all other folds."""
    keys = ["fold", "predictedDivision", *group_keys]
    fold_sums = labelled.withColumns(values).groupBy(*keys).agg(*sum_columns(*values))
    other_folds = explode(array_remove(lit(list(range(NUM_FOLDS))), col("fold")))
    return (
        fold_sums.withColumn("fold", other_folds)
        .groupBy(*keys)
        .agg(*sum_columns(*values))
    )
