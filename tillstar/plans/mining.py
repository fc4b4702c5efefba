"""The mining job: segments of wide rows, customer totals, features and KNN regression.

It works on every wide warehouse row (no second cleaning), as the mining
script reads the star join directly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.scalar import line_amount
from tillstar.operators import features
from tillstar.operators.models import kmeans_segments, regression_scores
from tillstar.operators.neighbors import knn_regress
from tillstar.plans.warehouse_jobs import warehouse_for
from tillstar.session import materialize

KNN_NEIGHBOURS = 7


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_for(spark, data_dir).wide()


def spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows with total_spend = the line amount (the mining script's feature)."""
    return wide_rows(spark, data_dir).withColumn("total_spend", line_amount("quantity", "unit_price"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_spend(wide_rows(spark, data_dir))


def lines_with_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_customer_spend(wide_rows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    z = features.standardize(spend_rows(spark, data_dir), ["unit_price", "total_spend"])
    return z.select("sales_id", "unit_price_z", "total_spend_z")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns of each wide row's country, first country dropped, null all zeros."""
    rows = wide_rows(spark, data_dir).select("sales_id", "country")
    return features.one_hot(rows, "country")


def mining_quantity_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_segments(wide_rows(spark, data_dir), ["quantity", "unit_price"])


def knn_scored(spend: DataFrame, scaled: bool = False) -> DataFrame:
    """Held-out rows of ``spend`` with the mean quantity of their nearest training rows.

    ``scaled`` measures both features in their own deviation over all rows, so
    their units do not matter. Squared differences are then weighted with the
    other feature's variance, which keeps distances whole numbers.
    """
    used = spend.select("sales_id", "unit_price", "total_spend", "quantity")
    rows = features.train_test_split(used, store=True)
    weights = (1, 1)
    if scaled:
        price, total = (features.exact_spread(rows, c) or 1 for c in ("unit_price", "total_spend"))
        weights = (total // math.gcd(price, total), price // math.gcd(price, total))
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    predicted = knn_regress(train, test, "unit_price", "total_spend", "quantity", KNN_NEIGHBOURS, weights=weights)
    return test.join(predicted, "sales_id").select(
        "sales_id",
        "unit_price",
        F.col("total_spend").cast("decimal(21,2)").alias("total_spend"),
        F.col("quantity").cast("double").alias("actual"),
        "predicted",
    )


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_scored(spend_rows(spark, data_dir))


def knn_predictions_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``knn_predictions``, with both features standardised first."""
    return knn_scored(spend_rows(spark, data_dir), scaled=True)


def mining_knn_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes, MSE and R² of the seven-neighbour regression."""
    scored = materialize(knn_scored(spend_rows(spark, data_dir)))
    n_train = spend_rows(spark, data_dir).count() - scored.count()
    return regression_scores(scored).select(
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.col("rows").cast("bigint").alias("test_rows"),
        "mse",
        "r2",
    )


def knn_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: actual and predicted quantity per test row, plus their common range."""
    scored = knn_scored(spend_rows(spark, data_dir))
    lo, hi = scored.agg(F.min("actual"), F.max("actual")).first()
    return scored.select(
        "sales_id", "actual", "predicted",
        F.lit(lo).cast("double").alias("range_lo"), F.lit(hi).cast("double").alias("range_hi"),
    )
