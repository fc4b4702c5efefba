"""Customers over time and in groups: retention, segments by what they spend, products to suggest."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.scalar import customer_number, day_start, line_amount
from tillstar.operators.features import standardize
from tillstar.operators.keys import add_dense_key
from tillstar.operators.models import kmeans_segments
from tillstar.session import materialize

SEGMENT_FEATURES = ("total_spend", "avg_quantity", "avg_unit_price")
#: Groups of customers with a taste of their own.
TASTES = 8
#: Customers of average taste added to each group, so that small groups keep to what sells anyway.
USUAL_CUSTOMERS = 20


def retention(staging: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in each later month, and what they spend.

    There is a row for every month from the first one to the last in the table,
    also if nobody bought in it. Lines without a customer or a time are left out.
    """
    month = F.trunc(F.col("invoicedate").cast("date"), "month")
    monthly = (
        staging.where(F.col("customerid").isNotNull() & F.col("invoicedate").isNotNull())
        .groupBy(customer_number("customerid").alias("customer"), month.alias("month"))
        .agg(F.sum(line_amount("quantity", "unitprice")).alias("spend"))
    )
    # a customer has one row for each month here, however many lines
    first = F.min("month").over(Window.partitionBy("customer"))
    cells = materialize(
        monthly.withColumn("first_month", first)
        .groupBy("first_month", "month")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    )
    last = cells.agg(F.max("month")).first()[0]
    grid = cells.where("month = first_month").select(
        "first_month",
        F.col("customers").alias("at_first"),
        F.explode(F.sequence("first_month", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    found = F.coalesce("customers", F.lit(0))
    return grid.join(cells, ["first_month", "month"], "left").select(
        "first_month",
        F.months_between("month", "first_month").cast("int").alias("months_later"),
        found.cast("long").alias("customers"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        (found / F.col("at_first")).cast("double").alias("retention"),
    )


def segment_customers(analysis: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's total spend, usual quantity and usual price, with a segment from k-means over all three.

    The features are standardised first. Segments are numbered by rising spend. A
    customer that trades under several countries is one customer.
    """
    customers = materialize(
        analysis.where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            F.sum("total_price").cast("decimal(38,2)").alias("total_spend"),
            F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
            F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"),
        )
    )
    scaled = standardize(customers, SEGMENT_FEATURES)
    segments = kmeans_segments(scaled, [f"{c}_z" for c in SEGMENT_FEATURES], k, id_col="customer_number")
    return customers.join(segments, "customer_number").select(
        "customer_number", *SEGMENT_FEATURES, F.col("cluster").alias("segment")
    )


def tastes(bought: DataFrame, groups: int = TASTES) -> DataFrame:
    """(customer_number, taste) for customers and the numbers of their products, (customer_number, item).

    Factors of who buys what place each customer; customers in the same direction share a taste, however much they buy.
    """
    als = ALS(rank=8, implicitPrefs=True, seed=42, userCol="customer_number", itemCol="item", ratingCol="bought")
    factors = als.fit(bought.select("customer_number", "item", F.lit(1.0).alias("bought"))).userFactors
    points = Normalizer(inputCol="factors", outputCol="direction").transform(
        factors.select(F.col("id").alias("customer_number"), array_to_vector(F.col("features").cast("array<double>")).alias("factors"))
    )
    # the row solver also takes fewer customers than groups
    model = KMeans(k=groups, seed=42, solver="row", featuresCol="direction", predictionCol="taste").fit(points)
    return model.transform(points).select("customer_number", "taste")


def recommend(staging: DataFrame, as_of: dt.date, top: int = 5) -> DataFrame:
    """The ``top`` products that a customer has not bought before ``as_of`` and that most customers of like taste have.

    Every taste ranks all products by their buyers, with ``USUAL_CUSTOMERS`` of
    average taste among them. The wanted products of a customer with m products are
    among the first m + top of the ranking, so there are hardly more candidates than
    purchases. Customers who lack fewer products get fewer suggestions.
    """
    known = F.col("customerid").isNotNull() & F.col("stockcode").isNotNull() & (F.col("invoicedate") < day_start(F.lit(as_of)))
    bought = materialize(
        staging.where(known)
        .select(customer_number("customerid").alias("customer_number"), F.col("stockcode").alias("stock_code"))
        .distinct()
    )
    if bought.isEmpty():
        return bought.select("customer_number", F.lit(1).alias("rank"), "stock_code")
    own = materialize(bought.groupBy("customer_number").agg(F.count(F.lit(1)).alias("own")))
    popular = add_dense_key(
        bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers")), [F.desc("buyers"), F.asc("stock_code")], "item"
    )
    customers, products = own.count(), popular.count()
    numbered = bought.join(popular.select("stock_code", F.col("item").cast("int").alias("item")), "stock_code")
    taste = materialize(tastes(numbered))
    liked = bought.join(taste, "customer_number").groupBy("taste", "stock_code").agg(F.count(F.lit(1)).alias("alike"))
    everywhere = popular.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1))))
    liking = F.coalesce("alike", F.lit(0)) + F.lit(USUAL_CUSTOMERS / customers) * F.col("buyers")
    # each taste ranks every product, so its places follow those of the tastes before it
    ranked = add_dense_key(
        everywhere.join(liked, ["taste", "stock_code"], "left").select("taste", "stock_code", "item", liking.alias("liking")),
        ["taste", F.desc("liking"), "item"], "place",
    ).select("place", "stock_code")
    start = F.col("taste").cast("long") * products
    candidates = own.join(taste, "customer_number").select(
        "customer_number", F.explode(F.sequence(start + 1, start + F.least(F.col("own") + top, F.lit(products)))).alias("place")
    )
    lacking = candidates.join(ranked, "place").join(bought, ["customer_number", "stock_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_number").orderBy("place"))
    return lacking.withColumn("rank", rank).where(F.col("rank") <= top).select("customer_number", "rank", "stock_code")
