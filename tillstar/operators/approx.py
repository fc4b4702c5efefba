"""Approximate aggregates for whole-history trend views.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): one small
sketch per group, merged across executors, never a set of values. Groups
whose estimate is small are then counted exactly, because a small count is
cheap to get right and an estimate of 37 for 36 is visibly wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import nan_to_null

# Relative standard deviation of the sketches; 1% keeps 5% bounds at five sigma.
RSD = 0.01
# Estimates below this are replaced by exact counts.
EXACT_BELOW = 200


def approx_distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    targets: dict[str, str],
    rsd: float = RSD,
    exact_below: int = EXACT_BELOW,
) -> DataFrame:
    """Per group of ``keys``, an estimate of distinct non-null values of each target.

    ``targets`` maps output name to input column. Groups whose estimate of any
    target is below ``exact_below`` are recounted exactly (a semi-join keeps
    only their rows, so the exact pass is as small as those groups).
    """
    keys = list(keys)
    est = df.groupBy(*keys).agg(
        *[F.approx_count_distinct(F.col(src), rsd).alias(name) for name, src in targets.items()]
    )
    small_cond = None
    for name in targets:
        c = F.col(name) < exact_below
        small_cond = c if small_cond is None else (small_cond | c)
    small = est.where(small_cond).select(*keys)
    exact = (
        df.join(small, [df[k].eqNullSafe(small[k]) for k in keys], "left_semi")
        .groupBy(*keys)
        .agg(*[F.count_distinct(F.col(src)).alias(f"_exact_{name}") for name, src in targets.items()])
    )
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(
        *[est[k] for k in keys],
        *[F.coalesce(F.col(f"_exact_{name}"), est[name]).cast("bigint").alias(name) for name in targets],
    )


def approx_customers_by_country(lines: DataFrame) -> DataFrame:
    """Distinct customers (null and NaN ignored) per non-null country of landed lines."""
    rows = lines.where(F.col("Country").isNotNull()).select(
        "Country",
        nan_to_null("CustomerID").alias("cid"),
    )
    return approx_distinct_by(rows, ["Country"], {"customers": "cid"})


def approx_monthly_kpis(analysis: DataFrame) -> DataFrame:
    """Exact sales and estimated distinct orders (timestamps) and customers per month."""
    sales = analysis.groupBy("year", "month").agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)").alias("total_sales")
    )
    distinct = approx_distinct_by(
        analysis, ["year", "month"], {"orders": "invoice_date", "customers": "customer_number"}
    )
    return sales.join(distinct, ["year", "month"]).select(
        "year", "month", "total_sales", "orders", "customers"
    )
