"""Cleaning passes: drop incomplete lines, keep positive amounts, trim outliers.

The same functions serve the extract job's first pass over landed lines (column
names as in the workbook header) and the dashboard's second pass over wide
warehouse rows: column names are arguments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import missing, positive
from tillstar.operators.quantiles import approx_quantiles, exact_quantiles

TRIM_QUANTILE = 0.99


@dataclass(frozen=True)
class CleaningColumns:
    """Which columns the cleaning rules look at."""

    customer: str
    description: str
    quantity: str
    price: str


LANDED = CleaningColumns("CustomerID", "Description", "Quantity", "UnitPrice")
WIDE = CleaningColumns("customer_number", "product_description", "quantity", "unit_price")


def complete(cols: CleaningColumns = LANDED) -> Column:
    """Has a customer (not null, not NaN) and a description (not null)."""
    return ~missing(cols.customer) & F.col(cols.description).isNotNull()


def positive_amounts(cols: CleaningColumns = LANDED) -> Column:
    return positive(cols.quantity) & positive(cols.price)


def drop_missing(df: DataFrame, cols: CleaningColumns = LANDED) -> DataFrame:
    """Drop lines that lack a customer or a description; blank text is kept."""
    return df.where(complete(cols))


def keep_positive(df: DataFrame, cols: CleaningColumns = LANDED) -> DataFrame:
    """Keep lines with quantity > 0 and price > 0; null and NaN fail."""
    return df.where(positive_amounts(cols))


@dataclass(frozen=True)
class Limits:
    rows: int
    quantity: float | None
    price: float | None


def quantile_limits(
    df: DataFrame,
    cols: CleaningColumns = LANDED,
    q: float = TRIM_QUANTILE,
    approximate: bool = False,
    times: Column | None = None,
) -> Limits:
    """Upper limits of quantity and price over the given rows (exact by default).

    For exact limits a row counts as often as ``times`` says, or once.
    """
    names = [cols.quantity, cols.price]
    n, values = approx_quantiles(df, names, q) if approximate else exact_quantiles(df, names, q, times)
    return Limits(n, values[cols.quantity], values[cols.price])


def within_limits(limits: Limits, cols: CleaningColumns = LANDED) -> Column:
    if limits.quantity is None or limits.price is None:
        return F.lit(False)
    return (F.col(cols.quantity).cast("double") <= F.lit(limits.quantity)) & (
        F.col(cols.price).cast("double") <= F.lit(limits.price)
    )


def trim_upper_outliers(df: DataFrame, limits: Limits, cols: CleaningColumns = LANDED) -> DataFrame:
    """Keep rows at or below both limits; rows above are dropped, not capped."""
    return df.where(within_limits(limits, cols))


def clean_sales(
    df: DataFrame,
    cols: CleaningColumns = LANDED,
    q: float = TRIM_QUANTILE,
    approximate: bool = False,
    times: Column | None = None,
) -> tuple[DataFrame, Limits]:
    """Drop missing, keep positive, then trim above the q-quantiles of the rows left.

    Both limits are taken over the same rows, after the first two steps. The
    returned frame is lazy; only the two limits were computed.
    """
    kept = keep_positive(drop_missing(df, cols), cols)
    limits = quantile_limits(kept, cols, q, approximate, times)
    return trim_upper_outliers(kept, limits, cols), limits


def rejection_reason(limits: Limits, cols: CleaningColumns = LANDED) -> Column:
    """The first cleaning rule a line fails, or null for a kept line."""
    qty = F.col(cols.quantity)
    price = F.col(cols.price)
    qlim = F.lit(limits.quantity).cast("double")
    plim = F.lit(limits.price).cast("double")
    return (
        F.when(missing(cols.customer), F.lit("missing_customer"))
        .when(F.col(cols.description).isNull(), F.lit("missing_description"))
        .when(~positive(qty), F.lit("non_positive_quantity"))
        .when(~positive(price), F.lit("non_positive_price"))
        .when(F.coalesce(qty.cast("double") > qlim, F.lit(True)), F.lit("quantity_outlier"))
        .when(F.coalesce(price.cast("double") > plim, F.lit(True)), F.lit("price_outlier"))
    )


def split_rejects(
    df: DataFrame, cols: CleaningColumns = LANDED, q: float = TRIM_QUANTILE
) -> tuple[DataFrame, DataFrame, Limits]:
    """(kept, rejected with reason, limits) of the cleaning pass, from one rule column."""
    kept_pre = keep_positive(drop_missing(df, cols), cols)
    limits = quantile_limits(kept_pre, cols, q)
    labelled = df.withColumn("reason", rejection_reason(limits, cols))
    kept = labelled.where(F.col("reason").isNull()).drop("reason")
    rejected = labelled.where(F.col("reason").isNotNull())
    return kept, rejected, limits


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(n) for n in names])
