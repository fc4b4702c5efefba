"""Dashboard reports over analysis rows: filters, KPIs, rankings and options.

KPIs are one aggregate (two exact distinct counts are planned by Spark as an
expand plus two-level aggregation, all distributed). Top-k uses
``orderBy().limit()``, which Spark runs as a per-partition top-k followed by a
merge of k rows per partition; per-group top-k uses ``row_number() <= k``,
which Spark turns into a group limit applied before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.scalar import currency_text, day_start


def date_bounds(df: DataFrame, col: str = "invoice_date") -> tuple[dt.date | None, dt.date | None]:
    """Calendar dates of the smallest and largest time (the default date range)."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    return (lo.date() if lo is not None else None, hi.date() if hi is not None else None)


def filter_years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df.where(F.col("year").isin(list(years))) if years else df


def filter_countries(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    return df.where(F.col("country").isin(list(countries))) if countries else df


def filter_date_range(
    df: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Keep start 00:00 <= invoice_date <= end 00:00 (inclusive).

    As on the dashboard, the end bound is the end date's midnight, so later
    rows of that day are dropped; ``whole_end_day`` keeps them instead.
    """
    if start is None and end is None:
        return df
    if (start is None) != (end is None):
        raise ValueError("a date range needs both a start and an end")
    lo = day_start(F.lit(start))
    if whole_end_day:
        hi = day_start(F.lit(end + dt.timedelta(days=1)))
        return df.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi))
    hi = day_start(F.lit(end))
    return df.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") <= hi))


def filter_analysis(
    df: DataFrame,
    years: Sequence[int] | None = None,
    countries: Sequence[str] | None = None,
    date_range: tuple[dt.date, dt.date] | None = None,
    default_range: bool = True,
) -> DataFrame:
    """Year, country and date-range filters combined with AND.

    With no range given and ``default_range`` on, the range is the dates of the
    smallest and largest invoice time over all rows, as the dashboard opens.
    """
    if date_range is None and default_range:
        date_range = date_bounds(df)
    out = filter_countries(filter_years(df, years), countries)
    if date_range is not None:
        out = filter_date_range(out, date_range[0], date_range[1])
    return out


def _kpi_columns(order_key: str) -> list[Column]:
    total_sales = F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(38,2)")
    orders = F.count_distinct(F.col(order_key))
    return [
        total_sales.alias("total_sales"),
        orders.cast("bigint").alias("total_orders"),
        F.count_distinct("customer_number").cast("bigint").alias("total_customers"),
    ]


def _with_average(df: DataFrame) -> DataFrame:
    avg = F.when(
        F.col("total_orders") > 0, F.col("total_sales").cast("double") / F.col("total_orders")
    ).otherwise(F.lit(0.0))
    return df.withColumn("avg_order_value", avg.cast("double"))


def sales_kpis(df: DataFrame, order_key: str = "invoice_date") -> DataFrame:
    """Total sales, orders, customers and average order value, one row (zeros when empty).

    Orders are counted by invoice timestamp by default, as on the dashboard;
    ``order_key="invoice_no"`` counts invoices instead.
    """
    return _with_average(df.agg(*_kpi_columns(order_key)))


def sales_kpis_by(df: DataFrame, key: str, order_key: str = "invoice_date") -> DataFrame:
    """The KPIs per value of ``key`` (null keys left out), as one grouped aggregate."""
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*_kpi_columns(order_key))
    return _with_average(grouped)


def quantity_by(df: DataFrame, key: str) -> DataFrame:
    """Units per non-null key value (exact text)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )


def top_by_quantity(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The n keys with most units, ties by key ascending, ranked 1..n."""
    totals = quantity_by(df, key)
    top = totals.orderBy(F.col("quantity").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("quantity").desc(), F.col(key).asc())
    # The window runs over at most n rows that the limit already gathered.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "quantity")


def top_by_quantity_per(df: DataFrame, group: str, key: str, n: int = 10) -> DataFrame:
    """Per value of ``group``, the n keys with most units, ranked 1..n."""
    totals = (
        df.where(F.col(group).isNotNull() & F.col(key).isNotNull())
        .groupBy(group, key)
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    w = Window.partitionBy(group).orderBy(F.col("quantity").desc(), F.col(key).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(group, "rank", key, "quantity")


def ranking_insight(top: DataFrame, key: str, kind: str) -> DataFrame:
    """Leader, its units and the units over the ranked rows; no row when empty."""
    return top.agg(
        F.lit(kind).alias("kind"),
        F.min_by(F.col(key), F.col("rank")).alias("leader"),
        F.min_by(F.col("quantity"), F.col("rank")).cast("bigint").alias("leader_quantity"),
        F.sum("quantity").cast("bigint").alias("top_total"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def filter_options(df: DataFrame) -> DataFrame:
    """(kind, sort_order, value): distinct years, non-null countries and the date bounds."""
    years = (
        df.select(F.col("year")).where(F.col("year").isNotNull()).distinct()
        .select(F.lit("year").alias("kind"), F.col("year").alias("_k"),
                F.col("year").cast("string").alias("value"))
    )
    countries = (
        df.select("country").where(F.col("country").isNotNull()).distinct()
        .select(F.lit("country").alias("kind"), F.lit(None).cast("int").alias("_k"),
                F.col("country").alias("value"))
    )
    bounds = df.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    dates = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.array(
                F.struct(F.lit("start_date").alias("kind"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("end_date").alias("kind"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("d")
    ).select(F.col("d.kind").alias("kind"), F.lit(None).cast("int").alias("_k"), F.col("d.value").alias("value"))
    opts = years.unionByName(countries).unionByName(dates)
    # Years and countries are small domains; numbering them is a window per kind.
    w = Window.partitionBy("kind").orderBy(F.col("_k").asc_nulls_last(), F.col("value"))
    return opts.select("kind", F.row_number().over(w).cast("int").alias("sort_order"), "value")


def kpi_report_text(kpis: DataFrame) -> DataFrame:
    """KPIs as display text: '$1,234.50' for money, plain digits for counts."""
    return kpis.select(
        currency_text(F.col("total_sales")).alias("total_sales"),
        F.col("total_orders").cast("string").alias("total_orders"),
        F.col("total_customers").cast("string").alias("total_customers"),
        currency_text(F.col("avg_order_value")).alias("avg_order_value"),
    )


def has_rows(df: DataFrame) -> DataFrame:
    """One row: whether the frame has any row (reads at most one row)."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
