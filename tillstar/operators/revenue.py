"""Where the money comes from: net sales after returns, and products by the revenue they bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import line_amount, to_money
from tillstar.operators.running import with_running_total

#: Share of all revenue, in percent, that the products ranked before one may bring for it to be in a class.
CLASS_LIMITS = {"A": 80, "B": 95}
_INFINITE = float("inf")


def net_sales(lines: DataFrame) -> DataFrame:
    """Gross sales, returns, write-offs and their sum for each month and country, month, year and in total.

    Takes landed lines before any cleaning. Lines at a negative price are
    write-offs, other lines with a negative quantity are returns; both keep their
    sign. Lines without a quantity, a time or a finite price are left out. A null
    country is a group of its own at level 'country'.
    """
    usable = lines.where(
        F.col("Quantity").isNotNull() & F.col("InvoiceDate").isNotNull() & F.col("UnitPrice").isNotNull()
        & ~F.isnan("UnitPrice") & (F.abs("UnitPrice") != _INFINITE)
    )
    kind = F.when(F.col("UnitPrice") < 0, "write_offs").when(F.col("Quantity") < 0, "returns").otherwise("gross_sales")
    amounts = usable.select(
        F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("month"),
        F.trunc(F.col("InvoiceDate").cast("date"), "year").alias("year"),
        F.col("Country").alias("country"),
        kind.alias("kind"),
        line_amount(F.col("Quantity").cast("int"), to_money("UnitPrice", 26)).alias("amount"),
    )

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")

    kinds = ("gross_sales", "returns", "write_offs")
    # subtotals add up the few rows of this first aggregate, not the lines
    monthly = amounts.groupBy("year", "month", "country").agg(
        *[total(F.when(F.col("kind") == k, F.col("amount"))).alias(k) for k in kinds]
    )
    year, month, country = F.col("year"), F.col("month"), F.col("country")
    levels = monthly.groupingSets([[year, month, country], [year, month], [year], []], year, month, country).agg(
        F.when(F.grouping("country") == 0, "country").when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year").otherwise("total").alias("level"),
        *[total(F.col(k)).alias(k) for k in kinds],
    )
    return levels.select(
        "level", F.coalesce("month", "year").alias("period_start"), "country", *kinds,
        (F.col("gross_sales") + F.col("returns") + F.col("write_offs")).cast("decimal(38,2)").alias("net_sales"),
    )


def revenue_classes(staging: DataFrame) -> DataFrame:
    """Products ranked by revenue, in class A, B or C by what the products before them bring.

    A product is a stock code under its most frequent description, the first in
    sort order if several are. Without any revenue all products are in class C.
    """
    named = (
        staging.where(F.col("stockcode").isNotNull())
        .groupBy(F.col("stockcode").alias("stock_code"), "description")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum(line_amount("quantity", "unitprice")).alias("revenue"),
        )
    )
    frequent = F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), F.col("description")))
    products = named.groupBy("stock_code").agg(
        F.min_by("description", frequent).alias("product_name"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    ranked = with_running_total(products, "revenue", [F.desc("revenue"), F.asc("stock_code")])
    before = F.col("running") - F.col("revenue")
    label = F.lit("C")
    for name, percent in reversed(CLASS_LIMITS.items()):
        label = F.when(before * 100 < F.col("total") * percent, name).otherwise(label)
    share = F.when(F.col("total") == 0, 0.0).otherwise(F.col("running").cast("double") / F.col("total").cast("double"))
    return ranked.select(
        "stock_code", "product_name", "units", "revenue", "rank", share.alias("cumulative_share"), label.alias("revenue_class")
    )
