"""Warehouse audits that stand in for database constraints and type limits.

Each audit is a grouped aggregate or an anti-join, so it runs distributed and
reports counts rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import customer_number, line_amount
from tillstar.operators.warehouse import copied_if_small
from tillstar.schemas import COUNTRY_MAX_LENGTH, INVOICE_NO_MAX_LENGTH, STOCK_CODE_MAX_LENGTH


def primary_key_audit(table: DataFrame, key: str, name: str) -> DataFrame:
    """(table_name, null_keys, repeated_keys, repeated_rows) for one keyed table."""
    per_key = table.groupBy(key).count()
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("count") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(
            F.sum(F.when(F.col(key).isNotNull() & (F.col("count") > 1), F.col("count"))), F.lit(0)
        ).cast("bigint").alias("repeated_rows"),
    )


def foreign_key_audit(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """(reference, null_rows, orphan_rows, orphan_keys) of one fact reference."""
    known = dim.select(F.col(key).alias("_known")).distinct()
    refs = fact.select(F.col(key)).join(known, F.col(key) == F.col("_known"), "left")
    orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return refs.agg(
        F.lit(key).alias("reference"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col(key))).cast("bigint").alias("orphan_keys"),
    )


def _round_half_away(c: F.Column, places: int) -> F.Column:
    """Round a double half away from zero on its shortest text, as the staging load does.

    Values too large for the decimal give null, which callers treat as too large.
    """
    return c.cast("string").try_cast(f"decimal(38,{places})")


def column_limits_audit(raw: DataFrame) -> DataFrame:
    """(column_name, violations) per staging column over raw landed values."""
    price = F.col("UnitPrice")
    cust = F.col("CustomerID")
    not_finite_p = F.isnan(price) | (F.abs(price) == F.lit(float("inf")))
    not_finite_c = F.isnan(cust) | (F.abs(cust) == F.lit(float("inf")))
    price_bad = price.isNotNull() & (
        not_finite_p
        | F.when(not_finite_p, F.lit(False)).otherwise(
            F.coalesce(F.abs(_round_half_away(price, 2)) >= F.lit(100_000_000), F.lit(True))
        )
    )
    rounded_c = _round_half_away(cust, 0)
    cust_bad = cust.isNotNull() & (
        not_finite_c
        | F.when(not_finite_c, F.lit(False)).otherwise(
            F.coalesce((rounded_c > F.lit(2_147_483_647)) | (rounded_c < F.lit(-2_147_483_648)), F.lit(True))
        )
    )
    counts = raw.agg(
        F.count_if(F.char_length("InvoiceNo") > INVOICE_NO_MAX_LENGTH).alias("invoiceno"),
        F.count_if(F.char_length("StockCode") > STOCK_CODE_MAX_LENGTH).alias("stockcode"),
        F.lit(0).alias("description"),
        F.lit(0).alias("quantity"),
        F.lit(0).alias("invoicedate"),
        F.count_if(price_bad).alias("unitprice"),
        F.count_if(cust_bad).alias("customerid"),
        F.count_if(F.char_length("Country") > COUNTRY_MAX_LENGTH).alias("country"),
    )
    names = ["invoiceno", "stockcode", "description", "quantity", "invoicedate", "unitprice", "customerid", "country"]
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
        ).alias("r")
    ).select("r.column_name", "r.violations")


def ambiguous_dimension_keys(
    staging: DataFrame, products: DataFrame, customers: DataFrame, fact: DataFrame
) -> DataFrame:
    """Lookup keys with several dimension members, their staged lines and fact rows.

    Members, lines and facts are counted together by one aggregation, so a task holds its keys once.
    """

    def counts(kind: str, dimension: DataFrame, id_col: str, key: str, line_keys: DataFrame) -> DataFrame:
        def listed(rows: DataFrame, members: int | str = 0, lines: int | str = 0, facts: int | str = 0) -> DataFrame:
            numbers = zip(("members", "staged_lines", "fact_rows"), (members, lines, facts))
            cells = [(F.col(n) if isinstance(n, str) else F.lit(n)).cast("bigint").alias(name) for name, n in numbers]
            return rows.select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("lookup_key"), *cells)

        per_member = fact.groupBy(id_col).agg(F.count(F.lit(1)).alias("facts"))
        named = per_member.join(copied_if_small(dimension.select(id_col, key), dimension, id_col), id_col)
        lines = line_keys.where(F.col(key).isNotNull())
        return listed(dimension, members=1).unionByName(listed(lines, lines=1)).unionByName(listed(named, facts="facts"))

    codes = staging.select(F.col("stockcode").alias("stock_code"))
    numbers = staging.select(customer_number("customerid").alias("customer_number"))
    both = counts("product", products, "product_id", "stock_code", codes).unionByName(
        counts("customer", customers, "customer_id", "customer_number", numbers)
    )
    sums = [F.sum(name).alias(name) for name in ("members", "staged_lines", "fact_rows")]
    return both.groupBy("kind", "lookup_key").agg(*sums).where(F.col("members") > 1)


def fact_inflation_audit(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged lines and revenue against fact rows and revenue, one row."""
    amounts = staging.select(
        F.lit(True).alias("staged"), line_amount("quantity", "unitprice").cast("decimal(38,2)").alias("amount")
    ).unionByName(
        fact.select(F.lit(False).alias("staged"), line_amount("quantity", "unit_price").cast("decimal(38,2)").alias("amount"))
    )
    return amounts.agg(
        F.count_if(F.col("staged")).cast("bigint").alias("staging_rows"),
        F.count_if(~F.col("staged")).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("staged"), F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("staging_revenue"),
        F.coalesce(F.sum(F.when(~F.col("staged"), F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("fact_revenue"),
    )
