"""Star-schema warehouse: staging rows, three dimensions, the sales fact, the wide join.

Dimensions are distinct members of their grain with dense keys in grain order.
The fact looks products up by stock code alone and customers by number alone,
so a code with two descriptions or a customer with two countries multiplies
the line; ``fact_sales_full_key`` is the opt-in correction that matches the
whole grain. Lines and facts far outnumber customers and products, which are therefore
copied to every executor, up to ``COPIED_MEMBERS`` of them. Invoice times grow with the
data, so wide rows look up their day, and only the fact table looks up single times.

Facts outnumber staging lines many times over, because most codes have several
descriptions. They are therefore joined and numbered as groups, one for all
products of a line's code, and become single rows only when they are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.scalar import (
    customer_number,
    date_parts,
    exact_decimal,
    to_money,
    weekday_name,
)
from tillstar.operators.keys import add_dense_key
from tillstar.schemas import FACT_ORDER, WIDE_COLUMNS
from tillstar.session import shuffle_partitions, stored

#: Staging lines whose facts are sorted and numbered in one task.
LINES_A_TASK = 1_000_000

#: Dimensions of up to so many members are copied to every executor; for larger ones, the rows that look them up are shuffled.
COPIED_MEMBERS = 2_000_000


def copied_if_small(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Marks ``rows`` of a dimension to be copied if it is small enough. Its keys are dense, so the largest one tells."""
    members = dimension.agg(F.max(key)).first()[0] or 0
    return F.broadcast(rows) if members <= COPIED_MEMBERS else rows


def stage_lines(clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows from clean lines: lower-case names, cents, exact ids.

    ``carry`` names extra columns passed through unchanged (e.g. a batch date).
    """
    return clean.select(
        *carry,
        F.col("InvoiceNo").alias("invoiceno"),
        F.col("StockCode").alias("stockcode"),
        F.col("Description").alias("description"),
        F.col("Quantity").cast("int").alias("quantity"),
        F.col("InvoiceDate").cast("timestamp_ntz").alias("invoicedate"),
        to_money("UnitPrice").alias("unitprice"),
        exact_decimal("CustomerID").alias("customerid"),
        F.col("Country").alias("country"),
    )


def dim_customer(staging: DataFrame) -> DataFrame:
    """One member per distinct (customer number, country); null country is a member."""
    members = (
        staging.where(F.col("customerid").isNotNull())
        .select(customer_number("customerid").alias("customer_number"), "country")
        .distinct()
    )
    keyed = add_dense_key(members, ["customer_number", "country"], "customer_id")
    return keyed.select("customer_id", "customer_number", "country")


def dim_product(staging: DataFrame) -> DataFrame:
    """One member per distinct (stock code, description), both present, compared exactly."""
    members = (
        staging.where(F.col("stockcode").isNotNull() & F.col("description").isNotNull())
        .select(F.col("stockcode").alias("stock_code"), "description")
        .distinct()
    )
    keyed = add_dense_key(members, ["stock_code", "description"], "product_id")
    return keyed.select("product_id", "stock_code", "description")


def dim_time(staging: DataFrame) -> DataFrame:
    """One member per distinct invoice timestamp, with its calendar parts."""
    members = (
        staging.where(F.col("invoicedate").isNotNull())
        .select(F.col("invoicedate").alias("invoice_date"))
        .distinct()
    )
    keyed = add_dense_key(members, ["invoice_date"], "time_id")
    return keyed.select(
        "time_id",
        "invoice_date",
        *date_parts("invoice_date"),
        weekday_name("invoice_date").alias("weekday"),
    )


def _running_before(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each group of a task, the number of facts that the task's earlier groups stand for."""
    total = 0
    for members in batches:
        ends = total + np.cumsum(np.asarray(members))
        yield pa.array(ends - np.asarray(members), pa.int64())
        total = int(ends[-1]) if len(ends) else total


#: ``FACT_ORDER`` before times are looked up.
GROUP_ORDER = ["invoice_date" if name == "time_id" else name for name in FACT_ORDER]

#: Takes the groups' ``members``, so that no other column leaves the JVM.
_facts_before = F.arrow_udf(_running_before, T.LongType()).asNondeterministic()


def _number_groups(groups: DataFrame, lines: int) -> DataFrame:
    """Adds ``sales_id``, the group's first one, and ``step``, the distance to its next.

    In the facts' order an invoice's lines of one code stand together: all of them with
    the code's first product, then all with its second, and so on. ``lines`` is the number of staging lines behind the groups.
    """
    tasks = max(shuffle_partitions(groups.sparkSession), lines // LINES_A_TASK + 1)
    together = Window.partitionBy("invoice_no", "product_id").orderBy(*GROUP_ORDER[2:])
    # ordered as the places are, so that one pass over the rows finds both
    whole = together.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = (
        groups.repartitionByRange(tasks, F.asc_nulls_first("invoice_no"), F.asc_nulls_first("product_id"))
        .withColumn("place", F.row_number().over(together) - 1)
        .withColumn("step", F.count(F.lit(1)).over(whole))
        .withColumn("task", F.spark_partition_id())
    )
    placed = stored(ordered.withColumn("before", _facts_before("members")), "facts")
    starts, running = {}, 1
    for task, facts in sorted(placed.groupBy("task").agg(F.sum("members")).collect()):
        starts[task] = running
        running += facts
    start_of = F.lit([starts.get(task, 0) for task in range(tasks)]).cast("array<bigint>")
    first = F.get(start_of, F.col("task")) + F.col("before") - F.col("place") * (F.col("members") - 1)
    return placed.select(first.alias("sales_id"), *GROUP_ORDER, "members", "step")


def grouped_facts(staging: DataFrame, customers: DataFrame, products: DataFrame, full_key: bool = False) -> DataFrame:
    """One row for each staging line and matching customer, standing for the facts with every matching product.

    The dimensions' keys follow their grain, so a code's products have consecutive keys:
    ``product_id`` is the first of ``members``. The fact with the next product has a
    sales_id that is ``step`` higher. Times' keys follow the invoice date, which stands for them here.
    """
    st = staging.withColumn("_cust_no", customer_number("customerid"))
    code = [F.col("stock_code").alias("_p_code"), *([F.col("description").alias("_p_desc")] if full_key else [])]
    p = products.groupBy(*code).agg(F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("_products"))
    c = customers.select(
        F.col("customer_id"),
        F.col("customer_number").alias("_c_no"),
        F.col("country").alias("_c_country"),
    )
    p_cond = st["stockcode"] == p["_p_code"]
    c_cond = st["_cust_no"] == c["_c_no"]
    if full_key:
        p_cond = p_cond & st["description"].eqNullSafe(p["_p_desc"])
        c_cond = c_cond & st["country"].eqNullSafe(c["_c_country"])
    joined = st.join(copied_if_small(p, products, "product_id"), p_cond, "left").join(copied_if_small(c, customers, "customer_id"), c_cond, "left")
    return _number_groups(
        joined.select(
            F.col("invoiceno").alias("invoice_no"),
            "product_id",
            "customer_id",
            F.col("invoicedate").alias("invoice_date"),
            "quantity",
            F.col("unitprice").alias("unit_price"),
            F.coalesce("_products", F.lit(1)).alias("members"),
        ),
        staging.count(),
    )


def _with_time_id(groups: DataFrame, times: DataFrame) -> DataFrame:
    """Adds ``time_id``, null without an invoice date. With many times, groups are dealt to tasks of a fixed size by their date."""
    known = times.select("invoice_date", "time_id")
    copied = copied_if_small(known, times, "time_id")
    if copied is not known:
        return groups.join(copied, "invoice_date", "left")
    tasks = max(shuffle_partitions(groups.sparkSession), groups.count() // LINES_A_TASK + 1)
    dated = groups.where(F.col("invoice_date").isNotNull()).repartition(tasks, "invoice_date").join(known, "invoice_date", "left")
    undated = groups.where(F.col("invoice_date").isNull()).withColumn("time_id", F.lit(None).cast("long"))
    return dated.unionByName(undated)


def fact_sales(
    staging: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    times: DataFrame,
    full_key: bool = False,
) -> DataFrame:
    """The sales fact with dense sales_id in (invoice_no, keys, quantity, price) order."""
    groups = _with_time_id(grouped_facts(staging, customers, products, full_key), times)
    place = F.explode(F.sequence(F.lit(0), F.col("members") - 1)).alias("place")
    moved = {"sales_id": F.col("sales_id") + F.col("place") * F.col("step"), "product_id": F.col("product_id") + F.col("place")}
    return groups.select("*", place).withColumns(moved).select("sales_id", *FACT_ORDER)


def star_join(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    times: DataFrame,
    carry: Sequence[str] = (),
    time_key: str = "time_id",
) -> DataFrame:
    """Wide sales rows: facts with all three keys, joined to their dimensions. ``carry`` names more columns to keep."""
    wide = (
        fact.join(products, "product_id", "inner")
        .join(customers, "customer_id", "inner")
        .join(times, time_key, "inner")
    )
    return wide.select(
        "sales_id",
        "invoice_no",
        "quantity",
        "unit_price",
        "customer_number",
        "stock_code",
        F.col("description").alias("product_description"),
        "invoice_date",
        "day",
        "month",
        "year",
        "weekday",
        "country",
        *carry,
    ).select(*WIDE_COLUMNS, *carry)


def product_groups(products: DataFrame) -> DataFrame:
    """One row per stock code: its first product_id and the descriptions of its products, in the order of their keys."""
    members = F.sort_array(F.collect_list(F.struct("product_id", "description")))
    groups = products.groupBy("stock_code").agg(F.min("product_id").alias("product_id"), members["description"].alias("description"))
    return copied_if_small(groups, products, "product_id")


def invoice_days(times: DataFrame) -> DataFrame:
    """One row per day that has invoice times, with the calendar parts that these share."""
    parts = ("day", "month", "year", "weekday")
    return times.groupBy(F.to_date("invoice_date").alias("invoice_day")).agg(*[F.min(c).alias(c) for c in parts])


def grouped_star_join(groups: DataFrame, customers: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Wide rows of ``grouped_facts``: ``product_description`` lists the descriptions of all products of the group."""
    dated = groups.withColumn("invoice_day", F.to_date("invoice_date"))
    near = copied_if_small(customers, customers, "customer_id"), product_groups(products), F.broadcast(invoice_days(times))
    return star_join(dated, *near, carry=("product_id", "step"), time_key="invoice_day")


def single_rows(grouped: DataFrame) -> DataFrame:
    """The wide sales rows that grouped ones stand for."""
    names = [c for c in grouped.columns if c not in ("product_id", "step", "product_description")]
    rows = grouped.select(*names, "step", F.posexplode("product_description").alias("place", "product_description"))
    moved = rows.withColumn("sales_id", F.col("sales_id") + F.col("place") * F.col("step"))
    return moved.select(*WIDE_COLUMNS, *[c for c in names if c not in WIDE_COLUMNS])

