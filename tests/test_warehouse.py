"""The cleaning and warehouse jobs against their reference SQL, on real and odd data."""

from __future__ import annotations

import pathlib

import pyarrow as pa
import pytest
from conftest import assert_same_multiset, rows_of_spark
from pyspark.sql import functions as F
from tillstar.plans import warehouse_sql as sql

DATASETS = ["sf0.01", "odd"]


def test_fact_and_wide_rows_by_hand(spark):
    """An ambiguous code and a customer with two countries multiply a line; null keys stay in the fact only."""
    from tillstar.operators import warehouse as wh

    staging = spark.createDataFrame(
        [
            ("1", "A", "red", 2, "2025-01-06 10:00:00", "1.50", "7", "France"),
            ("2", "A", "blue", 3, "2025-01-06 10:00:00", "2.00", None, "France"),
            ("3", "B", "green", 4, None, "1.00", "7", "Spain"),
        ],
        "invoiceno string, stockcode string, description string, quantity int, d string, p string, c string, country string",
    ).selectExpr(
        "invoiceno", "stockcode", "description", "quantity", "cast(d as timestamp_ntz) invoicedate",
        "cast(p as decimal(10,2)) unitprice", "cast(c as decimal(38,18)) customerid", "country",
    )
    customers, products, times = wh.dim_customer(staging), wh.dim_product(staging), wh.dim_time(staging)
    assert [customers.count(), products.count(), times.count()] == [2, 3, 1]
    fact = wh.fact_sales(staging, customers, products, times)
    lines = {}
    for r in fact.collect():
        lines[r["invoice_no"]] = lines.get(r["invoice_no"], 0) + 1
    assert lines == {"1": 4, "2": 2, "3": 2}
    wide = wh.star_join(fact, customers, products, times).collect()
    assert {(r["invoice_no"], r["product_description"], r["country"]) for r in wide} == {
        ("1", d, c) for d in ("red", "blue") for c in ("France", "Spain")
    }
    full = wh.fact_sales(staging, customers, products, times, full_key=True)
    assert sorted(r["invoice_no"] for r in full.collect()) == ["1", "2", "3"]


def test_facts_are_numbered_in_their_order(spark):
    """Made-up lines with ambiguous codes, repeated lines and missing keys."""
    from tillstar.operators import warehouse as wh
    from tillstar.schemas import FACT_ORDER

    staging = spark.range(300).selectExpr(
        "if(id % 17 = 0, null, cast(id % 9 as string)) invoiceno", "if(id % 13 = 0, null, cast(id % 5 as string)) stockcode",
        "cast(id % 7 % 4 as string) description", "cast(id % 3 as int) quantity",
        "if(id % 19 = 0, null, timestamp_ntz'2025-01-06 10:00:00') invoicedate", "cast(1.5 as decimal(10,2)) unitprice",
        "cast(id % 6 as decimal(38,18)) customerid", "if(id % 12 < 6, 'France', 'Spain') country",
    )
    facts = wh.fact_sales(staging, wh.dim_customer(staging), wh.dim_product(staging), wh.dim_time(staging)).collect()
    in_order = sorted(facts, key=lambda r: [(r[c] is not None, r[c]) if r[c] is not None else (False, 0) for c in FACT_ORDER])
    assert len(facts) > 1000
    assert [[r[c] for c in FACT_ORDER] for r in sorted(facts)] == [[r[c] for c in FACT_ORDER] for r in in_order]
    assert sorted(r["sales_id"] for r in facts) == list(range(1, len(facts) + 1))


def _ambiguous_lines(spark):
    """Made-up staging lines with ambiguous codes and customers and missing dates."""
    return spark.range(60).selectExpr(
        "cast(id % 9 as string) invoiceno", "cast(id % 5 as string) stockcode", "cast(id % 7 as string) description",
        "cast(id % 3 as int) quantity", "if(id % 4 = 0, null, timestamp_ntz'2025-01-06 10:00:00' + make_dt_interval(0, id % 30)) invoicedate",
        "cast(1.5 as decimal(10,2)) unitprice", "cast(id % 6 as decimal(38,18)) customerid", "if(id % 12 < 6, 'France', 'Spain') country",
    )


def test_wide_rows_are_joined_without_shuffling_lines(spark, no_small_tables):
    from tillstar.operators import warehouse as wh

    staging = _ambiguous_lines(spark)
    customers, products, times = wh.dim_customer(staging), wh.dim_product(staging), wh.dim_time(staging)
    wide = wh.single_rows(wh.grouped_star_join(wh.grouped_facts(staging, customers, products), customers, products, times))
    assert "SortMergeJoin" not in wide._jdf.queryExecution().executedPlan().toString()
    single = wh.star_join(wh.fact_sales(staging, customers, products, times), customers, products, times)
    assert_same_multiset(rows_of_spark(wide), rows_of_spark(single))


def test_facts_are_the_same_with_large_dimensions(spark, monkeypatch):
    from tillstar.operators import warehouse as wh

    staging = _ambiguous_lines(spark)
    dimensions = wh.dim_customer(staging), wh.dim_product(staging), wh.dim_time(staging)
    copied = rows_of_spark(wh.fact_sales(staging, *dimensions))
    monkeypatch.setattr(wh, "COPIED_MEMBERS", 0)
    assert_same_multiset(rows_of_spark(wh.fact_sales(staging, *dimensions)), copied)


def test_facts_are_not_joined_to_be_counted(spark, monkeypatch):
    from tillstar.operators import warehouse as wh

    staging = spark.createDataFrame(
        [("1", "A", "red", 1, None, None, 7, "France"), ("1", "A", "blue", 1, None, None, 7, "Spain")],
        "invoiceno string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, "
        "unitprice decimal(10,2), customerid int, country string",
    ).withColumn("customerid", F.col("customerid").cast("decimal(38,18)"))
    dimensions = wh.dim_customer(staging), wh.dim_product(staging), wh.dim_time(staging)
    counted, count = [], type(staging).count
    monkeypatch.setattr(type(staging), "count", lambda df: (counted.append(df.columns), count(df))[1])
    facts = wh.fact_sales(staging, *dimensions).collect()
    assert counted == [staging.columns]
    assert sorted(r["sales_id"] for r in facts) == list(range(1, 9))


def test_running_count_of_facts_goes_on_from_batch_to_batch():
    """Made-up groups of one to four facts; only their sizes are handed over."""
    from tillstar.operators.warehouse import _running_before

    batches = [pa.array([1, 4], pa.int64()), pa.array([], pa.int64()), pa.array([2, 1], pa.int64())]
    assert [b.to_pylist() for b in _running_before(iter(batches))] == [[0, 1], [], [5, 7]]
