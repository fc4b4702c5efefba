"""Audits find planted violations; plans push work down and avoid cross joins."""

from __future__ import annotations

from conftest import data_root

from tillstar.operators import audits, reports
from tillstar.sources.landed import read_landed_lines


def test_primary_key_audit_reports_nulls_and_repeats(spark):
    table = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (3,), (3,)], "id long")
    r = audits.primary_key_audit(table, "id", "t").first()
    assert (r["null_keys"], r["repeated_keys"], r["repeated_rows"]) == (1, 2, 5)


def test_foreign_key_audit_reports_orphans_not_nulls(spark):
    dim = spark.createDataFrame([(1,), (2,)], "product_id long")
    fact = spark.createDataFrame([(1,), (None,), (7,), (7,), (8,)], "product_id long")
    r = audits.foreign_key_audit(fact, dim, "product_id").first()
    assert (r["null_rows"], r["orphan_rows"], r["orphan_keys"]) == (1, 3, 2)


def test_column_limits_audit_names_each_column(spark):
    # Made-up raw lines with one violation per checked column.
    rows = [
        ("X" * 21, "A", "d", 1, None, 1.0, 1.0, "UK"),
        ("1", "B" * 21, "d", 1, None, float("nan"), 1.0, "UK"),
        ("2", "C", "d", 1, None, 99999999.995, 1.0e10, "U" * 101),
        ("3", "D", "d", 1, None, 99999999.994, float("nan"), None),
    ]
    df = spark.createDataFrame(
        rows,
        "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate timestamp_ntz, "
        "UnitPrice double, CustomerID double, Country string",
    )
    got = {r["column_name"]: r["violations"] for r in audits.column_limits_audit(df).collect()}
    assert got == {
        "invoiceno": 1, "stockcode": 1, "description": 0, "quantity": 0, "invoicedate": 0,
        "unitprice": 2, "customerid": 2, "country": 1,
    }


def test_ambiguous_keys_are_counted_without_sorting(spark, no_small_tables):
    """Members, staged lines and facts of each key meet in one aggregation, not in joins that hold every key again."""
    staging = spark.createDataFrame([("A", 7), ("A", 7), ("B", 8), (None, None)], "stockcode string, customerid int")
    staging = staging.withColumn("customerid", staging["customerid"].cast("decimal(38,18)"))
    products = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "product_id long, stock_code string")
    customers = spark.createDataFrame([(1, 7), (2, 8), (3, 8)], "customer_id long, customer_number long")
    fact = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (2, 1), (3, 2), (3, 3), (None, None)], "product_id long, customer_id long")
    found = audits.ambiguous_dimension_keys(staging, products, customers, fact)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("customer", "8", 2, 1, 2), ("product", "A", 2, 2, 4)]


def test_filters_and_columns_reach_the_scan(spark):
    lines = read_landed_lines(spark, f"{data_root()}/sf0.001")
    plan = lines.where("Quantity > 0").select("Country", "Quantity")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)]" in plan
    assert "ReadSchema: struct<Quantity:int,Country:string>" in plan


def test_top_k_is_not_a_full_sort(spark):
    df = spark.range(1000).selectExpr("cast(id % 37 as string) as product_description", "cast(id as int) as quantity")
    plan = reports.top_by_quantity(df, "product_description")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "limit" in plan.lower()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_repeated_rows_are_told_apart_without_their_text(spark):
    """Nulls in different columns are different rows; NaN equals NaN and 0.0 equals -0.0."""
    from tillstar.operators.profiling import duplicate_count

    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), (None, None, nan), (None, None, nan), ("b", "a", 0.0), ("b", "a", -0.0), ("b", "a", 0.0)]
    found = duplicate_count(spark.createDataFrame(rows, "first string, second string, price double"), ["first", "second", "price"])
    assert tuple(found.first()) == (3, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(second" not in plan and "hashpartitioning(first" not in plan


def test_repeated_rows_are_dealt_to_small_tasks(spark, monkeypatch):
    """Made-up rows: one comes 300 times, 200 are single."""
    from tillstar.operators import profiling

    rows = spark.range(500).selectExpr("if(id < 300, null, id) number", "'x' text")
    dealt, repartition = [], type(rows).repartition
    monkeypatch.setattr(profiling, "ROWS_A_TASK", 10)
    monkeypatch.setattr(type(rows), "repartition", lambda df, n, *by: (dealt.append(n), repartition(df, n, *by))[1])
    assert tuple(profiling.duplicate_count(rows, ["number", "text"]).first()) == (299, 1)
    assert dealt == [51]
