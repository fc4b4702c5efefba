"""Finance and marketing jobs against their reference SQL, and on small rows with ties and gaps."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest
from conftest import assert_same_multiset, data_root, rows_of_duckdb, rows_of_spark
from pyspark.sql import functions as F

from tillstar.operators.customers import recommend, retention, segment_customers
from tillstar.operators.revenue import net_sales, revenue_classes
from tillstar.operators.running import with_running_total
from tillstar.plans import commercial, dashboard, dashboard_sql
from tillstar.plans.warehouse_sql import STAGE_CLEAN_LINES_SQL
from tillstar.schemas import RAW_LINE_SCHEMA, STAGING_SCHEMA

JOBS = [
    (commercial.net_sales_statement, commercial.NET_SALES_STATEMENT_SQL),
    (commercial.product_revenue_classes, commercial.PRODUCT_REVENUE_CLASSES_SQL),
    (commercial.customer_retention, commercial.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_reference_sql(spark, dataset, job, reference):
    data_dir = f"{data_root()}/{dataset}"
    rows = rows_of_spark(job(spark, data_dir))
    assert rows
    assert_same_multiset(rows, rows_of_duckdb(reference, data_dir))


def test_running_total_over_many_ranges(spark):
    rng = random.Random(3)
    rows = [(k, rng.randrange(5)) for k in range(2000)]
    frame = spark.createDataFrame(rows, "id long, amount long")
    want, running = {}, 0
    for rank, (k, amount) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        running += amount
        want[k] = (rank, running, sum(a for _, a in rows))
    for ranges in (1, 7, 300):
        found = with_running_total(frame, "amount", [F.desc("amount"), F.asc("id")], ranges).collect()
        assert {r["id"]: (r["rank"], r["running"], r["total"]) for r in found} == want


def staged(spark, rows):
    """Staging rows from (product, description, quantity, price, time, customer)."""
    full = [("1", p, d, q, at, Decimal(price), c and Decimal(c), "France") for p, d, q, price, at, c in rows]
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_class_limits_are_exact(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("a", "x", 80, "1.00", at, 1), ("b", "Z", 15, "1.00", at, 1), ("c", "y", 1, "5.00", at, 1), ("c", "Y", 0, "5.00", at, 1)]
    found = {r["stock_code"]: r for r in revenue_classes(staged(spark, rows)).collect()}
    assert {k: r["revenue_class"] for k, r in found.items()} == {"a": "A", "b": "B", "c": "C"}
    assert found["c"]["product_name"] == "Y" and found["b"]["cumulative_share"] == pytest.approx(0.95)
    free = revenue_classes(staged(spark, [("a", "x", 1, "0.00", at, 1), ("b", "x", 2, "0.00", at, 1)])).collect()
    assert {(r["stock_code"], r["rank"], r["cumulative_share"], r["revenue_class"]) for r in free} == {("a", 1, 0.0, "C"), ("b", 2, 0.0, "C")}
    assert revenue_classes(staged(spark, [])).count() == 0


def test_retention_shows_months_without_buyers(spark):
    rows = [
        ("a", "x", 1, "2.00", dt.datetime(2024, 11, 30, 23), 1), ("a", "x", 1, "2.00", dt.datetime(2024, 11, 2), 2),
        ("a", "x", 3, "1.00", dt.datetime(2025, 1, 31), 1), ("a", "x", 3, "1.00", dt.datetime(2025, 1, 31), 1),
        ("a", "x", 1, "9.00", dt.datetime(2025, 1, 1), 3), ("a", "x", 1, "9.00", None, 3), ("a", "x", 1, "9.00", dt.datetime(2026, 1, 1), None),
    ]
    first, second = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert sorted(map(tuple, retention(staged(spark, rows)).collect())) == [
        (first, 0, 2, Decimal("4.00"), 1.0), (first, 1, 0, Decimal("0.00"), 0.0), (first, 2, 1, Decimal("6.00"), 0.5),
        (second, 0, 1, Decimal("9.00"), 1.0),
    ]
    assert retention(staged(spark, [])).count() == 0


def test_net_sales_of_odd_lines(spark):
    at = dt.datetime(2025, 3, 9)
    nan, inf = float("nan"), float("inf")
    amounts = [(2, 1.005, None), (-1, 1.0, None), (1, -50.0, "France"), (-2, -3.0, "France"), (1, nan, "x"), (1, inf, "x"), (None, 1.0, "x")]
    rows = [("1", "a", "x", q, at, price, None, country) for q, price, country in amounts]
    found = {(r["level"], r["period_start"], r["country"]): tuple(map(float, r[3:])) for r in net_sales(spark.createDataFrame(rows, RAW_LINE_SCHEMA)).collect()}
    month, year, total = dt.date(2025, 3, 1), dt.date(2025, 1, 1), (2.02, -1.0, -44.0, -42.98)
    assert found == {
        ("country", month, None): (2.02, -1.0, 0.0, 1.02), ("country", month, "France"): (0.0, 0.0, -44.0, -44.0),
        ("month", month, None): total, ("year", year, None): total, ("total", None, None): total,
    }
    assert net_sales(spark.createDataFrame([], RAW_LINE_SCHEMA)).count() == 0


def test_every_customer_is_nearest_to_its_own_segment(spark):
    data_dir = f"{data_root()}/sf0.01"
    rows = segment_customers(dashboard.filtered_analysis(spark, data_dir)).toPandas()
    assert rows["customer_number"].is_unique and set(rows["segment"]) == {0, 1, 2}
    features = rows[["total_spend", "avg_quantity", "avg_unit_price"]].astype(float)
    scaled = (features - features.mean()) / features.std(ddof=0)
    centres = scaled.groupby(rows["segment"]).mean()
    away = [((scaled - centres.loc[s]) ** 2).sum(axis=1) ** 0.5 for s in range(3)]
    own = [away[s][i] for i, s in enumerate(rows["segment"])]
    assert all(o <= min(a[i] for a in away) * (1 + 1e-6) for i, o in enumerate(own))
    assert features["total_spend"].groupby(rows["segment"]).mean().is_monotonic_increasing


SELECTED_SQL = f"""
SELECT * FROM ({dashboard_sql.ANALYSIS_SQL}) a WHERE year IN (2023, 2025) AND country IN ('Spain', 'Portugal')
AND invoice_date BETWEEN TIMESTAMP '2023-12-11' AND TIMESTAMP '2025-06-30'
"""


def test_selection_of_nothing_and_of_half_a_range(spark):
    data_dir = f"{data_root()}/sf0.01"
    figures = dashboard.page_for_selection(spark, data_dir, countries=["spain"]).figures().collect()
    assert [(r["section"], r["value"]) for r in figures] == [("kpi", 0.0)] * 4
    everything = dashboard.page_for_selection(spark, data_dir, [], []).rows
    assert everything.count() == dashboard.filtered_analysis(spark, data_dir).count()
    with pytest.raises(ValueError):
        dashboard.page_for_selection(spark, data_dir, date_range=(dt.date(2024, 1, 1), None))


def test_suggestions_for_a_customer_with_nearly_everything(spark):
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    rows = [(f"p{i:02d}", "x", 1, "1.00", old, 1) for i in range(40) if i != 7] + [("p07", "x", 1, "1.00", old, 2), ("p39", "x", 1, "1.00", old, 2)]
    rows += [("p07", "x", 1, "1.00", new, 1), ("p99", "x", 1, "1.00", new, 3), (None, "x", 1, "1.00", old, 4)]
    found = recommend(staged(spark, rows), dt.date(2025, 6, 1)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "p07")] + [(2, i + 1, f"p{i:02d}") for i in range(5)]
    assert recommend(staged(spark, []), dt.date(2025, 6, 1)).count() == 0


def test_suggestions_follow_taste(spark):
    # made-up customers of two kinds, each with half of the products of its kind
    rng, at, rows = random.Random(5), dt.datetime(2025, 1, 1), []
    for customer in range(1, 181):
        kind = "garden" if customer <= 60 else "kitchen"
        rows += [(f"{kind}{i:02d}", "x", 1, "1.00", at, customer) for i in rng.sample(range(12), 6)]
    found = recommend(staged(spark, rows), dt.date(2025, 6, 1)).collect()
    assert len(found) == 5 * 180 and not {(r["stock_code"], r["customer_number"]) for r in found} & {(r[0], r[5]) for r in rows}
    fitting = sum(r["stock_code"].startswith("garden") == (r["customer_number"] <= 60) for r in found)
    assert fitting >= 0.95 * len(found)


def test_suggestions_are_new_complete_and_bought_later(spark, scratch_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM '{data_root()}/sf0.1/invoice_lines.parquet'")
    con.execute(f"CREATE TABLE staging AS {STAGE_CLEAN_LINES_SQL}")
    con.execute(f"COPY staging TO '{scratch_dir}/lines-for-suggestions.parquet'")
    as_of = commercial.SUGGESTED_ON
    suggested = recommend(spark.read.parquet(f"{scratch_dir}/lines-for-suggestions.parquet"), as_of)
    suggested.write.parquet(f"{scratch_dir}/suggestions")
    con.execute(f"CREATE TABLE suggested AS SELECT * FROM '{scratch_dir}/suggestions/*.parquet'")
    con.execute("CREATE TABLE best (customer_number INT, rank INT, stock_code VARCHAR)")
    con.execute(f"INSERT INTO best {commercial.BEST_SELLERS_LACKING_SQL}")
    con.execute(
        f"""CREATE TABLE bought AS SELECT DISTINCT CAST(round(customerid, 0) AS INT) AS customer_number,
        stockcode AS stock_code, invoicedate < TIMESTAMP '{as_of}' AS before FROM staging
        WHERE customerid IS NOT NULL AND stockcode IS NOT NULL AND invoicedate IS NOT NULL"""
    )
    ranks = "SELECT customer_number, rank FROM {} ORDER BY ALL"
    assert con.execute(ranks.format("suggested")).fetchall() == con.execute(ranks.format("best")).fetchall()
    both = "SELECT count(DISTINCT customer_number) FROM {} JOIN bought USING (customer_number, stock_code) WHERE {}"
    assert con.execute(both.format("suggested", "before")).fetchall() == [(0,)]
    assert con.execute("SELECT count(*) FROM (SELECT DISTINCT customer_number, stock_code FROM suggested)").fetchall() == [(len(con.execute(ranks.format('suggested')).fetchall()),)]
    (hits,), (plain,) = (con.execute(both.format(t, "NOT before")).fetchone() for t in ("suggested", "best"))
    assert hits >= 0.9 * plain > 0
    con.close()
