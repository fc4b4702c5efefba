"""The mining jobs' regressions and charts on stored wide rows, against plain Python."""

from __future__ import annotations

from fractions import Fraction

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tillstar.operators import features
from tillstar.plans import mining

COLUMNS = "sales_id long, quantity int, unit_price decimal(10,2), total_spend decimal(21,2)"


def expected(rows, split, scaled):
    """{sales_id: prediction} by comparing each held-out row with every training row."""

    def variance(values):
        return Fraction(sum(v * v for v in values), len(values)) - Fraction(sum(values), len(values)) ** 2

    points = {r["sales_id"]: (int(r["unit_price"] * 100), int(r["total_spend"] * 100), r["quantity"]) for r in rows}
    spread = [variance([p[axis] for p in points.values()]) or 1 for axis in (0, 1)] if scaled else [1, 1]
    spread = [Fraction(spread[0], spread[1]).numerator, Fraction(spread[0], spread[1]).denominator]  # whole, in proportion
    train = [(i, *points[i]) for i, is_test in split.items() if not is_test]
    found = {}
    for i in (i for i, is_test in split.items() if is_test):
        u, s, _ = points[i]
        near = sorted(((tu - u) ** 2 * spread[1] + (ts - s) ** 2 * spread[0], t, q) for t, tu, ts, q in train)[:7]
        found[i] = sum(q for *_, q in near) / 7
    return found


@pytest.mark.parametrize("scaled", [False, True])
def test_predictions_equal_a_full_comparison(spark, scaled):
    spend = mining.spend_rows(spark, f"{data_root()}/odd").select(*(c.split()[0] for c in COLUMNS.split(", "))).where("sales_id % 60 = 0")
    split = {r["sales_id"]: r["is_test"] for r in features.train_test_split(spend).collect()}
    want = expected(spend.collect(), split, scaled)
    got = {r["sales_id"]: r["predicted"] for r in mining.knn_scored(spend, scaled).collect()}
    assert got == pytest.approx(want)


def test_units_do_not_matter_to_scaled_predictions(spark):
    """Made-up lines on a coarse grid, with many equal distances; prices in another unit change nothing."""
    rows = spark.range(1, 401).select(
        F.col("id").alias("sales_id"), (F.col("id") % 11).cast("int").alias("quantity"),
        (F.col("id") % 7 + 1).cast("decimal(10,2)").alias("unit_price"), (F.col("id") % 13).cast("decimal(21,2)").alias("total_spend"),
    )
    dear = rows.withColumn("unit_price", (F.col("unit_price") * 250).cast("decimal(10,2)"))
    constant = rows.withColumn("unit_price", F.lit(3).cast("decimal(10,2)"))
    found = [{r[0]: r[-1] for r in mining.knn_scored(df, scaled=True).collect()} for df in (rows, dear, constant)]
    assert found[0] == found[1] and len(found[2]) == 80


def test_exact_spread_of_large_amounts(spark):
    values = [10**17 + 3, 5, -(10**16) - 7, 123_456_789_012]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long").select((F.col("v").cast("decimal(20,0)") / 100).cast("decimal(21,2)").alias("x"))
    assert features.exact_spread(df, "x") == 4 * sum(v * v for v in values) - sum(values) ** 2
    assert features.exact_spread(df.limit(0), "x") == 0


def test_chart_holds_the_predictions_and_their_range(spark):
    data_dir = f"{data_root()}/odd"
    chart = {r["sales_id"]: r for r in mining.knn_chart(spark, data_dir).collect()}
    scored = mining.knn_predictions(spark, data_dir).collect()
    assert {i: (r["actual"], r["predicted"]) for i, r in chart.items()} == {r["sales_id"]: (r["actual"], r["predicted"]) for r in scored}
    actual = [r["actual"] for r in scored]
    assert {(r["range_lo"], r["range_hi"]) for r in chart.values()} == {(min(actual), max(actual))}


def test_lowest_ids_of_crowded_points(spark):
    """Made-up training rows: one point holds nearly all of them, others only a few."""
    from tillstar.operators.neighbors import _lowest_ids

    rows = spark.range(5000).selectExpr(
        "cast(if(id % 500 = 3, id % 7, 1) as decimal(38,0)) u", "cast(2 as decimal(38,0)) v", "4999 - id id", "1.5d y"
    )
    points = {}
    for r in rows.collect():
        points.setdefault(r["u"], []).append(r["id"])
    found = {}
    for r in _lowest_ids(rows, 7).collect():
        found.setdefault(r["u"], []).append(r["id"])
    assert {u: sorted(ids) for u, ids in found.items()} == {u: sorted(ids)[:7] for u, ids in points.items()}
