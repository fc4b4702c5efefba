"""Returns, companions and forecasts against their reference SQL, and on small rows with hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tillstar.operators.baskets import companions, pair_counts
from tillstar.operators.demand import forecast_demand
from tillstar.schemas import RAW_LINE_SCHEMA


def lines(spark, rows):
    """Landed lines from (invoice, product, quantity, time, price, customer)."""
    full = [(i, p, "a thing", q, at, price, customer, "France") for i, p, q, at, price, customer in rows]
    return spark.createDataFrame(full, RAW_LINE_SCHEMA)


def test_pairs_of_a_very_large_invoice(spark):
    """One invoice holds every product, repeated; its parts must meet each other exactly once."""
    rng = random.Random(6)
    products = [f"p{i:03d}" for i in range(150)]
    baskets = {"big": set(products)} | {f"i{k}": set(rng.sample(products, rng.randrange(1, 6))) for k in range(300)}
    want = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    frame = spark.createDataFrame([(i, p) for i, own in baskets.items() for p in own], "invoice string, product string")
    for part in (7, 150, 500):
        assert {(r.p, r.q): r.together for r in pair_counts(frame, part).collect()} == want


def test_companions_of_repeated_and_incomplete_lines(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "c"), ("4", None), (None, "a"), ("5", "a")]
    found = companions(lines(spark, [(i, p, 1, at, 1.0, 1.0) for i, p in rows])).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 2, 1.5), ("b", 1, "a", 2, 1.5)]
    assert companions(lines(spark, [])).count() == 0


def test_forecast_over_few_months(spark):
    def forecast(*sales):
        rows = lines(spark, [("1", p, q, dt.datetime(2024, 11 + m, 5) if m < 2 else dt.datetime(2025, m - 1, 5), 1.0, 1.0) for p, m, q in sales])
        return {r[0]: tuple(r)[1:] for r in forecast_demand(rows).collect()}

    assert forecast() == {} and forecast(("a", 0, 5)) == {}
    assert forecast(("a", 0, 5), ("b", 1, 9)) == {"a": (dt.date(2024, 12, 1), 5.0, 5, None)}
    found = forecast(("a", 0, 4), ("a", 1, 2), ("b", 1, 6), ("b", 3, 1))  # the third month is empty
    assert found["a"] == (dt.date(2025, 2, 1), 0.0, 0, 0.0)
    assert found["b"] == (dt.date(2025, 2, 1), pytest.approx(2.0), 0, pytest.approx(12.0))


def test_pairs_are_exchanged_as_numbers(spark, monkeypatch):
    from tillstar.operators import baskets

    seen = []
    monkeypatch.setattr(baskets, "pair_counts", lambda rows: seen.append(dict(rows.dtypes)) or pair_counts(rows))
    rows = [(str(i), p, 1, None, 1.0, 1.0) for i, codes in enumerate(["éa", "éa", "Bz", "zB"]) for p in codes]
    found = {(r["stock_code"], r["companion"], r["together"]) for r in companions(lines(spark, rows)).collect()}
    assert found == {("é", "a", 2), ("a", "é", 2), ("B", "z", 2), ("z", "B", 2)}
    assert seen == [{"invoice": "string", "product": "int"}]
