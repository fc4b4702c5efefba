"""Late lines against a plain comparison with every earlier landing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillstar.schemas import LANDED_COLUMNS, LANDED_LINE_SCHEMA
from tillstar.streaming import lines


def test_late_lines_equal_a_full_comparison(spark, monkeypatch):
    """Made-up landings, many within one day; only lines that may be late are compared with single landings."""
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 1)
    landed = [start + dt.timedelta(minutes=rng.randrange(6000)) for _ in range(400)]
    dated = [(at, rng.choice([None, at, at - dt.timedelta(hours=rng.randrange(40, 56))])) for at in landed]
    blank = dict.fromkeys(LANDED_COLUMNS)
    rows = [tuple({**blank, "InvoiceNo": str(i), "InvoiceDate": day, "source_file": "x", "ingested_at": at}.values()) for i, (at, day) in enumerate(dated)]
    df = spark.createDataFrame(rows, LANDED_LINE_SCHEMA)
    stored = []
    keep = lines.stored
    monkeypatch.setattr(lines, "stored", lambda *args: stored.append(keep(*args)) or stored[-1])
    found = lines.late_lines(df, df.select("ingested_at", F.col("InvoiceDate").alias("newest")))
    want = set()
    for i, (at, day) in enumerate(dated):
        newest = max((d for other, d in dated if other < at and d), default=None)
        if day and newest and day < newest - dt.timedelta(hours=48):
            want.add(str(i))
    assert want and {r["InvoiceNo"] for r in found.collect()} == want
    assert stored[0].count() == len({at.date() for at in landed})


def test_lines_that_cannot_be_late_are_not_shuffled(spark, no_small_tables):
    """The only join that sorts its rows is the one of the few lines left with single landings."""
    df = spark.createDataFrame([], LANDED_LINE_SCHEMA)
    found = lines.late_lines(df.union(df), df.select("ingested_at", F.col("InvoiceDate").alias("newest")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.split("Initial Plan")[0].count("SortMergeJoin") == 1
