"""Landing files: replayed batches, damaged files, long fields and blank records."""

from __future__ import annotations

import pytest

from tillstar.operators import features
from tillstar.sources import extracts
from tillstar.streaming import common, files

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def test_a_replayed_batch_keeps_its_rows(spark, scratch_dir, monkeypatch):
    content = HEADER + "\n1,A,red,2,2025-01-06 10:00:00,1.5,7.0,France\n"
    batch = spark.createDataFrame([("a.csv", content)], "path string, content string").selectExpr(
        "path", "timestamp_ntz '2025-01-07 00:00:00' modified_at", "content"
    )

    def twice(stream, process, checkpoint):
        process(stream, 0)
        process(stream, 0)
        process(stream, 1)

    monkeypatch.setattr(files, "run_to_completion", twice)
    table = files.stream_extracts(batch, f"{scratch_dir}/replayed")
    assert common.read_batches(spark, table, files.STAGED_EXTRACT_SCHEMA).count() == 1


def test_blank_records_count_except_the_last(spark):
    text = HEADER + "\n1,A,x,1,d,1,7,F\n\n2,B,y,1,d,1,7,F\n\n"
    assert [(r[1], r[2]) for r in extracts.split_records("p", text)] == [(1, 8), (2, 1), (3, 8)]


def test_a_long_field_is_read_whole():
    rows = list(extracts.split_records("p", HEADER + "\n1,A," + "x" * 200_000 + ",1,d,1,7,F\n"))
    assert len(rows[0][3][2]) == 200_000


@pytest.mark.parametrize("n", [1_500])
def test_one_hot_takes_any_number_of_categories(spark, n):
    df = spark.range(n).selectExpr("cast(id as string) k")
    assert len(features.one_hot(df, "k").columns) == n
