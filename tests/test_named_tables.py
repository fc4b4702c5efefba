"""Named warehouse tables: reruns, later sessions and loads that fail."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from tillstar.plans.named_tables import NamedWarehouse, insert_into


@pytest.fixture
def database():
    return f"shop_{uuid.uuid4().hex[:8]}"


def test_insert_into_appends_and_refuses_what_does_not_fit(spark, database):
    NamedWarehouse(spark, database)
    table = f"{database}.dim_customer"
    row = spark.createDataFrame([("France", 1, 7)], "country string, customer_id long, customer_number int")
    insert_into(row, table)
    insert_into(row, table)
    assert spark.table(table).count() == 2
    with pytest.raises(Exception, match="(?i)overflow|range"):
        insert_into(row.withColumn("customer_number", F.lit(3_000_000_000)), table)
    with pytest.raises(ValueError):
        insert_into(row, table, "merge")
