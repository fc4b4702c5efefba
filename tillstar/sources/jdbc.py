"""Warehouse tables read from and written to a database over a connection.

The fact table is read in ranges of ``sales_id``, one query per partition, so
the read is spread over executors; the dimensions are joined to it in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.warehouse import star_join
from tillstar.session import shuffle_partitions


def read_star_join(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Wide sales rows of a warehouse database."""
    options = {"url": url, "preferTimestampNTZ": "true", **(properties or {})}

    def table(name: str, **more: str) -> DataFrame:
        return spark.read.format("jdbc").options(dbtable=name, **options, **more).load()

    least, most = table("fact_sales").agg(F.min("sales_id"), F.max("sales_id")).first()
    ranges = {}
    if least is not None:
        ranges = {
            "partitionColumn": "sales_id",
            "lowerBound": str(least),
            "upperBound": str(most + 1),
            "numPartitions": str(shuffle_partitions(spark)),
        }
    return star_join(table("fact_sales", **ranges), table("dim_customer"), table("dim_product"), table("dim_time"))


def write_warehouse(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> None:
    """Write warehouse tables to a database, replacing them (parallel inserts per partition)."""
    for name, df in tables.items():
        df.write.format("jdbc").options(url=url, dbtable=name, **(properties or {})).mode("overwrite").save()
