"""Landed invoice lines: the raw table the till workbooks were landed into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import LANDED_COLUMNS


def landed_lines_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/invoice_lines.parquet"


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines of a data folder, with the ten landed columns."""
    return spark.read.parquet(landed_lines_path(data_dir)).select(*LANDED_COLUMNS)
