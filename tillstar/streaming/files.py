"""Streaming jobs over arriving files: workbook landing and extract staging.

Each micro-batch holds newly listed files. Files already processed (same path
and modification time for workbooks, same path for extracts) are skipped by an
anti-join against the processed-files log, which is itself written per batch,
so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import STAGING_SCHEMA
from tillstar.session import lasting_path, materialize
from tillstar.sources import extracts, workbooks
from tillstar.streaming.common import read_batches, run_to_completion, stream_table_file, write_batch

WORKBOOK_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
EXTRACT_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)
_SEEN_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampNTZType())]
)
LANDED_WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
STAGED_EXTRACT_SCHEMA = T.StructType([T.StructField("path", T.StringType())] + STAGING_SCHEMA.fields)


def _new_files(batch: DataFrame, seen_t: str, keys: list[str], batch_id: int) -> DataFrame:
    """Files that no earlier batch has taken; a replayed batch takes its own files again."""
    spark = batch.sparkSession
    seen = read_batches(spark, seen_t, _SEEN_SCHEMA, before=batch_id).select(*keys)
    fresh = batch.dropDuplicates(keys)
    return fresh.join(seen, keys, "left_anti")


def stream_workbooks(stream: DataFrame, root: str) -> str:
    lines_t, seen_t, bad_t = f"{root}/landed_workbook_lines", f"{root}/processed_files", f"{root}/bad_workbooks"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(_new_files(batch, seen_t, ["path", "modified_at"], batch_id))
        cells = materialize(workbooks.workbook_cells(fresh))
        typed = workbooks.typed_lines(cells).withColumn("landed_at", F.localtimestamp())
        write_batch(typed, lines_t, batch_id)
        write_batch(cells.where(F.col("error").isNotNull()).select("path", "error"), bad_t, batch_id)
        write_batch(fresh.select("path", "modified_at"), seen_t, batch_id)

    run_to_completion(stream, process, f"{root}/_checkpoint")
    return lines_t


def stream_workbook_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-workbooks", data_dir)
    source = stream_table_file(spark, data_dir, "workbooks.parquet", WORKBOOK_LISTING_SCHEMA)
    lines_t = stream_workbooks(source, root)
    return read_batches(spark, lines_t, LANDED_WORKBOOK_SCHEMA).drop("landed_at", "batch_id")


def stream_extracts(stream: DataFrame, root: str) -> str:
    staging_t, seen_t, bad_t = f"{root}/staging", f"{root}/processed_files", f"{root}/bad_records"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(_new_files(batch, seen_t, ["path"], batch_id))
        typed = materialize(extracts.typed_records(extracts.extract_records(fresh)))
        write_batch(extracts.accepted_staging(typed), staging_t, batch_id)
        write_batch(extracts.bad_records(typed), bad_t, batch_id)
        write_batch(fresh.select("path", "modified_at"), seen_t, batch_id)

    run_to_completion(stream, process, f"{root}/_checkpoint")
    return staging_t


def stream_extract_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-extracts", data_dir)
    source = stream_table_file(spark, data_dir, "extract_files.parquet", EXTRACT_LISTING_SCHEMA)
    staging_t = stream_extracts(source, root)
    return read_batches(spark, staging_t, STAGED_EXTRACT_SCHEMA).drop("batch_id")
