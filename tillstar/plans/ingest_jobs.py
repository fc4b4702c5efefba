"""Ingest jobs: workbook files and outlet CSV extracts into lines, staging and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import cleaning
from tillstar.operators.warehouse import stage_lines
from tillstar.plans.warehouse_jobs import build_from_staging, write_profile, write_table
from tillstar.schemas import BUSINESS_COLUMNS, RAW_LINE_SCHEMA, STAGING_COLUMNS
from tillstar.session import scratch_path
from tillstar.sources import extracts, workbooks
from tillstar.sources.csv_io import read_sales_csv, write_sales_csv


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook listing (path, modified_at, length, content) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/workbooks.parquet")


def extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV extract listing (path, modified_at, content) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/extract_files.parquet")


def decode_and_store(files: DataFrame, root: str) -> DataFrame:
    """Decode every workbook once and keep the rows as a columnar table."""
    cells = write_table(workbooks.workbook_cells(files), f"{root}/workbook_cells")
    write_table(workbooks.undecodable_files(cells), f"{root}/undecodable_workbooks")
    return write_table(workbooks.typed_lines(cells), f"{root}/workbook_lines")


def extract_from_workbooks(files: DataFrame, root: str) -> DataFrame:
    """Decode, profile, clean (first pass) and write the cleaned CSV hand-off.

    Returns the rows read back from the CSV, which equal the clean rows.
    """
    decoded = decode_and_store(files, root)
    write_profile(decoded.select(*BUSINESS_COLUMNS), root)
    clean, _ = cleaning.clean_sales(decoded.select(*BUSINESS_COLUMNS))
    write_sales_csv(clean, f"{root}/clean_csv")
    return read_sales_csv(files.sparkSession, f"{root}/clean_csv", RAW_LINE_SCHEMA)


def stage_extracts(files: DataFrame, root: str) -> DataFrame:
    """Staging rows of accepted extract files; rejected files and bad records are written too."""
    typed = write_table(extracts.typed_records(extracts.extract_records(files)), f"{root}/extract_records")
    write_table(extracts.bad_records(typed), f"{root}/extract_bad_records")
    write_table(extracts.rejected_files(typed), f"{root}/extract_rejected_files")
    return write_table(extracts.accepted_staging(typed), f"{root}/extract_staging")


# ----------------------------------------------------------------------------
# Query entry points: each takes (spark, data_dir) and returns a DataFrame.
# ----------------------------------------------------------------------------


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "workbooks")
    return decode_and_store(workbook_files(spark, data_dir), root)


def workbook_cleaning_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "workbook-extract")
    return extract_from_workbooks(workbook_files(spark, data_dir), root)


def workbook_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks to warehouse through the CSV hand-off; returns the fact rows."""
    root = scratch_path(spark, "workbook-warehouse")
    clean = extract_from_workbooks(workbook_files(spark, data_dir), root)
    wh = build_from_staging(spark, stage_lines(clean), root)
    return wh.table("fact_sales")


def extract_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = extracts.typed_records(extracts.extract_records(extract_files(spark, data_dir)))
    return extracts.bad_records(typed)


def load_staging_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "extract-staging")
    return stage_extracts(extract_files(spark, data_dir), root)


def warehouse_load_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted extracts to staging, dimensions and fact; returns the fact rows."""
    root = scratch_path(spark, "extract-warehouse")
    staging = stage_extracts(extract_files(spark, data_dir), root).select(*STAGING_COLUMNS)
    return build_from_staging(spark, staging, root).table("fact_sales")
