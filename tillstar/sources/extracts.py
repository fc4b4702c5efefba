"""Outlet CSV extracts: parse, type and validate records; accept or reject whole files.

Each file's text is split into records on an executor with Python's ``csv``
module (quoted fields may hold line breaks, so a file is read whole by one
task; scale comes from many files). Everything after that is Spark: typing
by position with ``try_cast``, the first failing rule per record, and the
file-level decision as an anti-join against files with a bad record.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import try_parse_timestamp
from tillstar.schemas import (
    COUNTRY_MAX_LENGTH,
    INVOICE_NO_MAX_LENGTH,
    STAGING_COLUMNS,
    STOCK_CODE_MAX_LENGTH,
)

RECORD_SCHEMA = "path string, record_no bigint, n_fields int, fields array<string>"
_BOM = "﻿"
_BATCH = 8192


def split_records(path: str, content: str) -> Iterator[tuple[str, int, int, list]]:
    """(path, record_no, n_fields, fields) per record after the header; empty -> None."""
    text = content[1:] if content.startswith(_BOM) else content
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=",", quotechar='"', doublequote=True)
    header_seen = False
    record_no = 0
    blank = 0
    for fields in reader:
        if not header_seen:
            header_seen = bool(fields)
            continue
        if not fields:
            blank += 1
            continue
        # only the blank line that ends a file is no record
        for _ in range(blank):
            record_no += 1
            yield path, record_no, 1, [None]
        blank = 0
        record_no += 1
        yield path, record_no, len(fields), [f if f != "" else None for f in fields]


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "record_no", "n_fields", "fields"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            buf = []
            for rec in split_records(path, content):
                buf.append(rec)
                if len(buf) >= _BATCH:
                    yield pd.DataFrame(buf, columns=cols)
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=cols)


def extract_records(files: DataFrame) -> DataFrame:
    """Raw records of every file: (path, record_no, n_fields, fields)."""
    return files.select("path", "content").mapInPandas(_split_batches, RECORD_SCHEMA)


def _field(i: int) -> Column:
    return F.col("fields")[i]


# A decimal number as text, with or without an exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def typed_records(records: DataFrame) -> DataFrame:
    """Typed staging columns plus ``bad_column``/``reason`` of each record's first failure."""
    inv, code, desc, qty, ts, price, cust, country = [_field(i) for i in range(8)]
    qty_v = F.trim(qty).try_cast("int")
    ts_v = try_parse_timestamp(F.trim(ts))
    price_r = F.trim(price).try_cast("decimal(38,2)")  # rounded once, half away from zero
    cust_v = F.trim(cust).try_cast("decimal(38,18)")
    checks = [
        ("invoiceno", F.when(F.char_length(inv) > INVOICE_NO_MAX_LENGTH, F.lit("length"))),
        ("stockcode", F.when(F.char_length(code) > STOCK_CODE_MAX_LENGTH, F.lit("length"))),
        ("quantity", F.when(qty.isNotNull() & qty_v.isNull(), F.lit("type"))),
        ("invoicedate", F.when(ts.isNotNull() & ts_v.isNull(), F.lit("type"))),
        (
            "unitprice",
            F.when(price.isNotNull() & price_r.isNull() & ~F.trim(price).rlike(_NUMBER), F.lit("type")).when(
                price.isNotNull() & F.coalesce(F.abs(price_r) >= F.lit(100_000_000), F.lit(True)), F.lit("precision")
            ),
        ),
        ("customerid", F.when(cust.isNotNull() & cust_v.isNull(), F.lit("type"))),
        ("country", F.when(F.char_length(country) > COUNTRY_MAX_LENGTH, F.lit("length"))),
    ]
    bad_column = F.when(F.col("n_fields") != 8, F.lit(None).cast("string"))
    reason = F.when(F.col("n_fields") != 8, F.lit("field_count"))
    for name, rule in checks:
        bad_column = bad_column.when(rule.isNotNull(), F.lit(name))
        reason = reason.when(rule.isNotNull(), rule)
    good = F.col("n_fields") == 8
    return records.select(
        "path",
        "record_no",
        bad_column.alias("bad_column"),
        reason.alias("reason"),
        F.when(good, inv).alias("invoiceno"),
        F.when(good, code).alias("stockcode"),
        F.when(good, desc).alias("description"),
        F.when(good, qty_v).alias("quantity"),
        F.when(good, ts_v).alias("invoicedate"),
        F.when(good, price_r.try_cast("decimal(10,2)")).alias("unitprice"),
        F.when(good, cust_v).alias("customerid"),
        F.when(good, country).alias("country"),
    )


def bad_records(typed: DataFrame) -> DataFrame:
    """(path, record_no, column, reason) of every bad record."""
    return typed.where(F.col("reason").isNotNull()).select(
        "path", "record_no", F.col("bad_column").alias("column"), "reason"
    )


def accepted_staging(typed: DataFrame) -> DataFrame:
    """Staging rows of files without a bad record (a file loads wholly or not at all)."""
    rejected = typed.where(F.col("reason").isNotNull()).select("path").distinct()
    return typed.join(rejected, "path", "left_anti").select("path", *STAGING_COLUMNS)


def rejected_files(typed: DataFrame) -> DataFrame:
    """Each rejected file with its number of bad records and the first one."""
    return (
        bad_records(typed)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("bad_records"),
            F.min_by(F.struct("record_no", "column", "reason"), F.col("record_no")).alias("first_bad"),
        )
    )
