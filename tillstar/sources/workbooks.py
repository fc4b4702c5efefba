"""Workbook (Office Open XML) source: the first sheet of every file as invoice lines.

Spark has no spreadsheet reader, so each file is unzipped on an executor and
its first sheet streamed with ``iterparse``, yielding Arrow batches of raw cell
text (``mapInPandas``). Work is parallel by file: one file cannot be split,
scale comes from many files. The Python step only tokenises cells; typing
(numbers, serial dates, text dates) is done afterwards with Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import try_parse_timestamp
from tillstar.schemas import BUSINESS_COLUMNS
from tillstar.session import shuffle_partitions

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_BATCH = 8192

# Raw cell tokens: text and whether the cell was numeric, per business column.
RAW_SCHEMA = ", ".join(
    ["path string", "sheet_row int", "date1904 boolean", "error string"]
    + [f"{c} string, {c}__num boolean" for c in BUSINESS_COLUMNS]
)


def _column_letters(ref: str) -> str:
    return "".join(ch for ch in ref if ch.isalpha())


def _text_of(elem) -> str:
    """Concatenated <t> text of a string item, leaving out phonetic runs."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = None
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
    if target.startswith("/"):
        path = target.lstrip("/")
    else:
        path = posixpath.normpath(posixpath.join("xl", target))
    return path, date1904


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    names = set(zf.namelist())
    if "xl/sharedStrings.xml" not in names:
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == f"{_MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_value(cell, strings: list[str]) -> tuple[str | None, bool]:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        is_ = cell.find(f"{_MAIN}is")
        return (_text_of(is_) or None if is_ is not None else None), False
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return strings[int(v.text)] or None, False
    if kind in ("str", "d", "e"):
        return v.text, False
    if kind == "b":
        return ("TRUE" if v.text.strip() == "1" else "FALSE"), False
    return v.text, True


def decode_workbook(path: str, content: bytes) -> Iterator[dict]:
    """Yield one dict per data row of the first sheet (row 1 is the header)."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet_path, date1904 = _first_sheet(zf)
    strings = _shared_strings(zf)
    header: dict[str, str] = {}
    with zf.open(sheet_path) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != f"{_MAIN}row":
                continue
            r = int(elem.get("r"))
            cells = {}
            for c in elem.iter(f"{_MAIN}c"):
                cells[_column_letters(c.get("r", ""))] = _cell_value(c, strings)
            elem.clear()
            if r == 1:
                header = {letter: (val or "") for letter, (val, _) in cells.items()}
                continue
            if not cells:
                continue
            row = {"path": path, "sheet_row": r, "date1904": date1904, "error": None}
            for name in BUSINESS_COLUMNS:
                row[name] = None
                row[f"{name}__num"] = False
            for letter, (val, num) in cells.items():
                name = header.get(letter)
                if name in BUSINESS_COLUMNS:
                    row[name] = val
                    row[f"{name}__num"] = num
            yield row


def _empty_row(path: str, error: str) -> dict:
    row = {"path": path, "sheet_row": None, "date1904": None, "error": error}
    for name in BUSINESS_COLUMNS:
        row[name] = None
        row[f"{name}__num"] = None
    return row


# Largest value of a number cell by column: a whole number of 32 bits, the last day that dates can show.
_NUMBER_LIMITS = {"Quantity": 2**31, "InvoiceDate": 2_958_466}


def _check_numbers(rows: list[dict]) -> None:
    """Refuse a workbook with a number that its column cannot hold."""
    for row in rows:
        for name, limit in _NUMBER_LIMITS.items():
            if row[f"{name}__num"] and not abs(float(row[name])) < limit:
                raise ValueError(f"row {row['sheet_row']}: {name} {row[name]} is out of range")


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "sheet_row", "date1904", "error"] + [
        x for c in BUSINESS_COLUMNS for x in (c, f"{c}__num")
    ]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = list(decode_workbook(path, bytes(content)))
                _check_numbers(rows)
            except Exception as exc:  # whatever a damaged file raises, it alone is set aside, and wholly
                rows = [_empty_row(path, f"{type(exc).__name__}: {exc}")]
            for start in range(0, len(rows), _BATCH):
                yield pd.DataFrame(rows[start : start + _BATCH], columns=columns)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Raw cell text per data row of each file's first sheet (one task per file group).

    Files that cannot be decoded give a single row with ``error`` set.
    """
    spread = files.select("path", "content").repartition(shuffle_partitions(files.sparkSession), "path")
    return spread.mapInPandas(_decode_batches, RAW_SCHEMA)


def _serial_to_timestamp(serial: F.Column, date1904: F.Column) -> F.Column:
    base = F.when(date1904, F.lit("1904-01-01 00:00:00")).otherwise(F.lit("1899-12-30 00:00:00"))
    seconds = F.round(serial.cast("double") * F.lit(86400.0)).cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(base))


def _integer_digits(c: F.Column) -> F.Column:
    return F.coalesce(c.try_cast("decimal(38,10)").cast("decimal(38,0)").cast("string"), c)


def typed_lines(cells: DataFrame) -> DataFrame:
    """Type raw cells into invoice lines; numeric codes keep their integer digits."""
    def code(name: str) -> F.Column:
        return F.when(F.col(f"{name}__num"), _integer_digits(F.col(name))).otherwise(F.col(name)).alias(name)

    date = F.when(
        F.col("InvoiceDate__num"), _serial_to_timestamp(F.col("InvoiceDate"), F.col("date1904"))
    ).otherwise(try_parse_timestamp(F.col("InvoiceDate")))
    return cells.where(F.col("error").isNull()).select(
        "path",
        "sheet_row",
        code("InvoiceNo"),
        code("StockCode"),
        F.col("Description"),
        F.col("Quantity").try_cast("double").try_cast("int").alias("Quantity"),
        date.alias("InvoiceDate"),
        F.col("UnitPrice").try_cast("double").alias("UnitPrice"),
        F.col("CustomerID").try_cast("double").alias("CustomerID"),
        F.col("Country"),
    )


def undecodable_files(cells: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return cells.where(F.col("error").isNotNull()).select("path", "error")
