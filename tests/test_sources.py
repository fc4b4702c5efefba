"""Sources, sinks and streams: made-up files, round trips and stream/batch equality."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from conftest import assert_same_multiset, data_root, rows_of_spark
from pyspark.sql import functions as F

from tillstar.plans import incremental, ingest_jobs
from tillstar.sources import extracts, workbooks
from tillstar.streaming import files as stream_files
from tillstar.streaming import lines as stream_lines

# Made-up extract for the test: BOM, CRLF, a quoted line break, a doubled quote,
# a leading blank, and one bad record of each kind.
_GOOD = (
    "﻿InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
    '1001,A1,"7"" FRAME, OAK",2,2024-01-02 10:00:00,7.505,101.0,United Kingdom\r\n'
    '1002,B2,"TWO\nLINES", 3,2024-01-03 11:00:00,1.005,,France\r\n'
    "1003,C3, LEADING BLANK,1,2024-01-04 12:00:00,0.001,102.0,\r\n"
    "\r\n"
)
_BAD = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "2001,A1,OK,1,2024-01-02 10:00:00,1.0,101.0,Spain\n"
    "2002,A1,QTY,x,2024-01-02 10:00:00,1.0,101.0,Spain\n"
    "2003,ABCDEFGHIJKLMNOPQRSTU,CODE,1,2024-01-02 10:00:00,1.0,101.0,Spain\n"
    "2004,A1,PRICE,1,2024-01-02 10:00:00,100000000,101.0,Spain\n"
    "2005,A1,DATE,1,31/02/2024 10:00,1.0,101.0,Spain\n"
    "2006,A1,CUST,1,2024-01-02 10:00:00,1.0,n/a,Spain\n"
    "2007,A1,SHORT,1,2024-01-02 10:00:00\n"
)


def _extract_files(spark):
    ts = dt.datetime(2024, 1, 5)
    return spark.createDataFrame(
        [("good.csv", ts, _GOOD), ("bad.csv", ts, _BAD)], "path string, modified_at timestamp_ntz, content string"
    )


def test_extract_parsing_and_validation(spark):
    typed = extracts.typed_records(extracts.extract_records(_extract_files(spark)))
    bad = {(r["record_no"], r["column"], r["reason"]) for r in extracts.bad_records(typed).collect()}
    assert bad == {
        (2, "quantity", "type"),
        (3, "stockcode", "length"),
        (4, "unitprice", "precision"),
        (5, "invoicedate", "type"),
        (6, "customerid", "type"),
        (7, None, "field_count"),
    }
    staged = extracts.accepted_staging(typed).orderBy("invoiceno").collect()
    assert [r["path"] for r in staged] == ["good.csv"] * 3
    assert staged[0]["description"] == '7" FRAME, OAK'
    assert staged[1]["description"] == "TWO\nLINES" and staged[1]["quantity"] == 3
    assert [str(r["unitprice"]) for r in staged] == ["7.51", "1.01", "0.00"]
    assert staged[1]["customerid"] is None and staged[2]["country"] is None
    assert staged[2]["description"] == " LEADING BLANK"


def _xlsx(rows, date1904=False, shared=True) -> bytes:
    """A minimal workbook written for the test: shared or inline strings, blank cells."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return f'<c r="{ref}"/>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{'ABCDEFGH'[j]}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = f'<?xml version="1.0"?><workbook {ns} {rns}>{pr}<sheets><sheet name="Sales" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    sst = f'<?xml version="1.0"?><sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData><row r=\"1\"><c r=\"A1\" t=\"inlineStr\"><is><t>note</t></is></c></row></sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def test_workbook_decoding(spark):
    a = _xlsx([HEADER, [1001, "A1", "RED MUG ", 6, 40513.35, 2.55, 101.0, "United Kingdom"],
               [1002, 85123, None, 2, "2010-12-01 08:26:00", 7.5, None, "France"]])
    b = _xlsx([HEADER, [1003, "C3", "CRÈME ★", 1, 0.5, 1.25, 103.0, None]], date1904=True, shared=False)
    broken = b"not a zip file"
    files = spark.createDataFrame(
        [("a.xlsx", bytearray(a)), ("b.xlsx", bytearray(b)), ("c.xlsx", bytearray(broken))], "path string, content binary"
    )
    rows = workbooks.typed_lines(workbooks.workbook_cells(files)).orderBy("path", "sheet_row").collect()
    assert [(r["path"], r["sheet_row"]) for r in rows] == [("a.xlsx", 2), ("a.xlsx", 3), ("b.xlsx", 2)]
    assert rows[0]["InvoiceNo"] == "1001" and rows[0]["Description"] == "RED MUG "
    assert rows[0]["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 24)
    assert rows[1]["StockCode"] == "85123" and rows[1]["Description"] is None and rows[1]["CustomerID"] is None
    assert rows[1]["InvoiceDate"] == dt.datetime(2010, 12, 1, 8, 26)
    assert rows[2]["InvoiceDate"] == dt.datetime(1904, 1, 1, 12, 0) and rows[2]["Description"] == "CRÈME ★"
    assert [r["path"] for r in workbooks.undecodable_files(workbooks.workbook_cells(files)).collect()] == ["c.xlsx"]


def test_streams_equal_batch(spark):
    data_dir = f"{data_root()}/odd"
    assert_same_multiset(
        rows_of_spark(stream_lines.stream_late_lines(spark, data_dir)),
        rows_of_spark(stream_lines.late_lines_batch(spark, data_dir)),
    )
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    kept = lines.where(stream_lines.row_rules_pass())
    assert_same_multiset(rows_of_spark(stream_lines.stream_clean_lines_to_table(spark, data_dir)), rows_of_spark(kept))
    daily = kept.where(F.col("InvoiceDate").isNotNull()).groupBy(F.to_date("InvoiceDate").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )
    got = stream_lines.stream_daily_sales(spark, data_dir).select("sales_date", "lines", "units", "invoices")
    assert_same_multiset(rows_of_spark(got), rows_of_spark(daily))
    assert_same_multiset(
        rows_of_spark(stream_files.stream_extract_staging(spark, data_dir)),
        rows_of_spark(ingest_jobs.load_staging_from_extracts(spark, data_dir)),
    )
    assert_same_multiset(
        rows_of_spark(stream_files.stream_workbook_landing(spark, data_dir)),
        rows_of_spark(ingest_jobs.read_workbooks(spark, data_dir)),
    )


def test_incremental_load_in_parts_equals_one_load(spark, scratch_dir):
    """A day delivered in two halves, a stop between groups of days and a repeated run lose and double nothing."""
    data_dir = f"{data_root()}/sf0.001"
    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet")
    one, two = f"{scratch_dir}/inc_one", f"{scratch_dir}/inc_two"
    last = lines.agg(F.to_date(F.max("ingested_at"))).first()[0]
    incremental.load_pending(spark, lines, one, closed=last)
    landed = F.to_date("ingested_at")
    cut = lines.where(landed >= F.lit(dt.date(2024, 12, 1))).agg(F.min(landed)).first()[0]
    half = lines.where((landed < F.lit(cut)) | ((landed == F.lit(cut)) & (F.xxhash64("InvoiceNo", "StockCode") % 2 == 0)))
    assert 0 < half.where(landed == F.lit(cut)).count() < lines.where(landed == F.lit(cut)).count()
    incremental.load_pending(spark, half, two, days=200)
    incremental.load_pending(spark, lines, two)
    assert incremental.load_pending(spark, lines, two) == 0
    assert incremental.load_pending(spark, lines, two, closed=last) == 1
    assert_same_multiset(rows_of_spark(incremental.fact_table(spark, one)), rows_of_spark(incremental.fact_table(spark, two)))
    assert incremental.grown_days(spark, lines, two).count() == 0
    late = lines.unionByName(lines.where(landed == F.lit(cut)).limit(1))
    assert [r["batch_date"] for r in incremental.grown_days(spark, late, two).collect()] == [cut]


def test_late_lines_in_any_arrival_order(spark, scratch_dir, monkeypatch):
    lines = spark.read.parquet(f"{data_root()}/sf0.001/invoice_lines.parquet")
    cuts = [dt.date(2020, 1, 1), dt.date(2024, 6, 1), dt.date(2025, 3, 1), dt.date(2030, 1, 1)]
    parts = [lines.where(F.to_date("ingested_at").between(a, b - dt.timedelta(days=1))) for a, b in zip(cuts, cuts[1:])]

    def in_order(order):
        def run(stream, process, checkpoint):
            for batch_id, part in enumerate(order):
                for _ in range(1 + (batch_id == 1)):  # one batch is replayed after a stop
                    process(parts[part], batch_id)

        return run

    want = rows_of_spark(stream_lines.late_lines_batch(spark, f"{data_root()}/sf0.001"))
    assert want
    for order in ((0, 1, 2), (2, 0, 1)):
        monkeypatch.setattr(stream_lines, "run_to_completion", in_order(order))
        root = f"{scratch_dir}/late-{order[0]}"
        stream_lines.stream_late(lines, root)
        assert_same_multiset(rows_of_spark(stream_lines.quarantined(spark, root)), want)


def test_prices_are_rounded_once_and_very_long_ones_named(spark):
    prices = {"1.00499999999999": "1.00", "1.005": "1.01", "-1.005": "-1.01", "1e2": "100.00", "9" * 30: "precision", "1" + "0" * 50: "precision", "1.2.3": "type", "": None}
    rows = [(p, 1, 8, ["1", "A", "x", "1", "2024-01-02 10:00:00", p or None, "1.0", "Spain"]) for p in prices]
    typed = extracts.typed_records(spark.createDataFrame(rows, extracts.RECORD_SCHEMA)).collect()
    assert {r["path"]: r["reason"] or (r["unitprice"] and str(r["unitprice"])) for r in typed} == prices


def test_a_workbook_with_a_number_out_of_range_is_set_aside():
    row = {"sheet_row": 2, "Quantity": "3000000000", "Quantity__num": True, "InvoiceDate": None, "InvoiceDate__num": False}
    workbooks._check_numbers([row | {"Quantity": "-5"}])
    for name in ("Quantity", "InvoiceDate"):
        with pytest.raises(ValueError, match="out of range"):
            workbooks._check_numbers([row | {"Quantity": "1", name: "3000000000", f"{name}__num": True}])
