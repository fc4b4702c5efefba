"""Column names and schemas of the raw, staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in workbook header order.
BUSINESS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Landed lines add the workbook they came from and the landing time.
LANDED_COLUMNS = BUSINESS_COLUMNS + ["source_file", "ingested_at"]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
    ]
)

LANDED_LINE_SCHEMA = T.StructType(
    RAW_LINE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

STAGING_COLUMNS = [
    "invoiceno",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "unitprice",
    "customerid",
    "country",
]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("invoiceno", T.StringType()),
        T.StructField("stockcode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoicedate", T.TimestampNTZType()),
        T.StructField("unitprice", T.DecimalType(10, 2)),
        T.StructField("customerid", T.DecimalType(38, 18)),
        T.StructField("country", T.StringType()),
    ]
)

# Declared limits of the staging columns: text lengths and money precision.
INVOICE_NO_MAX_LENGTH = 20
STOCK_CODE_MAX_LENGTH = 20
COUNTRY_MAX_LENGTH = 100
PRICE_PRECISION, PRICE_SCALE = 10, 2

DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "country"]
DIM_PRODUCT_COLUMNS = ["product_id", "stock_code", "description"]
DIM_TIME_COLUMNS = ["time_id", "invoice_date", "day", "month", "year", "weekday"]
FACT_COLUMNS = [
    "sales_id",
    "invoice_no",
    "product_id",
    "customer_id",
    "time_id",
    "quantity",
    "unit_price",
]
# Facts are numbered in this order, ascending with nulls first.
FACT_ORDER = ["invoice_no", "product_id", "customer_id", "time_id", "quantity", "unit_price"]

WIDE_COLUMNS = [
    "sales_id",
    "invoice_no",
    "quantity",
    "unit_price",
    "customer_number",
    "stock_code",
    "product_description",
    "invoice_date",
    "day",
    "month",
    "year",
    "weekday",
    "country",
]
ANALYSIS_COLUMNS = WIDE_COLUMNS + ["total_price"]

# The twelve columns of the dashboard's CSV export, in file order.
EXPORT_COLUMNS = [
    "quantity",
    "unit_price",
    "customer_number",
    "stock_code",
    "product_description",
    "invoice_date",
    "day",
    "month",
    "year",
    "weekday",
    "country",
    "total_price",
]
