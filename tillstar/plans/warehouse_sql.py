"""Reference SQL (DuckDB dialect) for the cleaning and warehouse jobs.

Each constant states what one job returns, over a view ``invoice_lines`` of the
landed lines; tests run them in DuckDB and compare with the Spark jobs. The
constants build on each other through common table expressions.
"""

# Rows left after dropping incomplete lines and keeping positive amounts.
COMPLETE_POSITIVE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID) AND Description IS NOT NULL
  AND Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
"""

QUANTILE_LIMITS_SQL = f"""
WITH kept AS ({COMPLETE_POSITIVE_LINES_SQL})
SELECT CAST(count(*) AS BIGINT) AS rows,
       quantile_cont(CAST(Quantity AS DOUBLE), 0.99) AS quantity_limit,
       quantile_cont(UnitPrice, 0.99) AS price_limit
FROM kept
"""

CLEAN_LANDED_LINES_SQL = f"""
WITH kept AS ({COMPLETE_POSITIVE_LINES_SQL}),
lim AS (SELECT quantile_cont(CAST(Quantity AS DOUBLE), 0.99) AS q,
               quantile_cont(UnitPrice, 0.99) AS p FROM kept)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM kept, lim
WHERE CAST(Quantity AS DOUBLE) <= lim.q AND UnitPrice <= lim.p
"""

STAGE_CLEAN_LINES_SQL = f"""
SELECT InvoiceNo AS invoiceno, StockCode AS stockcode, Description AS description,
       Quantity AS quantity, InvoiceDate AS invoicedate,
       CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(10,2)) AS unitprice,
       CAST(CAST(CustomerID AS VARCHAR) AS DECIMAL(38,18)) AS customerid,
       Country AS country
FROM ({CLEAN_LANDED_LINES_SQL}) clean
"""

DIM_CUSTOMER_SQL = f"""
WITH members AS (
  SELECT DISTINCT CAST(round(customerid, 0) AS INTEGER) AS customer_number, country
  FROM ({STAGE_CLEAN_LINES_SQL}) st WHERE customerid IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY customer_number ASC NULLS FIRST, country ASC NULLS FIRST)
            AS BIGINT) AS customer_id, customer_number, country
FROM members
"""

DIM_PRODUCT_SQL = f"""
WITH members AS (
  SELECT DISTINCT stockcode AS stock_code, description
  FROM ({STAGE_CLEAN_LINES_SQL}) st WHERE stockcode IS NOT NULL AND description IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY stock_code, description) AS BIGINT) AS product_id,
       stock_code, description
FROM members
"""

DIM_TIME_SQL = f"""
WITH members AS (
  SELECT DISTINCT invoicedate AS invoice_date
  FROM ({STAGE_CLEAN_LINES_SQL}) st WHERE invoicedate IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY invoice_date) AS BIGINT) AS time_id, invoice_date,
       CAST(day(invoice_date) AS INTEGER) AS day, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(year(invoice_date) AS INTEGER) AS year, rpad(dayname(invoice_date), 9, ' ') AS weekday
FROM members
"""


# Reads the stored wide rows, registered as ``wide_sales``.
WIDE_PREVIEW_SQL = """
SELECT * FROM wide_sales ORDER BY sales_id LIMIT 5
"""

DROP_MISSING_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID) AND Description IS NOT NULL
"""

KEEP_POSITIVE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
"""

CLEANING_REJECTS_SQL = f"""
WITH lim AS (SELECT quantity_limit AS q, price_limit AS p FROM ({QUANTILE_LIMITS_SQL}) x),
labelled AS (
  SELECT invoice_lines.*,
    CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN 'missing_customer'
         WHEN Description IS NULL THEN 'missing_description'
         WHEN Quantity IS NULL OR Quantity <= 0 THEN 'non_positive_quantity'
         WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'non_positive_price'
         WHEN lim.q IS NULL OR CAST(Quantity AS DOUBLE) > lim.q THEN 'quantity_outlier'
         WHEN lim.p IS NULL OR UnitPrice > lim.p THEN 'price_outlier'
    END AS reason
  FROM invoice_lines, lim)
SELECT * FROM labelled WHERE reason IS NOT NULL
"""

NULL_COUNTS_SQL = """
SELECT * FROM (VALUES
 (1, 'InvoiceNo', (SELECT count(*) FROM invoice_lines WHERE InvoiceNo IS NULL)),
 (2, 'StockCode', (SELECT count(*) FROM invoice_lines WHERE StockCode IS NULL)),
 (3, 'Description', (SELECT count(*) FROM invoice_lines WHERE Description IS NULL)),
 (4, 'Quantity', (SELECT count(*) FROM invoice_lines WHERE Quantity IS NULL)),
 (5, 'InvoiceDate', (SELECT count(*) FROM invoice_lines WHERE InvoiceDate IS NULL)),
 (6, 'UnitPrice', (SELECT count(*) FROM invoice_lines WHERE UnitPrice IS NULL OR isnan(UnitPrice))),
 (7, 'CustomerID', (SELECT count(*) FROM invoice_lines WHERE CustomerID IS NULL OR isnan(CustomerID))),
 (8, 'Country', (SELECT count(*) FROM invoice_lines WHERE Country IS NULL)),
 (9, 'source_file', (SELECT count(*) FROM invoice_lines WHERE source_file IS NULL)),
 (10, 'ingested_at', (SELECT count(*) FROM invoice_lines WHERE ingested_at IS NULL))
) t(position, column_name, nulls)
"""

DUPLICATE_COUNT_SQL = """
WITH g AS (
  SELECT count(*) AS n FROM invoice_lines
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country)
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups
FROM g
"""
