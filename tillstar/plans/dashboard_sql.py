"""Reference SQL (DuckDB dialect) for the dashboard and feature jobs.

Reads the stored warehouse tables as the views ``wide_sales`` and ``fact_sales``;
tests run these in DuckDB and compare with the Spark jobs.
"""

from tillstar.plans.warehouse_sql import STAGE_CLEAN_LINES_SQL

# Wide rows cleaned a second time, with the line total.
ANALYSIS_SQL = """
WITH w AS (SELECT * FROM wide_sales),
kept AS (SELECT * FROM w WHERE customer_number IS NOT NULL AND product_description IS NOT NULL
         AND quantity > 0 AND unit_price > 0),
lim AS (SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q,
               quantile_cont(CAST(unit_price AS DOUBLE), 0.99) AS p FROM kept)
SELECT sales_id, invoice_no, quantity, unit_price, customer_number, stock_code,
       product_description, invoice_date, day, month, year, weekday, country,
       quantity * unit_price AS total_price
FROM kept, lim
WHERE CAST(quantity AS DOUBLE) <= lim.q AND CAST(unit_price AS DOUBLE) <= lim.p
"""

# The dashboard's opening filter: from the first day's midnight to the last day's midnight.
FILTERED_ANALYSIS_SQL = f"""
WITH a AS ({ANALYSIS_SQL}),
b AS (SELECT CAST(CAST(min(invoice_date) AS DATE) AS TIMESTAMP) AS lo,
             CAST(CAST(max(invoice_date) AS DATE) AS TIMESTAMP) AS hi FROM a)
SELECT a.* FROM a, b WHERE a.invoice_date >= b.lo AND a.invoice_date <= b.hi
"""

ANALYSIS_HAS_ROWS_SQL = f"""
SELECT count(*) > 0 AS has_rows FROM ({ANALYSIS_SQL}) a
"""


def _kpis(source: str, order_key: str = "invoice_date") -> str:
    return f"""
WITH k AS (
  SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_sales,
         CAST(count(DISTINCT {order_key}) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_number) AS BIGINT) AS total_customers
  FROM ({source}) s)
SELECT total_sales, total_orders, total_customers,
       CASE WHEN total_orders > 0 THEN CAST(total_sales AS DOUBLE) / total_orders ELSE 0.0 END
         AS avg_order_value
FROM k
"""


OVERVIEW_KPIS_SQL = _kpis(FILTERED_ANALYSIS_SQL)
KPIS_ALL_DATES_SQL = _kpis(ANALYSIS_SQL)
KPIS_BY_INVOICE_SQL = _kpis(FILTERED_ANALYSIS_SQL, "invoice_no")


def _kpis_by(key: str) -> str:
    return f"""
WITH k AS (
  SELECT {key}, CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,2)) AS total_sales,
         CAST(count(DISTINCT invoice_date) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_number) AS BIGINT) AS total_customers
  FROM ({FILTERED_ANALYSIS_SQL}) s WHERE {key} IS NOT NULL GROUP BY {key})
SELECT {key}, total_sales, total_orders, total_customers,
       CASE WHEN total_orders > 0 THEN CAST(total_sales AS DOUBLE) / total_orders ELSE 0.0 END
         AS avg_order_value
FROM k
"""


KPIS_BY_YEAR_SQL = _kpis_by("year")
KPIS_BY_COUNTRY_SQL = _kpis_by("country")


def _quantity_by(key: str) -> str:
    return f"""
SELECT {key}, CAST(sum(quantity) AS BIGINT) AS quantity
FROM ({FILTERED_ANALYSIS_SQL}) s WHERE {key} IS NOT NULL GROUP BY {key}
"""


QUANTITY_BY_PRODUCT_SQL = _quantity_by("product_description")
QUANTITY_BY_COUNTRY_SQL = _quantity_by("country")


def _top(key: str) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantity DESC, {key} ASC) AS INTEGER) AS rank,
         {key}, quantity
  FROM ({_quantity_by(key)}) q) r
WHERE rank <= 10
"""


TOP_PRODUCTS_SQL = _top("product_description")
TOP_COUNTRIES_SQL = _top("country")


def _top_per(group: str) -> str:
    return f"""
SELECT * FROM (
  SELECT {group}, CAST(row_number() OVER (PARTITION BY {group}
           ORDER BY quantity DESC, product_description ASC) AS INTEGER) AS rank,
         product_description, quantity
  FROM (SELECT {group}, product_description, CAST(sum(quantity) AS BIGINT) AS quantity
        FROM ({FILTERED_ANALYSIS_SQL}) s
        WHERE {group} IS NOT NULL AND product_description IS NOT NULL
        GROUP BY {group}, product_description) q) r
WHERE rank <= 10
"""


TOP_PRODUCTS_BY_YEAR_SQL = _top_per("year")
TOP_PRODUCTS_BY_COUNTRY_SQL = _top_per("country")

RANKING_INSIGHTS_SQL = f"""
SELECT 'product' AS kind, max(CASE WHEN rank = 1 THEN product_description END) AS leader,
       CAST(max(CASE WHEN rank = 1 THEN quantity END) AS BIGINT) AS leader_quantity,
       CAST(sum(quantity) AS BIGINT) AS top_total
FROM ({TOP_PRODUCTS_SQL}) t HAVING count(*) > 0
UNION ALL
SELECT 'country', max(CASE WHEN rank = 1 THEN country END),
       CAST(max(CASE WHEN rank = 1 THEN quantity END) AS BIGINT), CAST(sum(quantity) AS BIGINT)
FROM ({TOP_COUNTRIES_SQL}) t HAVING count(*) > 0
"""

FILTER_OPTIONS_SQL = f"""
WITH a AS ({ANALYSIS_SQL}),
years AS (SELECT DISTINCT year FROM a WHERE year IS NOT NULL),
countries AS (SELECT DISTINCT country FROM a WHERE country IS NOT NULL)
SELECT 'year' AS kind, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS sort_order,
       CAST(year AS VARCHAR) AS value FROM years
UNION ALL
SELECT 'country', CAST(row_number() OVER (ORDER BY country) AS INTEGER), country FROM countries
UNION ALL
SELECT 'start_date', 1, strftime(min(invoice_date), '%Y-%m-%d') FROM a HAVING count(*) > 0
UNION ALL
SELECT 'end_date', 1, strftime(max(invoice_date), '%Y-%m-%d') FROM a HAVING count(*) > 0
"""

EXPORT_SQL = f"""
SELECT quantity, unit_price, customer_number, stock_code, product_description, invoice_date,
       day, month, year, weekday, country, total_price
FROM ({ANALYSIS_SQL}) a
"""

# Seeded exact-size split: the ceil(n/5) rows with the smallest (md5('42:'||id), id) are test.
TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS (SELECT sales_id, md5('42:' || CAST(sales_id AS VARCHAR)) AS h
           FROM ({FILTERED_ANALYSIS_SQL}) f),
n AS (SELECT count(*) AS n FROM s),
r AS (SELECT sales_id, row_number() OVER (ORDER BY h, sales_id) AS rn FROM s)
SELECT sales_id, rn <= (n.n + 4) // 5 AS is_test FROM r, n
"""

_SPLIT_ROWS_SQL = f"""
WITH s AS (SELECT *, md5('42:' || CAST(sales_id AS VARCHAR)) AS h FROM ({FILTERED_ANALYSIS_SQL}) f),
n AS (SELECT count(*) AS n FROM s),
r AS (SELECT s.*, row_number() OVER (ORDER BY h, sales_id) AS rn FROM s)
SELECT r.*, rn <= (n.n + 4) // 5 AS is_test FROM r, n
"""

FIT_LINEAR_SQL = f"""
SELECT coalesce(regr_slope(CAST(quantity AS DOUBLE), CAST(total_price AS DOUBLE)), 0.0) AS slope,
       coalesce(regr_intercept(CAST(quantity AS DOUBLE), CAST(total_price AS DOUBLE)),
                avg(CAST(quantity AS DOUBLE))) AS intercept,
       CAST(count(*) AS BIGINT) AS train_rows
FROM ({_SPLIT_ROWS_SQL}) t WHERE NOT is_test
"""

LINEAR_PREDICTIONS_SQL = f"""
WITH m AS ({FIT_LINEAR_SQL})
SELECT sales_id, CAST(total_price AS DOUBLE) AS total_price, CAST(quantity AS DOUBLE) AS actual,
       m.slope * CAST(total_price AS DOUBLE) + m.intercept AS predicted
FROM ({_SPLIT_ROWS_SQL}) t, m WHERE is_test
"""

CUSTOMER_SPEND_SQL = """
SELECT customer_number, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS total_spend,
       CAST(count(*) AS BIGINT) AS lines
FROM wide_sales GROUP BY customer_number
"""

LINES_WITH_CUSTOMER_SPEND_SQL = """
WITH w AS (SELECT * FROM wide_sales),
c AS (SELECT customer_number, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS t
      FROM w GROUP BY customer_number)
SELECT w.sales_id, w.customer_number, w.quantity, w.unit_price,
       w.quantity * w.unit_price AS total_spend, c.t AS customer_total_spend
FROM w JOIN c ON w.customer_number = c.customer_number
"""

FACT_INFLATION_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({STAGE_CLEAN_LINES_SQL}) s) AS staging_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_sales) AS fact_rows,
       (SELECT CAST(coalesce(sum(quantity * unitprice), 0) AS DECIMAL(38,2))
          FROM ({STAGE_CLEAN_LINES_SQL}) s) AS staging_revenue,
       (SELECT CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2))
          FROM fact_sales) AS fact_revenue
"""

COLUMN_LIMITS_SQL = """
WITH v AS (
  SELECT
    CAST(count(*) FILTER (WHERE length(InvoiceNo) > 20) AS BIGINT) AS invoiceno,
    CAST(count(*) FILTER (WHERE length(StockCode) > 20) AS BIGINT) AS stockcode,
    CAST(count(*) FILTER (WHERE UnitPrice IS NOT NULL AND (isnan(UnitPrice) OR isinf(UnitPrice)
      OR coalesce(abs(round(TRY_CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(38,10)), 2)) >= 100000000,
                  true))) AS BIGINT) AS unitprice,
    CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL AND (isnan(CustomerID) OR isinf(CustomerID)
      OR coalesce(round(TRY_CAST(CAST(CustomerID AS VARCHAR) AS DECIMAL(38,10)), 0)
                  NOT BETWEEN -2147483648 AND 2147483647, true))) AS BIGINT) AS customerid,
    CAST(count(*) FILTER (WHERE length(Country) > 100) AS BIGINT) AS country
  FROM invoice_lines)
SELECT * FROM (VALUES ('invoiceno', (SELECT invoiceno FROM v)), ('stockcode', (SELECT stockcode FROM v)),
  ('description', CAST(0 AS BIGINT)), ('quantity', CAST(0 AS BIGINT)), ('invoicedate', CAST(0 AS BIGINT)),
  ('unitprice', (SELECT unitprice FROM v)), ('customerid', (SELECT customerid FROM v)),
  ('country', (SELECT country FROM v))) t(column_name, violations)
"""
