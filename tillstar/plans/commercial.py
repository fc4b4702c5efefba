"""Jobs for finance and marketing: net sales, product classes, customer retention, segments and suggestions.

Each takes ``(spark, data_dir)``, where the folder holds the landed lines. The
reference SQL states a job's result for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.customers import recommend, retention, segment_customers
from tillstar.operators.revenue import net_sales, revenue_classes
from tillstar.plans.dashboard import filtered
from tillstar.plans.warehouse_jobs import warehouse_for
from tillstar.plans.warehouse_sql import STAGE_CLEAN_LINES_SQL
from tillstar.sources.landed import read_landed_lines

NET_SALES_STATEMENT_SQL = """
WITH amounts AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, Country AS country, UnitPrice < 0 AS written_off,
         Quantity < 0 AS returned, Quantity * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(26,2)) AS amount
  FROM invoice_lines
  WHERE Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
    AND NOT isnan(UnitPrice) AND NOT isinf(UnitPrice)),
periods AS (
  SELECT 'country' AS level, month AS period, country, * EXCLUDE (month, country) FROM amounts
  UNION ALL SELECT 'month', month, NULL, * EXCLUDE (month, country) FROM amounts
  UNION ALL SELECT 'year', CAST(date_trunc('year', month) AS DATE), NULL, * EXCLUDE (month, country) FROM amounts
  UNION ALL SELECT 'total', NULL, NULL, * EXCLUDE (month, country) FROM amounts)
SELECT level, period, country, coalesce(sum(amount) FILTER (WHERE NOT written_off AND NOT returned), 0),
       coalesce(sum(amount) FILTER (WHERE NOT written_off AND returned), 0),
       coalesce(sum(amount) FILTER (WHERE written_off), 0), sum(amount)
FROM periods GROUP BY level, period, country
"""

PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH lines AS (SELECT * FROM ({STAGE_CLEAN_LINES_SQL}) s WHERE stockcode IS NOT NULL),
names AS (
  SELECT stockcode, description, row_number() OVER (PARTITION BY stockcode ORDER BY count(*) DESC, description) AS place
  FROM lines GROUP BY stockcode, description),
products AS (SELECT stockcode, sum(quantity) AS units, sum(quantity * unitprice) AS revenue FROM lines GROUP BY stockcode),
ranked AS (
  SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS running, sum(revenue) OVER () AS total
  FROM products WINDOW best AS (ORDER BY revenue DESC, stockcode ROWS UNBOUNDED PRECEDING))
SELECT stockcode, description, CAST(units AS BIGINT), revenue, rank,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(running AS DOUBLE) / CAST(total AS DOUBLE) END,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A' WHEN (running - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM ranked JOIN names USING (stockcode) WHERE place = 1
"""

CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT CAST(round(customerid, 0) AS INTEGER) AS customer, CAST(date_trunc('month', invoicedate) AS DATE) AS month,
         quantity * unitprice AS amount
  FROM ({STAGE_CLEAN_LINES_SQL}) s WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL),
joined AS (SELECT customer, min(month) AS first FROM bought GROUP BY customer),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM bought)
SELECT first, date_diff('month', first, m.month) AS later, count(DISTINCT b.customer), coalesce(sum(amount), 0),
       count(DISTINCT b.customer) / (SELECT count(*) FROM joined i WHERE i.first = j.first)
FROM joined j JOIN months m ON m.month >= first LEFT JOIN bought b ON b.customer = j.customer AND b.month = m.month
GROUP BY first, later
"""

#: The day from which suggestions are made; later purchases show how good they were.
SUGGESTED_ON = dt.date(2025, 10, 1)

#: The plainest suggestions, the best sellers that a customer lacks; others should be bought about as often at least.
BEST_SELLERS_LACKING_SQL = f"""
WITH bought AS (
  SELECT DISTINCT CAST(round(customerid, 0) AS INTEGER) AS customer, stockcode AS code
  FROM ({STAGE_CLEAN_LINES_SQL}) s
  WHERE customerid IS NOT NULL AND stockcode IS NOT NULL AND invoicedate < TIMESTAMP '{SUGGESTED_ON}'),
popular AS (SELECT code, count(*) AS buyers FROM bought GROUP BY code),
lacking AS (
  SELECT customer, code, row_number() OVER (PARTITION BY customer ORDER BY buyers DESC, code) AS rank
  FROM (SELECT DISTINCT customer FROM bought) c CROSS JOIN popular ANTI JOIN bought USING (customer, code))
SELECT customer, rank, code FROM lacking WHERE rank <= 5
"""


def net_sales_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales per country after returns and write-offs, with subtotals."""
    return net_sales(read_landed_lines(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by the revenue they bring."""
    return revenue_classes(warehouse_for(spark, data_dir).table("staging"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each first month that buy again in later months, and what they spend."""
    return retention(warehouse_for(spark, data_dir).table("staging"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in three segments by spend, usual quantity and usual price."""
    return segment_customers(filtered(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each customer to try next, as customers of like taste buy them."""
    return recommend(warehouse_for(spark, data_dir).table("staging"), SUGGESTED_ON)
