"""The warehouse as five declared tables that every session finds by name.

Each table has two places below the database's folder. A load fills the place
that nobody reads and then adds its number to the list of loads; that one row
decides which place all five names stand for. A load that fails before it
leaves the earlier contents as they were, and one that stops after it is
finished by the next session that opens the tables. The place no longer read is
emptied, so one copy remains.

A session catalog that forgets its tables (Spark's default without a metastore)
declares them again over the stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.warehouse_jobs import warehouse_for
from tillstar.session import materialize

DATABASE = "retail_warehouse"

#: Columns and types of the tables, in order.
TABLES = {
    "staging": "invoiceno string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, "
    "unitprice decimal(10,2), customerid decimal(38,18), country string",
    "dim_customer": "customer_id bigint, customer_number int, country string",
    "dim_product": "product_id bigint, stock_code string, description string",
    "dim_time": "time_id bigint, invoice_date timestamp_ntz, day int, month int, year int, weekday string",
    "fact_sales": "sales_id bigint, invoice_no string, product_id bigint, customer_id bigint, time_id bigint, "
    "quantity int, unit_price decimal(10,2)",
}


def insert_into(df: DataFrame, table: str, mode: str = "append") -> None:
    """Store a query result in a declared table, columns by name; ``mode`` is append or overwrite.

    A value that does not fit its column fails the insert.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=mode == "overwrite")


class NamedWarehouse:
    """The five tables in ``database``, declared if they are absent."""

    def __init__(self, spark: SparkSession, database: str = DATABASE):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        self.root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        self._declare("loads", "number bigint", f"{self.root}/loads")
        self._point()

    def _declare(self, name: str, columns: str, folder: str) -> None:
        table = f"{self.database}.{name}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{folder}'")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(table)

    def _point(self) -> None:
        """Let each name stand for the place of the last finished load, and next_ names for the other one."""
        last = self.last_load()
        for name, columns in TABLES.items():
            self._declare(name, columns, f"{self.root}/place_{last % 2}/{name}")
            self._declare(f"next_{name}", columns, f"{self.root}/place_{(last + 1) % 2}/{name}")

    def last_load(self) -> int:
        """How many loads have finished."""
        self.spark.catalog.refreshTable(f"{self.database}.loads")
        return self.spark.table(f"{self.database}.loads").agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def load(self, tables: dict[str, DataFrame]) -> None:
        """Replace the contents of all five tables at once.

        One load runs at a time. Queries that read the earlier contents should be
        over, as those go when the load ends.
        """
        number = self.last_load() + 1
        for name in TABLES:
            insert_into(tables[name], f"{self.database}.next_{name}", "overwrite")
        insert_into(self.spark.range(number, number + 1).toDF("number"), f"{self.database}.loads")
        self._point()
        for name in TABLES:
            insert_into(self.table(name).limit(0), f"{self.database}.next_{name}", "overwrite")

    def contents(self) -> DataFrame:
        """(table_name, position, column_name, column_type, table_rows, filled) for each column of the stored tables."""
        found = None
        for name in TABLES:
            table = self.table(name)
            filled = [F.count(column).alias(column) for column in table.columns]
            columns = [
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(place).alias("position"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("column_type"),
                    "table_rows",
                    F.col(field.name).alias("filled"),
                )
                for place, field in enumerate(table.schema, 1)
            ]
            own = table.agg(F.count(F.lit(1)).alias("table_rows"), *filled).select(F.inline(F.array(*columns)))
            found = own if found is None else found.union(own)
        return found


def warehouse_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse into its named tables, twice as a rerun does, and list what they hold."""
    built = warehouse_for(spark, data_dir)
    named = NamedWarehouse(spark)
    for _ in range(2):
        named.load({name: built.table(name) for name in TABLES})
    return materialize(named.contents())
