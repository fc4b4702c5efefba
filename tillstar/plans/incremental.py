"""Day-by-day warehouse load with stable keys, resumable after a stop.

Landed lines are batched by the calendar date of ``ingested_at``. Each batch
is cleaned on its own (its own 99th-percentile limits), new dimension members
get ids after the current maximum in the dimension's order, and the batch's
facts are looked up in the dimensions as they stand after that batch.

Processing pending days one at a time would cost a round of jobs per day, so
one load run takes every pending day at once using an equivalent rule: a
member's id follows (first day it was staged, grain order), a line matches
only members first staged on or before its own day, and sales ids follow
(day, fact order). The result is the same as loading the days in order.

A day is loaded once it is closed, that is once no more lines can land on it:
when the caller says so, or when a later day has begun to land. Until then its
lines wait, so a day that is delivered in parts is loaded whole.

Days are committed in groups. A run writes its new members and facts into
``run=N`` folders and then its entry in the commit log; readers ignore runs
without a log entry, and a retried run overwrites its own folders, so a stop at
any point loses and doubles nothing, and a committed day is never loaded again.
The log keeps each day's number of lines, to find days that grew all the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.scalar import customer_number, date_parts, weekday_name
from tillstar.operators.cleaning import LANDED, complete, positive_amounts
from tillstar.operators.keys import add_dense_key
from tillstar.operators.warehouse import stage_lines
from tillstar.schemas import FACT_COLUMNS, FACT_ORDER
from tillstar.session import lasting_path, materialize
from tillstar.sources.landed import read_landed_lines

#: Days committed together.
DAYS_A_RUN = 366

_LOG_SCHEMA = T.StructType(
    [T.StructField("run", T.LongType()), T.StructField("batch_date", T.DateType()), T.StructField("lines", T.LongType())]
)


def _read_runs(spark: SparkSession, root: str, name: str, committed: list[int]) -> DataFrame | None:
    if not committed:
        return None
    paths = [f"{root}/{name}/run={r}" for r in committed]
    return spark.read.parquet(*paths)


def _committed(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/commit_log/run=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def clean_per_batch(lines: DataFrame, q: float = 0.99) -> DataFrame:
    """First cleaning pass applied to each batch alone, with that batch's limits.

    Limits are exact per-batch quantiles over per-(batch, value) counts, one
    grouped aggregate for all batches.
    """
    kept = lines.where(complete(LANDED) & positive_amounts(LANDED))

    def limits(col: str, name: str) -> DataFrame:
        counts = kept.groupBy("batch_date", F.col(col).cast("double").alias("v")).count()
        return counts.groupBy("batch_date").agg(F.percentile("v", F.lit(q), F.col("count")).alias(name))

    lim = limits("Quantity", "q_lim").join(limits("UnitPrice", "p_lim"), "batch_date")
    return (
        kept.join(lim, "batch_date")
        .where((F.col("Quantity").cast("double") <= F.col("q_lim")) & (F.col("UnitPrice") <= F.col("p_lim")))
        .drop("q_lim", "p_lim")
    )


def _new_members(
    staged: DataFrame, existing: DataFrame | None, grain: list[str], key: str, start: int
) -> DataFrame:
    members = staged.groupBy(*grain).agg(F.min("batch_date").alias("first_batch"))
    if existing is not None:
        conds = [members[g].eqNullSafe(existing[g]) for g in grain]
        members = members.join(existing.select(*grain), conds, "left_anti")
    return add_dense_key(members, ["first_batch", *grain], key, start=start)


def _by_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("batch_date", F.to_date("ingested_at"))


def grown_days(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """(batch_date, lines, landed) for each loaded day that has more lines now than when it was loaded."""
    landed = _by_day(lines).groupBy("batch_date").agg(F.count(F.lit(1)).alias("landed"))
    return _committed(spark, root).select("batch_date", "lines").join(landed, "batch_date").where("landed > lines")


def load_pending(spark: SparkSession, lines: DataFrame, root: str, closed: dt.date | None = None, days: int = DAYS_A_RUN) -> int:
    """Load every closed day not yet committed, ``days`` in a run; returns the number of days loaded.

    ``closed`` is the last day on which no more lines will land. Without it, that
    is the day before the newest one that has lines.
    """
    landed = _by_day(lines).groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines"))
    pending = landed.join(_committed(spark, root), "batch_date", "left_anti").orderBy("batch_date").collect()  # a row a day
    if closed is None:
        newest = lines.agg(F.to_date(F.max("ingested_at"))).first()[0]
        pending = [r for r in pending if r["batch_date"] < newest]
    else:
        pending = [r for r in pending if r["batch_date"] <= closed]
    for start in range(0, len(pending), days):
        _load_days(spark, lines, root, {r["batch_date"]: r["lines"] for r in pending[start : start + days]})
    return len(pending)


def _load_days(spark: SparkSession, lines: DataFrame, root: str, days: dict[dt.date, int]) -> None:
    """Load and commit some days in one run; they must follow all committed ones."""
    runs = sorted({r["run"] for r in _committed(spark, root).select("run").distinct().collect()})
    run = (runs[-1] + 1) if runs else 1
    pending = _by_day(lines).where(F.col("batch_date").isin(list(days)))

    clean = clean_per_batch(pending)
    staged = materialize(stage_lines(clean, carry=("batch_date",)))

    def existing(name: str) -> DataFrame | None:
        return _read_runs(spark, root, name, runs)

    def max_id(df: DataFrame | None, key: str) -> int:
        if df is None:
            return 0
        return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])

    old_c, old_p, old_t = existing("dim_customer"), existing("dim_product"), existing("dim_time")
    old_f = existing("fact_sales")

    cust_in = staged.where(F.col("customerid").isNotNull()).select(
        customer_number("customerid").alias("customer_number"), "country", "batch_date"
    )
    new_c = _new_members(cust_in, old_c, ["customer_number", "country"], "customer_id", max_id(old_c, "customer_id") + 1)
    prod_in = staged.where(F.col("stockcode").isNotNull() & F.col("description").isNotNull()).select(
        F.col("stockcode").alias("stock_code"), "description", "batch_date"
    )
    new_p = _new_members(prod_in, old_p, ["stock_code", "description"], "product_id", max_id(old_p, "product_id") + 1)
    time_in = staged.where(F.col("invoicedate").isNotNull()).select(
        F.col("invoicedate").alias("invoice_date"), "batch_date"
    )
    new_t = _new_members(time_in, old_t, ["invoice_date"], "time_id", max_id(old_t, "time_id") + 1)
    new_t = new_t.select(
        "time_id", "invoice_date", *date_parts("invoice_date"), weekday_name("invoice_date").alias("weekday"), "first_batch"
    )
    for name, df in (("dim_customer", new_c), ("dim_product", new_p), ("dim_time", new_t)):
        df.write.mode("overwrite").parquet(f"{root}/{name}/run={run}")

    all_runs = runs + [run]
    cust = _read_runs(spark, root, "dim_customer", all_runs)
    prod = _read_runs(spark, root, "dim_product", all_runs)
    tim = _read_runs(spark, root, "dim_time", all_runs)
    st = staged.withColumn("_cust_no", customer_number("customerid"))
    p = prod.select("product_id", F.col("stock_code").alias("_code"), F.col("first_batch").alias("_pf"))
    c = cust.select("customer_id", F.col("customer_number").alias("_no"), F.col("first_batch").alias("_cf"))
    t = tim.select("time_id", F.col("invoice_date").alias("_ts"), F.col("first_batch").alias("_tf"))
    facts = (
        st.join(p, (st["stockcode"] == p["_code"]) & (p["_pf"] <= st["batch_date"]), "left")
        .join(c, (st["_cust_no"] == c["_no"]) & (c["_cf"] <= st["batch_date"]), "left")
        .join(t, (st["invoicedate"] == t["_ts"]) & (t["_tf"] <= st["batch_date"]), "left")
        .select(
            "batch_date", F.col("invoiceno").alias("invoice_no"), "product_id", "customer_id", "time_id",
            "quantity", F.col("unitprice").alias("unit_price"),
        )
    )
    keyed = add_dense_key(facts, ["batch_date", *FACT_ORDER], "sales_id", start=max_id(old_f, "sales_id") + 1)
    keyed.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{root}/fact_sales/run={run}")

    log = spark.createDataFrame([(run, day, n) for day, n in days.items()], _LOG_SCHEMA)
    log.coalesce(1).write.mode("overwrite").parquet(f"{root}/commit_log/run={run}")


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The committed facts of an incrementally loaded warehouse."""
    runs = sorted({r["run"] for r in _committed(spark, root).select("run").distinct().collect()})
    df = _read_runs(spark, root, "fact_sales", runs)
    if df is None:
        schema = "sales_id bigint, invoice_no string, product_id bigint, customer_id bigint, time_id bigint, quantity int, unit_price decimal(10,2)"
        return spark.createDataFrame([], schema)
    return df.select(*FACT_COLUMNS)


def incremental_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what the folder's landed lines add to its warehouse, day by day, and return all facts.

    The folder is taken as delivered, its last day included.
    """
    root = lasting_path(spark, "incremental", data_dir)
    lines = read_landed_lines(spark, data_dir)
    load_pending(spark, lines, root, closed=lines.agg(F.to_date(F.max("ingested_at"))).first()[0] or dt.date.min)
    return fact_table(spark, root)
