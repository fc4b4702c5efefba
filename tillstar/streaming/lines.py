"""Streaming jobs over landed invoice lines.

* clean lines: row-by-row cleaning rules (the percentile trim needs all rows,
  so it stays in the batch job), kept rows to a table, dropped rows to a
  quarantine table.
* daily sales: per micro-batch, mergeable partial totals per (date, invoice)
  are appended; daily totals are their sum, so a late line lands on its own
  date and the result equals the batch computation.
* late lines: a line is late when its invoice time is more than 48 hours
  behind the newest invoice time among lines landed strictly before it. A
  landing that arrives after later ones has the lines landed since judged anew.
* new products: per micro-batch partial (first seen, lines) per member; the
  product table is their min / sum, so a member keeps its first_seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.scalar import positive
from tillstar.operators.cleaning import complete
from tillstar.schemas import LANDED_COLUMNS, LANDED_LINE_SCHEMA
from tillstar.session import lasting_path, materialize, shuffle_partitions, stored
from tillstar.sources.landed import read_landed_lines
from tillstar.streaming.common import read_batches, run_to_completion, stream_table_file, write_batch

LATE_AFTER_HOURS = 48


def row_rules_pass():
    """The row-by-row part of the first cleaning pass."""
    return complete() & positive("Quantity") & positive("UnitPrice")


def landed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table_file(spark, data_dir, "invoice_lines.parquet", LANDED_LINE_SCHEMA)


# --- clean lines -------------------------------------------------------------


def stream_clean_lines(stream: DataFrame, root: str) -> tuple[str, str]:
    """Run the cleaning stream; returns (clean table, quarantine table) paths."""
    clean_t, drop_t = f"{root}/clean_lines", f"{root}/dropped_lines"

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_keep", row_rules_pass())
        flagged = materialize(flagged)
        write_batch(flagged.where("_keep").drop("_keep"), clean_t, batch_id)
        write_batch(flagged.where(~F.col("_keep")).drop("_keep"), drop_t, batch_id)

    run_to_completion(stream, process, f"{root}/_checkpoint")
    return clean_t, drop_t


def stream_clean_lines_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-clean", data_dir)
    clean_t, _ = stream_clean_lines(landed_stream(spark, data_dir), root)
    return read_batches(spark, clean_t, LANDED_LINE_SCHEMA).select(*LANDED_COLUMNS)


# --- daily sales -------------------------------------------------------------

_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("sales_date", T.DateType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def daily_totals(partials: DataFrame) -> DataFrame:
    """Merge partial (date, invoice) totals into one row per date."""
    per_invoice = partials.groupBy("sales_date", "InvoiceNo").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    return per_invoice.groupBy("sales_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count("InvoiceNo").cast("bigint").alias("invoices"),
    )


def stream_daily(stream: DataFrame, root: str) -> str:
    partial_t, totals_t = f"{root}/daily_partials", f"{root}/daily_totals"
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(row_rules_pass() & F.col("InvoiceDate").isNotNull())
        partial = kept.groupBy(F.to_date("InvoiceDate").alias("sales_date"), "InvoiceNo").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        )
        write_batch(partial, partial_t, batch_id)
        # Refresh the totals of the dates this batch touched, from all partials so far.
        touched = spark.read.parquet(f"{partial_t}/batch_id={batch_id}").select("sales_date").distinct()
        all_partials = read_batches(spark, partial_t, _PARTIAL_SCHEMA)
        refreshed = daily_totals(all_partials.join(touched, "sales_date", "left_semi"))
        (
            refreshed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sales_date")
            .parquet(totals_t)
        )

    run_to_completion(stream, process, f"{root}/_checkpoint")
    return partial_t


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-daily", data_dir)
    partial_t = stream_daily(landed_stream(spark, data_dir), root)
    return daily_totals(read_batches(spark, partial_t, _PARTIAL_SCHEMA)).select(
        "sales_date", "lines", "units", "revenue", "invoices"
    )


# --- late lines --------------------------------------------------------------

_LANDING_SCHEMA = T.StructType(
    [T.StructField("ingested_at", T.TimestampNTZType()), T.StructField("newest", T.TimestampNTZType())]
)


def newest_before(landings: DataFrame, buckets: int | None = None) -> DataFrame:
    """(ingested_at, w): the newest invoice time among landings strictly earlier.

    A distributed exclusive prefix maximum: landing times are range-bucketed,
    each bucket's running maximum is a window inside the bucket, and the
    maximum of all earlier buckets (one value per bucket reaches the driver)
    is folded in.
    """
    per_time = landings.groupBy("ingested_at").agg(F.max("newest").alias("m"))
    nb = buckets or shuffle_partitions(landings.sparkSession)
    ranged = materialize(
        per_time.repartitionByRange(nb, "ingested_at").withColumn("_b", F.spark_partition_id())
    )
    tops = sorted(ranged.groupBy("_b").agg(F.max("m").alias("m")).collect(), key=lambda r: r["_b"])
    before: dict[int, object] = {}
    running = None
    for r in tops:
        before[r["_b"]] = running
        running = r["m"] if running is None or (r["m"] is not None and r["m"] > running) else running
    pairs = [x for b, v in before.items() if v is not None for x in (F.lit(b), F.lit(v))]
    prior_bucket = F.element_at(F.create_map(*pairs), F.col("_b")) if pairs else F.lit(None)
    w = Window.partitionBy("_b").orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    local = F.max("m").over(w)
    return ranged.select(
        "ingested_at", F.greatest(prior_bucket.cast("timestamp_ntz"), local).alias("w")
    )


def late_lines(lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Lines whose invoice time is more than 48 hours behind the newest earlier landing."""
    w = newest_before(landings)
    allowed = F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    # what is not late by the newest time of its whole landing day needs no closer look; few lines are left. Days are
    # few enough to be copied to every executor however long the history is, so the other lines are not shuffled
    day = F.to_date("ingested_at").alias("landed_on")
    newest = stored(w.groupBy(day).agg(F.max("w").alias("top")), "newest")
    maybe = lines.withColumn("landed_on", day).join(F.broadcast(newest), "landed_on").where(F.col("InvoiceDate") < F.col("top") - allowed)
    joined = maybe.select(*lines.columns).join(w, "ingested_at", "inner")
    lag = F.timestamp_diff("MICROSECOND", F.col("InvoiceDate"), F.col("w")) / F.lit(3_600_000_000.0)
    late = joined.where(
        F.col("w").isNotNull()
        & (F.col("InvoiceDate") < F.col("w") - allowed)
    )
    return late.select(*LANDED_COLUMNS, lag.alias("lag_hours"))


def _write_seen(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.withColumn("landed_on", F.to_date("ingested_at")).write.mode("overwrite").partitionBy("landed_on").parquet(
        f"{table}/batch_id={batch_id}"
    )


_JUDGED_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("since", T.DateType())])
_LATE_SCHEMA = T.StructType(LANDED_LINE_SCHEMA.fields + [T.StructField("lag_hours", T.DoubleType()), T.StructField("batch", T.LongType())])


def stream_late(stream: DataFrame, root: str) -> None:
    """Judge each micro-batch's lines, and those landed since its earliest landing day, against every landing seen so far.

    Batches may come in any order. When they come in landing order, only the days
    of the new lines are read again.
    """
    seen_t, landing_t, judged_t, late_t = (f"{root}/{t}" for t in ("seen_lines", "landings", "judged", "late_lines"))
    spark = stream.sparkSession
    seen_schema = T.StructType(LANDED_LINE_SCHEMA.fields + [T.StructField("landed_on", T.DateType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch.where(F.col("InvoiceDate").isNotNull()))
        _write_seen(rows, seen_t, batch_id)
        write_batch(rows.groupBy("ingested_at").agg(F.max("InvoiceDate").alias("newest")), landing_t, batch_id)
        since = rows.agg(F.to_date(F.min("ingested_at")).alias("since"))
        write_batch(since.select(F.lit(batch_id).cast("long").alias("batch"), "since"), judged_t, batch_id)
        first = since.first()[0]
        again = read_batches(spark, seen_t, seen_schema).where(F.col("landed_on") >= F.lit(first))
        landings = read_batches(spark, landing_t, _LANDING_SCHEMA)
        write_batch(late_lines(again, landings).withColumn("batch", F.lit(batch_id).cast("long")), late_t, batch_id)

    run_to_completion(stream, process, f"{root}/_checkpoint")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The late lines of a stream, each landing day as it was judged last."""
    judged = read_batches(spark, f"{root}/judged", _JUDGED_SCHEMA)
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    until = judged.select("batch", F.min("since").over(later).alias("until"))  # a row for each micro-batch
    late = read_batches(spark, f"{root}/late_lines", _LATE_SCHEMA).join(until, "batch")
    in_force = F.col("until").isNull() | (F.to_date("ingested_at") < F.col("until"))
    return late.where(in_force).select(*LANDED_COLUMNS, "lag_hours")


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-late", data_dir)
    stream_late(landed_stream(spark, data_dir), root)
    return quarantined(spark, root)


def late_lines_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lateness rule computed in one batch over all landed lines."""
    lines = read_landed_lines(spark, data_dir)
    landings = lines.where(F.col("InvoiceDate").isNotNull()).groupBy("ingested_at").agg(
        F.max("InvoiceDate").alias("newest")
    )
    return late_lines(lines, landings)


# --- new products ------------------------------------------------------------

_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)


def merge_members(partials: DataFrame) -> DataFrame:
    return partials.groupBy("stock_code", "description").agg(
        F.min("first_seen").alias("first_seen"), F.sum("lines").cast("bigint").alias("lines")
    )


def stream_products(stream: DataFrame, root: str) -> str:
    partial_t, members_t = f"{root}/member_partials", f"{root}/products"
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(row_rules_pass() & F.col("StockCode").isNotNull())
        partial = kept.groupBy(
            F.col("StockCode").alias("stock_code"), F.col("Description").alias("description")
        ).agg(F.min("ingested_at").alias("first_seen"), F.count(F.lit(1)).alias("lines"))
        write_batch(partial, partial_t, batch_id)
        merged = materialize(merge_members(read_batches(spark, partial_t, _MEMBER_SCHEMA)))
        merged.write.mode("overwrite").parquet(members_t)

    run_to_completion(stream, process, f"{root}/_checkpoint")
    return partial_t


def stream_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "stream-products", data_dir)
    partial_t = stream_products(landed_stream(spark, data_dir), root)
    return merge_members(read_batches(spark, partial_t, _MEMBER_SCHEMA))
