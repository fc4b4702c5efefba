"""Ranks and running totals over a whole table, without putting it into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import materialize, shuffle_partitions


def with_running_total(df: DataFrame, value: str, order: Sequence[Column], buckets: int | None = None) -> DataFrame:
    """Add ``rank`` (1, 2, 3 ...), ``running`` (``value`` summed up to this row) and ``total`` (over all rows).

    ``order`` must tell all rows apart. Rows are cut into ranges of this order;
    each range is summed by itself and starts where the ranges before it end.
    """
    ranges = buckets or shuffle_partitions(df.sparkSession)
    ranged = materialize(df.repartitionByRange(ranges, *order).withColumn("__range", F.spark_partition_id()))
    # one row for each range
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "__range",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rank"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"),
        F.sum("__sum").over(everything).alias("total"),
    )
    own = Window.partitionBy("__range").orderBy(*order)
    return (
        ranged.withColumn("rank", F.row_number().over(own).cast("long"))
        .withColumn("running", F.sum(value).over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .join(F.broadcast(starts), "__range")
        .withColumn("rank", F.col("rank") + F.col("__rank"))
        .withColumn("running", F.col("running") + F.col("__before"))
        .drop("__range", "__rank", "__before")
    )
