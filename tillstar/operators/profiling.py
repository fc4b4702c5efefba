"""Profiles of raw lines: missing values, numeric summaries and repeated rows.

Each profile is one aggregate over the input (partial aggregation on every
executor), so it costs one scan; quartiles are exact (see ``quantiles``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.quantiles import column_quantiles
from tillstar.schemas import BUSINESS_COLUMNS
from tillstar.session import shuffle_partitions

#: Rows among which one task looks for copies.
ROWS_A_TASK = 3_000_000


def null_counts(df: DataFrame) -> DataFrame:
    """(position, column_name, nulls) per input column; NaN counts as missing in doubles."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    row_struct = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"c{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return (
        df.agg(*aggs)
        .select(F.explode(F.array(*row_struct)).alias("r"))
        .select("r.position", "r.column_name", "r.nulls")
    )


def _is_time(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.TimestampNTZType, T.TimestampType, T.DateType))


def _value_expr(df: DataFrame, name: str):
    """The column as doubles; times become wall-clock seconds since 1970-01-01."""
    c = F.col(f"`{name}`")
    if _is_time(df, name):
        micros = F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz")
        )
        return micros / F.lit(1_000_000.0)
    return c.cast("double")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each listed column.

    Times are seconds since 1970-01-01 wall-clock and get no deviation.
    Null and NaN values are skipped. One pass computes the moments of every
    column, and one more counts the values that all quartiles are found in.
    """
    spark: SparkSession = df.sparkSession
    values = {name: _is_time(df, name) for name in columns}
    aggs = []
    projected = df.select(*[_value_expr(df, name).alias(f"v{i}") for i, name in enumerate(columns)])
    for i, name in enumerate(columns):
        x = F.when(~F.isnan(f"v{i}"), F.col(f"v{i}"))
        aggs += [
            F.count(x).alias(f"count{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    s = projected.agg(*aggs).first()
    quartiles = column_quantiles(projected, projected.columns, [0.25, 0.5, 0.75])
    rows = []
    for i, name in enumerate(columns):
        count = int(s[f"count{i}"])
        _, qv = quartiles[i]
        std = None if (values[name] or count < 2) else s[f"std{i}"]
        rows.append(
            (
                name,
                count,
                s[f"mean{i}"] if count else None,
                float(std) if std is not None else None,
                s[f"min{i}"] if count else None,
                qv[0],
                qv[1],
                qv[2],
                s[f"max{i}"] if count else None,
            )
        )
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def duplicate_count(df: DataFrame, columns: Sequence[str] = BUSINESS_COLUMNS) -> DataFrame:
    """Rows repeating an earlier row in all listed columns (null = null, NaN = NaN).

    Grouping is a distributed aggregate with map-side combine, so even a
    group of copies holding a third of all rows costs one counter per task.
    Rows are compared by 128 hash bits, and dealt out evenly first, so a task holds
    few groups however long the files are.
    """
    values = [F.col(f"`{c}`") for c in columns]
    # a hash passes over nulls, so where they are is hashed too
    absent = [v.isNull() for v in values]
    hashes = df.select(
        F.xxhash64(*values, *absent).alias("a"), F.xxhash64(F.lit(1), *absent, *reversed(values)).alias("b"),
        F.spark_partition_id().alias("origin"),  # copies from different files go to different tasks
    )
    tasks = max(shuffle_partitions(df.sparkSession), df.count() // ROWS_A_TASK + 1)
    groups = hashes.repartition(tasks, "a", "origin").groupBy("a", "b").count()
    return groups.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(F.col("count") > 1).cast("bigint").alias("duplicate_groups"),
    )
