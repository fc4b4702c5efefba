"""Model inputs: the seeded exact-size split, standardisation, one-hot, customer totals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.scalar import line_amount
from tillstar.session import stored

# Hash digits added at each step of the search for the split threshold: 65,536 counts at most.
SPLIT_DIGITS = 4


def split_hash(id_col: str, seed: int) -> Column:
    """MD5 of '<seed>:<id>' as 32 lower-case hex characters."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def test_row_count(n: int, test_size: float) -> int:
    """ceil(test_size * n), computed exactly on the decimal value of test_size."""
    return math.ceil(Fraction(str(test_size)) * n)


def _split_threshold(rows: DataFrame, hashed: Column, test_size: float) -> str | None:
    """The hash prefix up to which exactly the test rows lie, or None without test rows.

    Rows are counted per prefix, and the prefix holding the last test row is looked
    at more closely until it ends there. Only counts reach the driver. Rows repeated
    under one id share a hash and stay together.
    """
    counts = rows.groupBy(F.col("_start").alias("p")).count().orderBy("p").collect()
    t = test_row_count(sum(row["count"] for row in counts), test_size)
    if t <= 0:
        return None
    prefix, below = "", 0
    while True:
        for row in counts:
            if row["p"] is None:  # without an id
                continue
            prefix = row["p"]
            if below + row["count"] >= t:
                break
            below += row["count"]
        if below + row["count"] == t or len(prefix) >= 32:
            return prefix
        near = rows.where((F.col("_start") == prefix[:SPLIT_DIGITS]) & hashed.startswith(prefix))
        counts = near.groupBy(F.substring(hashed, 1, len(prefix) + SPLIT_DIGITS).alias("p")).count().orderBy("p").collect()


def train_test_split(
    df: DataFrame, id_col: str = "sales_id", test_size: float = 0.2, seed: int = 42, store: bool = False
) -> DataFrame:
    """Add ``is_test``: the ceil(test_size*n) rows with the smallest (MD5, id) are test.

    Membership depends only on ids and the seed, never on row order or partitioning.
    ``store`` keeps the rows as a table before they are counted, so that what they are
    derived from is computed once. Whole hashes are only needed near the threshold.
    """
    hashed = split_hash(id_col, seed)
    rows = df.withColumn("_start", F.substring(hashed, 1, SPLIT_DIGITS))
    if store:
        rows = stored(rows, "split")
    last = _split_threshold(rows, hashed, test_size)
    if last is None:
        return rows.withColumn("is_test", F.lit(False)).drop("_start")
    edge = F.lit(last[:SPLIT_DIGITS])
    is_test = (F.col("_start") < edge) | ((F.col("_start") == edge) & (F.substring(hashed, 1, len(last)) <= last))
    return rows.withColumn("is_test", is_test).drop("_start")


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """z = (x - mean) / population sd over all rows; a constant column gives 0."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
    stats = df.agg(*aggs).first()
    out = df
    for c in cols:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.lit(0.0)
        else:
            z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def exact_spread(df: DataFrame, col: str) -> int:
    """The population variance of a decimal column in cents, times the square of the number of rows: a whole number.

    Amounts repeat, so each is worked out once and counts as often as it occurs.
    """
    x = (F.col(col) * 100).cast("decimal(38,0)")
    part = F.lit(10**9).cast("decimal(38,0)")
    times = F.col("times")
    rows = df.groupBy(col).agg(F.count(F.lit(1)).alias("times")).select(x.alias("x"), "times").na.drop().withColumn("low", F.col("x") % part)
    rows = rows.withColumn("high", ((F.col("x") - F.col("low")) / part).cast("decimal(19,0)"))
    low = F.col("low").cast("decimal(10,0)")  # squares of parts fit where those of the whole would not
    n, total, high, mixed, small = rows.agg(
        F.sum("times"),
        *[F.sum(v.cast("decimal(38,0)") * times) for v in (F.col("x"), F.col("high") * F.col("high"), F.col("high") * low, low * low)],
    ).first()
    if not n:
        return 0
    return n * (int(high) * 10**18 + 2 * int(mixed) * 10**9 + int(small)) - int(total) ** 2


def one_hot(df: DataFrame, col: str, drop_first: bool = True) -> DataFrame:
    """One 0/1 column per category of ``col`` except the first in sort order.

    A null gives zeros everywhere, like the dropped first category.
    """
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    cats = [r[0] for r in distinct.orderBy(col).collect()]
    if drop_first:
        cats = cats[1:]
    return df.select(
        "*", *[F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(f"{col}_{v}") for v in cats]
    )


def customer_spend(wide: DataFrame) -> DataFrame:
    """Total spend and line count per customer number (partial sums on every executor)."""
    return wide.groupBy("customer_number").agg(
        F.sum(line_amount("quantity", "unit_price")).cast("decimal(38,2)").alias("total_spend"),
        F.count(F.lit(1)).alias("lines"),
    )


def with_customer_spend(wide: DataFrame) -> DataFrame:
    """Each wide row with its line amount and its customer's total spend.

    The per-customer totals are joined back rather than computed with a window
    over customers, so a customer holding a large share of rows is never one
    task: the totals side is small, and adaptive execution splits a skewed key.
    """
    totals = customer_spend(wide).select(
        "customer_number", F.col("total_spend").alias("customer_total_spend")
    )
    return wide.join(totals, "customer_number", "inner").select(
        "sales_id",
        "customer_number",
        "quantity",
        "unit_price",
        line_amount("quantity", "unit_price").alias("total_spend"),
        "customer_total_spend",
    )
