"""Exact and approximate quantiles that never hold all rows in one task.

The exact quantile at q over n values is linear interpolation at position
h = q*(n-1) of the ascending values (0-based), the rule pandas uses.

One pass counts the distinct values of all columns, so a hot value is one row
from then on. The values at the wanted positions are then searched for in these
counts: a column's span is split into ranges, the values in each are counted,
and the range that holds the position is split again, until it holds a single
value. All columns and positions share each step, and only the ranges' counts
reach the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize

#: Ranges that a span is split into at each step.
RANGES = 4096


def _value_counts(df: DataFrame, cols: Sequence[str], times: Column) -> DataFrame:
    """(c, v, n): how often each value v occurs in the column numbered c; infinite ones count as the largest double."""
    ends = F.lit(-sys.float_info.max), F.lit(sys.float_info.max)
    values = [
        F.struct(F.lit(i).alias("c"), F.col(f"`{name}`").cast("double").alias("v")) for i, name in enumerate(cols)
    ]
    return (
        df.select(times.cast("long").alias("times"), F.inline(F.array(*values)))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("c", F.greatest(F.least("v", ends[1]), ends[0]).alias("v"))
        .agg(F.sum("times").alias("n"))
    )


def _split(counts: DataFrame, spans: Sequence[tuple[int, float, float]]) -> list[list[tuple[int, float, float]]]:
    """For each span (column, lowest, highest value), its ranges in order: (values, lowest, highest)."""
    place = None
    for number, (column, low, high) in enumerate(spans):
        half = 0.5 if math.isinf(high - low) else 1.0  # so that the width stays finite
        share = (F.col("v") * half - low * half) / (high * half - low * half)
        cell = F.least(F.floor(share * RANGES), F.lit(RANGES - 1)) + number * RANGES
        inside = (F.col("c") == column) & (F.col("v") >= low) & (F.col("v") <= high)
        place = F.when(inside, cell) if place is None else place.when(inside, cell)
    cells = counts.groupBy(place.alias("cell")).agg(F.sum("n"), F.min("v"), F.max("v")).where("cell is not null")
    ranges: list[list[tuple[int, float, float]]] = [[] for _ in spans]
    for cell, *own in sorted(cells.collect()):
        ranges[cell // RANGES].append(tuple(own))
    return ranges


def column_quantiles(
    df: DataFrame, cols: Sequence[str], qs: Sequence[float], times: Column | None = None
) -> list[tuple[int, list[float | None]]]:
    """For each column, how many values it has and their exact quantiles; null and NaN are no values.

    A row counts as often as ``times`` says, or once.
    """
    counts = materialize(_value_counts(df, cols, F.lit(1) if times is None else times))
    totals = {r[0]: r[1:] for r in counts.groupBy("c").agg(F.sum("n"), F.min("v"), F.max("v")).collect()}
    value: dict[tuple[int, int], float] = {}
    open_spans: dict[tuple[int, float, float], list[tuple[int, int]]] = {}

    def narrow(column: int, low: float, high: float, below: int, rank: int) -> None:
        if low == high:
            value[column, rank] = low
        else:
            open_spans.setdefault((column, low, high), []).append((rank, below))

    for column, (n, low, high) in totals.items():
        for rank in {min(n - 1, math.floor(q * (n - 1)) + step) for q in qs for step in (0, 1)}:
            narrow(column, low, high, 0, rank)
    while open_spans:
        spans, open_spans = open_spans, {}
        for (span, wanted), ranges in zip(spans.items(), _split(counts, list(spans))):
            for rank, below in wanted:
                for n, low, high in ranges:
                    if below + n > rank:
                        break
                    below += n
                narrow(span[0], low, high, below, rank)

    def at(column: int, q: float) -> float | None:
        if column not in totals:
            return None
        h = q * (totals[column][0] - 1)
        low = value[column, math.floor(h)]
        share = h - math.floor(h)
        return low + share * (value[column, math.floor(h) + 1] - low) if share else low

    return [(totals[i][0] if i in totals else 0, [at(i, q) for q in qs]) for i in range(len(cols))]


def exact_quantiles_of(df: DataFrame, col: str, qs: Sequence[float]) -> tuple[int, list[float | None]]:
    """(n, values) of exact, linearly interpolated quantiles of one column."""
    return column_quantiles(df, [col], qs)[0]


def exact_quantile(df: DataFrame, col: str, q: float) -> tuple[int, float | None]:
    """(n, value) of the exact, linearly interpolated q-quantile of a column."""
    n, values = exact_quantiles_of(df, col, [q])
    return n, values[0]


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], q: float, times: Column | None = None
) -> tuple[int, dict[str, float | None]]:
    """Exact q-quantile of several columns without missing values, and the number of rows."""
    found = column_quantiles(df, cols, [q], times)
    return found[0][0], {name: values[0] for name, (_, values) in zip(cols, found)}


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], q: float, relative_error: float = 0.0005
) -> tuple[int, dict[str, float | None]]:
    """Opt-in approximate quantiles: values present in the column whose rank is
    within ``relative_error * n`` of the exact position, from one sketch pass."""
    accuracy = int(math.ceil(1.0 / relative_error))
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.percentile_approx(F.col(c).cast("double"), F.lit(q), F.lit(accuracy)).alias(c)
        for c in cols
    ]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    return n, {c: (None if n == 0 or row[c] is None else float(row[c])) for c in cols}
