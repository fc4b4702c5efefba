"""Dense, repeatable surrogate keys without a single-task window.

A global ``row_number()`` runs in one task. Instead rows are range-partitioned
on the ordering (Spark samples the boundaries), sorted inside each bucket and
given their position in it; the frame is then checkpointed so the positions
are fixed, the bucket sizes are counted (one small row per bucket reaches the
driver), and each key is ``offset(bucket) + position + 1``.

Identical rows cannot be split by a range partitioner, so a copy tie-breaker
(the input row's generated id) is appended to the ordering. Copies are
interchangeable, so which copy gets which number does not change the result,
and a hot group of copies is spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize, shuffle_partitions

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    cols = []
    for o in order:
        cols.append(F.col(o).asc_nulls_first() if isinstance(o, str) else o)
    return cols


def add_dense_key(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the given order.

    ``order`` names columns (ascending, nulls first) or gives sort columns.
    Rows that are equal in every ordering column receive consecutive numbers
    in an unspecified order; callers order by a unique grain or by all columns.
    """
    spark = df.sparkSession
    nb = buckets or shuffle_partitions(spark)
    order_cols = _order_columns(order)
    tie = "__copy_tie"
    pos = "__bucket_pos"
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(nb, *order_cols, F.col(tie))
        .sortWithinPartitions(*order_cols, F.col(tie))
        .withColumn(pos, F.monotonically_increasing_id())
        .drop(tie)
    )
    ranged = materialize(ranged)
    bucket = F.shiftright(F.col(pos), _POSITION_BITS)
    sizes = ranged.groupBy(bucket.alias("b")).count().collect()
    offsets: dict[int, int] = {}
    running = start
    for row in sorted(sizes, key=lambda r: r["b"]):
        offsets[int(row["b"])] = running
        running += int(row["count"])
    if not offsets:
        return ranged.drop(pos).withColumn(name, F.lit(None).cast("bigint"))
    # an array indexed by bucket costs each row the same however many buckets there are
    offset_of = F.lit([offsets.get(b, 0) for b in range(max(offsets) + 1)]).cast("array<bigint>")
    key = F.get(offset_of, bucket.cast("int")) + (F.col(pos).bitwiseAND(F.lit(_POSITION_MASK)))
    return ranged.withColumn(name, key.cast("bigint")).drop(pos)
