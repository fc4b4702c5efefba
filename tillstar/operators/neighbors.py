"""Exact k-nearest-neighbour regression on two decimal features, without a cross join.

The plane is cut into leaves that hold about equally many points each, so a
crowded price range has small leaves and a sparse one large leaves. A test point
first meets the training points of its own leaf. Its k-th nearest there bounds
how far its neighbours can be, and only leaves within that reach are visited
next. Both steps are one exchange each, whatever the data look like.

Distances are first estimated in floating point, with a margin; what is left is
compared in whole numbers, so ties are true ties and go to the lower id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import materialize, shuffle_partitions, stored

#: Leaves for each shuffle partition, and sampled points that a leaf is cut for.
LEAVES_A_PARTITION, SAMPLES_A_LEAF = 16, 32
#: Distances computed at once in a task.
_BLOCK = 1 << 21
_POINT = "u decimal(38,0), v decimal(38,0)"


def _cents(col: str) -> Column:
    return (F.col(col) * F.lit(100)).cast("decimal(38,0)")


class Leaves:
    """A tree of cuts at medians; each leaf of it is a rectangle of the plane."""

    def __init__(self, points: np.ndarray, scale: np.ndarray, size: int = SAMPLES_A_LEAF):
        #: Axis, place and the two nodes behind each cut; a leaf has its number in place of an axis below 0.
        self.cuts: list[tuple[int, float, int, int]] = []
        self.count = 0
        self.scale = scale
        self._grow(points, size)

    def _grow(self, points: np.ndarray, size: int) -> int:
        node = len(self.cuts)
        self.cuts.append((-1 - self.count, 0.0, 0, 0))
        if len(points) > size:
            axis = int(np.argmax(np.ptp(points, axis=0) * self.scale))
            ordered = np.sort(points[:, axis])
            place = ordered[len(ordered) // 2]
            if place == ordered[0]:  # a crowded lowest value stays together
                place = ordered[np.searchsorted(ordered, place, "right") % len(ordered)]
            if place > ordered[0]:
                below = points[:, axis] < place
                low, high = self._grow(points[below], size), self._grow(points[~below], size)
                self.cuts[node] = (axis, float(place), low, high)
                return node
        self.count += 1
        return node

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the point, leaf) for every leaf that a point's reach touches."""
        found, open_nodes = [(np.zeros(0, np.int64), np.zeros(0, np.int32))], [(0, np.arange(len(points)))]
        span = reach[:, None] / self.scale
        low, high = points - span, points + span
        while open_nodes:
            node, own = open_nodes.pop()
            axis, place, below, above = self.cuts[node]
            if not len(own):
                continue
            if axis < 0:
                found.append((own, np.full(len(own), -1 - axis, np.int32)))
            else:
                open_nodes += [(below, own[low[own, axis] < place]), (above, own[high[own, axis] >= place])]
        numbers, leaves = (np.concatenate(part) for part in zip(*found))
        return numbers, leaves


def _floats(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([np.asarray(rows.column(c).cast(pa.float64())) for c in ("u", "v")], axis=1)


def _whole(rows: pa.Table, name: str) -> np.ndarray:
    values = np.empty(rows.num_rows, dtype=object)
    values[:] = [int(x) for x in rows.column(name).to_pylist()]
    return values


def _nearest(train: pa.Table, test: pa.Table, k: int, weights: Sequence[int]) -> Iterator[tuple[list[list[dict]], np.ndarray]]:
    """For blocks of test points, the training rows that may be among their k nearest, and how far away those are at most."""
    t, q = _floats(train), _floats(test)
    scale = np.sqrt(np.array(weights, float))
    # what rounding the coordinates can add to a distance
    slack = 4 * float((np.spacing(np.abs(np.concatenate([t, q])).max(axis=0, initial=1.0)) * scale).sum())
    exact_t, exact_q = ([_whole(rows, c) for c in ("u", "v")] for rows in (train, test))
    ids, labels = train.column("id").to_pylist(), train.column("y").to_pylist()
    step = max(1, _BLOCK // max(1, len(t)))
    for start in range(0, len(q), step):
        block = q[start : start + step]
        near: list[list[dict]] = [[] for _ in block]
        if len(t) < k:
            reach = np.full(len(block), np.inf)
        away = np.zeros((len(block), len(t)))
        for axis in (0, 1):
            away += ((block[:, axis, None] - t[None, :, axis]) * scale[axis]) ** 2
        if len(t) >= k:
            reach = np.sqrt(np.partition(away, k - 1, axis=1)[:, k - 1]) * (1 + 1e-9) + slack
        rows, columns = np.nonzero(away <= reach[:, None] ** 2)
        whole = sum(w * (own[columns] - other[start + rows]) ** 2 for w, own, other in zip(weights, exact_t, exact_q))
        for row, column, distance in zip(rows.tolist(), columns.tolist(), whole):
            near[row].append({"away": distance.to_bytes(64, "big"), "id": ids[column], "y": labels[column]})
        yield near, reach


def _lowest_ids(rows: DataFrame, k: int) -> DataFrame:
    """The rows with the k lowest ids at each point (u, v).

    Ids are dealt into groups; the k-th lowest of the groups' lowest ids bounds the
    wanted ones, so of a crowded point few rows are left to be ranked.
    """
    group = F.pmod(F.hash("id"), F.lit(4 * k))
    lowest = rows.groupBy("u", "v", group.alias("g")).agg(F.min("id").alias("id"))
    bounds = lowest.groupBy("u", "v").agg(F.get(F.sort_array(F.collect_list("id")), F.lit(k - 1)).alias("last"))
    near = rows.join(stored(bounds, "bounds"), ["u", "v"]).where(F.col("last").isNull() | (F.col("id") <= F.col("last")))
    place = F.row_number().over(Window.partitionBy("u", "v").orderBy("id"))
    return near.drop("last").withColumn("place", place).where(F.col("place") <= k).drop("place")


def knn_regress(
    train: DataFrame,
    test: DataFrame,
    x1: str,
    x2: str,
    label: str,
    k: int = 7,
    id_col: str = "sales_id",
    weights: Sequence[int] = (1, 1),
) -> DataFrame:
    """(id, predicted) for every test row: the mean label of its k nearest training rows.

    ``x1`` and ``x2`` are decimal columns with at most two places. The distance is
    Euclidean on their exact values, each squared difference times its positive
    whole weight; ties go to the lower training id. A test row that lacks a feature
    gets null, and a training row that lacks one is nobody's neighbour.
    """

    def point(df: DataFrame, *more: Column) -> DataFrame:
        return df.select(_cents(x1).alias("u"), _cents(x2).alias("v"), *more)

    rows = point(train, F.col(id_col).cast("long").alias("id"), F.col(label).cast("double").alias("y")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    # only the k lowest ids at a point can be chosen
    kept = materialize(_lowest_ids(rows, k))
    n = kept.count()
    if n < k:
        raise ValueError(f"k-nearest neighbours needs at least {k} training rows, got {n}")
    asked = point(test, F.col(id_col))
    points = asked.select("u", "v").na.drop().distinct()

    scale = np.sqrt(np.array(weights, float))
    wanted = LEAVES_A_PARTITION * shuffle_partitions(train.sparkSession) * SAMPLES_A_LEAF
    sample = kept.select(F.col("u").cast("double"), F.col("v").cast("double")).sample(min(1.0, wanted / n), 1).collect()
    leaves = Leaves(np.array(sample, float).reshape(-1, 2), scale)
    shared = train.sparkSession.sparkContext.broadcast(leaves)

    def own_leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, leaf = shared.value.within(_floats(batch), np.zeros(batch.num_rows))
            yield batch.append_column("leaf", pa.array(leaf[np.argsort(at)], pa.int32()))

    near_type = pa.list_(pa.struct({"away": pa.binary(), "id": pa.int64(), "y": pa.float64()}))

    def meet(own: pa.Table, asking: pa.Table) -> pa.Table:
        near, others = [], []
        home = asking.column("leaf")[0].as_py() if asking.num_rows else 0
        for found, reach in _nearest(own, asking, k, weights):
            at, leaf = shared.value.within(_floats(asking.slice(len(near), len(found))), reach)
            visits: list[list[int]] = [[] for _ in found]
            for i, other in zip(at.tolist(), leaf.tolist()):
                if other != home:
                    visits[i].append(other)
            near += found
            others += visits
        return pa.table(
            [asking.column("u"), asking.column("v"), pa.array(near, near_type), pa.array(others, pa.list_(pa.int32()))],
            names=["u", "v", "near", "others"],
        )

    result = f"{_POINT}, near array<struct<away:binary,id:long,y:double>>, others array<int>"
    placed = kept.mapInArrow(own_leaf, f"{_POINT}, id long, y double, leaf int").groupBy("leaf")
    first = materialize(
        placed.cogroup(points.mapInArrow(own_leaf, f"{_POINT}, leaf int").groupBy("leaf")).applyInArrow(meet, result)
    )
    visiting = first.select("u", "v", F.explode("others").alias("leaf"))
    second = placed.cogroup(visiting.groupBy("leaf")).applyInArrow(meet, result)
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
    total = F.aggregate(F.col("nearest.y"), F.lit(0.0), lambda done, y: done + y)
    predicted = (
        first.union(second).groupBy("u", "v").agg(nearest.alias("nearest")).select("u", "v", (total / k).alias("predicted"))
    )
    return asked.join(stored(predicted, "predicted"), ["u", "v"], "left").select(id_col, "predicted")
