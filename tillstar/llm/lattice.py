"""Near-duplicate vectors by lattice hashing.

A vector's direction is projected at random to eight dimensions and rounded to
the nearest point of the E8 lattice, the densest packing there, in several
tables. Each vector also enters the neighbouring cell it leans towards. Vectors
that share a cell are compared by exact cosine in double precision. Links are
counted where a pair first meets, so no list of pairs is ever written, and a
crowded cell is cut into blocks that are compared two at a time.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import connected_components, in_block_pairs, runs
from tillstar.session import materialize, shuffle_partitions

COSINE = 0.95
#: Lattice cells per unit length.
SCALE = 5.0
#: At this scale, the chances that two vectors share a lattice point in one table: at the threshold, and unrelated ones.
ALIKE, UNRELATED = 0.656, 0.0014
#: Pairs at the threshold may be missed once in so many times.
MISSED = 5000
#: Unrelated vectors that a vector may meet before cells are made finer.
STRANGERS = 1000
#: Vectors of one cell that a task holds on either side of a comparison.
BLOCK = 1024

#: The 240 shortest steps from one lattice point to another.
STEPS = np.array(
    [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [tuple(x / 2 for x in v) for v in itertools.product((-1, 1), repeat=8) if v.count(-1) % 2 == 0]
)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    r = np.rint(x)
    off = x - r
    odd = np.flatnonzero(r.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    r[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return r


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: even-sum whole numbers, or the same shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def tables_for(points: int) -> int:
    """Tables that find almost every pair at the threshold when a cell is ``points`` lattice points together."""
    return math.ceil(math.log(MISSED) / -math.log(1 - ALIKE**points))


def points_for(vectors: int) -> int:
    """Lattice points that make a cell, so that crowds of unrelated vectors do not grow with their number."""
    points = 1
    while tables_for(points) * UNRELATED**points * vectors > STRANGERS:
        points += 1
    return points


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest part first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _mixed(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        key = (key ^ value) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(31))


def cells(vectors: np.ndarray, points: int = 1) -> np.ndarray:
    """Cell keys of each vector, table by table: every choice of its own or the likeliest neighbouring lattice points."""
    size = vectors.shape[1]
    units = directions(vectors)
    rng = np.random.default_rng(size)
    keys = []
    for table in range(tables_for(points)):
        found = []
        for _ in range(points):
            axes = rng.normal(size=(size, 8))
            if size >= 8:
                axes = np.linalg.qr(axes)[0] * np.sqrt(size / 64)
            x = units @ axes * SCALE
            home = nearest_e8(x)
            leaning = home + STEPS[((x - home) @ STEPS.T).argmax(axis=1)]
            found.append([(2 * point).astype(np.int64).astype(np.uint64).T for point in (home, leaning)])
        for chosen in itertools.product(*found):
            key = np.full(len(units), size << 16 | table, np.uint64)
            for column in itertools.chain(*chosen):
                key = _mixed(key, column)
            keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _lists(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(v, float) for v in column.to_pylist()]


def _hash(batches: Iterable[pa.RecordBatch], points: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _lists(batch.column("embedding"))
        keys: list = [None] * len(vectors)
        by_size: dict[int, list[int]] = {}
        for i, v in enumerate(vectors):
            by_size.setdefault(len(v), []).append(i)
        for rows in by_size.values():
            for i, k in zip(rows, cells(np.stack([vectors[i] for i in rows]), points)):
                keys[i] = k
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "cells"]
        )


def _linked(a: dict[str, np.ndarray], b: dict[str, np.ndarray], cell: int, width: int) -> np.ndarray:
    """Which rows of ``a`` and ``b`` are similar enough and meet in this cell first."""
    link = a["unit"] @ b["unit"].T >= COSINE
    if not link.any():
        return link
    i, j = np.nonzero(link)
    x, y = a["cells"][i], b["cells"][j]
    met, undecided = np.zeros(len(i), bool), np.ones(len(i), bool)
    for start in range(0, x.shape[1], width):
        own, other = x[:, start : start + width], y[:, start : start + width]
        here = bool((own[0] == cell).any())
        for k in range(width):
            common = (own[:, k, None] == other).any(axis=1)
            # within this table, the smallest common cell counts
            met |= undecided & common & ((own[:, k] < cell) if here else True)
        if here:
            break
    link[i[met], j[met]] = False
    return link


def _compare(cell: int, low: int, high: int, group: dict[str, np.ndarray], width: int) -> pa.RecordBatch:
    first, second = (np.flatnonzero(group["part"] == p) for p in (low, high))
    a = {k: v[first] for k, v in group.items()}
    b = {k: v[second] for k, v in group.items()} if low != high else a
    link = _linked(a, b, cell, width)
    if low == high:
        np.fill_diagonal(link, False)
    ids, links = [a["id"]], [link @ b["copies"]]
    if low != high:
        ids.append(b["id"])
        links.append(a["copies"] @ link)
    ids, links = np.concatenate(ids), np.concatenate(links)
    # each row takes the smallest id that it reaches over links of this block
    root_a, root_b = a["id"].copy(), b["id"].copy()
    top = np.iinfo(np.int64).max
    while len(first) and len(second):
        new_a = np.minimum(root_a, np.where(link, root_b, top).min(axis=1))
        new_b = np.minimum(root_b, np.where(link, new_a[:, None], top).min(axis=0)) if low != high else new_a
        if (new_a == root_a).all() and (new_b == root_b).all():
            break
        root_a, root_b = new_a, new_b
    roots = np.concatenate([root_a, root_b]) if low != high else root_a
    some = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(roots[some])], ["id", "n_links", "root"]
    )


def _compare_runs(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each (cell, low, high), whose rows follow one another; a table has ``width`` cells a vector."""
    for key, rows in runs(batches, ("cell", "low", "high")):
        vectors = _lists(rows.column("embedding"))
        if len(vectors) < 2 or len({len(v) for v in vectors}) > 1:
            continue
        group = {k: rows.column(k).to_numpy() for k in ("id", "copies", "part")}
        group["cells"] = np.array(rows.column("cells").to_pylist())
        group["unit"] = directions(np.stack(vectors))
        yield _compare(*key, group, width)


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine is at least ``COSINE``, copies
    included. Null and zero vectors, and those with null or non-finite parts,
    have no links. Vectors of different length never link. Rows that share a
    ``vec_id`` or lack one are compared like all others; an id that is missing
    names no group, unless nothing else could.
    """
    points = points_for(vectors.count())
    vectors = vectors.select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("name"), F.count(F.lit(1)).alias("copies"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    hashed = distinct.mapInArrow(lambda rows: _hash(rows, points), f"embedding {kind}, name long, copies long, cells array<long>")
    hashed = materialize(hashed.withColumn("id", F.monotonically_increasing_id()))
    entered = hashed.select(F.explode(F.array_distinct("cells")).alias("cell"), "id")
    rows = in_block_pairs(entered, "cell", BLOCK).join(hashed.drop("name"), "id")
    width = shuffle_partitions(vectors.sparkSession)
    found = materialize(
        rows.repartition(width, "cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high")
        .mapInArrow(lambda rows: _compare_runs(rows, 2**points), "id long, n_links long, root long")
    )
    links = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    groups = connected_components(found, "id", "root")
    placed = (
        hashed.drop("cells").join(links, "id", "left").join(groups, "id", "left")
        .select("embedding", "name", "copies", "n", F.coalesce("component", "id").alias("component"))
    )
    named = placed.groupBy("component").agg(F.min("name").alias("component_id"))
    return (
        vectors.join(placed.join(named, "component"), "embedding", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its links and its near-duplicate group."""
    return near_vector_groups(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
