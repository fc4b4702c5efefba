"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is its set of distinct five-word shingles. Two permutations give a
whole signature: the first scatters the shingles, the second, shifted by one
place for each coordinate, yields that coordinate's minimum. Documents that
agree on a band of coordinates meet in a bucket. Copies with equal sets are
merged first. Each bucket member is then compared with the bucket's first
document, which joins large groups with as many comparisons as members. Members
that still belong to different groups are then compared with each other, a block
of the bucket at a time, and only links that join groups leave the task. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.common import connected_components, hash_words, numbered, runs, text_batches
from tillstar.session import materialize, shuffle_partitions

WORDS_PER_SHINGLE = 5
#: Links need ``100 * shared >= SIMILARITY * united`` shingles.
SIMILARITY = 75
#: Two documents at the threshold miss all 24 bands of four about once in 10,000 times.
BANDS, ROWS = 24, 4
#: Documents of one bucket that a task holds on either side of a comparison.
BLOCK = 1024

_U64, _U32 = np.uint64, np.uint32
_BASE = _U64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    """
    split = [t.lower().split() for t in texts]
    hashes = hash_words([w for words in split for w in words])
    rolled = np.zeros(len(hashes), _U64)
    with np.errstate(over="ignore"):
        for k in range(WORDS_PER_SHINGLE):
            rolled[: len(hashes) - k] = rolled[: len(hashes) - k] * _BASE + hashes[k:]
        rolled ^= rolled >> _U64(32)
        rolled *= _U64(0xD6E8FEB86659FD93)
        rolled ^= rolled >> _U64(32)
        sets, at = [], 0
        for words in split:
            n = len(words)
            if n >= WORDS_PER_SHINGLE:
                sets.append(np.unique(rolled[at : at + n - WORDS_PER_SHINGLE + 1]))
            elif n:
                whole = _U64(n)
                for h in hashes[at : at + n]:
                    whole = whole * _BASE + h
                sets.append(np.array([whole], _U64))
            else:
                sets.append(np.zeros(0, _U64))
            at += n
    return sets


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = x * _U32(0x85EBCA6B)
    x ^= x >> _U32(13)
    x *= _U32(0xC2B2AE35)
    return x ^ (x >> _U32(16))


def circulant_minhash(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Signatures (one row per non-empty set): minima under one permutation, shifted each time."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    with np.errstate(over="ignore"):
        scattered = _permute((np.concatenate(sets) >> _U64(32)).astype(_U32))
        # the second permutation multiplies, folds and multiplies again; its first step is shared
        first = scattered * _U32(0x9E3779B1)
        out = np.empty((len(sets), coordinates), _U32)
        x, folded = np.empty_like(first), np.empty_like(first)
        for k in range(coordinates):
            np.add(first, _U32(k * 0x9E3779B1 & 0xFFFFFFFF), out=x)
            np.right_shift(x, _U32(15), out=folded)
            np.bitwise_xor(x, folded, out=x)
            np.multiply(x, _U32(0x2C1B3C6D), out=x)
            out[:, k] = np.minimum.reduceat(x, starts)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of ``ROWS`` coordinates."""
    with np.errstate(over="ignore"):
        keys = np.tile(np.arange(BANDS, dtype=_U64) + _U64(1), (len(signatures), 1))
        for row in range(ROWS):
            keys = (keys * _BASE) ^ signatures[:, row::ROWS].astype(_U64)
            keys ^= keys >> _U64(29)
    return keys.view(np.int64)


SIGNED = "id long, doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        sets = shingle_sets(texts)
        some = [s for s in sets if len(s)]
        keys = iter(band_keys(circulant_minhash(some, BANDS * ROWS)).tolist() if some else [])
        with np.errstate(over="ignore"):
            sums = [(s.sum(dtype=_U64), (s * (s >> _U64(7) | _U64(1))).sum(dtype=_U64)) for s in sets]
        digests = np.array(sums, _U64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests[:, 0]),
                pa.array(digests[:, 1]),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
        )


def _list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        sets = [s.view(np.int64) for s in shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"]
        )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    united = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(b, "b").join(a, "a").where(100 * shared >= SIMILARITY * united).select("a", "b")


def _likely(n: Column, m: Column) -> Column:
    """Sets more unequal in size cannot be similar enough."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY


def _with_first(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's smallest id with the others."""
    first = members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("first"))
    others = members.join(first, "bucket").where((F.col("id") != F.col("first.id")) & _likely(F.col("n"), F.col("first.n")))
    return others.select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()


def _joining(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups that a link within a bucket joins, as few as join them all."""
    for (_, low, high), rows in runs(batches, ("bucket", "low", "high")):
        part, component = (rows.column(k).to_numpy() for k in ("part", "component"))
        component = component.copy()
        lists = rows.column("shingles").combine_chunks()
        sizes, starts = np.diff(lists.offsets.to_numpy()), lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        _, shingles = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        marked = np.zeros(len(shingles) + 1, np.int32)
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(part == low):
            if not ((part == high) & (component != component[i])).any():
                continue
            own = shingles[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[shingles], starts)
            marked[own] = 0
            linked = (100 * shared >= SIMILARITY * (sizes + sizes[i] - shared)) & (part == high)
            for other in set(component[linked].tolist()) - {component[i]}:
                found.append((int(component[i]), other))
                component[component == other] = component[i]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _open_members(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups under ``links``, and the members of buckets that hold more than one group."""
    groups = connected_components(links)
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return groups, materialize(placed.join(split.where("low < high").select("bucket"), "bucket"))


def _between_groups(members: DataFrame, block: int) -> DataFrame:
    """Rows of (bucket, id, component) dealt so that any two groups of a bucket meet in its pairs of blocks.

    A group of at least ``block`` rows has blocks to itself, which are never
    compared with each other; smaller groups share blocks. A row is given once for
    every pair that its block, named in ``part``, belongs to.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.withColumn("owner", F.when(F.col("size") >= block, F.col("component")))
    before = Window.partitionBy("bucket").orderBy(F.asc_nulls_first("owner")).rowsBetween(Window.unboundedPreceding, -1)
    owners = (
        sizes.groupBy("bucket", "owner")
        .agg(F.ceil(F.sum("size") / block).alias("blocks"))
        .withColumn("start", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    )
    parts = owners.select("bucket", "owner", F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1)).alias("part"))
    other = parts.select("bucket", F.col("owner").alias("owner_2"), F.col("part").alias("part_2"))
    strangers = ~F.col("owner").eqNullSafe(F.col("owner_2")) | F.col("owner").isNull()
    pairs = (
        parts.join(other, "bucket").where(strangers & (F.col("part") <= F.col("part_2")))
        .select("bucket", F.col("part").alias("low"), F.col("part_2").alias("high"))
        .withColumn("part", F.explode(F.array_distinct(F.array("low", "high"))))
    )
    owned = sizes.join(
        owners.withColumnRenamed("bucket", "in_bucket").withColumnRenamed("owner", "in_owner"),
        (F.col("bucket") == F.col("in_bucket")) & F.col("owner").eqNullSafe(F.col("in_owner")),
    ).select("bucket", "component", "start", "blocks")
    return (
        members.join(owned, ["bucket", "component"])
        .withColumn("part", F.col("start") + F.pmod(F.xxhash64("id"), F.col("blocks")))
        .join(pairs, ["bucket", "part"])
        .select("bucket", "id", "component", "low", "high", "part")
    )


def _grouped(rows: DataFrame) -> DataFrame:
    """(__row, doc_id, n_shingles, component_id, kept) for stored rows (__row, doc_id, text)."""
    docs = rows.select(F.col("__row").alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    # texts without shingles are copies of one another only under one doc_id
    copies_of = F.when(F.col("n_shingles") > 0, F.col("digest_a")).otherwise(F.col("doc_id"))
    signed = materialize(docs.mapInArrow(_sign, SIGNED).withColumn("digest_a", copies_of))
    same = ["digest_a", "digest_b", "n_shingles"]
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    distinct = materialize(
        signed.where("digest_a is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("id"), F.min(order).alias("first"), F.first("bands").alias("bands"))
    )
    bucketed = distinct.select(F.explode("bands").alias("bucket"), "id", F.col("n_shingles").alias("n"))
    shared = bucketed.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(bucketed.join(shared, "bucket"))
    wanted = members.select("id").distinct()
    sets = materialize(docs.join(wanted, "id", "left_semi").mapInArrow(_list_shingles, "id long, shingles array<long>"))
    groups, members = _open_members(members, materialize(_confirmed(_with_first(members), sets)))
    joining = (
        _between_groups(members, BLOCK)
        .join(sets, "id")
        .select("bucket", "low", "high", "part", "component", "shingles")
        .repartition(shuffle_partitions(docs.sparkSession), "bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(_joining, "a long, b long")
    )
    joined = connected_components(joining).select(F.col("id").alias("component"), F.col("component").alias("whole"))

    wholes = materialize(
        distinct.drop("bands")
        .join(groups, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .join(joined, "component", "left")
        .select(*same, "first", F.coalesce("whole", "component").alias("whole"))
    )
    firsts = wholes.groupBy("whole").agg(F.min("first").alias("kept"))
    found = signed.drop("bands").join(wholes.join(firsts, "whole").select(*same, "kept"), same, "left")
    return found.select(
        F.col("id").alias("__row"), "doc_id", "n_shingles",
        F.coalesce("kept.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("kept.id", "id") == F.col("id")).alias("kept"),
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links, and exactly
    one row of each group has ``kept``, also where rows repeat a ``doc_id`` or have
    none. Null, empty and blank texts have no shingles and stand alone, but for
    repetitions under one ``doc_id``.
    """
    return _grouped(numbered(docs.select("doc_id", "text"))).drop("__row")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group; columns unchanged."""
    rows = numbered(docs)
    dropped = _grouped(rows).where(~F.col("kept")).select("__row")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)
