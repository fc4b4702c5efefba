"""Helpers shared by the corpus operators: reading texts in batches, hashing, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize, scratch_path

#: Text handled at once inside a task; larger Arrow batches are cut to about this size.
CHUNK_BYTES = 2 << 20
#: How byte-level vocabularies spell bytes: printable ones as themselves, the rest from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def chunks_of(texts: list, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` holding about ``chunk_bytes`` each; a text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= chunk_bytes:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of Arrow batches with their texts as UTF-8 bytes; a null text is empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        for start, end in chunks_of(texts):
            yield batch.slice(start, end - start), texts[start:end]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number ``__row`` for each row, so that every later pass finds the same one."""
    path = scratch_path(docs.sparkSession, "rows")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not words:
        return np.zeros(0, np.uint64)
    array = np.empty(len(words), dtype=object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False)


def runs(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """The rows of each key, from batches in which rows of equal keys follow one another."""

    def numbers(rows: pa.Table) -> np.ndarray:
        return np.stack([rows.column(k).to_numpy() for k in keys], axis=1)

    def cut(rows: pa.Table) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
        found = numbers(rows)
        cuts = [0, *(np.flatnonzero((found[1:] != found[:-1]).any(axis=1)) + 1).tolist(), len(found)]
        for start, end in zip(cuts, cuts[1:]):
            yield tuple(map(int, found[start])), rows.slice(start, end - start)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*held, batch])
        found = numbers(rows)
        open_from = int(np.argmax((found == found[-1]).all(axis=1)))
        if open_from:
            yield from cut(rows.slice(0, open_from))
        held = rows.slice(open_from).to_batches()
    if held:
        yield from cut(pa.Table.from_batches(held))


def in_block_pairs(members: DataFrame, key: str, block: int) -> DataFrame:
    """Rows of (key, id) dealt so that any two ids of a key meet in one of its pairs of blocks.

    A key's ids are split into blocks of about ``block``. Each row is given once
    for every block of its key, under ``low`` and ``high``, with its own block in
    ``part``; so no task holds more than two blocks. Keys of one row are left out.
    """
    crowded = members.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / block).cast("int").alias("__blocks"))
    return (
        members.join(crowded, key)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("__blocks")).cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
        .withColumn("low", F.least("part", "__other"))
        .withColumn("high", F.greatest("part", "__other"))
        .drop("__blocks", "__other")
    )


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """A fingerprint of an edge table that changes whenever an edge does."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id named by an edge; a component is its smallest id.

    Alternates two steps that keep connectivity: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours as well, until
    each node points at the smallest id of its component. Both steps are
    aggregations and equi-joins, so no component meets in one task, and a
    well-connected node's join can be split. Self loops and nulls are ignored.
    """
    e = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    e = materialize(e)
    seen = _fingerprint(e)
    while seen[0]:
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.join(least, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .where(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .distinct()
        )
        e = materialize(small)
        now = _fingerprint(e)
        if now == seen:
            break
        seen = now
    return e.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        e.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


#: For every byte: A-Z as a-z, other letters, digits and non-ASCII bytes as they are, the rest as a blank.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_lists(text: bytes, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, A-Z lower-cased, in lists from about ``size`` bytes each.

    A word is a run of ASCII letters, digits and non-ASCII characters. None is cut.
    """
    text = text.translate(_WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
