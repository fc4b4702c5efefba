"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once, cut only where they exceed a sequence, and the
pieces are packed by a grouping genetic algorithm. Pieces are dealt at random
into blocks of a few thousand. Several islands evolve packings of each block:
a child takes whole well-filled sequences from one parent, loses its own
sequences that repeat those documents, and fits the displaced documents back
into the gaps, longest first. Between epochs each island's best packing
migrates to the next island; the best packing of a block wins. An island
stops as soon as it reaches the fewest sequences that the lengths allow.
"""

from __future__ import annotations

import math
import os
import random
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.common import BYTE_LETTERS, text_batches
from tillstar.session import materialize

#: Pieces that one block packs together.
BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Punctuation that may follow a word's letters without changing their ids.
CLOSING = b"!\"#$%&()*+,-./:;=?@[]^_`{}~"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read where the job is started."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer(dict):
    """Ids of whole texts, by looking up each blank-separated word in this mapping.

    For a tokenizer that lower-cases, drops white space and keeps letters apart
    from punctuation, a text's ids are its words' ids in a row. So each distinct
    word is encoded once, when first met, and remembered. Letters before closing
    punctuation are encoded apart from it and go straight to the merges.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._merge = self._tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(CLOSING)
        text = stem.decode()
        if not text.isalpha() or text != text.lower() or not unicodedata.is_normalized("NFC", text):
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        elif stem == word:
            ids = [t.id for t in self._merge(text if text.isascii() else stem.decode("latin-1").translate(BYTE_LETTERS))]
        else:
            self[word] = found = self[stem] + self[word[len(stem) :]]
            return found
        self[word] = found = _as_bytes(ids)
        return found

    def encode(self, text: bytes) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        # a text that may spell out a special token keeps its case, which such tokens heed
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))


#: The tokenizer of this worker process, by the job it belongs to.
_worker: dict[str, WordTokenizer] = {}


def _tokenizer_of(job: str, shared: Broadcast) -> WordTokenizer:
    """One tokenizer per process and job, so that later tasks know the words of earlier ones."""
    if job not in _worker:
        _worker.clear()
        _worker[job] = WordTokenizer(shared.value)
    return _worker[job]


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, separator: int = 0) -> DataFrame:
    """One row per piece: where it starts in its document's ids, its length and their CRC-32.

    A document is its ids and a closing ``separator``; a null or empty text is
    the separator alone. Only documents over ``capacity`` ids are cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    job, end = uuid.uuid4().hex, _as_bytes([separator])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer_of(job, shared)
        for batch, texts in text_batches(batches):
            rows = []
            if len(tokenizer) > REMEMBERED_WORDS:
                tokenizer.clear()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class Packing:
    """Bins of item numbers with the space left in each."""

    def __init__(self, lengths: Sequence[int], capacity: int, bins: list[list[int]] | None = None):
        self.lengths, self.capacity = lengths, capacity
        self.bins = bins or []
        self.left = [capacity - sum(lengths[i] for i in b) for b in self.bins]

    def best_fit(self, items: Iterable[int]) -> "Packing":
        """Put each item where it leaves the least space, opening a bin if none has room."""
        by_left: dict[int, list[int]] = {}
        room = 0  # bit r is set while a bin with r free places exists
        for b, r in enumerate(self.left):
            by_left.setdefault(r, []).append(b)
            room |= 1 << r
        for i in items:
            size = self.lengths[i]
            fits = room >> size
            if fits:
                r = size + (fits & -fits).bit_length() - 1
                b = by_left[r].pop()
                if not by_left[r]:
                    room ^= 1 << r
                self.bins[b].append(i)
                r -= size
            else:
                b, r = len(self.bins), self.capacity - size
                self.bins.append([i])
                self.left.append(r)
            self.left[b] = r
            by_left.setdefault(r, []).append(b)
            room |= 1 << r
        return self

    def fitness(self) -> tuple[int, float]:
        """Fewer bins first, then more unevenly filled ones, which leave usable gaps."""
        return -len(self.bins), sum((self.capacity - r) ** 2 for r in self.left)


def cross(taker: Packing, giver: Packing, rng: random.Random) -> Packing:
    """A child of ``taker`` that holds whole well-filled bins of ``giver``."""
    full = sorted(range(len(giver.bins)), key=giver.left.__getitem__)
    injected = [giver.bins[b] for b in full[: max(1, len(full) * 3 // 4)] if rng.random() < 0.5]
    taken = bytearray(len(taker.lengths))
    for b in injected:
        for i in b:
            taken[i] = 1
    kept, displaced = [], []
    for b in taker.bins:
        if any(taken[i] for i in b):
            displaced += [i for i in b if not taken[i]]
        else:
            kept.append(b)
    child = Packing(taker.lengths, taker.capacity, [list(b) for b in injected + kept])
    return child.best_fit(sorted(displaced, key=taker.lengths.__getitem__, reverse=True))


def evolve(lengths: Sequence[int], capacity: int, elites: list[list[int]], seed: int) -> list[int]:
    """The bin of each item in the best packing found from ``elites`` and fresh starts."""
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    population = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for i, b in enumerate(elite):
            bins.setdefault(b, []).append(i)
        population.append(Packing(lengths, capacity, list(bins.values())))
    if not population:
        population.append(Packing(lengths, capacity).best_fit(sorted(range(len(lengths)), key=lambda i: -lengths[i])))
    best = max(population, key=Packing.fitness)
    if len(best.bins) > fewest:
        while len(population) < POPULATION:
            noisy = [-n * rng.uniform(0.8, 1.0) for n in lengths]
            population.append(Packing(lengths, capacity).best_fit(sorted(range(len(lengths)), key=noisy.__getitem__)))
        for _ in range(GENERATIONS):
            taker, giver = rng.sample(population, 2)
            worst = min(range(len(population)), key=lambda k: population[k].fitness())
            population[worst] = cross(taker, giver, rng)
            if len(population[worst].bins) == fewest:
                break
        best = max(population, key=Packing.fitness)
    out = [0] * len(lengths)
    for b, items in enumerate(best.bins):
        for i in items:
            out[i] = b
    return out


def _evolve_islands(islands: DataFrame, capacity: int, epoch: int) -> DataFrame:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for block, island, lengths, elites in frame.itertuples(index=False):
                lengths = [int(n) for n in lengths]
                bins = evolve(lengths, capacity, [list(e) for e in elites], hash((epoch, int(block), int(island))))
                out.append((block, island, lengths, bins, max(bins) + 1))
            yield pd.DataFrame(out, columns=["block", "island", "lengths", "bins", "n_bins"])

    found = islands.select("block", "island", "lengths", "elites").mapInPandas(
        run, "block long, island int, lengths array<int>, bins array<int>, n_bins int"
    )
    return materialize(found)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every input row is placed exactly once, repeated rows included; within a
    sequence offsets run from 0 without gaps. An empty table gives an empty one.
    """
    columns = pieces.columns
    rows = materialize(pieces.withColumn("__row", F.monotonically_increasing_id()))
    full = rows.where(F.col("length") == capacity).select(
        *columns, (-1 - F.col("__row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    part = rows.where(F.col("length") < capacity)
    n_blocks = max(1, math.ceil(part.count() / BLOCK_PIECES))
    item = F.struct(F.col("length").alias("__size"), "__row", *columns)
    blocks = materialize(
        part.groupBy(F.pmod(F.xxhash64("__row"), F.lit(n_blocks)).alias("block")).agg(
            F.sort_array(F.collect_list(item), asc=False).alias("items")
        )
    )
    width = blocks.sparkSession.sparkContext.defaultParallelism
    islands = (
        blocks.select("block", F.col("items.__size").cast("array<int>").alias("lengths"))
        .withColumn("island", F.explode(F.array(*[F.lit(k) for k in range(ISLANDS)])))
        .withColumn("elites", F.array().cast("array<array<int>>"))
    )
    for epoch in range(EPOCHS):
        found = _evolve_islands(islands.repartition(max(width, ISLANDS * n_blocks // 8), "block", "island"), capacity, epoch)
        guests = found.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bins").alias("guest"))
        islands = found.join(guests, ["block", "island"]).select(
            "block", "island", "lengths", F.array("bins", "guest").alias("elites")
        )
    best = found.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    placed = (
        blocks.join(best, "block")
        .select("block", F.explode(F.arrays_zip("items", "bins")).alias("p"))
        .select("block", F.col("p.bins").alias("__bin"), "p.items.*")
    )
    return placed.transform(_with_offsets, columns).unionByName(full)


def _with_offsets(placed: DataFrame, columns: list[str]) -> DataFrame:
    before = Window.partitionBy("block", "__bin").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        *columns,
        (F.shiftleft("block", 32) + F.col("__bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack every document into sequences.

    Returns one row per piece with its document's position, its ids' CRC-32,
    and the sequence and offset it is placed at. Null and empty texts are a
    single separator; repeated rows are packed as often as they occur; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return pack(tokenize_pieces(docs, read_tokenizer(tokenizer_path), capacity), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus packed into 2048-token sequences with the word-level BPE vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
