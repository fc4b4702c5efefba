"""Importance resampling: the documents that look most like a target collection.

Words fall into hashed buckets, counted over all documents and over the target.
A bucket's gain is the log ratio of its share in the target to its share in the
documents; a document's weight is the sum of the gains of its words, read from
an array. Gumbel noise added to the weights turns taking the highest scores into
sampling without replacement.

The scores are ranked by a parallel sort with regular sampling. Each task sorts
the run of documents it has scored. Rows at regular places of the runs are the
splitters of segments. Segments, not runs, then meet in a task each, and the
counts of the segments before it turn a row's place into its exact rank. Only
segments that can hold a drawn document are exchanged at all.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.common import text_batches, word_lists
from tillstar.session import materialize, shuffle_partitions

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Segments for each shuffle partition, and rows looked at for each segment to find its ends.
SEGMENTS_A_PARTITION, SAMPLES_A_SEGMENT = 4, 16

_RUN_BITS = 33


class Buckets(dict):
    """Bucket of each feature; remembers the features it has met."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket

    def of_text(self, text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """Numbers of words, with the buckets of all runs of up to ``longest`` words that end in them."""
        before: list[bytes] = []
        for words in word_lists(text):
            found = list(map(self.__getitem__, words))
            own = before + words
            for length in range(2, longest + 1):
                starts = range(max(0, len(before) - length + 1), len(own) - length + 1)
                found += [self[b" ".join(own[i : i + length])] for i in starts]
            before = own[max(0, len(own) - longest + 1) :]
            yield len(words), np.array(found, np.int64)


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(), np.zeros(BUCKETS, np.int64)
        for _, own in text_batches(batches):
            found = [b for text in own for _, b in buckets.of_text(text, longest)]
            if found:
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's share in the target to that in the source, floored."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source, target)], np.int64
    )


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, gain = Buckets(), shared.value
        for batch, texts in text_batches(batches):
            sums = np.zeros((3, len(texts)), np.int64)
            for i, text in enumerate(texts):
                for n_words, found in buckets.of_text(text, longest):
                    sums[:, i] += n_words, len(found), gain[found].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"]
            )

    ids = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(ids, "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def _in_segments(runs: DataFrame, splitters: list[tuple[int, int, int]]) -> DataFrame:
    """``runs`` with the ``segment`` of each row: how many splitters come before it."""
    shared = runs.sparkSession.sparkContext.broadcast(splitters)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = shared.value
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("falling", "order_id", "at")))
            yield batch.append_column("segment", pa.array([bisect_left(ends, key) for key in keys], pa.int32()))

    names = ", ".join(f"{name} {kind}" for name, kind in runs.dtypes)
    return runs.mapInArrow(place, f"{names}, segment int")


def draw_highest(scored: DataFrame, percent: int, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` to ``scored`` (doc_id, n_words, score, ...): 1, 2, 3 and so on for the drawn rows, else null.

    Of the rows with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties to the smaller id.
    Rows equal in both are ranked one by one.
    """
    spark = scored.sparkSession
    keyed = scored.withColumns(
        {
            "eligible": F.col("n_words") >= least_words,
            "falling": -F.col("score"),
            "order_id": F.coalesce("doc_id", F.lit(-(2**63))),
        }
    )
    runs = materialize(
        keyed.sortWithinPartitions(F.desc("eligible"), "falling", "order_id").withColumn("at", F.monotonically_increasing_id())
    )
    eligible = runs.where("eligible")
    n = eligible.count()
    drawn = percent * n // 100
    unranked = runs.select(*scored.columns, F.lit(None).cast("long").alias("rank"))
    if not drawn:
        return unranked
    segments = SEGMENTS_A_PARTITION * shuffle_partitions(spark)
    step = max(1, n // (segments * SAMPLES_A_SEGMENT))
    # every step-th row of each run, from a start of the run's own, so that short runs have their share
    start = F.pmod(F.xxhash64(F.shiftright("at", _RUN_BITS)), F.lit(step))
    place = F.col("at").bitwiseAND(F.lit((1 << _RUN_BITS) - 1))
    samples = sorted(map(tuple, eligible.where(place % step == start).select("falling", "order_id", "at").collect()))
    dealt = _in_segments(eligible, samples[SAMPLES_A_SEGMENT::SAMPLES_A_SEGMENT])
    sizes = dict(dealt.groupBy("segment").count().collect())
    before, total = [], 0
    for segment in range(max(sizes) + 1):
        before.append(total)
        total += sizes.get(segment, 0)
    last = bisect_left(before, drawn) - 1
    order = Window.partitionBy("segment").orderBy("falling", "order_id", "at")
    rank = F.get(F.lit(before).cast("array<bigint>"), F.col("segment")) + F.row_number().over(order)
    ranked = (
        dealt.where(F.col("segment") <= last)
        .withColumn("rank", rank)
        .select(*scored.columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    )
    beyond = dealt.where(F.col("segment") > last).select(*scored.columns, F.lit(None).cast("long").alias("rank"))
    return ranked.union(beyond).union(unranked.where(F.col("n_words") < least_words))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1, least_words: int = LEAST_WORDS
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for each row of ``docs`` (doc_id, text).

    ``target`` (text) is the collection to come close to. Features are all runs of
    1 to ``longest`` words. Null and empty texts have no words, weigh 0 and are never
    drawn; without target texts, rare words gain and common ones lose. The noise
    follows from ``seed`` and ``doc_id``, so reruns agree.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("long")
    return draw_highest(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), percent, least_words)


def target_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's weight and score by likeness to the benchmark texts, and the rank of the tenth drawn."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
