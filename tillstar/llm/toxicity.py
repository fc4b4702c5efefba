"""Finding toxic passages by maximum-scoring segments of word log-odds.

Every word gets its log-odds of standing in a toxic rather than a clean text,
shrunk towards none by a Dirichlet prior and by its own uncertainty. A word
also takes the odds of its beginnings where these are surer, so other endings
of a known insult count too. Less a fixed drift, the scores of a clean
text sum downwards, and one linear scan finds every maximal segment that sums
upwards. How large a segment chance alone would give in a text of that length
follows an extreme-value law, whose scale and rate are fitted on long stretches
of clean text; a text's evidence is what its segments hold beyond that, and a
logistic curve turns evidence into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import text_batches
from tillstar.session import materialize

#: About so many labelled texts of each class are used to fit a model.
TRAINING_TEXTS = 20_000
#: What each word costs a segment; passages of ordinary words never pay off.
DRIFT = 2.0
#: Prior counts of every word in either class.
PRIOR = 0.5
#: Lengths of word beginnings that stand in for unseen words.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.7
#: Chance segments that a stretch of clean text should hold for its largest one to follow the law.
IN_STRETCH = 8
LETTERS = re.compile(r"[^\W\d_]+")

FOUND = "score double, passages array<struct<first_word:int,last_word:int,evidence:double>>"


def segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first, last, sum), in one pass over the scores."""
    return _segments(np.flatnonzero(np.asarray(scores) > 0).tolist(), np.concatenate([[0.0], np.cumsum(scores)]).tolist())


def _segments(positive: list[int], total: list[float]) -> list[tuple[int, int, float]]:
    """``total[i]`` is the sum of the first i scores; only positive ones can open a segment.

    ``partners`` are the places in ``found`` that a later segment may still join,
    each starting lower than the next. A segment that starts no lower than a later
    one is never joined again, so every segment is passed over once.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    partners: list[int] = []
    for i in positive:
        first, before, after = i, total[i], total[i + 1]
        while True:
            while partners and found[partners[-1]][2] >= before:
                partners.pop()
            if not partners or found[partners[-1]][3] >= after:
                break
            k = partners.pop()
            first, before = found[k][0], found[k][2]
            del found[k:]
        partners.append(len(found))
        found.append((first, i, before, after))
    return [(a, b, after - before) for a, b, before, after in found]


@dataclass
class ToxicityModel:
    """Scores of telling words and of word beginnings (marked ``*``), with the calibration."""

    weights: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = -20.0

    def weigh(self, word: str) -> float:
        """The surest log-odds of a word and its beginnings, less the drift."""
        keys = [word] + [word[:n] + "*" for n in BEGINNINGS if len(word) >= n]
        return max(self.weights.get(key, 0.0) for key in keys) - DRIFT

    def passages(self, text: str | None, memory: "WordScores") -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the maximal segments of a text."""
        words = LETTERS.findall((text or "").lower())
        scores = np.fromiter(map(memory.__getitem__, words), float, len(words))
        positive = np.flatnonzero(scores > 0)
        if not len(positive):
            return len(words), []
        return len(words), _segments(positive.tolist(), np.concatenate([[0.0], np.cumsum(scores)]).tolist())

    def beyond_chance(self, n_words: int, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """The segments that a clean text of this length would not hold, with their excess."""
        usual = max(0.0, math.log(self.rate * max(n_words, 1)) / self.scale)
        return [(a, b, self.scale * (s - usual)) for a, b, s in found if s > usual]

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(min(700.0, -(self.slope * evidence + self.intercept))))


class WordScores(dict):
    """A worker's memory of the scores of words it has met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = score = self._model.weigh(word)
        return score


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, toxic, clean): how many texts of each class hold the word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch, rows in text_batches(batches):
            for label, text in zip(batch.column("toxic").to_pylist(), rows):
                counts[label].update(set(LETTERS.findall(text.decode().lower())))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {
                "word": pa.array(words, pa.string()),
                "toxic": pa.array([counts[1][w] for w in words], pa.int64()),
                "clean": pa.array([counts[0][w] for w in words], pa.int64()),
            }
        )

    parts = texts.select("text", "toxic").mapInArrow(count, "word string, toxic long, clean long")
    return parts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _sample(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The distinct texts of about ``TRAINING_TEXTS`` marked documents of each class.

    Marks are drawn by a hash of their document id before any text is read; so
    few are left at any size that they travel to the texts.
    """
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, TRAINING_TEXTS / size))).otherwise(share)
    drawn = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000_000)) < share * 1_000_000_000)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
    return texts.groupBy(F.xxhash64("text").alias("fold")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Three quarters of the sampled texts give the word scores, the rest the
    calibration, so that it rests on words as new texts bring them. Copies of a
    text count once. Unlabelled rows, null labels and null texts are left out;
    without labelled texts of both classes every text scores near 0.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = materialize(_sample(docs, marks))
    held = F.pmod("fold", F.lit(4)) == 0
    words = materialize(_word_counts(texts.where(~held)))
    n = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not n["toxic"] or not n["clean"]:
        return ToxicityModel()
    keys = F.array("word", *[F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in BEGINNINGS])
    y, z = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(y / (n["toxic"] + 1 - F.col("toxic"))) - F.log(z / (n["clean"] + 1 - F.col("clean")))
    telling = (
        words.select(F.explode(keys).alias("word"), "toxic", "clean")
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("word", (odds - 1.645 * F.sqrt(1 / y + 1 / z)).alias("odds"))
        .where(F.col("odds") > DRIFT)
    )
    model = ToxicityModel({r["word"]: r["odds"] for r in telling.toLocalIterator()})
    return _calibrate(model, texts.where(held))


def extreme_value_law(clean: Sequence[tuple[int, Sequence[float]]]) -> tuple[float, float]:
    """Scale and rate of the largest chance segment, from clean texts as (words, sums of segments).

    Most clean texts hold no segment, and the law only describes the largest of
    several. So texts are joined to stretches that hold a few each. One more
    unit of spread than was seen keeps the scale finite.
    """
    share = IN_STRETCH / max(1, sum(len(sums) for _, sums in clean))
    enough = share * sum(n for n, _ in clean)
    stretches, words, largest = [], 0, 0.0
    for n, sums in clean:
        words, largest = words + n, max([largest, *sums])
        if words >= enough:
            stretches.append((words, largest))
            words, largest = 0, 0.0
    if not stretches:
        stretches.append((max(1, words), largest))
    n, s = np.array(stretches, float).T
    least = s.min()

    def weights(scale: float) -> np.ndarray:
        return n * np.exp(-scale * (s - least))

    low, high = 1e-3, 1e3
    for _ in range(60):
        scale = math.sqrt(low * high)
        w = weights(scale)
        rising = len(s) / scale - (s - least).sum() + len(s) * (w @ (s - least)) / w.sum() > 1
        low, high = (scale, high) if rising else (low, scale)
    return scale, len(s) / weights(scale).sum() * math.exp(min(700.0, scale * least))


def _calibrate(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law on clean texts and the logistic curve on both classes."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = WordScores(shared.value)
        for frame in frames:
            rows = []
            for fold, text, toxic in zip(frame["fold"], frame["text"], frame["toxic"]):
                n_words, found = shared.value.passages(text, memory)
                rows.append((fold, toxic, n_words, [s for _, _, s in found]))
            yield pd.DataFrame(rows, columns=["fold", "toxic", "n_words", "sums"])

    rows = texts.select("fold", "text", "toxic").mapInPandas(scan, "fold long, toxic int, n_words int, sums array<double>").collect()
    rows.sort(key=lambda r: r["fold"])
    clean = [(max(r["n_words"], 1), r["sums"]) for r in rows if r["toxic"] == 0]
    if clean:
        model.scale, model.rate = extreme_value_law(clean)
    evidence = np.array([sum(s for _, _, s in model.beyond_chance(r["n_words"], [(0, 0, x) for x in r["sums"]])) for r in rows])
    labels = np.array([r["toxic"] for r in rows], float)
    if len(set(labels)) == 2:
        model.slope, model.intercept = _logistic(evidence, labels)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak prior that keeps them finite."""
    width = max(1.0, float(np.median(x[y == 1])))
    a = np.stack([x / width, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -500, 500)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]) / width, float(w[1])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of a text's ``score`` and its toxic ``passages`` as positions of words."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(FOUND)
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        memory = WordScores(model)
        for column in columns:
            rows = []
            for text in column:
                found = model.beyond_chance(*model.passages(text, memory))
                rows.append((model.probability(sum(s for _, _, s in found)), found))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return score(text)


def learnable(docs: DataFrame) -> Column:
    """True for documents whose labels a model may learn from; the rest measure it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) != 1


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt without the held-out third of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(learnable(docs)), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select("doc_id", (~learnable(docs)).alias("held_out"), toxicity(model, F.col("text")).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.passages"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that a model learnt from ``labels`` finds toxic; columns unchanged."""
    model = fit(docs, labels)
    return docs.where(toxicity(model, docs["text"]).getField("score") < THRESHOLD)
