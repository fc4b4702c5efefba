"""Quality rules: a conditional random field labels lines as content or boilerplate.

Each line is described by a few shares (capitals, symbols, repeated words and so
on). A linear-chain conditional random field scores a label by these features
and by the label of the line before; Viterbi decoding finds the best labels of
all lines together. A document is kept if most of its words stand in content
lines, unless it fails the base rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import chunks_of, hash_words

#: About so many labelled documents of either quality are used to fit the field.
TRAINING_DOCUMENTS = 2_000
MIN_WORDS = 50
#: Percentage of words in repeated three-word windows that fails a document.
MOST_REPEATED = 50
CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
BLANKS = b" \t\n\x0b\x0c\r"
CONTINUED = bytes(range(128, 192))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Features of a line.
FEATURES = 9
JUDGED = f"{MEASURES}, content_share double"


def repeated_words(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text's words, which of them stand in a three-word window found twice or more."""
    hashes = hash_words([w for words in texts for w in words])
    out = []
    at = 0
    base = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for words in texts:
            h = hashes[at : at + len(words)]
            at += len(words)
            covered = np.zeros(len(h), bool)
            if len(h) > 3:
                windows = (h[:-2] * base + h[1:-1]) * base + h[2:]
                order = np.argsort(windows)
                same = windows[order[1:]] == windows[order[:-1]]
                again = np.zeros(len(windows), bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                for k in range(3):
                    covered[k : k + len(again)] |= again
            out.append(covered)
    return out


def _count(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def describe(text: bytes, words: list[bytes], repeated: np.ndarray) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
    """A text's measures, its lines' features, and the number of words in each line."""
    seen: set[bytes] = set()
    features, sizes, duplicates, at = [], [], 0, 0
    before = np.concatenate([[0], np.cumsum(repeated)])
    for line in text.split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        again = line in seen
        duplicates += again
        seen.add(line)
        size = len(line)
        features.append(
            (
                1.0,
                _count(line, CAPITALS) / size,
                4 * _count(line, SYMBOLS) / size,
                4 * _count(line, b"!") / size,
                _count(line, DIGITS) / size,
                float(again),
                float(before[at + n] - before[at]) / n,
                float(n < 4),
                max(0.0, size / n - 12) / 12,
            )
        )
        sizes.append(n)
        at += n
    measures = (len(words), len(text.translate(None, BLANKS + CONTINUED)), _count(text, SYMBOLS), duplicates, int(repeated.sum()))
    return measures, np.array(features, float).reshape(-1, FEATURES), np.array(sizes, int)


def described(texts: list[bytes]) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    for start, end in chunks_of(texts):
        words = [t.split() for t in texts[start:end]]
        for text, own, repeated in zip(texts[start:end], words, repeated_words(words)):
            yield describe(text, own, repeated)


class LineField:
    """A linear-chain conditional random field with two labels, 1 for content.

    ``weights`` gives a line's score for content over boilerplate; ``stay`` is
    the reward of keeping the label of the line before.
    """

    def __init__(self, weights: np.ndarray | None = None, stay: float = 0.0):
        self.weights, self.stay = weights, stay

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a text's lines, by Viterbi; without weights all are content."""
        if self.weights is None:
            return np.ones(len(features), int)
        emit = (features @ self.weights).tolist()
        stay, good, bad, steps = self.stay, 0.0, 0.0, []
        for e in emit:
            from_good, from_bad = good >= bad - stay, bad > good - stay
            steps.append((from_good, from_bad))
            good, bad = max(good, bad - stay) + e, max(bad, good - stay)
        labels = np.empty(len(emit), int)
        label = int(good >= bad)
        for i in range(len(emit) - 1, -1, -1):
            labels[i] = label
            label = int(steps[i][0]) if label else int(not steps[i][1])
        return labels

    def fit(self, texts: list[np.ndarray], labels: list[int], rounds: int = 200) -> "LineField":
        """Maximise the likelihood of every line having its text's label.

        Forward and backward sums run over all texts at once, line by line.
        """
        if len(set(labels)) < 2:
            return self
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        texts, y = [texts[i] for i in order], np.array([labels[i] for i in order], float)
        lengths = np.array([len(t) for t in texts])
        # all first lines, then all second lines and so on; texts that go on come first
        alive = [int((lengths > t).sum()) for t in range(lengths[0])]
        starts = np.concatenate([[0], np.cumsum(alive)]).tolist()
        at = [slice(s, e) for s, e in zip(starts, starts[1:])]
        text_of = np.concatenate([np.arange(n) for n in alive])
        line_of = np.repeat(np.arange(len(alive)), alive)
        x = np.concatenate(texts)[np.concatenate([[0], np.cumsum(lengths)])[text_of] + line_of]
        # each text weighs the same, however long, and so do the two classes
        weight = (0.5 / lengths / np.where(y == 1, max(1, (y == 1).sum()), max(1, (y == 0).sum())))[text_of]
        before = np.concatenate([np.arange(starts[t - 1], starts[t - 1] + alive[t]) for t in range(1, len(alive))] or [[]]).astype(int)
        y, later = y[text_of], slice(alive[0], None)
        w, stay = np.zeros(x.shape[1]), 0.0
        momentum, scale = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
        for step in range(1, rounds + 1):

            def carry(odds: np.ndarray) -> np.ndarray:
                """Log-odds of content for the neighbour of a line with these odds."""
                return np.logaddexp(odds, -stay) - np.logaddexp(odds - stay, 0.0)

            emit = x @ w
            ahead, back = np.zeros_like(emit), np.zeros_like(emit)
            for t in range(1, len(alive)):
                last = slice(starts[t - 1], starts[t - 1] + alive[t])
                ahead[at[t]] = carry(ahead[last] + emit[last])
            for t in range(len(alive) - 1, 0, -1):
                back[starts[t - 1] : starts[t - 1] + alive[t]] = carry(back[at[t]] + emit[at[t]])
            content = 1 / (1 + np.exp(-np.clip(ahead + emit + back, -500, 500)))
            left, right = (ahead + emit)[before], (back + emit)[later]
            same = np.logaddexp(left + right, 0.0)
            changed = 1 / (1 + np.exp(np.clip(same - np.logaddexp(left, right) + stay, -500, 500)))
            slope = np.append(x.T @ ((y - content) * weight) - 1e-4 * w, changed @ weight[later] - 1e-2 * stay)
            momentum = 0.9 * momentum + 0.1 * slope
            scale = 0.99 * scale + 0.01 * slope * slope
            move = 0.1 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
            w, stay = w + move[:-1], stay + float(move[-1])
        return LineField(w, stay)


def fit_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a sample of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1."""
    marks = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in marks.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("quality") == label, F.lit(min(1.0, TRAINING_DOCUMENTS / size))).otherwise(share)
    marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t.encode() for t in frame["text"]]
            lines = [f.ravel() for _, f, _ in described(texts)]
            yield pd.DataFrame({"quality": frame["quality"], "lines": lines})

    # the sampled marks are few at any size, so texts stay where they are
    rows = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(marks), "doc_id")
        .select("text", "quality").mapInPandas(read, "quality int, lines array<double>").collect()
    )
    rows = [r for r in rows if r["lines"]]
    return LineField().fit([np.array(r["lines"]).reshape(-1, FEATURES) for r in rows], [r["quality"] for r in rows])


def judge(field: LineField, text: Column) -> Column:
    """Struct of a text's measures and the share of its words in content lines."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(field)

    @F.pandas_udf(JUDGED)
    def measure(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in JUDGED.split(", ")]
        for column in columns:
            rows = []
            for measures, features, sizes in described([(t or "").encode() for t in column]):
                share = float(sizes @ shared.value.decode(features)) / max(1, int(sizes.sum()))
                rows.append((*measures, share))
            yield pd.DataFrame(rows, columns=names)

    return measure(text)


def base_failed(judged: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    n = judged["n_words"]
    return (n < MIN_WORDS) | (100 * judged["n_repeat_words"] > MOST_REPEATED * n)


def is_kept(judged: Column) -> Column:
    return ~base_failed(judged) & (judged["content_share"] >= CONTENT_SHARE)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    field = fit_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = docs.select("doc_id", judge(field, F.col("text")).alias("q"))
    return judged.select("doc_id", "q.*", base_failed(F.col("q")).alias("base_failed"), is_kept(F.col("q")).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` that the quality rules keep; columns unchanged."""
    field = fit_field(docs, labels)
    return docs.withColumn("__judged", judge(field, docs["text"])).where(is_kept(F.col("__judged"))).select(*docs.columns)
