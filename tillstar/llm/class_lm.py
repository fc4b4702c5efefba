"""A class-based n-gram model: exchange clustering, class transitions, word emissions.

A word's probability is the chance of its class after the classes of the two
words before it, times the chance of the word within its class. Frequent words
are clustered one by one by the exchange algorithm, which moves one word at a
time to the class that most raises the likelihood of the training text. All
other words take part in it in groups, by how they end. Then each of them moves
by itself to the class that makes its own occurrences likeliest, for a few
rounds. Words seen once tell how likely a new word is after two classes; a new
word also pays for its spelling, letter by letter.

Texts are read once, into blocks of word numbers with a list of the block's
distinct words. For each word, Spark gathers the pairs of classes it follows, so
the rounds pass over the vocabulary and not over the texts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.common import text_batches
from tillstar.session import scratch_path

CLASSES = 48
#: Words with at least this share of the training text are clustered by themselves: 5,000 at most.
OWN_CLASS_SHARE = 2e-4
#: Groups of all other words, by a hash of their last letters.
ENDINGS = 512
EXCHANGES = 4
#: Rounds in which each word outside the exchange may move.
MOVES = 2
#: How much likelier (natural logarithm) a class must make a word's occurrences for the word to leave its ending's class.
STAY = 3.0
#: Two classes before a word, as one number.
PAIRS = CLASSES * CLASSES
#: Letters told apart in spelling, the most common ones; all others count as one.
LETTERS = 48
#: Text that shares one list of distinct words.
BLOCK_BYTES = 10 << 20
#: Closes every text; no word can be blank.
END = b" "

BLOCKS = "docs array<long>, held_out array<boolean>, lengths array<int>, codes binary, words array<binary>, counts array<int>, learnt long"


def pack_codes(codes: np.ndarray) -> bytes:
    """Word numbers, compressed byte by byte of the integers, as most have empty upper bytes."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_codes(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts as numbers into the block's distinct words, with training counts."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            codes = np.concatenate(coded)
            learnt = np.repeat(~np.array(held), [len(c) for c in coded])
            counts = np.bincount(codes[learnt], minlength=len(numbers))
            row = [ids, held, [len(c) for c in coded], pack_codes(codes), list(numbers), counts.astype(np.int32), int(learnt.sum())]
            kinds = (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])

        def fresh() -> defaultdict:
            new: defaultdict = defaultdict()
            new.default_factory = new.__len__
            return new

        numbers, ids, held, coded, size = fresh(), [], [], [], 0
        for batch, texts in text_batches(batches):
            for doc_id, held_out, text in zip(batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist(), texts):
                words = text.lower().split()
                words.append(END)
                ids.append(doc_id)
                held.append(held_out)
                coded.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                numbers, ids, held, coded, size = fresh(), [], [], [], 0
        if ids:
            yield block()

    return docs.select("doc_id", "held_out", "text").mapInArrow(encode, BLOCKS)


def ending_group(word: bytes) -> int:
    """The group of an infrequent word: a hash of its last three letters and punctuation."""
    return zlib.crc32(word[-4:] if word[-1:] in b".,!?;:" else word[-3:]) % ENDINGS


def exchange_classes(follows: np.ndarray, classes: int, rounds: int = EXCHANGES) -> np.ndarray:
    """Classes of units from how often one follows another, by the exchange algorithm.

    Starts with units dealt out in order of frequency and moves each in turn to
    the class with the highest likelihood, until a round moves none.
    """
    size = len(follows)
    total = follows.sum(axis=0) + follows.sum(axis=1)
    order = np.argsort(-total, kind="stable")
    of = np.empty(size, int)
    of[order] = np.arange(size) % classes
    member = np.eye(classes)[of]
    after, before = follows @ member, follows.T @ member  # unit by class
    pairs = member.T @ after

    def h(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    for _ in range(rounds):
        moved = 0
        for u in order[total[order] > 0]:
            old = of[u]
            a, b, own = after[u].copy(), before[u].copy(), follows[u, u]
            a[old] -= own
            b[old] -= own
            # take the unit out of its class; a and b no longer count it following itself
            pairs[old] -= a
            pairs[:, old] -= b
            pairs[old, old] -= own
            rows, columns = pairs.sum(axis=1), pairs.sum(axis=0)
            gain = (h(pairs + a) - h(pairs)).sum(axis=1) + (h(pairs + b[:, None]) - h(pairs)).sum(axis=0)
            d = np.diag(pairs)
            gain += h(d + a + b + own) - h(d + a) - h(d + b) + h(d)
            gain -= h(rows + a.sum() + own) - h(rows) + h(columns + b.sum() + own) - h(columns)
            new = int(gain.argmax())
            pairs[new] += a
            pairs[:, new] += b
            pairs[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                after[:, old] -= follows[:, u]
                after[:, new] += follows[:, u]
                before[:, old] -= follows[u]
                before[:, new] += follows[u]
        if not moved:
            break
    return of


def _transitions(blocks: DataFrame, units: dict[bytes, int], size: int) -> np.ndarray:
    """How often one unit follows another in the training texts; a text starts after an end."""
    shared = blocks.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size * size, np.int64)
        for batch in batches:
            for held, lengths, codes, words in zip(*(batch.column(c) for c in ("held_out", "lengths", "codes", "words"))):
                unit = units_of(words.as_py(), shared.value)[unpack_codes(codes.as_py(), sum(lengths.as_py()))]
                learnt = np.repeat(~np.array(held.as_py()), lengths.as_py())
                previous = np.concatenate([[shared.value[END]], unit[:-1]])  # the text before ends in an end
                found += np.bincount(previous[learnt] * size + unit[learnt], minlength=size * size)
        rows = found.reshape(size, size)
        some = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(rows[some]), pa.list_(pa.int64()))], ["unit", "follows"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"unit": frame["unit"][:1], "follows": [np.sum(np.stack(frame["follows"]), axis=0)]})

    parts = blocks.select("held_out", "lengths", "codes", "words").mapInArrow(count, "unit long, follows array<long>")
    follows = np.zeros((size, size))
    for row in parts.groupBy("unit").applyInPandas(add, "unit long, follows array<long>").toLocalIterator():
        follows[row["unit"]] = row["follows"]
    return follows


def units_of(words: list[bytes], units: dict[bytes, int]) -> np.ndarray:
    return np.array([units[w] if w in units else ending_group(w) for w in words], np.int64)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df``, written as a table and read again: lists of words take far less room there than in a checkpoint."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def pairs_before(kinds: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """The classes of the two words before each word; texts follow one another and each starts after ends."""
    before = np.concatenate([[end], kinds[:-1]])
    earlier = np.concatenate([[end], before[:-1]])
    earlier[np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(int)] = end
    return earlier * CLASSES + before


def _vocabulary(blocks: DataFrame, units: dict[bytes, int], classes: np.ndarray) -> DataFrame:
    """(word, n, pairs, times): each training word, its count, and how often it follows which two classes."""
    shared = blocks.sparkSession.sparkContext.broadcast((units, classes))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                codes, lengths = unpack_codes(row["codes"], sum(row["lengths"])), np.array(row["lengths"])
                kinds = classes[units_of(row["words"], units)]
                learnt = np.repeat(~np.array(row["held_out"]), lengths)
                seen, counts = pairs_before(kinds[codes], lengths, classes[units[END]])[learnt], np.array(row["counts"])
                seen = seen[np.argsort(codes[learnt], kind="stable")].astype("<u2").tobytes()
                cuts = np.concatenate([[0], np.cumsum(counts) * 2]).tolist()
                known = np.flatnonzero(counts).tolist()
                for start in range(0, len(known), 20_000):
                    some = known[start : start + 20_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["words"][i] for i in some], pa.binary()), pa.array([seen[cuts[i] : cuts[i + 1]] for i in some], pa.binary())],
                        ["word", "seen"],
                    )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up rows of equal words, which follow one another; the last word of a batch may go on in the next."""

        def rows(words: list[bytes], cells: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
            cuts = np.searchsorted(cells, np.arange(len(words) + 1) * PAIRS)
            offsets = pa.array(cuts.astype(np.int32))
            totals = np.diff(np.concatenate([[0], np.cumsum(times)])[cuts])
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in ((cells % PAIRS).astype(np.int16), times)]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(totals), *lists], ["word", "n", "pairs", "times"])

        last, last_cells, last_times = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = last + batch.column("word").to_pylist()
            seen = batch.column("seen").to_pylist()
            starts = np.array([True] + [a != b for a, b in zip(own, own[1:])])
            number = np.cumsum(starts) - 1
            found = np.frombuffer(b"".join(seen), "<u2").astype(np.int64)
            cells = np.repeat(number[len(last) :], [len(v) // 2 for v in seen]) * PAIRS + found
            cells, at = np.unique(np.concatenate([last_cells, cells]), return_inverse=True)
            times = np.bincount(at, np.concatenate([last_times, np.ones(len(found), np.int64)])).astype(np.int64)
            words = [own[i] for i in np.flatnonzero(starts)]
            done = np.searchsorted(cells, (len(words) - 1) * PAIRS)
            yield rows(words[:-1], cells[:done], times[:done])
            last, last_cells, last_times = words[-1:], cells[done:] % PAIRS, times[done:]
        if last:
            yield rows(last, last_cells, last_times)

    seen = blocks.select("held_out", "lengths", "codes", "words", "counts").mapInArrow(gather, "word binary, seen binary")
    merged = seen.repartition("word").sortWithinPartitions("word").mapInArrow(merge, "word binary, n long, pairs array<short>, times array<long>")
    return _stored(merged, "vocabulary")


class Transitions:
    """Chances of a class, and of a new word, after two classes; each leans on the chances after one and after none."""

    def __init__(self, found: np.ndarray) -> None:
        """``found`` counts, for each two classes, the words of each class after them and, last, those seen once."""
        found = found.reshape(CLASSES, CLASSES, CLASSES + 1)
        self.in_class = found[..., :CLASSES].sum(axis=(0, 1))
        follows, once = (self._lean(found[..., part], found[..., :CLASSES].sum(axis=-1)) for part in (slice(0, CLASSES), slice(CLASSES, None)))
        self.log_class = np.log(follows / follows.sum(axis=1, keepdims=True))
        self.new_word = np.clip(once[:, 0], 1e-9, 0.5)

    @staticmethod
    def _lean(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        width = counts.shape[-1]
        chance = (counts.sum(axis=(0, 1)) + 0.5) / (totals.sum() + 0.5 * max(width, 2))
        chance = (counts.sum(axis=0) + 5 * chance) / (totals.sum(axis=0)[:, None] + 5)
        return ((counts + 20 * chance) / (totals[..., None] + 20)).reshape(PAIRS, width)


def likeliest_classes(batch: pa.RecordBatch, units: dict[bytes, int], classes: np.ndarray, now: Transitions | None) -> np.ndarray:
    """The class of each word of the vocabulary: the exchange's, or one that makes its occurrences clearly likelier."""
    words = batch.column("word").to_pylist()
    of = classes[units_of(words, units)]
    if now is None or not words:
        return of
    gain = now.log_class - np.log(np.maximum(now.in_class, 1))
    pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
    starts = np.concatenate([[0], np.cumsum(batch.column("pairs").value_lengths().to_numpy())[:-1]])
    fit = np.concatenate([np.add.reduceat(gain[pairs[a:b]] * times[a:b, None], starts[i:j] - a) for i, j, a, b in _stretches(starts, len(pairs))])
    fit[np.arange(len(of)), of] += STAY
    return np.where([w in units for w in words], of, fit.argmax(axis=1))


def _stretches(starts: np.ndarray, end: int, size: int = 50_000) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of words (i, j) with the range of their entries (a, b), about ``size`` entries each."""
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size)))
        yield i, j, int(starts[i]), int(starts[j]) if j < len(starts) else end
        i = j


def _counted(vocabulary: DataFrame, units: dict[bytes, int], classes: np.ndarray, now: Transitions | None) -> Transitions:
    """Transitions after each word has moved to its likeliest class."""
    shared = vocabulary.sparkSession.sparkContext.broadcast((units, classes, now))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((PAIRS, CLASSES + 1))
        for batch in batches:
            of = likeliest_classes(batch, *shared.value)
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            sizes = batch.column("pairs").value_lengths().to_numpy()
            np.add.at(found, (pairs, np.repeat(of, sizes)), times)
            once = np.repeat(batch.column("n").to_numpy() == 1, sizes)
            np.add.at(found, (pairs[once], CLASSES), 1)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found.ravel()[some].astype(np.int64))], ["cell", "n"])

    sums = vocabulary.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(PAIRS * (CLASSES + 1))
    found[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return Transitions(found)


class Spelling:
    """Chances of a letter after the three before it, learnt from distinct words."""

    def __init__(self, vocabulary: DataFrame) -> None:
        words = vocabulary.where(F.col("word") != F.lit(END)).select("word")
        common = np.argsort(-self._sums(words, lambda own: np.frombuffer(b" ".join(own) + b" ", np.uint8), 256), kind="stable")
        self.letter = np.full(256, LETTERS - 1)
        self.letter[common[: LETTERS - 1]] = np.arange(LETTERS - 1)
        runs, letter = self.runs, self.letter
        counts = self._sums(words, lambda own: runs(own, letter)[0], LETTERS**4).reshape((LETTERS,) * 4)
        chance = np.full(LETTERS, 1 / LETTERS)
        for known in range(4):
            own = counts.sum(axis=tuple(range(3 - known)))
            chance = (own + 5 * chance) / (own.sum(axis=-1, keepdims=True) + 5)
        chance[..., -1] /= 256 - LETTERS + 1  # which of the letters that count as one
        self.log_chance = np.log10(chance).astype(np.float32).ravel()

    @staticmethod
    def _sums(words: DataFrame, cells: Callable[[list[bytes]], np.ndarray], size: int) -> np.ndarray:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(size, np.int64)
            for batch in batches:
                if batch.num_rows:
                    some, times = np.unique(cells(batch.column("word").to_pylist()), return_counts=True)
                    found[some] += times
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["cell", "n"])

        sums = words.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        found = np.zeros(size)
        found[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
        return found

    @staticmethod
    def runs(words: list[bytes], letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each letter with the three before it, as one number, and where each word starts; a blank closes a word."""
        text = letter[np.frombuffer(b"   " + b"   ".join(words) + b" ", np.uint8)]
        four = ((text[:-3] * LETTERS + text[1:-2]) * LETTERS + text[2:-1]) * LETTERS + text[3:]
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.cumsum(sizes) - sizes
        return four[np.repeat(np.arange(len(words)) * 2, sizes) + np.arange(sizes.sum())], starts

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 chance of the letters of each word and of its end."""
        if not words:
            return np.zeros(0)
        four, starts = self.runs(words, self.letter)
        return np.add.reduceat(self.log_chance[four].astype(float), starts)


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of texts under the class model and under word frequencies alone.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; rows with ``held_out`` are
    scored but not learnt from. Words are runs without ASCII white space, with
    A-Z lower-cased, and every text, null and empty ones too, closes with an end.
    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    and base_known and score_known, the parts of both scores that known words give.
    """
    spark = docs.sparkSession
    blocks = _stored(encode_blocks(docs).withColumn("block", F.monotonically_increasing_id()), "blocks")
    n_tokens = int(blocks.agg(F.coalesce(F.sum("learnt"), F.lit(0))).first()[0])
    units = {END: ENDINGS}
    for row in _frequent(blocks, n_tokens).collect():
        units.setdefault(bytes(row["word"]), ENDINGS + len(units))
    classes = exchange_classes(_transitions(blocks, units, ENDINGS + len(units)), CLASSES)
    vocabulary = _vocabulary(blocks, units, classes)
    n_words = vocabulary.count()
    before, now = None, _counted(vocabulary, units, classes, None)
    for _ in range(MOVES):
        before, now = now, _counted(vocabulary, units, classes, now)
    mover = spark.sparkContext.broadcast((units, classes, before))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = pa.array(likeliest_classes(batch, *mover.value).astype(np.int8))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), of], ["word", "n", "class"])

    placed = vocabulary.mapInArrow(place, "word binary, n long, class byte")
    words = blocks.select("block", F.posexplode("words").alias("at", "word"))
    known = (
        words.join(placed, "word").groupBy("block").agg(F.collect_list(F.struct("at", "n", "class")).alias("known"))
        .select("block", F.col("known.at").alias("at"), F.col("known.n").alias("n"), F.col("known.class").alias("class"))
    )
    model = spark.sparkContext.broadcast((units, classes, now, Spelling(vocabulary), n_tokens, n_words))
    names = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, base_known double, score_known double"

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes, now, spelling, n_tokens, n_words = model.value
        log_class, log_new, log_old = now.log_class / np.log(10), np.log10(now.new_word), np.log10(1 - now.new_word)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in ("docs", "held_out", "lengths", "codes", "words")}
                count, of = np.zeros(len(row["words"]), np.int64), np.zeros(len(row["words"]), np.int64)
                if batch.column("at")[i].is_valid:
                    at = batch.column("at")[i].values.to_numpy()
                    count[at], of[at] = (batch.column(c)[i].values.to_numpy() for c in ("n", "class"))
                base = np.log10((count + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
                emitted = np.log10(np.maximum(count, 1) / np.maximum(now.in_class[of], 1))
                new = np.flatnonzero(count == 0)
                emitted[new] = spelling.log10([row["words"][i] for i in new])
                codes, lengths = unpack_codes(row["codes"], sum(row["lengths"])), np.array(row["lengths"])
                pairs = pairs_before(classes[units_of(row["words"], units)][codes], lengths, classes[units[END]])
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(int)
                known, plain = count[codes] > 0, base[codes]
                scored = emitted[codes] + np.where(known, log_class[pairs, of[codes]] + log_old[pairs], log_new[pairs])
                sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), plain, scored, plain * known, scored * known)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["docs"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
                        "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": sums[0],
                        "train_tokens": np.full(len(starts), n_tokens, np.int64), "base_score": sums[1], "score": sums[2],
                        "base_known": sums[3], "score_known": sums[4],
                    }
                )

    return blocks.drop("counts", "learnt").join(known, "block", "left").drop("block").mapInArrow(score, names)


def _frequent(blocks: DataFrame, n_tokens: int) -> DataFrame:
    """Words with at least ``OWN_CLASS_SHARE`` of the training text, by the blocks where they have at least half that share."""
    counts = blocks.select("learnt", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    often = counts.where((F.col("w.counts") > 0) & (F.col("w.counts") >= F.col("learnt") * (OWN_CLASS_SHARE / 2)))
    sums = often.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n"))
    return sums.where(F.col("n") >= n_tokens * OWN_CLASS_SHARE).orderBy("word")


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by a checksum of their id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(10)) == 0


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability, learnt without a held-out tenth of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out")))
