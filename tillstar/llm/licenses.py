"""License scans that still find texts which were re-wrapped, shortened or edited.

All license wording goes into one generalised suffix automaton over words. A
file is read once, word by word; at each word the automaton knows the longest
run of words up to there that stands anywhere in the wording, and where. Runs
that follow one another in the same license text, with little in between, are
chained, and a chain that covers most of the text is a find. A short name is
found where it stands whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import license_texts
from tillstar.llm.common import text_batches, word_lists

#: Words that a run must have to count for a license text.
LEAST_RUN = 4
#: Foreign words allowed between two runs of a chain, such as a holder's name.
WIDEST_GAP = 20
#: Share of a license text that a chain must cover.
COVERED = 0.8

_FOUND = "doc_id long, n_words long, names array<struct<name:string,label:string,places:long,first_word:long,last_word:long>>, spans array<struct<label:string,first_word:long,last_word:long,share:double>>, score double"


def words_of(text: str) -> list[bytes]:
    return list(chain.from_iterable(word_lists(text.encode())))


class WordAutomaton:
    """Generalised suffix automaton over several word lists.

    ``places[state]`` has (number of the list, place of the last word, words) for
    every place where the end of the state's words stands in a list, with how many
    words agree. Agreements of fewer words than ``least`` are left out, unless
    they are a whole list.
    """

    def __init__(self, lists: list[list[bytes]], least: int):
        self.lists, self.least = lists, [min(least, len(words)) for words in lists]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set[tuple[int, int]]] = {}
        for number, words in enumerate(lists):
            state = 0
            for place, word in enumerate(words):
                state = self._append(state, word)
                ends.setdefault(state, set()).add((number, place))
        shortest_first = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(shortest_first):
            ends.setdefault(self.link[state], set()).update(ends[state])
        agree: list[dict[tuple[int, int], int]] = [{} for _ in self.next]
        for state in shortest_first:
            own = {end: self.length[state] for end in ends[state] if self.length[state] >= self.least[end[0]]}
            agree[state] = agree[self.link[state]] | own
        self.places = [[(*end, words) for end, words in found.items()] for found in agree]

    def _new(self, length: int, onward: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(onward)
        self.link.append(link)
        return len(self.next) - 1

    def _append(self, last: int, word: bytes) -> int:
        """The state of the list read so far and one more word."""
        if word in self.next[last]:
            return self._exact(last, word)
        state, at = self._new(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._exact(at, word)
        return state

    def _exact(self, at: int, word: bytes) -> int:
        """The state after ``word`` whose longest words are those of ``at`` and ``word``; split off if need be."""
        onto = self.next[at][word]
        if self.length[onto] == self.length[at] + 1:
            return onto
        split = self._new(self.length[at] + 1, dict(self.next[onto]), self.link[onto])
        self.link[onto] = split
        while at >= 0 and self.next[at].get(word) == onto:
            self.next[at][word] = split
            at = self.link[at]
        return split

    def runs(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(list, place in it, place in ``words``, length) of every run of words that a list shares and that goes no further."""
        onward, link, length, lists = self.next, self.link, self.length, self.lists
        state = matched = i = 0
        held: list[tuple[int, int, int]] = []
        for i, word in enumerate(words):
            if held:
                for number, place, n in held:
                    own = lists[number]
                    if place + 1 == len(own) or own[place + 1] != word:
                        yield number, place, i - 1, n
                held = []
            while state and word not in onward[state]:
                state = link[state]
                matched = length[state]
            if word in onward[state]:
                state = onward[state][word]
                matched += 1
                if self.places[state]:
                    least = self.least
                    held = [(t, place, min(n, matched)) for t, place, n in self.places[state] if matched >= least[t]]
        for number, place, n in held:
            yield number, place, i, n


def chains(runs: list[tuple[int, int, int]], gap: int = WIDEST_GAP) -> Iterator[tuple[int, int, int]]:
    """(covered words, first word, last word) of the best chain from each start, for one license text.

    ``runs`` has (place in the license text, place in the file, length) by place in the file.
    """
    ended: list[tuple[int, int, int, int]] = []
    best: dict[int, tuple[int, int]] = {}
    for place, at, n in runs:
        covered, first = n, at - n + 1
        for other, end, have, start in reversed(ended):
            if at - n - end > gap:
                break
            new = min(n, at - end, place - other)
            if new > 0 and have + new > covered:
                covered, first = have + new, start
        ended.append((place, at, covered, first))
        best[first] = max(best.get(first, (0, 0)), (covered, at))
    for first, (covered, last) in best.items():
        yield covered, first, last


class LicenseScanner:
    """Finds ``names`` and ``texts`` (wording to label) in the words of a file."""

    def __init__(self, names: dict[str, str], texts: dict[str, str]):
        self.names, self.labels = list(names.items()), list(texts)
        self.automaton = WordAutomaton([*map(words_of, names), *map(words_of, texts.values())], LEAST_RUN)

    def scan(self, words: Iterable[bytes]) -> tuple[list[dict], list[dict], float]:
        """Names and spans found, and the largest share of a wording that was met."""
        lists, n_names = self.automaton.lists, len(self.names)
        places: dict[int, list[int]] = {}
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for number, place, at, n in self.automaton.runs(words):
            if number >= n_names:
                runs.setdefault(number, []).append((place, at, n))
            elif n == len(lists[number]):
                own = places.setdefault(number, [0, at - n + 1, 0])
                own[0] += 1
                own[2] = at - n + 1
        score, wide = float(bool(places)), []
        for number, own in runs.items():
            for covered, first, last in chains(own):
                share = covered / len(lists[number])
                score = max(score, share)
                if share >= COVERED:
                    wide.append((-covered, -share, first, last, self.labels[number - n_names]))
        named = [
            dict(zip(("name", "label", "places", "first_word", "last_word"), (*self.names[number], *own)))
            for number, own in sorted(places.items())
        ]
        return named, self._apart(wide), score

    @staticmethod
    def _apart(wide: list[tuple]) -> list[dict]:
        """Spans that do not overlap; of those that do, the one that covers more words stays."""
        taken: list[tuple[int, int, str, float]] = []
        for _, share, first, last, label in sorted(wide):
            at = bisect_left(taken, (first,))
            if (at == len(taken) or taken[at][0] > last) and (not at or taken[at - 1][1] < first):
                taken.insert(at, (first, last, label, -share))
        return [dict(zip(("first_word", "last_word", "label", "share"), span)) for span in taken]


def find_licenses(docs: DataFrame, names: dict[str, str], texts: dict[str, str]) -> DataFrame:
    """License wording in each row of ``docs`` (doc_id, text).

    ``names`` are found where they stand whole, ``texts`` where at least
    ``COVERED`` of their words stand in order. Returns the words of the text; for
    each name its label, how often it stands there, and the first words of its
    first and last place; the spans of license texts with the share covered; and
    as ``score`` the largest share of any wording, 1 for a name. Words are counted
    from 0. Null and empty texts have no words and score 0. Other columns of
    ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((names, texts))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(*shared.value)
        for batch, files in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), files):
                n_words = 0

                def words() -> Iterator[bytes]:
                    nonlocal n_words
                    for own in word_lists(text):
                        n_words += len(own)
                        yield from own

                named, spans, score = scanner.scan(words())
                rows.append({"doc_id": doc_id, "n_words": n_words, "names": named, "spans": spans, "score": score})
            yield pa.RecordBatch.from_pylist(rows, schema)

    name = pa.struct({"name": pa.string(), "label": pa.string(), "places": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64()})
    span = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "share": pa.float64()})
    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "names": pa.list_(name), "spans": pa.list_(span), "score": pa.float64()})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _FOUND)


def _labels(*found: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's license names and labels, with the share of the best wording found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_licenses(docs, license_texts.NAMES | license_texts.VARIANTS, license_texts.TEXTS)
    base = F.filter("names", lambda n: n["name"].isin(list(license_texts.NAMES)))
    return found.select(
        "doc_id", "n_words",
        F.aggregate(base, F.lit(0).cast("long"), lambda total, n: total + n["places"]).alias("n_base"),
        F.array_min(F.transform(base, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda n: n["last_word"])).alias("last_word"),
        _labels(base["label"]).alias("base_labels"),
        _labels(F.col("names.label"), F.col("spans.label")).alias("labels"),
        "score", "spans",
    )
