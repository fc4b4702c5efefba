"""Importance resampling against a computation in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tillstar.llm import resampling


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(f.encode()) % resampling.BUCKETS for f in runs]


def expected(rows, target, percent, longest):
    """(doc_id, n_features, weight, score, rank) of each row, sorted in one list."""
    found = [features(text, longest) for _, text in rows]
    source = Counter(b for _, own in found for b in own)
    wanted = Counter(b for text in target for b in features(text, longest)[1])
    s_all, t_all = source.total() + resampling.BUCKETS, wanted.total() + resampling.BUCKETS
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in source}
    scored = []
    for (doc_id, _), (n_words, own) in zip(rows, found):
        weight = sum(gain[b] for b in own)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((n_words, doc_id, len(own), weight, score))
    able = sorted((s for s in scored if s[0] >= 20), key=lambda s: (-s[4], -1 if s[1] is None else s[1]))
    drawn = len(able) * percent // 100
    return Counter(
        [(*s[1:], k + 1 if k < drawn else None) for k, s in enumerate(able)] + [(*s[1:], None) for s in scored if s[0] < 20]
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: short, empty and missing ones, and one row repeated for a third of all."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "漢字", "A-b_c"]
    own = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(700)]
    return own + [(7000, " ".join(words[:30]))] * 350 + [(7001, None), (7002, ""), (None, " ".join(words[:40]))]


@pytest.mark.parametrize("percent, longest, files", [(10, 1, 7), (100, 1, 40), (35, 3, 2), (0, 1, 3)])
def test_ranks_equal_one_sorted_list(spark, rows, percent, longest, files):
    target = ["w1 w2 w3 W4", None, "w1 w2 é 漢字 " * 5]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, rank int").repartition(files)
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest)
    got = Counter(map(tuple, found.select("doc_id", "n_features", "weight", "score", "rank").collect()))
    assert got == expected(rows, target, percent, longest)


def test_without_documents_or_target(spark, rows):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame(rows, none.schema)
    assert resampling.resample(none, docs).count() == 0
    assert resampling.resample(docs, none).where("rank is not null").count() == sum(features(t, 1)[0] >= 20 for _, t in rows) // 10


def test_runs_of_words_cross_the_slices_of_a_long_text(monkeypatch):
    from tillstar.llm import common

    text = " ".join(f"w{i}" for i in range(500)).encode()
    whole = sorted(b for _, own in resampling.Buckets().of_text(text, 4) for b in own)
    cut = [list(words) for words in common.word_lists(text, 1)]
    monkeypatch.setattr(resampling, "word_lists", lambda _: cut)
    assert len(cut) > 100 and sorted(b for _, own in resampling.Buckets().of_text(text, 4) for b in own) == whole
