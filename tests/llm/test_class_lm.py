"""The class language model: counts against plain Python, chances that add up, classes learnt for rare words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import class_lm as lm


@pytest.fixture(scope="module")
def learnt(spark):
    """Texts over many blocks, a third held out, and what the model gathers from them."""
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(rng.randrange(60))), i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(20)
    blocks = lm._stored(lm.encode_blocks(docs).withColumn("block", F.monotonically_increasing_id()), "test")
    units = {lm.END: lm.ENDINGS, b"w1": lm.ENDINGS + 1}
    classes = np.arange(lm.ENDINGS + 2) % lm.CLASSES
    return rows, units, classes, lm._vocabulary(blocks, units, classes)


def test_words_meet_with_all_they_follow(learnt):
    rows, units, classes, vocabulary = learnt
    want = Counter()
    for _, text, held_out in rows:
        words = [lm.END, lm.END, *text.encode().split(), lm.END]
        kinds = [int(k) for k in classes[lm.units_of(words, units)]]
        if not held_out:
            want.update((words[i], kinds[i - 2] * lm.CLASSES + kinds[i - 1]) for i in range(2, len(words)))
    found = vocabulary.collect()
    assert len({bytes(r["word"]) for r in found}) == len(found)
    assert {(bytes(r["word"]), p): n for r in found for p, n in zip(r["pairs"], r["times"])} == want
    assert all(r["n"] == sum(r["times"]) for r in found)


def test_chances_of_all_words_add_up_to_one(learnt):
    _, units, classes, vocabulary = learnt
    before = lm._counted(vocabulary, units, classes, None)
    now = lm._counted(vocabulary, units, classes, before)
    table = vocabulary.toArrow().combine_chunks().to_batches()[0]
    of = lm.likeliest_classes(table, units, classes, before)
    within = np.bincount(of, table.column("n").to_numpy(), lm.CLASSES)
    assert (within == now.in_class).all()
    assert np.exp(now.log_class).sum(axis=1) == pytest.approx(np.ones(lm.PAIRS))
    assert (now.new_word > 0).all() and (now.new_word <= 0.5).all()
    spelling = lm.Spelling(vocabulary)
    after = 10.0 ** spelling.log_chance.reshape(-1, lm.LETTERS)
    after[:, -1] *= 256 - lm.LETTERS + 1
    assert after.sum(axis=1) == pytest.approx(np.ones(len(after)), abs=1e-4)
    one = spelling.log10([b"w12", "é".encode(), b"w12"])
    assert one[0] == one[2] and one[0] == pytest.approx(spelling.log10([b"w12"])[0]) and one[1] < one[0]


def test_rare_words_learn_their_class(spark):
    """Two kinds of made-up texts share endings but no words, so only its neighbours tell where a rare word belongs."""
    rng = random.Random(9)

    def text(kind: str) -> str:
        return " ".join(rng.choice([f"{kind}{rng.randrange(20)}end", f"{kind}x{rng.randrange(3000)}end"]) for _ in range(80))

    docs = spark.createDataFrame([(i, text("ab"[i % 2]), i % 10 < 2) for i in range(1500)], "doc_id long, text string, held_out boolean")
    scored = lm.score_documents(docs).where("held_out").agg(*[F.sum(c) for c in ("score", "base_score", "score_known", "base_known", "n_known")]).first()
    assert scored[0] > scored[1]
    # knowing the kind of text is worth log10(2) a word; if rare words, half of all, knew nothing of it, half of that
    assert (scored[2] - scored[3]) / scored[4] > np.log10(2) / 2
