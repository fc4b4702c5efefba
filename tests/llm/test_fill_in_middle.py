"""Fill-in-the-middle examples against plain slicing of the same texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillstar.llm.fill_in_middle import fill_in_middle, restored_text

# Made-up texts: empty and missing ones, marks inside a text, wide characters, repeated rows.
TEXTS = ["", None, "a", "one <P> two", "ends in <S>", "<", "é½ 漢字 🙂́\x00\n\nx", "<P", "S>M>", "long 漢 " * 4000, "same", "same"]


def expected(doc_id, text, unit="character"):
    """The example by its definition, one text at a time."""
    text = text or ""
    units = list(text) if unit == "character" else text.splitlines(keepends=True)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "line"])
def test_examples_equal_plain_slicing(spark, unit):
    texts = TEXTS if unit == "character" else ["", None, "one", "a\nb\n\nc", "\n", "x\ny\n", "é\n漢\n🙂"]
    rows = [(i, texts[i % len(texts)], "x", 1) for i in range(150)] + [(None, "no id", "x", 1), (3, "again", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")  # two names clash with the result's
    made = fill_in_middle(docs, unit).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    got = Counter(map(tuple, made.collect()))
    assert got == Counter((i, *expected(i, text, unit), text or "") for i, text, _, _ in rows)
    assert {key[2] for key in got} == {"plain", "psm", "spm"}


def test_no_documents_and_unknown_units(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(none).count() == 0
    with pytest.raises(Exception, match="unit must be"):
        fill_in_middle(spark.createDataFrame([(1, "a")], none.schema), "word").collect()
