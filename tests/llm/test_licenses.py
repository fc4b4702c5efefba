"""License scans against a search of every place, and on edited license texts."""

from __future__ import annotations

import random
import re

import pytest

from tillstar.llm import license_texts
from tillstar.llm.licenses import LicenseScanner, WordAutomaton, find_licenses, words_of

MIT = license_texts.TEXTS["mit"]


def test_runs_equal_a_search_of_every_place():
    rng = random.Random(4)
    for _ in range(150):
        lists = [[rng.choice("abc").encode() for _ in range(rng.randrange(1, 9))] for _ in range(rng.randrange(1, 5))]
        text = [rng.choice("abcd").encode() for _ in range(30)]
        least = rng.randrange(1, 4)
        want = set()
        for t, own in enumerate(lists):
            for place in range(len(own)):
                for at in range(len(text)):
                    n = 0
                    while n <= min(place, at) and own[place - n] == text[at - n]:
                        n += 1
                    goes_on = place + 1 < len(own) and at + 1 < len(text) and own[place + 1] == text[at + 1]
                    if n >= min(least, len(own)) and not goes_on:
                        want.add((t, place, at, n))
        found = list(WordAutomaton(lists, least).runs(text))
        assert len(found) == len(set(found)) and set(found) == want


def labels(text):
    scanner = LicenseScanner(license_texts.NAMES | license_texts.VARIANTS, license_texts.TEXTS)
    named, spans, score = scanner.scan(words_of(text))
    return {n["label"] for n in named}, [s["label"] for s in spans], score


def test_edited_texts_are_found_and_related_ones_told_apart():
    commented = "\n".join(f" * {line}" for line in MIT.splitlines())
    edited = commented.replace("Software is furnished", "Software was handed by ACME of 12 Example Road").replace("merge,", "")
    assert labels(f"int x;\n{edited}\nint y;")[1] == ["mit"]
    for label, text in license_texts.TEXTS.items():
        assert labels(f"before {text} after")[1] == [label]
    assert labels(MIT + "unrelated words in between " * 20 + MIT)[1] == ["mit", "mit"]
    half = " ".join(MIT.split()[:80])
    assert labels(half)[:2] == (set(), []) and 0.3 < labels(half)[2] < 0.8
    assert labels("an ordinary text about the weather")[2] == 0
    assert labels("Licensed under CC BY-NC 4.0.")[0] == {"cc-by", "cc-by-nc"}


@pytest.fixture(scope="module")
def files():
    """Made-up files: names at the ends, split over lines, glued to other words, in a very long text."""
    rng = random.Random(9)
    pieces = ["MIT", "License", "apache", "CC", "BY", "GNU", "general", "public", "license", "the", "é", "License,"]
    mixed = [rng.choice([" ", "\n", "-", " "]).join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(200)]
    odd = ["", None, " \n", "MIT\n// License", "mit licenseé", "mit_license", "MITLicense", "cc by " * 3000 + "mit license"]
    return odd + mixed + ["word " * 700_000 + "Apache License"]


def test_names_equal_a_plain_search(spark, files):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(files)], "doc_id long, text string, names string")
    got = {r["doc_id"]: r for r in find_licenses(docs, license_texts.NAMES, {}).collect()}
    assert len(got) == len(files)
    for i, text in enumerate(files):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = []
        for name, label in license_texts.NAMES.items():
            own = name.split()
            at = [k for k, w in enumerate(words) if w == own[0] and words[k : k + len(own)] == own]
            want += [(name, label, len(at), at[0], at[-1])] if at else []
        assert got[i]["n_words"] == len(words)
        assert [tuple(n) for n in got[i]["names"]] == want
        assert got[i]["score"] == float(bool(want))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_licenses(none, license_texts.NAMES, license_texts.TEXTS).count() == 0
