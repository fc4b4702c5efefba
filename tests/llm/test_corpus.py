"""The corpus operators on small made-up texts, against plain recomputation.

All texts, insults and pages here are invented for the tests.
"""

from __future__ import annotations

import gzip
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tillstar.llm import (
    class_lm, common, lattice, mixing, near_duplicates, packing, quality_lines, sharding, token_counts, toxicity,
    warc_derivatives,
)

DOCS = "doc_id long, text string, source string, n long"
ODD = ["", None, " \t\n", "one", "It's ½a\x1cb. É! <|endoftext|> x²", "long " * 5000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", i) for i, t in enumerate(ODD)], DOCS)


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words_of(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def test_packing_places_every_token_once(odd):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    rows = packing.pack_documents(odd, tokenizer_path(), capacity=64).collect()
    length, places = {}, {}
    for r in rows:
        length[r["doc_id"]] = length.get(r["doc_id"], 0) + r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert length == {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD)}
    for own in places.values():
        at = 0
        for offset, n in sorted(own):
            assert offset == at
            at += n
        assert at <= 64
    assert packing.pack_documents(odd.limit(0), tokenizer_path()).count() == 0


def test_crossover_keeps_all_items():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 60) for _ in range(200)]
    bins = packing.evolve(lengths, 100, [], 1)
    loads = [0] * (max(bins) + 1)
    for b, n in zip(bins, lengths):
        loads[b] += n
    assert max(loads) <= 100 and len(loads) <= -(-sum(lengths) // 100) + 1
    a, b = (packing.Packing(lengths, 100).best_fit(rng.sample(range(200), 200)) for _ in range(2))
    assert sorted(i for own in packing.cross(a, b, rng).bins for i in own) == list(range(200))


def test_segments_match_their_definition():
    found = toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])
    assert [(a, b, round(s)) for a, b, s in found] == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]


def test_segments_take_linear_time():
    falling = [1, -2] * 200_000
    began = time.process_time()
    assert toxicity.segments(falling) == [(i, i, 1.0) for i in range(0, 400_000, 2)]
    assert len(toxicity.segments([500_000, *falling])) == 200_000
    assert time.process_time() - began < 30


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    rows = []
    for i in range(400):
        words = words_of(60, i)
        if i % 4 == 0:
            words[10] = words[30] = ("grubface", "snotwit")[i % 8 == 0]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = toxicity.drop_toxic(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert toxicity.drop_toxic(docs, docs.limit(0)).count() == 400


def test_toxic_passages_count_in_long_texts(spark):
    rows = []
    for i in range(1200):
        words = words_of(100, i)
        if i % 3 == 0:
            words[10:90:10] = ["grubface", "snotwit"] * 4
        elif i % 20 == 1:
            words[50] = "grubface"  # clean texts quote an insult now and then
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int").drop("toxic"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    memory = toxicity.WordScores(model)

    def probability(text):
        return model.probability(sum(s for _, _, s in model.beyond_chance(*model.passages(text, memory))))

    texts = {y: [t for _, t, toxic in rows if toxic == y] for y in (0, 1)}
    assert probability(" ".join(texts[1][:150])) > toxicity.THRESHOLD
    assert probability(" ".join(texts[0][:200])) < toxicity.THRESHOLD


def test_language_model_beats_word_frequencies(spark, odd):
    rows = [(i, " ".join((f"a{w}" if i % 2 else f"b{w}") for w in words_of(80, i)), i % 10 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    scored = class_lm.score_documents(docs).collect()
    train = [w for _, t, h in rows if not h for w in [*t.split(), " "]]
    known = set(train)
    for r in scored:
        words = rows[r["doc_id"]][1].split()
        assert r["train_tokens"] == len(train) and r["n_tokens"] == 81
        assert r["n_known"] == 1 + sum(w in known for w in words)
    assert sum(r["score"] for r in scored if r["held_out"]) > sum(r["base_score"] for r in scored if r["held_out"])
    assert class_lm.score_documents(odd.selectExpr("doc_id", "text", "false held_out")).count() == len(ODD)


def test_noise_is_less_likely_than_prose(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words_of(60, i) + [f"rare{i}x{k}" for k in range(20)]), i == 0) for i in range(200)]
    noise = " ".join("".join(rng.choice("qzxjkvåß") for _ in range(9)) for _ in range(80))  # made up for this test
    docs = spark.createDataFrame([*rows, (200, noise, True)], "doc_id long, text string, held_out boolean")
    scored = {r["doc_id"]: r for r in class_lm.score_documents(docs).where("held_out").collect()}
    assert scored[200]["score"] < 2 * scored[0]["score"]
    assert scored[0]["score"] < scored[0]["score_known"] < 0 and scored[0]["base_score"] < scored[0]["base_known"] < 0


def test_piece_counts_equal_greedy_matching(odd):
    pieces = [b"ab", b"abcd", b"bc", b"cde", b"de", b"dex"]
    counter = token_counts.PieceCounter(pieces)
    known = {*pieces, *(bytes([b]) for b in range(256))}
    rng = random.Random(3)
    for _ in range(2000):
        word = bytes(rng.choice(b"abcdex") for _ in range(rng.randrange(1, 12)))
        at = greedy = 0
        while at < len(word):
            at = max(e for e in range(at + 1, len(word) + 1) if word[at:e] in known)
            greedy += 1
        assert counter[word] == greedy, word
    counts = {r["doc_id"]: r["n_words"] for r in token_counts.count_pieces(odd, pieces).collect()}
    assert counts == {i: len((t or "").encode().split()) for i, t in enumerate(ODD)}


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for k in range(12):
        base = [f"v{rng.randrange(10**6)}" for _ in range(100)]
        for edits in range(12):
            words = list(base)
            for _ in range(edits // 2):
                words[rng.randrange(100)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += ODD
    sets = [{x.tobytes() for x in s} for s in near_duplicates.shingle_sets([(t or "").encode() for t in texts])]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group))
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_only_different_groups_of_a_bucket_meet(spark):
    """One group fills several blocks; with small ones beside it, every two groups must meet and no large one itself."""
    group = {i: 0 if i < 50 else 1000 if i < 70 else i for i in range(80)}
    rows = [(b, i, group[i]) for b in (1, 2) for i in group if b == 1 or i < 51]
    dealt = near_duplicates._between_groups(spark.createDataFrame(rows, "bucket long, id long, component long"), 8).collect()
    met = set()
    for key in {(r["bucket"], r["low"], r["high"]) for r in dealt}:
        own = [r for r in dealt if (r["bucket"], r["low"], r["high"]) == key]
        low, high = ([r["id"] for r in own if r["part"] == p] for p in key[1:])
        assert not any(i != j and group[i] == group[j] for i in low for j in high)
        met |= {(key[0], *sorted((i, j))) for i in low for j in high if i != j}
    want = {(b, i, j) for b, i, _ in rows for c, j, _ in rows if b == c and i < j and group[i] != group[j]}
    assert met == want
    assert max(sum(r["bucket"] == 2 and r["id"] == i for r in dealt) for i in range(50)) == 1


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text, other = " ".join(words_of(60, 1)), " ".join(words_of(60, 2))
    rows = [(1, text), (1, text), (None, text), (None, other), (None, other), (2, " "), (2, None), (3, ""), (4, text + " more"), (4, "apart")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 5 and {(1, text), (None, other), (4, "apart")} < set(kept)
    assert sorted(i for i, t in kept if not (t or "").strip()) == [2, 3]


def test_line_field_separates_shouting_from_prose(spark):
    good = ["\n".join(" ".join(words_of(12, 10 * i + k)) for k in range(6)) for i in range(40)]
    bad = ["\n".join(" ".join(w.upper() + "!!" for w in words_of(12, 999 + 10 * i + k)) for k in range(6)) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 40) quality").where("doc_id % 2 = 0")
    assert {r["doc_id"] for r in quality_lines.drop_low_quality(docs, labels).collect()} == set(range(40))


def test_repeated_windows_and_measures():
    words = b"a b c d a b c x".split()
    assert quality_lines.repeated_words([words])[0].tolist() == [True] * 3 + [False] + [True] * 3 + [False]
    measures, _, _ = next(quality_lines.described(["é #a\nx\n\nx".encode()]))
    assert measures == (4, 5, 1, 1, 0)


def test_mix_meets_targets(spark, odd):
    docs = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 5) source", "1 + id % 50 size", "0.5D + id % 2 weight")
    rows = mixing.mix(docs).collect()
    total, target, taken = sum(r["size"] for r in rows), {}, {}
    for r in rows:
        target[r["source"]] = r["target"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert r["target"] <= 2 * r["source_size"] + 1e-6 and r["repeats"] <= 2
    assert abs(sum(target.values()) - 1.5 * total) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert mixing.mix(mixing.sized(odd, quality_lines.LineField())).count() == len(ODD)


def test_mix_uses_documents_without_or_with_repeated_ids(spark):
    rows = [(None if i % 2 else 7, f"text {i}", "s") for i in range(200)]
    mixed = mixing.repeat_for_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), quality_lines.LineField())
    texts = [r["text"] for r in mixed.collect()]
    assert set(texts) == {t for _, t, _ in rows} and len(texts) == 300


def test_an_odd_weight_spreads_over_the_ranges(spark):
    """Half of the documents have the least weight; their keys must not crowd one range."""
    docs = spark.range(20000).selectExpr("1.0D + id % 7 w", "if(id % 2 = 0, 0.05D, 1.0D) weight", "id")
    keyed = docs.selectExpr("-ln((pmod(xxhash64(id), 100000) + 0.5) / 100000) / weight key", "weight")
    place = keyed.select("key", mixing._even_place(keyed).alias("place"))
    assert max(r["count"] for r in place.selectExpr("floor(place * 100) range").groupBy("range").count().collect()) < 400
    ordered = [r["place"] for r in place.orderBy("key").collect()]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] <= 1


def test_a_map_stored_twice_places_each_row_once(spark, scratch_dir):
    docs = spark.range(200).selectExpr("id doc_id", "repeat('x', int(id)) text")
    for _ in range(2):
        placed = sharding.shard(docs, f"{scratch_dir}/twice", shards=4)
        assert placed.count() == 200
    before = {r["doc_id"]: r["shard"] for r in placed.collect()}
    grown = {r["doc_id"]: r["shard"] for r in sharding.shard(docs, f"{scratch_dir}/twice", 2, shards=5).collect()}
    assert len(grown) == 200 and {grown[i] for i in grown if grown[i] != before[i]} <= {0, 1, 2, 3, 4}


def test_shards_are_even_and_growth_moves_little(spark, odd, scratch_dir):
    rows = sharding.shard(odd, f"{scratch_dir}/slots", shards=3).collect()
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    sizes = {s: 100 + s % 7 for s in range(sharding.SLOTS)}
    before = sharding.balance(sizes, 10)
    after = sharding.balance(sizes, 11, before)
    moved = sum(before[s] != after[s] for s in sizes)
    assert moved < len(sizes) / 8


@pytest.mark.parametrize("strangers", [1000, 1e-3])
def test_vector_links_equal_brute_force(spark, monkeypatch, strangers):
    monkeypatch.setattr(lattice, "STRANGERS", strangers)  # fewer strangers: a cell is two or more lattice points
    assert (lattice.points_for(205) > 1) == (strangers < 1)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 64))
    vectors = np.repeat(base, 10, axis=0) + 0.15 * rng.normal(size=(200, 64))
    vectors[7] = vectors[3]
    vectors[11] *= 1e200  # squares of its parts overflow
    ids = [None if i == 25 else 30 if i == 37 else i for i in range(200)]  # one missing, one used twice
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)] + [(200, None), (201, [0.0] * 64), (202, [float("nan")] * 64), (203, [1.0, None])]
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T) >= 0.95
    group = np.arange(200)
    for _ in range(200):
        group = np.where(near, group, 200).min(axis=1)
    name = {g: min(i for i, own in zip(ids, group) if own == g and i is not None) for g in set(group.tolist())}
    want = sorted((str(i), int(near[k].sum()) - 1, name[group[k]], i == name[group[k]]) for k, i in enumerate(ids))
    want += [(str(i), 0, i, True) for i in range(200, 204)]
    got = lattice.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)


def test_unrelated_vectors_seldom_meet_however_many_there_are():
    found = [lattice.tables_for(p) * lattice.UNRELATED**p * n for n in (10**4, 10**6, 10**9, 10**12) for p in [lattice.points_for(n)]]
    assert max(found) <= lattice.STRANGERS and lattice.tables_for(1) == 8


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 60), (60, 60), (None, 3)], "a long, b long")
    got = {r["id"]: r["component"] for r in common.connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(31)}, 50: 50, 60: 50}


def test_derived_records_point_to_their_source(spark):
    body = "<html><head><title>t</title></head><body><p>Hé <b>you</b></p><a href='/x'>go</a></body></html>".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: test\r\n\r\n" + body
    rows = [("<urn:1>", "http://a", "2025-01-01T00:00:00Z", None, block), ("<urn:2>", None, None, "sha1:X", None), (None,) * 5]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, date string, payload_digest string, block binary")
    got = warc_derivatives.derive_records(frame).collect()
    assert len(got) == 4
    text = next(r for r in got if r["refers_to"] == "<urn:1>" and r["record_type"] == "conversion")
    assert bytes(text["content"]).decode() == "Hé you\ngo" and text["source_digest"] == warc_derivatives.digest(body)
    head, _, rest = bytes(text["record"]).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert rest[: int(fields["Content-Length"])] == bytes(text["content"]) and fields["WARC-Refers-To"] == "<urn:1>"
    about = next(r for r in got if r["refers_to"] == "<urn:1>" and r["record_type"] == "metadata")
    assert b"http-header-server: test" in bytes(about["content"]) and b"outlink: /x" in bytes(about["content"])


def test_pages_with_broken_markup_are_read_to_their_end():
    page = "<head><title>no</title></head><BODY>a &lt;b&gt;<!-- <p>no --><p title='x > y'>c<script>var t='</p>';</script>d<a data-href=n HREF=\"/q?a&amp;b\">e</a>"
    assert warc_derivatives.read_page(page) == ("a <b>\ncde", ["/q?a&b"])
    assert warc_derivatives.read_page("1 < 2 <br>3<p title='open") == ("1 < 2\n3", [])
    assert warc_derivatives.read_page("") == ("", [])


def test_a_head_ends_where_the_body_starts():
    for page in ("<head><title>T</title><p>Hello", "<head><title>T</title>Hello", "<head><meta charset=x><title>T <b></title><div>Hello</div>"):
        assert warc_derivatives.read_page(page) == ("Hello", []), page
    assert warc_derivatives.read_page("<head><noscript><img src=x>no</noscript><link rel=x></head><a href=/y>Hello") == ("Hello", ["/y"])


def test_payloads_are_read_without_their_codings():
    page = "<p>Hé there</p>".encode() * 500
    plain = "\n".join(["Hé there"] * 500)

    def chunked(body):
        return b"".join(b"%x;a=b\r\n%s\r\n" % (len(body[i : i + 99]), body[i : i + 99]) for i in range(0, len(body), 99)) + b"0\r\n\r\n"

    def text(headers, body):
        rows = warc_derivatives.derive("<urn:1>", None, None, None, b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body)
        return rows[1][8].decode()

    assert text(b"Transfer-Encoding: chunked", chunked(page)) == plain
    assert text(b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(page))) == plain
    assert text(b"Content-Encoding: deflate", zlib.compress(page)) == text(b"Content-Encoding: deflate", zlib.compress(page)[2:-4]) == plain
    assert text(b"Content-Encoding: br", pa.compress(page, "brotli", asbytes=True)) == plain
    assert text(b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", page) == plain  # stored decoded


def test_character_sets_and_line_ends_of_careless_servers():
    def text(headers, body):
        return warc_derivatives.derive("<urn:1>", None, None, None, b"HTTP/1.1 200 OK" + headers + body)[1][8].decode()

    accented = "<p>Hé there".encode("cp1252")
    for name in (b"undefined", b"idna", b"base64", b"no-such", b""):
        assert text(b"\r\nContent-Type: text/html; charset=" + name + b"\r\n\r\n", "<p>Hé there".encode()) == "Hé there"
    assert text(b"\nServer: x\nContent-Type: text/html; charset=windows-1252\n\n", accented) == "Hé there"
    for meta in (b"<meta charset=windows-1252>", b"<META http-equiv=Content-Type content='text/html; charset=windows-1252'>"):
        assert text(b"\r\n\r\n", b"<head>" + meta + b"</head>" + accented) == "Hé there"
    assert text(b"\r\n\r\n", "\ufeff<p>Hé there".encode("utf-16-le")) == "Hé there"
    assert text(b"", b"") == ""


def test_pipeline_keeps_clean_documents_and_packs_them(spark, scratch_dir):
    """Made-up documents with copies, insults and shouting; then no documents at all."""
    import corpus_pipeline

    rows, labels = [], []
    for i in range(240):
        lines = [" ".join(words_of(12, 10 * i + k)) for k in range(6)]
        if i % 6 == 0:
            lines[2] += " grubface snotwit grubface"
        if i % 6 == 1:
            lines = [" ".join(w.upper() + "!!" for w in line.split()) for line in lines]
        rows.append((i, "\n".join(lines), "en", f"s{i % 3}", 0))
        labels.append((i, int(i % 6 != 1), int(i % 6 == 0)))
    rows += [(1000 + i, *rows[i][1:]) for i in range(2, 240, 6)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, own in (("some", rows), ("none", [])):
        folder = f"{scratch_dir}/corpus-{name}"
        spark.createDataFrame(own, columns).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
        clean = {i for i in range(240) if i % 6 > 1}
        assert packed <= clean and len(packed) > 0.9 * len(clean) if own else not packed
