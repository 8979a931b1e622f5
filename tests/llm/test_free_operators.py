"""BPE, quality, SimHash, decontamination and top-k search on small rows, against plain versions.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from devpulse.llm import bpe, decontamination, quality, simhash, top_k
from devpulse.operators.components import connected_components

DOCS = "doc_id long, text string"
WORDS = [a + b for a in ("ta", "ko", "mi", "re", "lu", "so") for b in ("n", "r", "ka", "ve", "dil")]


def prose(rng, words):
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


# ---------------------------------------------------------------- tokens


def test_tokens_are_those_of_the_ranks(spark):
    import base64

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    vocabulary = bpe.read_vocabulary()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [None, "", " ", "a" * 9000, "<|endoftext|> it's", "e\u0301 ✅ \u3000漢字\r\n\t x"] + [
        "".join(rng.choices("aàé \n\t'sS12ЖЫ漢字🎉..,  ", k=rng.randint(0, 400))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (1, "")], DOCS)
    out = bpe.round_trip_digests(docs, vocabulary).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        text = texts[r.doc_id] or ""
        ids = expected.encode_ordinary(text)
        assert r.n_tokens == len(ids), text
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoded = bpe.encode_documents(docs.withColumn("lang", F.lit("xx")), vocabulary)
    assert encoded.columns == ["doc_id", "lang", "token_ids"]
    for r in encoded.collect():
        assert r.token_ids == expected.encode_ordinary(texts[r.doc_id] or "")


def test_texts_with_more_parts_than_are_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PARTS", 50)
    encoder = bpe.ByteBpe(bpe.read_vocabulary())
    for text in ("a few words first", " ".join(f"w{i}" for i in range(200)), "a few words again"):
        assert encoder.decode(encoder.encode(text)).decode() == text


# ---------------------------------------------------------------- quality


def test_quality_tells_held_out_prose_from_noise(spark):
    rng = random.Random(2)
    good = {i: i % 3 != 0 for i in range(600)}
    text = {i: prose(rng, 60) if g else " ".join([rng.choice(WORDS)] * 60) for i, g in good.items()}
    docs = spark.createDataFrame([*text.items(), (1000, None), (1001, ""), (None, "x")], DOCS)
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items()] + [(2000, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels, per_class=150)
    out = quality.score_quality(docs, model).collect()
    assert len(out) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in out)
    held = [r for r in out if r.held_out and r.doc_id in good]
    assert len(held) > 80
    assert sum(r.predicted == good[r.doc_id] for r in held) > 0.97 * len(held)
    kept = quality.keep_good(docs.withColumn("score", F.lit("own")), labels)
    assert kept.columns == ["doc_id", "text", "score"]
    assert 380 < kept.count() < 410


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality(docs, none) is None
    assert [r.score for r in quality.score_quality(docs, None).collect()] == [0.5]
    assert quality.keep_good(docs, none).count() == 1


# ---------------------------------------------------------------- near-duplicates


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "É\u00a0é two three four five", "x " * 3000]
    for _ in range(60):
        words = rng.choices(WORDS, k=rng.randint(3, 200))
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "new"
    codes = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    out = simhash.near_duplicates(docs).collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r.fingerprint, r.component_id) == (f"{codes[r.doc_id]:016x}", group[r.doc_id])
    kept = simhash.keep_one_of_each(docs.withColumn("code", F.lit("own")))
    assert kept.columns == ["doc_id", "text", "code"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_linking_edges_connect_what_is_close():
    import numpy as np

    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2**63, 400).astype(np.uint64)
    chain = np.bitwise_xor.accumulate(np.concatenate([codes[:1], np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)]))
    codes = np.unique(np.concatenate([codes, chain]))
    near = np.bitwise_count(codes[:, None] ^ codes) <= 3
    group = np.arange(len(codes))
    while (new := np.where(near, group, len(codes)).min(1)).tolist() != group.tolist():
        group = new
    edges = simhash.linking_edges(codes, 3)
    assert len(edges) == len(codes) - len(set(group.tolist()))
    place = {int(c): i for i, c in enumerate(codes)}
    assert all(near[place[a], place[b]] for a, b in edges)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    out = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}


# ---------------------------------------------------------------- benchmark


def plain_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_match_a_plain_search(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randint(10, 25))) for i in range(8)] + [(50, None), (51, "Tan."), (52, "")]
    texts = {0: None, 1: "", 2: prose(rng, 80)}
    for key in range(3, 60):
        item = list(items[rng.randrange(8)][1])
        for _ in range(rng.choice([0, 1, 3, 6, 12])):
            item[rng.randrange(len(item))] = rng.choice(["", "x", "zz"])
        texts[key] = prose(rng, 12) + "\n" + "".join(item).upper() + "  " + prose(rng, 12)
    docs = spark.createDataFrame([*texts.items(), (3, texts[3])], DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for key, text in texts.items():
        for i, item in items[:8]:
            item = decontamination.plain(item)
            edits = plain_edits(item, decontamination.plain(text))
            if edits <= len(item) // 20:
                expected[key, i] = edits
        # The short item counts without edits, and not within a word.
        if re.search(r"(?<![^\W_])tan\.(?![^\W_])", decontamination.plain(text)):
            expected[key, 51] = 0
    out = decontamination.find_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in out} == expected
    assert len(expected) > 20 and len(out) == len(expected) + sum(key == 3 for key, _ in expected)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(texts) - {key for key, _ in expected}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


# ---------------------------------------------------------------- search


@pytest.mark.parametrize("size", [15, 1500])
def test_top_k_matches_all_pairs(spark, size):
    rng = random.Random(7)
    data = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(size)]
    data += [(size + i, list(data[3][1])) for i in range(40)]  # many ties
    odd = [(9000, None), (9001, [None] * 12), (9020, [math.nan] * 12), (9040, [math.inf] * 12), (9060, [0.5, 0.5])]
    whole = {i: [math.floor(64 * x) for x in v] for i, v in data}
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    out = top_k.top_k(vectors.withColumn("key", F.lit("own")), F.col("vec_id") % 20 == 0)
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def test_short_benchmark_items_are_found_between_words(spark):
    items = spark.createDataFrame([(1, "Name the 7th planet."), (2, "ox"), (3, " "), (4, None)], "item_id long, text string")
    texts = ["Q: name  the 7TH planet. A: Uranus", "rename the 7th planet.", "an ox, a fox", "a fox", None]
    docs = spark.createDataFrame([*enumerate(texts)], DOCS)
    assert sorted(map(tuple, decontamination.find_items(docs, items).collect())) == [(0, 1, 0), (2, 2, 0)]
    assert decontamination.find_items(docs.limit(0), items).count() == 0 and decontamination.find_items(docs, items.limit(0)).count() == 0
