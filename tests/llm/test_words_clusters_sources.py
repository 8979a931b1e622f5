"""Word-piece tokens, centroid clusters and source divergences against plain versions."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from devpulse.llm import centroids, divergence, merge_automaton
from devpulse.llm.merge_automaton import MergeAutomaton

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return merge_automaton.read_vocabulary()


def merged_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Plain BPE: always join the first of the earliest merge's pairs."""
    parts = [*word[:-1], word[-1] + "$"] if word else []
    while found := [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]:
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_the_automaton_spells_words_as_plain_merging_does(seed):
    draw = random.Random(seed)
    tokens, merges = [*"abc", *("a$", "b$", "c$")], []
    while len(merges) < 25:
        left = draw.choice([t for t in tokens if not t.endswith("$")])
        right = draw.choice(tokens)
        # A merge counts only if its parts meet in a text, as they do where merges are learned.
        met = merged_by_rank((left + right).rstrip("$") + ("" if right.endswith("$") else "a"), merges)
        if left + right not in tokens and met[:2] == [left, right]:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = MergeAutomaton({token: i for i, token in enumerate(tokens)}, merges, "$")
    for _ in range(300):
        word = "".join(draw.choices("abc", weights=(3, 2, 1), k=draw.randrange(12)))
        assert [tokens[i] for i in automaton.encode(word)] == merged_by_rank(word, merges)


def test_word_tokens_equal_the_library_s(spark, vocabulary):
    texts = [None, "", "  ", "Hello, WORLD's 42 cafés!", "ΟΔΥΣΣΕΥΣ é İ ß 漢字かな", "a<|endoftext|>B<|startoftext|>",
             "\x1cx\x1cy", "𞤀𞤁 Ᲊ \U000323b0", "a" * 30_000, "ab1 " * 20_000, "Hello, WORLD's 42 cafés!"]
    texts += ["".join(random.Random(i).choices("aabtheringsno'1, é漢́\n", k=80)) for i in range(200)]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], DOCS).withColumnRenamed("lang", "n_tokens")
    library = Tokenizer.from_str(vocabulary.decode())
    expected = {}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[i] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    found = merge_automaton.round_trip_digests(docs, vocabulary)
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected
    encoded = merge_automaton.encode_documents(docs, vocabulary)
    assert encoded.columns == ["doc_id", "n_tokens", "source", "token_ids"]
    assert {row.doc_id: len(row.token_ids) for row in encoded.collect()} == {i: n for i, (n, _, _) in expected.items()}
    assert merge_automaton.round_trip_digests(docs.limit(0), vocabulary).count() == 0


def test_decoding_emits_the_labels(vocabulary):
    bpe = merge_automaton.codec(vocabulary)
    names = {i: token for token, i in json.loads(vocabulary)["model"]["vocab"].items()}
    ids = bpe.encode("unbelievable words")
    assert bpe.decode(ids) == " ".join(names[i] for i in ids)


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    values = np.round(draw.normal(size=(400, 4)), 1).tolist()  # rounded, so that distances tie
    rows = [(i, v) for i, v in enumerate(values)] + [(7, values[7]), (900, None), (901, [1.0, None, 0.0, 0.0]), (902, [1.0]),
                                                     (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS inertia")
    kept = np.floor(np.array([v for _, v in rows[:401]]) * 256).astype(int)
    keys = [key for key, _ in rows[:401]]
    first = sorted(range(401), key=lambda i: hashlib.sha256(f"2:{keys[i]}".encode()).hexdigest())[:12]
    middle = kept[first]
    nearest = lambda: ((kept[:, None] - middle[None]) ** 2).sum(axis=2)
    for _ in range(5):
        cluster = nearest().argmin(axis=1)
        middle = np.array([kept[cluster == i].sum(axis=0) // max(1, (cluster == i).sum()) if (cluster == i).any() else middle[i] for i in range(12)])
    apart = nearest()
    cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
    expected = Counter(
        (keys[i], int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
        for i, (c, d) in enumerate(zip(cluster, distance)))
    assert Counter(map(tuple, centroids.cluster_vectors(table, 12, dimensions=4).collect())) == expected


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [0.5]), (3, None)], "vec_id long, embedding array<float>")
    found = centroids.cluster_vectors(table, 40, dimensions=1).collect()
    assert sorted((row.vec_id, row.distance) for row in found) == [(1, 0), (2, 0)] and len({row.cluster for row in found}) == 1
    assert centroids.cluster_vectors(table.filter("vec_id = 3"), 40, dimensions=1).collect() == []


def plain_divergences(rows, least, top):
    """The same result by loops over every term and every pair of sources."""
    counts, docs, groups = Counter(), defaultdict(set), set()
    for i, (_, text, lang, source) in enumerate(rows):
        groups.add((lang or "", source or ""))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda letter: letter[0].lower(), term)
            counts[lang or "", source or "", term] += 1
            docs[lang or "", term].add(i)
    share = lambda count, total, terms: 1 + 10**9 * (count + 2) // (total + 2 * terms)
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    found = set()
    for lang in {lang for lang, _ in groups}:
        terms = [term for (of, term), held in docs.items() if of == lang and len(held) >= least]
        sources = [source for of, source in groups if of == lang]
        total = {s: sum(counts[lang, s, t] for t in terms) for s in sources}
        p = {s: [share(counts[lang, s, t], total[s], len(terms)) for t in terms] for s in sources}
        q = [share(sum(counts[lang, s, t] for s in sources), sum(total.values()), len(terms)) for t in terms]
        for s in sources:
            pairs = sorted((-sum(map(apart, p[s], p[other])), other.encode()) for other in sources if other != s)
            typical = sorted((-apart(a, b), t.encode()) for t, a, b in zip(terms, p[s], q) if counts[lang, s, t] and a > b)[:top]
            for part, ranked in (("pair", pairs), ("term", typical)):
                found |= {(lang, s, part, item.decode(), -minus, rank) for rank, (minus, item) in enumerate(ranked, 1)}
    return found


def test_divergences_equal_loops(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_COUNTS", 20)
    draw = random.Random(5)
    words = ["Tea", "tea", "Été", "été", "naïve", "x1y", "rock'n'roll", "漢字", "zeta", "eta"]
    rows = [(i, " ".join(draw.choices(words, weights=range(1, 11), k=draw.randrange(9))), draw.choice(["en", "fr"]), draw.choice("abcd")) for i in range(120)]
    rows += [(200, None, None, None), (201, "", "en", "silent"), (202, "tea " * 20_000, "en", "a"), (203, "lone", "xx", "a"), (204, "lone", "xx", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS term", "2 AS n")
    found = divergence.source_divergences(docs, least_docs=5, top=3).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergences(rows, 5, 3)
    assert divergence.source_divergences(docs.limit(0)).collect() == []
