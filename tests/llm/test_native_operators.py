"""Sharding, URL filter, secret scan, line dedup and surrogates on small rows, against plain versions.

All texts, urls, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from devpulse.llm import line_dedup, secrets, sharding, surrogates, url_filter
from devpulse.llm.url_filter import Rule

DOCS = "doc_id long, text string"


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


# ---------------------------------------------------------------- sharding


def test_shards_number_rows_without_gaps_and_grow_into_the_new_one(spark):
    data = [(i, "é" * (i % 7)) for i in range(3000)] + [(5, None), (5, "again"), (None, "x")]
    out = sharding.assign_shards(spark.createDataFrame(data, DOCS), [1.0] * 4).collect()
    assert len(out) == len(data)
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 600
    moved = [r for r in out if r.grown_shard != r.shard]
    assert moved and {r.grown_shard for r in moved} == {4}
    for r in out:
        if r.doc_id is not None and r.doc_id != 5:
            text = ("é" * (r.doc_id % 7)).encode()
            assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))


def test_shards_follow_their_weights(spark):
    df = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s"))
    share = df.filter("s = 1").count() / 20_000
    assert 0.73 < share < 0.77


def test_shards_of_an_empty_table(spark):
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), [1.0, 1.0]).count() == 0


# ---------------------------------------------------------------- urls

RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/")]


def test_urls_split_and_ruled(spark):
    urls = ["HTTP://WWW.Example.NET/en/1?q=/de/", "http://a.example.net/de/1", "http://example.net", "x.org/fr/",
            None, "", "http://a.org/fr/x://y", "http://forg/fr/", "http://É.org#/fr/", "http://a.org/fr/1\n2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert out == {
        0: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("a.example.net", "/de/1", "net/", "block"),
        2: ("example.net", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("a.org", "/fr/x://y", "org/fr/", "allow"),
        7: ("forg", "/fr/", None, "allow"),
        8: ("É.org", "", None, "allow"),
        9: ("a.org", "/fr/1\n2", "org/fr/", "allow"),
    }


def test_bad_branches_are_blocked_and_like_ones_merged(spark):
    data = [(i, f"http://h.com/{part}/{name}/{i}", int(part == "spam"))
            for i, (part, name) in enumerate(itertools.product(["spam", "news", "blog"], "abcdefgh" * 10))]
    pages = spark.createDataFrame([*data, (999, "http://h.com/spam/unseen/1", None)], "page_id long, url string, bad int")
    out = url_filter.judge_urls(pages, [], bad="bad").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in out} == {("spam", "block"), ("news", "allow"), ("blog", "allow")}
    assert "/spam/*/{n}" in {r.template for r in out}
    assert len(out) == 241


def test_sections_of_slugs_hashes_and_numbers_are_judged_as_one(spark):
    forms = ["cheap-pills-{}", "a{}f9b2", "{}", "{}.html", "{}/"]
    data = [(i, f"http://h.com/{part}/" + forms[i % 5].format("x" * (i % 7) + str(i)), int(part == "spam"))
            for i, part in enumerate(["spam", "news", "blog", "wiki"] * 10)]
    pages = spark.createDataFrame([*data, (999, "http://h.com/spam/b7-unseen", None)], "page_id long, url string, bad int")
    out = url_filter.judge_urls(pages, [], bad="bad").collect()
    assert {(r.path.split("/")[1], r.verdict) for r in out} == {
        ("spam", "block"), ("news", "allow"), ("blog", "allow"), ("wiki", "allow")}


# ---------------------------------------------------------------- secrets


def plain_base(text):
    found = []
    for order, (kind, pattern, least, group) in enumerate([
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
        ("access", r"AKIA[A-Z0-9]+", 20, 0), ("hex", r"[0-9a-f]+", 24, 0)]):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_sure_secrets_match_a_plain_search(spark):
    rng = random.Random(3)
    bits = ["password", "=", ": ", "tokEN", "api_key", '"', "abc", "AKIA", "ABCDEFGH12345678", "😀é ", "\n", "deadbeef" * 3,
            "secret=token:abcdef", " ", "user=bob1", "https://x.y/z"]
    texts = [None, "", "AKIA", "é" * 50_000 + "token=abcdefgh"] + [
        "".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(200)]
    out = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        expected = plain_base(text or "")
        assert out[i].base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), text
        assert set(filter(None, expected.split(","))) <= set(out[i].spans.split(","))
        assert out[i].n_assign == expected.count("assign")


def test_weak_parts_need_their_complement(spark):
    opaque = "Zk3vQx9LmT2pRw8yBn4c"
    texts = [f"user=alice {opaque} https://db.example.com", f"{opaque} alone", "user=alice alone",
             f"user=alice {'x ' * 200}{opaque}", "see https://db.example.com"]
    out = [r.spans for r in secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()]
    assert [s.split(":")[0] for s in out[0].split(",")] == ["user", "opaque", "endpoint"]
    assert out[1:] == ["", "", "", ""]


# ---------------------------------------------------------------- lines


def plain_dedup(docs, similarity=0.8):
    seen, out = [], {}
    for key, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            words = line.split()
            tokens = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
            if tokens and any(len(tokens & s) >= similarity * len(tokens | s) - 1e-9 for s in seen):
                seen.append(tokens)
                continue
            if tokens:
                seen.append(tokens)
            kept.append(line)
        out[key] = "\n".join(kept)
    return out


def test_line_dedup_matches_a_plain_search(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    base = [rng.choices(words, k=rng.randint(1, 60)) for _ in range(40)]
    docs = []
    for key in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        docs.append((key, "\n".join(lines)))
    df = spark.createDataFrame(docs, DOCS).withColumn("id", F.lit(1)).withColumn("line", F.lit("own"))
    out = line_dedup.drop_repeated_lines(df, removed="gone")
    assert out.columns == ["doc_id", "text", "id", "line", "gone"]
    assert {r.doc_id: r.text for r in out.collect()} == plain_dedup(docs)


def test_line_dedup_of_odd_rows(spark):
    long = " ".join(f"t{i}" for i in range(20_000))
    data = [(1, None), (2, ""), (3, "a b c\na b c"), (4, long), (5, long), (None, "one two three four five six"), (4, long)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(data, DOCS))
    assert rows(out, "doc_id", "text") == sorted(
        [(1, None), (2, ""), (3, "a b c"), (4, long), (5, ""), (None, "one two three four five six"), (4, long)], key=repr)
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_lines_do_not_carry_their_whole_text(spark, monkeypatch):
    plans, stored = {}, line_dedup.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().sparkPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(line_dedup, "stored", noted)
    line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "a b\nc d")], DOCS))
    carried = re.search(r"Generate posexplode\(.*?\), \[([^]]*)\], \w+, \[place", plans["distinct-lines"], re.DOTALL)[1]
    assert "#" in carried and "text#" not in carried


def test_all_earlier_lines_of_a_shingle_are_compared(spark):
    part = [f"s{i}" for i in range(50)]
    ends = [["x1"], ["y1", "y2", "y3", "y4", "y5", "y6", "y7"], ["z1"], ["q1", "q2"], ["y1", "y2", "y3", "y4", "y5", "y6", "r1"]]
    docs = [(i, " ".join((part[:30] if i % 2 else part[20:]) + end * (1 + i % 3))) for i, end in enumerate(ends * 3)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, DOCS))
    assert {r.doc_id: r.text for r in out.collect()} == plain_dedup(docs)


def test_short_lines_repeat_when_their_words_do(spark):
    data = [(1, "All rights reserved.\n\nHome\nreserved. All rights"), (2, "\tAll  rights reserved.\r\n \nHome page\n\nHome"),
            (3, "Home")]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(data, DOCS), removed="gone")
    assert rows(out, "doc_id", "text", "gone") == [(1, data[0][1], 0), (2, " \nHome page\n", 2), (3, "", 1)]


# ---------------------------------------------------------------- surrogates


def test_surrogates_keep_format_and_coreference(spark):
    text = ("Mail ann.7@mail3.example.com or +1 (555) 555-0100, card 4111111111111111, host 10.20.30.40. "
            "Mrs. Ada Stone met Herr Klein; госпожа Петрова too. ann.7@mail3.example.com")
    data = [(1, text), (2, "ask Mrs. Stone"), (3, "plain 12 words"), (4, None), (5, ""), (2, "ask Mrs. Stone")]
    out = surrogates.replace_personal_data(spark.createDataFrame(data, DOCS), "key")
    got = {r.doc_id: (r.text, r.n_replaced) for r in out.collect()}
    assert out.count() == 6
    assert got[3] == ("plain 12 words", 0) and got[4] == (None, 0) and got[5] == ("", 0)
    new, count = got[1]
    assert count == 8
    mails = re.findall(r"\S+@\S+", new)
    assert len(set(mails)) == 1 and len(mails) == 2 and re.fullmatch(r"[a-z]{3}\.\d@[a-z]{4}\d\.[a-z]{7}\.com", mails[0])
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", new)
    card = [int(d) for d in re.search(r"card (\d{16})", new)[1]]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    for part in ("ann.7", "4111111111111111", "10.20.30.40", "Stone", "Klein", "Петрова"):
        assert part not in new
    given, surname = re.search(r"Mrs\. (\w+) (\w+)", new).groups()
    assert given in surrogates.GIVEN["latin", "female"]
    assert got[2] == (f"ask Mrs. {surname}", 1)
    assert re.search("госпожа [А-Я][а-я]+ва ", new)


def test_surrogates_stay_distinct(spark):
    values = spark.range(60_000).select(F.concat(F.lit("1.1."), F.col("id") % 250, F.lit("."), F.floor(F.col("id") / 250)).alias("value"))
    out = surrogates.assign_surrogates(values, "key")
    assert out.select("surrogate").distinct().count() == 60_000
    assert out.join(values, out["surrogate"] == values["value"]).count() == 0


def test_mentions_of_one_thing_share_a_surrogate_among_many(spark):
    letters = "abcdefghijklmnopqrst"
    names = ["S" + "".join(p) for p in itertools.islice(itertools.product(letters, repeat=4), 5000)]
    values = [f"Mr. {n}" for n in names] + [f"Mr. {g} {n}" for n in names[::10] for g in ("John", "James")]
    values += ["+1 (212) 555-0187", "+1 212.555.0187", "4111 1111 1111 1111", "4111111111111111", "Ann@b-mail.com", "ann@b-mail.com"]
    out = dict(surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect())
    assert len(out) == len(set(out.values())) == len(values)
    for n in names[::10]:
        assert {out[f"Mr. {g} {n}"].split()[-1] for g in ("John", "James")} == {out[f"Mr. {n}"].split()[-1]}
    digits = lambda v: re.sub("[^0-9]", "", out[v])
    assert digits(values[-6]) == digits(values[-5]) and digits(values[-4]) == digits(values[-3])
    assert out[values[-6]].startswith("+1 (") and out[values[-2]].lower() == out[values[-1]]


@pytest.mark.parametrize("kind, forms", [
    ("phone", ["212-555-0187", "212.555.0187", "1-212-555-0187", "030 12345678", "0171/1234567", "020 7946 0958", "01 23 45 67 89"]),
    ("card", ["3782 822463 10005", "378282246310005", "4222222222222", "3056 930902 5904", "6304 0000 0000 0000 000"]),
    (None, ["3782 822463 10006", "1234567890123", "01.02.2024 12:30", "2024-01-02", "1.234.567", "12 345 678"])])
def test_forms_of_numbers(spark, kind, forms):
    text = "call " + ", or ".join(forms) + " now"
    new, count = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], DOCS), "key").select("text", "n_replaced").first()
    assert count == (len(forms) if kind else 0), new
    assert re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", text)
    assert not any(form in new for form in forms) if kind else new == text


def test_surrogates_of_an_empty_table(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], DOCS), "key").count() == 0


@pytest.mark.parametrize("kind, value", [("email", "a@b.co"), ("ip", "1.2.3.4"), ("ssn", "123-45-6789")])
def test_kinds(spark, kind, value):
    assert spark.range(1).select(surrogates.kind_of(F.lit(value))).first()[0] == kind


def test_an_address_with_very_many_dots(spark):
    long = "x@a" + ".b" * 100_000
    got = surrogates.replace_personal_data(spark.createDataFrame([(1, f"mail {long} now"), (2, f"mail {long.upper()} now")], DOCS), "key").collect()
    for r in got:
        assert r.n_replaced == 1 and r.text.endswith(".b now" if r.doc_id == 1 else ".B now") and long not in r.text and len(r.text) == len(long) + 9


def test_a_form_without_free_values_is_dealt_out_anew(spark):
    every = spark.range(26 * 26).select(F.concat(F.char(97 + F.col("id") % 26), F.lit("@"), F.char(97 + F.floor(F.col("id") / 26)), F.lit(".co")).alias("value"))
    numbers = spark.range(10_000).select(F.concat(F.lit("+1 555 "), F.lpad(F.col("id").cast("string"), 4, "0")).alias("value"))
    found = surrogates.assign_surrogates(every.union(numbers), "key").collect()
    assert len(found) == len({r.surrogate for r in found}) == 10_676
    assert all(r.value != r.surrogate and re.sub(r"\d", "0", r.value[3:]) == re.sub(r"\d", "0", r.surrogate[3:])
               for r in found if r.value.startswith("+"))
    assert all(re.fullmatch(r"[a-z]@[a-z]\.co", r.surrogate) for r in found if "@" in r.value)


def test_short_numbers_in_prose_stay(spark):
    text = "score +12345 points"
    assert surrogates.replace_personal_data(spark.createDataFrame([(1, text)], DOCS), "key").first().text == text


def test_unlike_lines_of_five_words_stay(spark):
    by_hash, pairs = {}, []
    words = spark.range(200_000).select("id", F.hash(F.lit("a"), F.lit("b"), F.lit("c"), F.lit("d"), F.col("id").cast("string")).alias("h"))
    for r in words.collect():
        if r.h in by_hash:
            pairs.append((by_hash[r.h], r.id))
        by_hash[r.h] = r.id
    assert pairs
    texts = [f"a b c d {a}\na b c d {b}" for a, b in pairs]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], DOCS))
    assert rows(got, "doc_id", "text") == sorted(enumerate(texts), key=repr)


def test_white_space_around_words_does_not_count(spark):
    lines = ["alpha beta gamma delta epsilon zeta", "\talpha beta  gamma delta epsilon zeta\r", "one two three four five", " one\ttwo three four five\r",
             "la la la la la la", "la la la la la la la la", "la la la la la", "ha ha ha ha"]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], DOCS)).first().text
    assert got.split("\n") == [lines[0], lines[2], lines[4], lines[7]]
