"""Removing lines that repeat, exactly or nearly, an earlier line of the corpus.

Lines are compared as sets of five-word shingles, each a 32-bit hash; two lines
match at a Jaccard similarity of ``similarity`` or more. A line goes when any
earlier line, by document key and place in the text, matches it. The search is
an exact set-similarity join: shingles are ordered by rarity, only the rarest
few of each line (its prefix) are looked up, pairs whose lengths or prefix
positions rule out a match are dropped unseen, and the rest are verified.

Lines that share a prefix shingle are first compared with their neighbour and
with the earliest of them. In a group of near copies that settles almost every
line, and only those left are compared with all earlier lines.

Lines with a single shingle, such as all of five words, match when their words
are equal, and so do shorter lines. White space around and between words does
not count.
Lines without a word separate paragraphs and always stay, and so do null and
empty texts. Rows that repeat both key and text count as one document and
keep the same lines. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.expressions import let
from devpulse.runs import stored

WORDS = 5
#: Shingles are counted in so many hash classes to tell common ones from rare ones.
RARITY_CLASSES = 1 << 15
#: What a line holds if its words are not all parted by one plain space.
_UNEVEN = ("  ", "\t", "\x0b", "\f", "\r")


def _comparable(line: Column) -> Column:
    """Whether a line has more than five words."""
    return line.rlike(r"\S\s+\S+\s+\S+\s+\S+\s+\S+\s+\S")


def _blank(line: Column) -> Column:
    """Whether a line has no word."""
    return ~line.rlike(r"\S")


def _words(line: Column) -> Column:
    """The line's words; splitting at a plain space is much faster than at a pattern."""
    uneven = reduce(or_, (line.contains(space) for space in _UNEVEN))
    return F.split(F.btrim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)), " ")


def _same_words(line: Column) -> Column:
    """The line as far as it must equal another one.

    Short lines have single spaces. A longer line with one shingle repeats one word, and
    five of it stand for all. Other lines stay, for their shingles to compare.
    """
    return F.when(F.size("shingles") > 1, line).otherwise(F.array_join(F.slice(_words(line), 1, WORDS), " "))


def _shingles(line: Column) -> Column:
    """Distinct hashes of the line's five-word shingles."""
    return let(_words(line), lambda words: F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(words) - WORDS), lambda i: F.hash(*(F.get(words, i + n) for n in range(WORDS))))))


def _by_rarity(lines: DataFrame) -> Column:
    """The line's shingles from rare to common, by counts of their hash classes over all lines."""
    counts = dict(lines.select(F.explode("shingles").alias("s")).groupBy(
        F.col("s").bitwiseAND(F.lit(RARITY_CLASSES - 1)).alias("c")).count().collect())
    low = math.log(min(counts.values(), default=1))
    width = math.log(max(counts.values(), default=1)) - low or 1.0
    levels = [round(1000 * (math.log(counts.get(c, 1)) - low) / width) << 33 for c in range(RARITY_CLASSES)]
    table = F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<bigint>")
    rank = lambda s: F.get(table, s.bitwiseAND(F.lit(RARITY_CLASSES - 1))) + s
    return F.sort_array(F.transform("shingles", lambda s: F.coalesce(rank(s), F.lit(0))))  # sorts faster without nulls


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The ``late`` lines of those pairs (``early``, ``late``) that match."""
    both = (
        pairs.join(lines.select(F.col("id").alias("early"), F.col("shingles").alias("_a")), "early")
        .join(lines.select(F.col("id").alias("late"), F.col("shingles").alias("_b")), "late")
        .withColumn("_shared", F.size(F.array_intersect("_a", "_b")))
    )
    union = F.size("_a") + F.size("_b") - F.col("_shared")
    return both.filter(F.col("_shared") >= F.round(union * similarity, 6)).select(F.col("late").alias("id")).distinct()


def lines_with_earlier_match(lines: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """``id`` of each line that matches one with a smaller id.

    ``lines`` has ``id``, a struct of fields with an order, and ``shingles``; no
    two lines are equal.
    """
    size = F.size("shingles")
    rarest = F.slice(_by_rarity(lines), F.lit(1), size - F.ceil(F.round(size * similarity, 6)).cast("int") + 1)
    # Nearly all prefix rows meet no other: they travel as flat columns, and only the rest are put in order.
    fields = lines.schema["id"].dataType.names
    prefixes = lines.select(*(F.col("id")[name].alias(f"id_{name}") for name in fields), size.alias("n"),
                            F.posexplode_outer(rarest).alias("place", "shingle")).filter("shingle is not null")
    me = F.struct(F.struct(*(F.col(f"id_{name}").alias(name) for name in fields)).alias("id"), "n", "place")

    def possible(a: str, b: str) -> Column:
        """Whether lengths and places in the prefixes leave room for a match."""
        a_n, b_n = F.col(f"{a}.n"), F.col(f"{b}.n")
        reachable = F.least(a_n - F.col(f"{a}.place"), b_n - F.col(f"{b}.place"))
        return (F.least(a_n, b_n) >= F.round(F.greatest(a_n, b_n) * similarity, 6)) & (
            reachable >= F.round((a_n + b_n) * similarity / (1 + similarity), 6))

    same = Window.partitionBy("shingle")
    in_order = same.orderBy("me")
    shared = stored(
        prefixes.withColumn("members", F.count("*").over(same)).filter("members > 1").select("shingle", "members", me.alias("me"))
        .withColumn("nth", F.row_number().over(in_order)).withColumn("last", F.lag("me").over(in_order))
        .withColumn("first", F.first("me").over(in_order)),
        "shared-shingles")
    # Only lines that share a shingle can match: their sets are looked up once for all comparisons.
    lines = stored(lines.join(shared.select("me.id").distinct(), "id", "left_semi"), "shared-lines")
    near = shared.filter("last is not null")
    near = near.filter(possible("last", "me")).select(F.col("last.id").alias("early"), F.col("me.id").alias("late")).union(
        near.filter(possible("first", "me")).select("first.id", "me.id")).distinct()
    settled = stored(_verified(near, lines, similarity), "settled-lines")

    # The second and third line of a shingle have now met all earlier ones.
    open_ = shared.filter("nth > 3").select("shingle", F.col("me").alias("b"), F.col("me.id").alias("id")).join(
        settled, "id", "left_anti").drop("id")
    rest = open_.join(shared.filter("members > 3").select("shingle", F.col("me").alias("a")), "shingle").filter(
        (F.col("a.id") < F.col("b.id")) & possible("a", "b")).select(
        F.col("a.id").alias("early"), F.col("b.id").alias("late")).distinct()
    return settled.union(_verified(stored(rest, "line-candidates"), lines, similarity))


def drop_repeated_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.8,
    removed: str | None = None,
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns as they are.

    ``removed`` names a column to add with the number of lines taken out.
    """
    copy = F.hash(text)
    line = F.col("line")
    firsts = stored(
        # Texts are hashed and left behind before they are split into rows, not once for each line.
        # The outer form spares Spark's check for empty arrays, which splits every text again.
        docs.select(F.col(key).alias("key"), copy.alias("copy"), F.split(text, "\n", -1).alias("lines"))
        .select("key", "copy", F.posexplode_outer("lines").alias("place", "line"))
        .filter(~_blank(line)).withColumn("shingles", F.when(_comparable(line), _shingles(line)))
        .select(F.xxhash64(_same_words(line)).alias("_a"), F.xxhash64(_same_words(line), F.lit(1)).alias("_b"),
                F.struct("key", "place", "copy").alias("id"), F.when(F.size("shingles") > 1, F.col("shingles")).alias("shingles"))
        .groupBy("_a", "_b").agg(F.min("id").alias("id"), F.first("shingles").alias("shingles"))
        .select("id", "shingles"),
        "distinct-lines")
    repeats = lines_with_earlier_match(firsts.filter("shingles is not null"), similarity=similarity)
    # Stored, so that the search's shuffle files are gone before whole texts are shuffled.
    kept = stored(
        firsts.select("id").join(repeats, "id", "left_anti").groupBy(
            F.col("id.key").alias("_key"), F.col("id.copy").alias("_copy")).agg(F.collect_list("id.place").alias("_kept")),
        "kept-places")

    before = F.split(text, "\n", -1)
    blank = F.array_compact(F.transform(before, lambda line, i: F.when(_blank(line), i)))
    stays = F.sort_array(F.concat(F.coalesce("_kept", F.array().cast("array<int>")), blank))
    after = let(before, lambda lines: F.transform(stays, lambda i: F.get(lines, i)))
    out = docs.join(kept, F.col(key).eqNullSafe(F.col("_key")) & (copy == F.col("_copy")), "left")
    if removed:
        out = out.withColumn(removed, F.coalesce(F.size(before) - F.size(after), F.lit(0)))
    return out.withColumn(text, F.array_join(after, "\n")).drop("_key", "_copy", "_kept")
