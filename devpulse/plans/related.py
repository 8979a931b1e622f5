"""Issues of a repository with similar titles.

Titles are compared through an index of their words. Issues whose titles hold the
same words are one entry of it, so copies of a title are never compared with each
other. An entry first meets all others that share its rarest word. That gives it a
similarity which any further match has to reach, and so tells how many of its next
words can still lead to one; common words are rarely looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.runs import stored

#: Entries of a common word that one group of a join holds; longer lists are split.
ENTRIES_AT_ONCE = 2000
#: Similarities are rounded to so many decimals, and compared as rounded.
DECIMALS = 6


def _weight(words: Column) -> Column:
    """Sum of the squared weights of ``words``, always added up in their order."""
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def _words_by_weight(titles: DataFrame) -> DataFrame:
    """``text`` with its ``words``, the rarest first; words of all issues and titles without others are left out."""
    texts = titles.groupBy("text").agg(F.count("*").alias("issues"))
    words = texts.withColumn("word", F.explode(F.split("text", " "))).filter("word != ''")
    share = titles.select(F.count("*")).scalar() / F.sum("issues")
    weights = words.groupBy("word").agg(F.pow(F.log(share), 2).alias("weight")).filter("weight > 0")
    return words.join(weights, "word").groupBy("text").agg(
        F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))


def _matches(asking: DataFrame, index: DataFrame) -> DataFrame:
    """Pairs of entries whose rarest common word is the one looked up, with their similarity."""
    theirs = index.select(
        "repo_id", "word", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("entry").alias("other"),
        F.col("words").alias("other_words"), F.col("size").alias("other_size"), F.col("first_id").alias("other_first"))
    ours = asking.withColumn("part", F.pmod(F.xxhash64("entry"), "parts").cast("int"))
    shared = F.array_intersect("words", "other_words")
    similarity = F.round(_weight(shared) / F.sqrt(_weight(F.col("words")) * _weight(F.col("other_words"))), DECIMALS)
    return ours.join(theirs, ["repo_id", "word", "part"]).filter(shared[0]["word"] == F.col("word")).select(
        "repo_id", "entry", "other", "other_size", "other_first", similarity.alias("similarity")).filter("similarity > 0")


def related_issues(issues: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` issues of the same repository with the most similar titles, per issue.

    Similarity is the cosine of the titles' words, each weighted by how rare it
    is among all issues. Equal similarities go to the smaller id. Issues without
    a title, or whose words no other issue of the repository uses, are absent.
    """
    newest = F.max(F.struct("ingested_at", "updated_at", "title", "repo_id")).alias("newest")
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("newest.title"), F.lit(r"([\p{L}\p{Nd}]+)"))))
    titles = stored(issues.groupBy("issue_id").agg(newest).select(
        "issue_id", "newest.repo_id", F.coalesce(F.array_join(words, " "), F.lit("")).alias("text")), "issue-titles")
    entry = F.array_join(F.transform("words", lambda word: word["word"]), " ")
    members = stored(titles.join(_words_by_weight(titles), "text").select("repo_id", "issue_id", entry.alias("entry"), "words"), "issue-entries")

    entries = members.groupBy("repo_id", "entry").agg(
        F.first("words").alias("words"), F.count("*").alias("size"), F.min("issue_id").alias("first_id"))
    # How similar a title can be at most that shares this word but none before it.
    rest = _weight(F.slice("words", F.col("place") + 1, F.size("words")))
    postings = entries.select("*", F.posexplode("words").alias("place", "at")).withColumn(
        "reach", F.sqrt(rest / _weight(F.col("words")))).withColumn("word", F.col("at.word")).drop("at")
    lengths = postings.groupBy("repo_id", "word").agg(F.ceil(F.count("*") / ENTRIES_AT_ONCE).cast("int").alias("parts"))
    index = stored(postings.join(lengths, ["repo_id", "word"]), "issue-words")

    # An issue is among its own entry's, hence one more.
    best = Window.partitionBy("repo_id", "entry").orderBy(F.desc("similarity"), "other_first")
    keep = lambda matches: matches.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most + 1)
    near = stored(keep(_matches(index.filter("place = 0"), index)), "near-titles")
    so_far = F.sum("other_size").over(best.rowsBetween(Window.unboundedPreceding, 0))
    reached = near.withColumn("so_far", so_far).filter(F.col("so_far") > most).groupBy("repo_id", "entry").agg(
        F.max("similarity").alias("needed"))
    slack = 10.0 ** -DECIMALS
    further = index.filter("place > 0").join(reached, ["repo_id", "entry"], "left").filter(
        F.col("reach") >= F.coalesce("needed", F.lit(0.0)) - slack).drop("needed")
    chosen = keep(near.drop("rank").unionByName(_matches(further, index)))

    by_id = Window.partitionBy("repo_id", "entry").orderBy("issue_id")
    first = members.select("repo_id", "entry", "issue_id").withColumn("rank", F.row_number().over(by_id)).filter(
        F.col("rank") <= most + 1).select("repo_id", F.col("entry").alias("other"), F.col("issue_id").alias("related_issue_id"))
    ranked = F.row_number().over(Window.partitionBy("repo_id", "entry").orderBy(F.desc("similarity"), "related_issue_id"))
    related = chosen.drop("rank").join(first, ["repo_id", "other"]).withColumn("rank", ranked).filter(F.col("rank") <= most + 1).groupBy(
        "repo_id", "entry").agg(F.sort_array(F.collect_list(F.struct("rank", "related_issue_id", "similarity"))).alias("related"))
    others = F.slice(F.filter("related", lambda one: one["related_issue_id"] != F.col("issue_id")), 1, most)
    return members.join(related, ["repo_id", "entry"]).select(
        "repo_id", "issue_id", F.posexplode(others).alias("place", "one")).select(
        "repo_id", "issue_id", (F.col("place") + 1).alias("rank"), "one.related_issue_id", "one.similarity")
