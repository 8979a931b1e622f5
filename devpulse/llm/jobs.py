"""Runnable corpus jobs: each takes a Spark session and a data folder.

A data folder holds ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as ``<table>.parquet``. Every job works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    bpe, centroids, decontamination, divergence, line_dedup, merge_automaton, quality, secrets, sharding, simhash,
    surrogates, top_k, url_filter)
from devpulse.llm.url_filter import Rule
from devpulse.sources.tables import read_table

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SHARDS = 16
CLUSTERS = 40
#: Keys the surrogates of the job below; deployments call the operator with a key of their own.
SURROGATE_KEY = "corpus"


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url by fixed rules and by what labelled pages of its path template are like.

    The number in a page's path is that of the document it shows, whose
    quality label tells whether the page is bad.
    """
    bad = read_table(spark, data_dir, "labels").groupBy("doc_id").agg((1 - F.min("quality")).alias("bad"))
    number = F.regexp_extract(url_filter.url_path(F.col("url")), r"/(\d{1,18})(?:[/.]|$)", 1)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", number.try_cast("long").alias("doc_id"))
    return url_filter.judge_urls(pages.join(bad, "doc_id", "left"), URL_RULES, bad="bad")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE tokens and decode them again."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, removed="n_removed")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 shards by rendezvous hashing."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of edits."""
    return decontamination.find_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many were."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def word_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as lower-case word pieces and decode them again."""
    return merge_automaton.round_trip_digests(read_table(spark, data_dir, "documents"), merge_automaton.read_vocabulary())


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in one of 40 clusters, after five rounds."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), CLUSTERS)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language, and its most typical terms."""
    return divergence.source_divergences(read_table(spark, data_dir, "documents"))
