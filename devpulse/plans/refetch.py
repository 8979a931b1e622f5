"""Fetching every target and landing what came whole, with a report per target."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.topk import preview
from devpulse.plans import ingest
from devpulse.runs import run_concurrently, write_dataset
from devpulse.sources.fetch import FetchPolicy, Transport, complete_fetches, failed_fetches, fetch_pages, replay_pages
from devpulse.sources.tables import API_PAGES_SCHEMA

log = logging.getLogger(__name__)
TARGET = ["fetch_id", "entity", "repo_full_name"]


def known_targets(request_log: DataFrame, repos: DataFrame) -> DataFrame:
    """Requests for repositories themselves, and for lists of repositories that exist by exactly that name."""
    names = repos.select(F.col("full_name").alias("repo_full_name")).distinct().withColumn("_known", F.lit(True))
    return request_log.join(names, "repo_full_name", "left").filter(
        (F.col("entity") == "repos") | F.col("_known")).drop("_known")


def fetch_and_ingest(request_log: DataFrame, repos: DataFrame, root: str) -> DataFrame:
    """Land the five datasets below ``root`` and report each target as landed, failed or skipped.

    A target whose list did not come whole lands nothing. Rejected records go
    to ``quarantine`` with their reasons, and a few landed rows of each
    dataset to the log.
    """
    spark = request_log.sparkSession
    targets = request_log.select(*TARGET).distinct()
    known = known_targets(request_log, repos)
    write_dataset(replay_pages(known), f"{root}/pages.parquet")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    columns = [part.split()[0] for part in API_PAGES_SCHEMA.split(", ")]
    whole = pages.filter("complete").select(*columns)

    def land(entity: str) -> DataFrame:
        dataset = ingest.LANDED_TABLE[entity]
        result = ingest.ingest_entity(whole, repos, entity).landed(f"{root}/parsed/{dataset}.parquet")
        write_dataset(result.rows, f"{root}/landed/{dataset}.parquet")
        write_dataset(result.rejected, f"{root}/quarantine/{dataset}.parquet")
        rows = spark.read.parquet(f"{root}/landed/{dataset}.parquet")
        name = "full_name" if entity == "repos" else "repo_full_name"
        log.info("%s: %s", dataset, preview(rows, [name, "ingested_at"], [F.desc("ingested_at")]).collect())
        return result.parsed.groupBy("fetch_id", "repo_full_name").agg(
            F.count_if(F.col("reason").isNull()).alias("landed_rows"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_rows")).withColumn("entity", F.lit(entity))

    counts = run_concurrently([partial(land, entity) for entity in ingest.LANDED_TABLE])
    records = counts[0]
    for more in counts[1:]:
        records = records.unionByName(more)

    last = F.max_by("status", F.struct("page", "fetched_at"))
    fetched = pages.groupBy(*TARGET).agg(
        F.first("complete").alias("complete"), F.when(last != 200, last).alias("failed_status"),
        F.count_if(F.col("wait_seconds") > 0).alias("retries"), F.round(F.sum("wait_seconds"), 6).alias("wait_seconds"))
    tried = known.select(*TARGET).distinct().withColumn("_tried", F.lit(True))
    number = lambda name, zero: F.coalesce(name, F.lit(zero)).alias(name)
    return targets.join(tried, TARGET, "left").join(fetched, TARGET, "left").join(records, TARGET, "left").select(
        *TARGET,
        F.when(F.col("_tried").isNull(), "skipped").when(F.col("complete"), "landed").otherwise("failed").alias("outcome"),
        "failed_status", number("retries", 0), number("wait_seconds", 0.0), number("landed_rows", 0),
        number("rejected_rows", 0))


def fetch_tracked_repos(
    tracked_repos: DataFrame, transport_factory: Callable[[], Transport], api_root: str, root: str, fetch_id: int,
    policy: FetchPolicy | None = None, concurrency: int = 4, **clock,
) -> DataFrame:
    """Fetch every tracked repository from the live service and land the five datasets below ``root``.

    Repositories come first; the lists are then asked for by the names that the
    service gave, so renamed or vanished repositories cost one request. Responses
    are written as they came before anything reads them. Returns one row per
    repository and entity asked for: 'landed', or 'failed' with the highest status
    of the page that never came, and the rows landed. A list that did not come
    whole lands nothing.
    """
    spark = tracked_repos.sparkSession
    names = tracked_repos.select(F.trim("full_name").alias("repo_full_name")).filter("repo_full_name != ''").distinct()

    def fetch(targets: DataFrame, entities: list[str], name: str) -> DataFrame:
        pages = fetch_pages(targets, transport_factory, api_root, fetch_id, entities, policy, concurrency, **clock)
        write_dataset(pages, f"{root}/pages/{name}.parquet")
        return spark.read.parquet(f"{root}/pages/{name}.parquet")

    def land(pages: DataFrame, repos: DataFrame | None, entity: str) -> tuple[DataFrame, DataFrame]:
        dataset = ingest.LANDED_TABLE[entity]
        result = ingest.ingest_entity(pages, repos, entity).landed(f"{root}/parsed/{dataset}.parquet")
        write_dataset(result.rows, f"{root}/landed/{dataset}.parquet")
        write_dataset(result.rejected, f"{root}/quarantine/{dataset}.parquet")
        rows = result.parsed.filter("reason IS NULL").groupBy("repo_full_name").agg(F.count("*").alias("landed_rows"))
        return spark.read.parquet(f"{root}/landed/{dataset}.parquet"), rows.withColumn("entity", F.lit(entity))

    first = fetch(names, ["repos"], "repos")
    repos, rows = land(complete_fetches(first), None, "repos")
    lists = [entity for entity in ingest.LANDED_TABLE if entity != "repos"]
    found = repos.select(F.col("full_name").alias("repo_full_name")).distinct()
    pages = fetch(found, lists, "lists")
    whole = complete_fetches(pages)
    for _, more in run_concurrently([partial(land, whole, repos, entity) for entity in lists]):
        rows = rows.unionByName(more)
    every = first.unionByName(pages)
    failed = failed_fetches(every).select("entity", "repo_full_name", F.element_at("statuses", -1).alias("failed_status"))
    return every.select("entity", "repo_full_name").distinct().join(failed, ["entity", "repo_full_name"], "left").join(
        rows, ["entity", "repo_full_name"], "left").select(
        "entity", "repo_full_name", F.when(F.col("failed_status").isNull(), "landed").otherwise("failed").alias("outcome"),
        "failed_status", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"))
