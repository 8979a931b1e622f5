"""Invariants: row counts carried through, idempotence, totals, partitioning."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from devpulse.functions import discussion_level, pr_size
from devpulse.operators.latest import latest_pull_requests
from devpulse.plans import publish
from devpulse.plans.models import Models
from devpulse.sources.tables import RAW_SCHEMAS, Tables, read_table
from tests.compare import normalised_rows


@pytest.fixture(params=["sf001", "odd"])
def models(request, spark):
    return Models(Tables(spark, request.getfixturevalue(request.param)))


def test_facts_keep_staging_row_counts(models):
    assert models.fct_commits.count() == models.stg_commits.count()
    assert models.fct_pull_requests.count() == models.stg_pull_requests.count()
    assert models.fct_issues.count() == models.stg_issues.count()
    assert models.dim_repos.count() == models.stg_repos.count()


def test_latest_snapshot_is_idempotent(models):
    once = latest_pull_requests(models.tables.pull_requests)
    twice = latest_pull_requests(once)
    assert normalised_rows(once.collect()) == normalised_rows(twice.collect())
    assert once.count() == models.tables.pull_requests.select("pr_id").distinct().count()


def test_activity_totals_add_up(models):
    bad = models.agg_repo_activity.filter(
        (F.col("merged_prs") + F.col("unmerged_prs") != F.col("total_prs"))
        | (F.col("closed_issues") + F.col("open_issues") != F.col("total_issues"))
        | (F.col("active_days") < 0)
    )
    assert bad.count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = Tables(spark, sf001)
    few = SimpleNamespace(**{t: getattr(base, t).coalesce(1) for t in RAW_SCHEMAS})
    many = SimpleNamespace(**{t: getattr(base, t).repartition(13) for t in RAW_SCHEMAS})
    for name in ("agg_repo_activity", "agg_contributor_stats", "dim_users", "stg_pull_requests"):
        a = normalised_rows(Models(few).model(name).collect())
        b = normalised_rows(Models(many).model(name).collect())
        assert a == b, name


def test_load_mismatch_fails_the_run(spark, sf0001):
    import random

    commits = read_table(spark, sf0001, "commits")
    # A made-up dataset that yields different rows every time it is read.
    coin = F.udf(lambda: random.random(), "double").asNondeterministic()
    unstable = commits.filter(coin() < 0.5)
    with pytest.raises(publish.LoadMismatch):
        publish.load_raw_tables(spark, {"commits": unstable}, tempfile.mkdtemp(prefix="raw-"))


def test_pr_size_and_discussion_buckets_cover_nulls(spark):
    # Made-up line and comment counts around the bucket edges, NULLs included.
    df = spark.createDataFrame(
        [(10, 5, 0), (40, 200, 4), (None, 1, None), (300, 0, 5)],
        "a int, d int, c int",
    )
    got = [tuple(r) for r in df.select(pr_size("a", "d"), discussion_level("c")).collect()]
    assert got == [("small", "no discussion"), ("medium", "light discussion"),
                   ("large", "heavy discussion"), ("large", "heavy discussion")]
