"""Upserts, the incremental commit fact and the snapshots they rely on."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from devpulse import jobs
from devpulse.operators.latest import latest_issues, latest_pull_requests
from devpulse.plans import incremental
from devpulse.sources.tables import read_table
from tests.compare import normalised_rows


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _same(a, b):
    assert a.columns == b.columns
    assert normalised_rows(a.collect()) == normalised_rows(b.collect())


def test_upserted_pull_requests_equal_latest_snapshots(spark, data_dir):
    got = jobs.upsert_pull_requests_latest(spark, data_dir)
    _same(got, latest_pull_requests(read_table(spark, data_dir, "pull_requests")))


def test_upserted_issues_equal_latest_rows(spark, data_dir):
    got = jobs.upsert_issues_latest(spark, data_dir)
    _same(got, latest_issues(read_table(spark, data_dir, "issues")))


def test_merging_a_batch_twice_changes_nothing(spark, sf001):
    rows = read_table(spark, sf001, "pull_requests")
    table = incremental.pull_request_table(spark, tempfile.mkdtemp(prefix="snapshots-"), rows.schema)
    dates = incremental.ingest_run_dates(rows)
    table.merge(incremental.rows_of_run(rows, dates[0]), 0)
    first = normalised_rows(table.read().collect())
    table.merge(incremental.rows_of_run(rows, dates[0]), 0)
    assert normalised_rows(table.read().collect()) == first
    table.merge(incremental.rows_of_run(rows, dates[0]), 1)
    assert normalised_rows(table.read().collect()) == first


def test_older_snapshot_never_replaces_newer(spark):
    # Made-up snapshots of one pull request: a newer closed one, then an older open one.
    newer = spark.createDataFrame([(1, "closed")], "pr_id long, state string").select(
        "pr_id", "state", F.expr("TIMESTAMP_NTZ '2025-01-02 00:00:00'").alias("updated_at"),
        F.expr("TIMESTAMP_NTZ '2026-01-02 00:00:00'").alias("ingested_at"))
    older = newer.select("pr_id", F.lit("open").alias("state"), "updated_at",
                         F.expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'").alias("ingested_at"))
    table = incremental.Snapshots(
        spark, tempfile.mkdtemp(prefix="snapshots-"), newer.schema, incremental.newest_rows(["pr_id"], ["ingested_at", "updated_at"]))
    table.merge(newer, 0)
    table.merge(older, 1)
    assert [r.state for r in table.read().collect()] == ["closed"]


def test_incremental_fact_equals_full_fact(spark, data_dir):
    _same(jobs.incremental_fct_commits(spark, data_dir), jobs.fct_commits(spark, data_dir))


def test_repeated_run_adds_nothing(spark, sf001):
    commits = read_table(spark, sf001, "commits")
    repos = read_table(spark, sf001, "repos")
    fact = incremental.IncrementalCommitFact(spark, tempfile.mkdtemp(prefix="fact-"))
    fact.run(commits, repos)
    fact.run(commits, repos)
    assert fact.read().count() == commits.count()


def test_a_stopped_batch_is_repeated(spark, odd):
    rows = read_table(spark, odd, "pull_requests")
    table = incremental.pull_request_table(spark, tempfile.mkdtemp(prefix="snapshots-"), rows.schema)
    assert table.read().count() == 0
    parts = [rows.filter(F.pmod(F.col("pr_id"), F.lit(3)) == part) for part in range(3)]
    table.merge(parts[0], 0)
    table.merge(parts[1].limit(5), 1)  # all that a stopped run got done
    table.merge(parts[1], 1)
    table.merge(parts[2], 2)
    assert normalised_rows(table.read().collect()) == normalised_rows(latest_pull_requests(rows).collect())


def test_history_is_the_same_for_any_order_of_batches(spark, odd):
    rows = read_table(spark, odd, "pull_requests").filter("updated_at IS NOT NULL")
    dates = incremental.ingest_run_dates(rows)
    table = incremental.pull_request_versions(spark, tempfile.mkdtemp(prefix="snapshots-"))
    for version, date in enumerate([*reversed(dates), dates[0]]):
        table.merge(incremental.rows_of_run(rows, date), version)
    _same(incremental.pull_request_history(table.read()), jobs.pull_request_history(spark, odd))
