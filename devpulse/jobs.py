"""Runnable jobs: each takes a Spark session and a data folder.

A data folder holds the landed datasets as ``<table>.parquet``. Every job
reads the tables it needs from there and returns a DataFrame; nothing is
collected. Jobs that write (landing, loading, publishing, streaming and
incremental runs) write under a fresh run folder inside the session's
shared checkpoint folder (``spark.checkpoint.dir``), see ``devpulse.runs``.

Run one from the command line with ``python -m devpulse JOB DATA_DIR``.
"""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import runs
from devpulse.plans import (
    analytics, checks, collaboration, dashboard, erasure, estimates, identities, incremental, influence, ingest, mart_updates,
    publish, refetch, related,
)
from devpulse.plans.models import Models
from devpulse.sources import fetch, pages
from devpulse.sources.tables import ACTIVITY_TABLES, RAW_SCHEMAS, Tables


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models(Tables(spark, data_dir))


# ---------------------------------------------------------------- staging


def stg_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of repos: renamed columns, one row per raw row."""
    return _models(spark, data_dir).stg_repos


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of commits: renamed columns, repeated commits kept."""
    return _models(spark, data_dir).stg_commits


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of pull requests: the latest snapshot of each one."""
    return _models(spark, data_dir).stg_pull_requests


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of issues: renamed columns, repeated issues kept."""
    return _models(spark, data_dir).stg_issues


def stg_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of contributors: contributions renamed, rows kept."""
    return _models(spark, data_dir).stg_contributors


# ---------------------------------------------------------------- analytics


def dim_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository dimension with the count of distinct human contributors."""
    return _models(spark, data_dir).dim_repos


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension: one row per commit author login."""
    return _models(spark, data_dir).dim_users


def fct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit fact with language, week and month."""
    return _models(spark, data_dir).fct_commits


def fct_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-request fact: latest snapshots with merge time and size."""
    return _models(spark, data_dir).fct_pull_requests


def fct_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue fact with close time and discussion level."""
    return _models(spark, data_dir).fct_issues


def agg_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which repositories are most actively maintained: per-repo activity."""
    return _models(spark, data_dir).agg_repo_activity


def agg_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary language: repos, stars, commits and pull requests."""
    return _models(spark, data_dir).agg_language_trends


def agg_contributor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit author and repository: commits, PRs and issues opened."""
    return _models(spark, data_dir).agg_contributor_stats


# ---------------------------------------------------------------- data checks


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45 data tests of the models, one pass/fail row per rule.

    The offending rows of each failing rule are written beside the report.
    """
    return checks.write_report(_models(spark, data_dir), runs.new_run_dir(spark, "data-tests"))


def null_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose required fields are NULL, counted per table and field."""
    return checks.null_required_fields(Tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that occur more than once in the raw tables."""
    return checks.duplicate_keys(Tables(spark, data_dir))


def unexpected_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-request and issue states other than 'open' and 'closed'."""
    return checks.unexpected_states(Tables(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits, pull requests and issues whose repo_id has no repository."""
    return checks.orphan_facts(Tables(spark, data_dir))


def merged_before_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pull-request snapshots merged before they were created."""
    return checks.merged_before_created(Tables(spark, data_dir).pull_requests)


def commit_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits with no date, dated before 2024, or dated after ingestion."""
    return checks.commit_time_outliers(Tables(spark, data_dir).commits)


def repo_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows whose repo name disagrees with the repos table."""
    return checks.repo_name_mismatches(Tables(spark, data_dir))


def reopened_issue_close_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues whose state and close time disagree."""
    return checks.reopened_issue_close_times(Tables(spark, data_dir).issues)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between landed and declared schemas; fails on missing required columns."""
    return checks.schema_drift_report(spark, Tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every activity table, as a load report."""
    return checks.table_row_counts(Tables(spark, data_dir), ACTIVITY_TABLES)


def contributor_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor rows per contributor type."""
    return checks.contributor_type_breakdown(Tables(spark, data_dir).contributors)


# ---------------------------------------------------------------- ingest


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every status-200 JSON-array page, in page order."""
    return pages.page_records(Tables(spark, data_dir).api_pages).select(
        "fetch_id", "entity", "repo_full_name", "page", "position", "record"
    )


def page_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response pages each fetch may use under the page cap."""
    return pages.page_cap(Tables(spark, data_dir).api_pages).select(
        "fetch_id", "entity", "repo_full_name", "page", "record_count"
    )


def resolve_repo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked repo list matched to repo ids, unresolvable names skipped."""
    t = Tables(spark, data_dir)
    return ingest.resolve_repo_ids(t.tracked_repos, t.repos)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """API records the ingests reject, with the reason."""
    t = Tables(spark, data_dir)
    return ingest.quarantine_bad_records(t.api_pages, t.repos)


def _land(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    t = Tables(spark, data_dir)
    run = runs.new_run_dir(spark, f"ingest-{entity}")
    table = ingest.LANDED_TABLE[entity]
    result = ingest.ingest_entity(t.api_pages, t.repos, entity).landed(f"{run}/parsed/{table}.parquet")
    runs.write_dataset(result.rows, f"{run}/{table}.parquet")
    runs.write_dataset(result.rejected, f"{run}/quarantine/{table}.parquet")
    runs.write_dataset(result.skipped, f"{run}/skipped/{table}.parquet")
    landed = spark.read.parquet(f"{run}/{table}.parquet")
    if entity == "contributors":
        report = checks.contributor_type_breakdown(landed)
        runs.write_dataset(report, f"{run}/reports/contributor_types.parquet")
    return landed


def ingest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the repos dataset from repository API responses."""
    return _land(spark, data_dir, "repos")


def ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the commits dataset from capped commit pages."""
    return _land(spark, data_dir, "commits")


def ingest_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pull_requests dataset from capped pull-request pages."""
    return _land(spark, data_dir, "pulls")


def ingest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the issues dataset from capped issue pages, pull requests left out."""
    return _land(spark, data_dir, "issues")


def ingest_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the contributors dataset from capped contributor pages."""
    return _land(spark, data_dir, "contributors")


def commits_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed commits authored on or after 2024-01-01 00:00 UTC."""
    return ingest.commits_since(Tables(spark, data_dir).commits)


def recent_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repo, the 500 most recently updated pull requests."""
    return analytics.recent_per_repo(Tables(spark, data_dir).pull_requests)


# ---------------------------------------------------------------- analyses


def first_time_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and active commit authors per repository per month."""
    return analytics.first_time_contributors(Tables(spark, data_dir).commits)


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each repository's commits are on its top authors."""
    return analytics.contributor_concentration(Tables(spark, data_dir).commits)


def bot_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each repository's commits made by bot accounts."""
    t = Tables(spark, data_dir)
    return analytics.bot_commit_share(t.commits, t.contributors)


def cross_repo_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributors listed in several repositories."""
    return analytics.cross_repo_contributors(Tables(spark, data_dir).contributors)


def users_with_multiple_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit logins seen with more than one email address."""
    return analytics.users_with_multiple_emails(Tables(spark, data_dir).commits)


def unlinked_commit_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails of commits with no linked login."""
    return analytics.unlinked_commit_emails(Tables(spark, data_dir).commits)


def shared_commits_across_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits whose sha appears in more than one repository."""
    return analytics.shared_commits_across_repos(Tables(spark, data_dir).commits)


def pr_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests whose state changed between ingested snapshots."""
    return analytics.pr_state_transitions(Tables(spark, data_dir).pull_requests)


def stale_open_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open pull requests idle for 30 days before 2026-01-01."""
    t = Tables(spark, data_dir)
    return analytics.stale_open_pull_requests(t.pull_requests, t.repos)


def longest_commit_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's longest run of consecutive commit days."""
    return analytics.longest_commit_streak(Tables(spark, data_dir).commits)


def daily_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commit authors and commits per calendar day."""
    return analytics.daily_active_authors(Tables(spark, data_dir).commits)


def contributors_without_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed human contributors with no commit in that repository."""
    t = Tables(spark, data_dir)
    return analytics.contributors_without_commits(t.contributors, t.commits)


def monthly_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commits, pull requests and issues per repository."""
    t = Tables(spark, data_dir)
    return analytics.monthly_repo_activity(t.commits, t.pull_requests, t.issues)


def weekly_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and distinct authors per repository per week."""
    return analytics.weekly_commit_counts(Tables(spark, data_dir).commits)


def pr_throughput_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests opened, merged and closed unmerged per week."""
    return analytics.pr_throughput_by_week(Tables(spark, data_dir).pull_requests)


def pr_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests per repository and size bucket, with the merged share."""
    return analytics.pr_size_distribution(Tables(spark, data_dir).pull_requests)


def merge_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours to merge per language and size bucket."""
    t = Tables(spark, data_dir)
    return analytics.merge_time_by_size(t.pull_requests, t.repos)


def issue_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues per repository and label."""
    return analytics.issue_label_counts(Tables(spark, data_dir).issues)


def issue_close_time_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum hours to close issues per label."""
    return analytics.issue_close_time_by_label(Tables(spark, data_dir).issues)


def issue_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-issue backlog per repository at each month's end."""
    return analytics.issue_backlog_by_month(Tables(spark, data_dir).issues)


def top_contributors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commit authors with most commits in each repository."""
    return analytics.top_contributors_per_repo(Tables(spark, data_dir).commits)


def repo_leaderboard_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most-starred repositories of each language."""
    return analytics.repo_leaderboard_by_language(Tables(spark, data_dir).repos)


# ---------------------------------------------------------------- estimates


def approx_unique_commit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commit authors per repository."""
    return estimates.approx_unique_commit_authors(Tables(spark, data_dir).commits)


def approx_merge_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to merge per repository."""
    return estimates.approx_merge_time_quantiles(Tables(spark, data_dir).pull_requests)


def approx_daily_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commit authors per day."""
    return estimates.approx_daily_active_authors(Tables(spark, data_dir).commits)


def heavy_hitter_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit authors responsible for at least 1% of all commits."""
    return estimates.heavy_hitter_authors(Tables(spark, data_dir).commits)


# ---------------------------------------------------------------- publishing


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every staging and analytics model; row count per model."""
    root = runs.new_run_dir(spark, "build-marts")
    return publish.build_marts(_models(spark, data_dir), root)


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five landed datasets into raw tables and reconcile counts."""
    t = Tables(spark, data_dir)
    datasets = {name: getattr(t, name) for name in RAW_SCHEMAS}
    return publish.load_raw_tables(spark, datasets, runs.new_run_dir(spark, "load-raw"))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, land, load, publish and test in one run; the data-test report."""
    t = Tables(spark, data_dir)
    root = runs.new_run_dir(spark, "refresh")
    return publish.refresh_all(spark, t.api_pages, t.repos, t.tracked_repos, root)


def publish_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish activity by month, language and owner with every subtotal as one table."""
    cube = dashboard.dashboard_cube(_models(spark, data_dir))
    return spark.table(publish.publish_table(
        cube, publish.ANALYTICS_LAYER, "dashboard_cube", runs.new_run_dir(spark, "dashboard")))


# ---------------------------------------------------------------- incremental


def upsert_pull_requests_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pull-request snapshots, one ingest run at a time, into a keyed table."""
    rows = Tables(spark, data_dir).pull_requests
    table = incremental.pull_request_table(
        spark, runs.new_run_dir(spark, "upsert-pulls"), rows.schema
    )
    return incremental.upsert_by_run(table, rows)


def upsert_issues_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge issues, one ingest run at a time, into a table keyed by issue id."""
    rows = Tables(spark, data_dir).issues
    table = incremental.issue_table(spark, runs.new_run_dir(spark, "upsert-issues"), rows.schema)
    return incremental.upsert_by_run(table, rows)


def incremental_fct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commit fact run by run, as commits arrive by ingest date."""
    t = Tables(spark, data_dir)
    fact = incremental.IncrementalCommitFact(spark, runs.new_run_dir(spark, "fct-commits"))
    for run_date in incremental.ingest_run_dates(t.commits):
        if run_date is None:
            arrived = t.commits.filter(F.col("ingested_at").isNull())
        else:
            arrived = t.commits.filter(
                F.col("ingested_at").isNull()
                | (F.col("ingested_at").cast("date") <= F.lit(run_date))
            )
        fact.run(arrived, t.repos)
    return fact.read()


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the eight analytics models up to date ingest by ingest; rows of each model after each one."""
    t = Tables(spark, data_dir)
    return mart_updates.update_marts({name: getattr(t, name) for name in RAW_SCHEMAS}, runs.new_run_dir(spark, "mart-updates"))


def pull_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each pull request with its validity period, merged one ingest run at a time."""
    rows = Tables(spark, data_dir).pull_requests.filter(F.col("updated_at").isNotNull())
    table = incremental.pull_request_versions(spark, runs.new_run_dir(spark, "pull-history"))
    return incremental.pull_request_history(incremental.upsert_by_run(table, rows))


# ---------------------------------------------------------------- fetching


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response the page fetcher takes when the recorded service answers it, with its waits."""
    t = Tables(spark, data_dir)
    return fetch.replay_pages(refetch.known_targets(t.request_log, t.repos))


def fetch_and_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages of every target, land the five datasets and report on each target."""
    t = Tables(spark, data_dir)
    return refetch.fetch_and_ingest(t.request_log, t.repos, runs.new_run_dir(spark, "fetch-and-ingest"))


def fetch_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every tracked repository from the service at ACTIVITY_API_ROOT and land the five datasets.

    ACTIVITY_API_TOKEN may hold an access token.
    """
    root, token = os.environ["ACTIVITY_API_ROOT"], os.environ.get("ACTIVITY_API_TOKEN")
    return refetch.fetch_tracked_repos(
        Tables(spark, data_dir).tracked_repos, lambda: fetch.urllib_transport(token), root.rstrip("/"),
        runs.new_run_dir(spark, "fetch-live"), int(time.time()))


# ---------------------------------------------------------------- streaming


def stream_ingest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest commit pages as a stream; the commit rows once it has drained."""
    from devpulse.streaming import file_stream, ingest_commits

    run = runs.new_run_dir(spark, "stream-commits")
    query = ingest_commits.start(
        file_stream(spark, data_dir, "api_pages"), f"{run}/landed", f"{run}/checkpoint"
    )
    query.awaitTermination()
    result = ingest_commits.result(spark, f"{run}/landed", Tables(spark, data_dir).repos)
    ingest_commits.write_quarantine(result, f"{run}/quarantine")
    return result.rows


def stream_latest_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest snapshot per pull request from a stream of snapshots."""
    from devpulse.streaming import file_stream, latest_pull_requests

    run = runs.new_run_dir(spark, "stream-pulls")
    stream = file_stream(spark, data_dir, "pull_requests")
    table = incremental.pull_request_table(spark, f"{run}/table", stream.schema)
    latest_pull_requests.start(stream, table, f"{run}/checkpoint").awaitTermination()
    return table.read()


def stream_repo_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running commit totals per repository over the commit stream."""
    from devpulse.streaming import file_stream, repo_commit_counts

    run = runs.new_run_dir(spark, "stream-counts")
    counts = f"{run}/counts"
    repo_commit_counts.start(file_stream(spark, data_dir, "commits"), counts, f"{run}/checkpoint").awaitTermination()
    return repo_commit_counts.totals(spark, counts)


def stream_first_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each pull request waited for its first review, from streams of both."""
    from devpulse.streaming import file_stream, first_reviews

    run = runs.new_run_dir(spark, "stream-first-reviews")
    table = first_reviews.snapshots(spark, f"{run}/seen")
    first_reviews.start(
        file_stream(spark, data_dir, "pull_requests"), file_stream(spark, data_dir, "review_events"), table, f"{run}/checkpoint",
    ).awaitTermination()
    return first_reviews.waits(table.read())


# ---------------------------------------------------------------- project health


def weekend_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each repository's commits made on weekends."""
    return analytics.weekend_commit_share(Tables(spark, data_dir).commits)


def pr_merge_rate_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests opened and merged per author, with merge rate and time."""
    return analytics.pr_merge_rate_by_author(Tables(spark, data_dir).pull_requests)


def lapsed_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human contributors whose last commit in the repository is 180+ days old."""
    t = Tables(spark, data_dir)
    return analytics.lapsed_contributors(t.contributors, t.commits)


def open_issue_age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open issues per repository by age at 2026-01-01."""
    return analytics.open_issue_age_buckets(Tables(spark, data_dir).issues)


def monthly_commit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository and month against the previous month."""
    return analytics.monthly_commit_trend(Tables(spark, data_dir).commits)


def review_load_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests opened and merged, reviews and merges done, per author and month."""
    t = Tables(spark, data_dir)
    return analytics.review_load_by_author(t.pull_requests, t.review_events)


def unresolved_tracked_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked names without a repository, with the repository each probably means."""
    t = Tables(spark, data_dir)
    return ingest.unresolved_tracked_repos(t.tracked_repos, t.repos)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old each raw table's newest data is on 2026-01-10; logs a warning for stale ones."""
    return checks.source_freshness(
        Tables(spark, data_dir), ("repos", "commits", "pull_requests", "issues", "contributors"), datetime(2026, 1, 10))


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins and emails that belong to one person, with the person's commits."""
    return identities.resolve_author_identities(Tables(spark, data_dir).commits)


# ---------------------------------------------------------------- collaboration


def commit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests and issues that commit messages mention."""
    t = Tables(spark, data_dir)
    return collaboration.commit_references(t.commits, t.pull_requests, t.issues)


def pr_state_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state each pull request was in when it was reviewed."""
    t = Tables(spark, data_dir)
    return collaboration.pr_state_at_review(t.review_events, t.pull_requests)


def merge_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long pull requests stay unmerged in each repository, open ones included."""
    return collaboration.merge_time_curve(Tables(spark, data_dir).pull_requests)


def author_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's commits grouped into work sessions across repositories."""
    return collaboration.author_work_sessions(Tables(spark, data_dir).commits)


def authors_shared_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated commit authors that any two months share."""
    return collaboration.authors_shared_between_months(Tables(spark, data_dir).commits)


def commit_activity_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a repository's commit activity changed to a new level."""
    return collaboration.commit_activity_shifts(Tables(spark, data_dir).commits)


def related_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five issues of the same repository with the most similar titles, to find duplicates."""
    return related.related_issues(Tables(spark, data_dir).issues)


def reviewer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers ranked by whose work they review."""
    t = Tables(spark, data_dir)
    return influence.reviewer_influence(t.review_events, t.pull_requests)


def erase_person(spark: SparkSession, data_dir: str, login: str = "tamsin-orro") -> DataFrame:
    """Write the activity tables without a person's names, logins and emails; rows erased per table."""
    t = Tables(spark, data_dir)
    return erasure.erase_person({name: getattr(t, name) for name in erasure.PERSONAL}, login, runs.new_run_dir(spark, "erase-person"))
