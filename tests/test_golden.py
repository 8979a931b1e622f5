"""Hand-worked expectations on a tiny set of activity rows.

The rows are made up for the test: four repos, five commits, five pull
request snapshots, four issues and five contributor rows, chosen to hit
clock-hour boundaries, calendar-day spans, NULL counters, repeated
snapshots and repos without activity. Expected values were worked out by
hand from the model definitions, independently of any engine.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from devpulse.plans import checks
from devpulse.plans.models import Models


def ts(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


T0 = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def models(spark):
    repos = spark.createDataFrame(
        [
            (1, "acme/alpha", "acme", "alpha", None, "Python", 100, 10, 1, 0, ts("01-01 00:00"), ts("01-02 00:00"), "", T0),
            (2, "acme/beta", "acme", "beta", None, "Python", 51, 5, 1, 0, ts("01-01 00:00"), ts("01-02 00:00"), "", T0),
            (3, "zed/gamma", "zed", "gamma", None, "Go", 30, 3, 1, 0, ts("01-01 00:00"), ts("01-02 00:00"), "", T0),
            (4, "zed/delta", "zed", "delta", None, None, 7, 0, 1, 0, ts("01-01 00:00"), ts("01-02 00:00"), "", T0),
        ],
        "repo_id long, full_name string, owner_login string, name string, description string, "
        "language string, stargazers_count long, forks_count long, watchers_count long, "
        "open_issues_count long, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "topics string, ingested_at timestamp_ntz",
    )
    commits = spark.createDataFrame(
        [
            ("c1", 1, "acme/alpha", "ann", "Ann Old", "a@x", "m", ts("01-07 23:59"), T0),
            ("c2", 1, "acme/alpha", "ann", "Ann New", "a@x", "m", ts("01-08 00:01"), T0),
            ("c3", 1, "acme/alpha", None, "Ghost", "g@x", "m", ts("02-01 12:00"), T0),
            ("c4", 2, "acme/beta", "ann", "Ann Mid", "a@x", "m", ts("01-08 00:00"), T0),
            ("c5", 4, "zed/delta", "bob", "Bob", "b@x", "m", ts("03-01 08:00"), T0),
        ],
        "sha string, repo_id long, repo_full_name string, author_login string, "
        "author_name string, author_email string, message string, committed_at timestamp_ntz, "
        "ingested_at timestamp_ntz",
    )
    second = T0 + dt.timedelta(seconds=1)
    pulls = spark.createDataFrame(
        [
            (10, 1, 1, "acme/alpha", "t", "open", "ann", ts("01-10 10:59"), ts("01-10 10:59"), None, None, 0, 0, 1, 40, 9, 1, T0),
            (10, 1, 1, "acme/alpha", "t", "closed", "ann", ts("01-10 10:59"), ts("01-10 11:01"), ts("01-10 11:01"), ts("01-10 11:01"), 0, 0, 1, 40, 9, 1, second),
            (11, 2, 1, "acme/alpha", "t", "closed", "cy", ts("01-11 00:00"), ts("01-11 04:59"), ts("01-11 04:59"), ts("01-11 04:59"), 0, 0, 1, 50, 0, 1, T0),
            (12, 3, 1, "acme/alpha", "t", "open", "ann", ts("01-12 00:00"), ts("01-12 00:00"), None, None, 0, 0, 1, 200, 50, 1, T0),
            (13, 4, 3, "zed/gamma", "t", "closed", "cy", ts("01-13 00:00"), ts("01-13 00:00"), ts("01-13 00:00"), None, 0, 0, 1, None, 1, 1, T0),
        ],
        "pr_id long, pr_number long, repo_id long, repo_full_name string, title string, "
        "state string, author_login string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "closed_at timestamp_ntz, merged_at timestamp_ntz, comments int, review_comments int, "
        "commits int, additions int, deletions int, changed_files int, ingested_at timestamp_ntz",
    )
    issues = spark.createDataFrame(
        [
            (20, 1, 1, "acme/alpha", "t", "closed", "ann", ts("01-01 00:30"), ts("01-02 00:10"), ts("01-02 00:10"), 0, "", T0),
            (21, 2, 1, "acme/alpha", "t", "open", None, ts("01-03 00:00"), ts("01-03 00:00"), None, 4, "", T0),
            (22, 3, 2, "acme/beta", "t", "open", "bob", ts("01-04 00:00"), ts("01-04 00:00"), None, 5, "", T0),
            (23, 4, 3, "zed/gamma", "t", "open", "cy", ts("01-05 00:00"), ts("01-05 00:00"), None, None, "", T0),
        ],
        "issue_id long, issue_number long, repo_id long, repo_full_name string, title string, "
        "state string, author_login string, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "closed_at timestamp_ntz, comments int, labels string, ingested_at timestamp_ntz",
    )
    contributors = spark.createDataFrame(
        [
            (1, "acme/alpha", "ann", None, 5, "User", T0),
            (1, "acme/alpha", "ann", None, 5, "User", T0),
            (1, "acme/alpha", "ci[bot]", None, 9, "Bot", T0),
            (1, "acme/alpha", None, "Someone", 1, "Anonymous", T0),
            (2, "acme/beta", "bob", None, 2, "User", T0),
        ],
        "repo_id long, repo_full_name string, contributor_login string, contributor_name string, "
        "contributions int, contributor_type string, ingested_at timestamp_ntz",
    )
    return Models(SimpleNamespace(
        repos=repos, commits=commits, pull_requests=pulls, issues=issues, contributors=contributors
    ))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_dim_repos_counts_distinct_humans(models):
    got = {k: r.total_contributors for k, r in by(models.dim_repos, "repo_id").items()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0}


def test_dim_users_latest_identity(models):
    got = by(models.dim_users, "user_login")
    assert (got["ann"].user_name, got["ann"].total_commits, got["ann"].repos_contributed_to) == (
        "Ann New", 3, 2)
    assert (got["bob"].user_name, got["bob"].total_commits) == ("Bob", 1)


def test_fct_commits_weeks_start_monday(models):
    got = {k: r.commit_week for k, r in by(models.fct_commits, "commit_id").items()}
    assert got == {"c1": ts("01-01 00:00"), "c2": ts("01-08 00:00"), "c3": ts("01-29 00:00"),
                   "c4": ts("01-08 00:00"), "c5": ts("02-26 00:00")}


def test_fct_pull_requests_hours_and_sizes(models):
    got = by(models.fct_pull_requests, "pr_id")
    assert len(got) == 4
    assert (got[10].is_merged, got[10].hours_to_merge, got[10].pr_size) == (True, 1, "small")
    assert (got[11].is_merged, got[11].hours_to_merge, got[11].pr_size) == (True, 4, "medium")
    assert (got[12].is_merged, got[12].hours_to_merge, got[12].pr_size) == (False, None, "large")
    assert (got[13].is_merged, got[13].hours_to_merge, got[13].pr_size) == (False, None, "large")


def test_fct_issues_close_hours_and_discussion(models):
    got = by(models.fct_issues, "issue_id")
    assert (got[20].is_closed, got[20].hours_to_close, got[20].discussion_level) == (
        True, 24, "no discussion")
    assert got[21].discussion_level == "light discussion"
    assert got[22].discussion_level == got[23].discussion_level == "heavy discussion"


def test_agg_repo_activity(models):
    got = by(models.agg_repo_activity, "repo_id")
    assert set(got) == {1, 2, 4}
    r1 = got[1]
    assert (r1.total_commits, r1.unique_commit_authors, r1.active_days) == (3, 1, 25)
    assert (r1.total_prs, r1.merged_prs, r1.unmerged_prs) == (3, 2, 1)
    assert (r1.avg_hours_to_merge, r1.avg_lines_changed_per_pr, r1.pr_merge_rate) == (
        2.5, 116.0, "66.7%")
    assert (r1.total_issues, r1.closed_issues, r1.open_issues) == (2, 1, 1)
    assert (r1.avg_hours_to_close, r1.issue_closure_rate) == (24.0, "50%")
    for repo in (2, 4):
        r = got[repo]
        assert (r.total_commits, r.unique_commit_authors, r.active_days) == (1, 1, 0)
        assert (r.pr_merge_rate, r.issue_closure_rate) == ("0%", "0%")
        assert (r.total_prs, r.avg_hours_to_merge, r.avg_lines_changed_per_pr) == (0, 0.0, 0.0)
    assert (got[2].total_issues, got[2].open_issues) == (1, 1)
    assert got[4].total_issues == 0


def test_agg_language_trends(models):
    got = by(models.agg_language_trends, "primary_language")
    assert set(got) == {"Python", "Go"}
    p = got["Python"]
    assert (p.total_repos, p.total_stars, p.total_forks, p.avg_stars_per_repo) == (2, 151, 15, 75.5)
    assert (p.total_commits, p.unique_contributors, p.total_prs, p.avg_hours_to_merge) == (
        4, 1, 3, 2.5)
    g = got["Go"]
    assert (g.total_repos, g.total_stars, g.total_forks, g.avg_stars_per_repo) == (1, 30, 3, 30.0)
    assert (g.total_commits, g.unique_contributors, g.total_prs, g.avg_hours_to_merge) == (
        0, 0, 1, 0.0)


def test_agg_contributor_stats(models):
    got = {(r.author_login, r.repo_id): r for r in models.agg_contributor_stats.collect()}
    assert set(got) == {("ann", 1), ("ann", 2), ("bob", 4)}
    a = got[("ann", 1)]
    assert (a.total_commits, a.active_days, a.total_prs, a.merged_prs, a.total_issues_opened) == (
        2, 1, 2, 1, 1)
    for key in (("ann", 2), ("bob", 4)):
        r = got[key]
        assert (r.total_commits, r.total_prs, r.merged_prs, r.total_issues_opened) == (1, 0, 0, 0)


def test_data_tests_fail_only_on_missing_language(models):
    report = checks.run_data_tests(models).collect()
    assert len(report) == 45
    failed = {(r.model, r.column_name, r.rule): r.failures for r in report if not r.passed}
    assert failed == {
        ("stg_repos", "primary_language", "not_null"): 1,
        ("dim_repos", "primary_language", "not_null"): 1,
    }


def test_results_do_not_depend_on_session_time_zone(spark, models):
    before = sorted(map(tuple, models.fct_pull_requests.collect()), key=repr)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, models.fct_pull_requests.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
