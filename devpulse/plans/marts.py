"""Analytics models: two dimensions, three facts and three aggregates.

The models read the staging models. Aggregates are grouped before they are
joined, so every join in an aggregate runs between per-key rollups rather
than between raw activity rows, and no join can fan rows out. Joins with the
repository dimension are left to the planner: it broadcasts the dimension
when its measured size is under the broadcast threshold and falls back to a
sort-merge join (with adaptive skew splitting) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import (
    days_between,
    discussion_level,
    hours_between,
    month_start,
    percent_text,
    pr_size,
    week_start,
)


def repo_language(stg_repos: DataFrame) -> DataFrame:
    """One language per repository: that of its newest landed row.

    A repository fetched by several ingest runs has a row for each, so a
    plain join would repeat its activity.
    """
    newest = F.struct("ingested_at", "repo_updated_at", "primary_language")
    return stg_repos.groupBy("repo_id").agg(F.max(newest)["primary_language"].alias("primary_language"))


def dim_repos(stg_repos: DataFrame, stg_contributors: DataFrame) -> DataFrame:
    """Repo attributes plus the number of distinct human contributors.

    Contributors count when their type is exactly 'User' and they have a
    login; bots and anonymous entries are left out. Repos without any get 0.
    """
    humans = (
        stg_contributors.filter(
            (F.col("contributor_type") == "User") & F.col("contributor_login").isNotNull()
        )
        .groupBy("repo_id")
        .agg(F.count_distinct("contributor_login").alias("total_contributors"))
    )
    return stg_repos.join(humans, "repo_id", "left").select(
        "repo_id",
        "repo_full_name",
        "owner_login",
        "repo_name",
        "description",
        "primary_language",
        "stars",
        "forks",
        "watchers",
        "open_issues",
        "topics",
        F.coalesce(F.col("total_contributors"), F.lit(0).cast("long")).alias("total_contributors"),
        "repo_created_at",
        "repo_updated_at",
    )


def dim_users(stg_commits: DataFrame) -> DataFrame:
    """One row per commit author login, bots included.

    Name and email come from the login's latest commit (greatest
    ``committed_at``, NULL last, then greatest ``commit_id``), even when
    NULL there. One aggregation reads the commits once.
    """
    latest_key = F.struct("committed_at", "commit_id")
    return (
        stg_commits.filter(F.col("author_login").isNotNull())
        .groupBy("author_login")
        .agg(
            F.max_by(F.struct("author_name", "author_email"), latest_key).alias("identity"),
            F.count("*").alias("total_commits"),
            F.count_distinct("repo_id").alias("repos_contributed_to"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("latest_commit_at"),
        )
        .select(
            F.col("author_login").alias("user_login"),
            F.col("identity.author_name").alias("user_name"),
            F.col("identity.author_email").alias("user_email"),
            "total_commits",
            "repos_contributed_to",
            "first_commit_at",
            "latest_commit_at",
        )
    )


def fct_commits(stg_commits: DataFrame, stg_repos: DataFrame) -> DataFrame:
    """Each commit with its repo's language, week and month; no email."""
    return stg_commits.join(repo_language(stg_repos), "repo_id", "left").select(
        "commit_id",
        "repo_id",
        "repo_full_name",
        "author_login",
        "author_name",
        "commit_message",
        "committed_at",
        week_start("committed_at").alias("commit_week"),
        month_start("committed_at").alias("commit_month"),
        "primary_language",
        "ingested_at",
    )


def fct_pull_requests(stg_pull_requests: DataFrame, stg_repos: DataFrame) -> DataFrame:
    """Latest pull-request snapshots with merge flag, hours, size and dates."""
    merged = F.col("pr_merged_at").isNotNull()
    return stg_pull_requests.join(repo_language(stg_repos), "repo_id", "left").select(
        "pr_id",
        "pr_number",
        "repo_id",
        "repo_full_name",
        "pr_title",
        "pr_state",
        "author_login",
        "pr_created_at",
        "pr_closed_at",
        "pr_merged_at",
        "comment_count",
        "review_comment_count",
        "commit_count",
        "lines_added",
        "lines_deleted",
        "files_changed",
        "primary_language",
        merged.alias("is_merged"),
        F.when(merged, hours_between("pr_created_at", "pr_merged_at")).alias("hours_to_merge"),
        pr_size("lines_added", "lines_deleted").alias("pr_size"),
        week_start("pr_created_at").alias("pr_week"),
        month_start("pr_created_at").alias("pr_month"),
    )


def fct_issues(stg_issues: DataFrame, stg_repos: DataFrame) -> DataFrame:
    """Issues with close flag, hours to close, discussion level and dates."""
    closed = F.col("issue_closed_at").isNotNull()
    return stg_issues.join(repo_language(stg_repos), "repo_id", "left").select(
        "issue_id",
        "issue_number",
        "repo_id",
        "repo_full_name",
        "issue_title",
        "issue_state",
        "author_login",
        "issue_created_at",
        "issue_closed_at",
        "comment_count",
        "labels",
        "primary_language",
        closed.alias("is_closed"),
        F.when(closed, hours_between("issue_created_at", "issue_closed_at")).alias("hours_to_close"),
        discussion_level("comment_count").alias("discussion_level"),
        week_start("issue_created_at").alias("issue_week"),
        month_start("issue_created_at").alias("issue_month"),
    )


def _zero(c: str, typ: str = "long"):
    return F.coalesce(F.col(c), F.lit(0).cast(typ)).alias(c)


def agg_repo_activity(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame
) -> DataFrame:
    """Per repository with commits: activity totals, averages and rates.

    Anchored on commits: a repo with only pull requests or issues has no
    row. Pull requests and issues attach by ``repo_id`` alone. Missing
    counts and averages read 0 and missing rates '0%'.
    """
    commit_stats = (
        stg_commits.groupBy("repo_id", "repo_full_name")
        .agg(
            F.count("*").alias("total_commits"),
            F.count_distinct("author_login").alias("unique_commit_authors"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("last_commit_at"),
        )
    )
    merged = F.col("pr_merged_at").isNotNull()
    pr_stats = stg_pull_requests.groupBy("repo_id").agg(
        F.count("*").alias("total_prs"),
        F.count_if(merged).alias("merged_prs"),
        F.avg(F.when(merged, hours_between("pr_created_at", "pr_merged_at"))).alias("avg_merge"),
        F.avg(F.col("lines_added").cast("long") + F.col("lines_deleted").cast("long")).alias(
            "avg_lines"
        ),
    )
    closed = F.col("issue_closed_at").isNotNull()
    issue_stats = stg_issues.groupBy("repo_id").agg(
        F.count("*").alias("total_issues"),
        F.count_if(closed).alias("closed_issues"),
        F.avg(F.when(closed, hours_between("issue_created_at", "issue_closed_at"))).alias(
            "avg_close"
        ),
    )
    return repo_activity(commit_stats, pr_stats, issue_stats)


def repo_activity(commit_stats: DataFrame, pr_stats: DataFrame, issue_stats: DataFrame) -> DataFrame:
    """The activity model from per-repository statistics."""
    joined = commit_stats.join(pr_stats, "repo_id", "left").join(issue_stats, "repo_id", "left")
    total_prs = F.coalesce(F.col("total_prs"), F.lit(0).cast("long"))
    merged_prs = F.coalesce(F.col("merged_prs"), F.lit(0).cast("long"))
    total_issues = F.coalesce(F.col("total_issues"), F.lit(0).cast("long"))
    closed_issues = F.coalesce(F.col("closed_issues"), F.lit(0).cast("long"))
    return joined.select(
        "repo_id",
        "repo_full_name",
        "total_commits",
        "unique_commit_authors",
        "first_commit_at",
        "last_commit_at",
        days_between("first_commit_at", "last_commit_at").alias("active_days"),
        total_prs.alias("total_prs"),
        merged_prs.alias("merged_prs"),
        (total_prs - merged_prs).alias("unmerged_prs"),
        F.coalesce(F.round("avg_merge", 1), F.lit(0.0)).alias("avg_hours_to_merge"),
        F.coalesce(F.round("avg_lines", 0), F.lit(0.0)).alias("avg_lines_changed_per_pr"),
        percent_text(merged_prs, total_prs).alias("pr_merge_rate"),
        total_issues.alias("total_issues"),
        closed_issues.alias("closed_issues"),
        (total_issues - closed_issues).alias("open_issues"),
        F.coalesce(F.round("avg_close", 1), F.lit(0.0)).alias("avg_hours_to_close"),
        percent_text(closed_issues, total_issues).alias("issue_closure_rate"),
    ).orderBy(F.col("total_commits").desc(), "repo_id", "repo_full_name")


def agg_language_trends(
    stg_repos: DataFrame, stg_commits: DataFrame, stg_pull_requests: DataFrame
) -> DataFrame:
    """Per non-NULL primary language: repos, stars, forks, commits, PRs.

    Anchored on repos, so a language without activity still has a row.
    Commits are first reduced to one row per (repo, author) and pull
    requests to one row per repo, so the language lookup joins rollups.
    """
    lookup = repo_language(stg_repos).filter(F.col("primary_language").isNotNull())
    commit_stats = (
        stg_commits.groupBy("repo_id", "author_login")
        .agg(F.count("*").alias("n"))
        .join(lookup, "repo_id")
        .groupBy("primary_language")
        .agg(
            F.sum("n").alias("total_commits"),
            F.count_distinct("author_login").alias("unique_contributors"),
        )
    )
    hours = F.when(
        F.col("pr_merged_at").isNotNull(), hours_between("pr_created_at", "pr_merged_at")
    )
    pr_stats = (
        stg_pull_requests.groupBy("repo_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(hours).alias("hours_sum"),
            F.count(hours).alias("hours_n"),
        )
        .join(lookup, "repo_id")
        .groupBy("primary_language")
        .agg(
            F.sum("n").alias("total_prs"),
            F.try_divide(F.sum("hours_sum").cast("double"), F.sum("hours_n")).alias("avg_hours_to_merge"),
        )
    )
    return language_trends(language_totals(stg_repos), commit_stats, pr_stats)


def language_totals(stg_repos: DataFrame) -> DataFrame:
    """Repositories, stars and forks per language."""
    return stg_repos.filter(F.col("primary_language").isNotNull()).groupBy("primary_language").agg(
        F.count("*").alias("total_repos"),
        F.sum("stars").alias("total_stars"),
        F.sum("forks").alias("total_forks"),
        F.avg("stars").alias("avg_stars_per_repo"),
    )


def language_trends(repo_stats: DataFrame, commit_stats: DataFrame, pr_stats: DataFrame) -> DataFrame:
    """The language model from per-language statistics."""
    return (
        repo_stats.join(commit_stats, "primary_language", "left")
        .join(pr_stats, "primary_language", "left")
        .select(
            "primary_language",
            "total_repos",
            "total_stars",
            "total_forks",
            "avg_stars_per_repo",
            _zero("total_commits"),
            _zero("unique_contributors"),
            _zero("total_prs"),
            _zero("avg_hours_to_merge", "double"),
        )
        .orderBy(F.col("total_stars").desc_nulls_last(), "primary_language")
    )


def agg_contributor_stats(
    stg_commits: DataFrame, stg_pull_requests: DataFrame, stg_issues: DataFrame
) -> DataFrame:
    """Per commit author and repository: commit span, PRs and issues opened.

    Anchored on commits with a login; pull requests and issues attach by
    (login, repo_id), and pairs without them read 0.
    """
    has_login = F.col("author_login").isNotNull()
    commit_stats = (
        stg_commits.filter(has_login)
        .groupBy("author_login", "repo_id", "repo_full_name")
        .agg(
            F.count("*").alias("total_commits"),
            F.min("committed_at").alias("first_commit_at"),
            F.max("committed_at").alias("latest_commit_at"),
        )
    )
    pr_stats = (
        stg_pull_requests.filter(has_login)
        .groupBy("author_login", "repo_id")
        .agg(
            F.count("*").alias("total_prs"),
            F.count_if(F.col("pr_merged_at").isNotNull()).alias("merged_prs"),
        )
    )
    issue_stats = (
        stg_issues.filter(has_login)
        .groupBy("author_login", "repo_id")
        .agg(F.count("*").alias("total_issues_opened"))
    )
    return contributor_stats(commit_stats, pr_stats, issue_stats)


def contributor_stats(commit_stats: DataFrame, pr_stats: DataFrame, issue_stats: DataFrame) -> DataFrame:
    """The contributor model from statistics per author and repository."""
    keys = ["author_login", "repo_id"]
    return (
        commit_stats.join(pr_stats, keys, "left")
        .join(issue_stats, keys, "left")
        .select(
            "author_login",
            "repo_id",
            "repo_full_name",
            "total_commits",
            "first_commit_at",
            "latest_commit_at",
            days_between("first_commit_at", "latest_commit_at").alias("active_days"),
            _zero("total_prs"),
            _zero("merged_prs"),
            _zero("total_issues_opened"),
        )
        .orderBy(F.col("total_commits").desc(), "author_login", "repo_id", "repo_full_name")
    )
