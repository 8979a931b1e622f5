"""Staging models: the raw tables renamed for the marts.

Staging keeps every raw row and value. Only pull requests are reduced, to
the latest ingested snapshot of each ``pr_id``, because the same pull request
is fetched again in later ingest runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.latest import latest_pull_requests


def _select(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def stg_repos(repos: DataFrame) -> DataFrame:
    """Repos with staging names; ``topics`` moves before the timestamps."""
    return _select(
        repos,
        [
            ("repo_id", "repo_id"),
            ("full_name", "repo_full_name"),
            ("owner_login", "owner_login"),
            ("name", "repo_name"),
            ("description", "description"),
            ("language", "primary_language"),
            ("stargazers_count", "stars"),
            ("forks_count", "forks"),
            ("watchers_count", "watchers"),
            ("open_issues_count", "open_issues"),
            ("topics", "topics"),
            ("created_at", "repo_created_at"),
            ("updated_at", "repo_updated_at"),
            ("ingested_at", "ingested_at"),
        ],
    )


def stg_commits(commits: DataFrame) -> DataFrame:
    """Commits with ``commit_id`` and ``commit_message``; repeats are kept."""
    return _select(
        commits,
        [
            ("sha", "commit_id"),
            ("repo_id", "repo_id"),
            ("repo_full_name", "repo_full_name"),
            ("author_login", "author_login"),
            ("author_name", "author_name"),
            ("author_email", "author_email"),
            ("message", "commit_message"),
            ("committed_at", "committed_at"),
            ("ingested_at", "ingested_at"),
        ],
    )


_PULL_REQUEST_NAMES = [
    ("pr_id", "pr_id"),
    ("pr_number", "pr_number"),
    ("repo_id", "repo_id"),
    ("repo_full_name", "repo_full_name"),
    ("title", "pr_title"),
    ("state", "pr_state"),
    ("author_login", "author_login"),
    ("created_at", "pr_created_at"),
    ("updated_at", "pr_updated_at"),
    ("closed_at", "pr_closed_at"),
    ("merged_at", "pr_merged_at"),
    ("comments", "comment_count"),
    ("review_comments", "review_comment_count"),
    ("commits", "commit_count"),
    ("additions", "lines_added"),
    ("deletions", "lines_deleted"),
    ("changed_files", "files_changed"),
    ("ingested_at", "ingested_at"),
]


def stg_pull_requests(pull_requests: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest snapshot of each pull request, with staging names.

    ``columns`` (staging names) narrows the result to what a consumer reads,
    so the scan and the shuffle skip the rest.
    """
    names = _PULL_REQUEST_NAMES
    if columns is not None:
        names = [(src, dst) for src, dst in names if dst in columns]
    return _select(latest_pull_requests(pull_requests, [src for src, _ in names]), names)


def stg_issues(issues: DataFrame) -> DataFrame:
    """Issues with staging names; repeated fetches are kept."""
    return _select(
        issues,
        [
            ("issue_id", "issue_id"),
            ("issue_number", "issue_number"),
            ("repo_id", "repo_id"),
            ("repo_full_name", "repo_full_name"),
            ("title", "issue_title"),
            ("state", "issue_state"),
            ("author_login", "author_login"),
            ("created_at", "issue_created_at"),
            ("updated_at", "issue_updated_at"),
            ("closed_at", "issue_closed_at"),
            ("comments", "comment_count"),
            ("labels", "labels"),
            ("ingested_at", "ingested_at"),
        ],
    )


def stg_contributors(contributors: DataFrame) -> DataFrame:
    """Contributors with ``contribution_count``; every row is kept."""
    return _select(
        contributors,
        [
            ("repo_id", "repo_id"),
            ("repo_full_name", "repo_full_name"),
            ("contributor_login", "contributor_login"),
            ("contributor_name", "contributor_name"),
            ("contributions", "contribution_count"),
            ("contributor_type", "contributor_type"),
            ("ingested_at", "ingested_at"),
        ],
    )
