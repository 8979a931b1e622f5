"""Latest row per key: keep the newest snapshot of each record.

Snapshots of one record are ordered by a list of columns, newest first, with
NULLs last. Spark plans ``row_number() = 1`` as a ``WindowGroupLimit``
before and after the shuffle, so each map task already drops all but its
newest row per key and the shuffle carries at most one row per key and task.

Exact ties on the ordering columns are broken by the record's other columns
in a fixed order, narrow columns first and wide text last. A consumer that
reads only some columns dedupes over the shortest prefix of that order that
covers them: the prefix picks the same row as the full order, or a row equal
to it on every column the consumer reads, so the result is the same while
the scan skips the wide text columns the consumer does not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order of pull-request snapshots after ingested_at and updated_at.
PULL_REQUEST_TIES = (
    "pr_number", "repo_id", "state", "created_at", "closed_at", "merged_at", "comments",
    "review_comments", "commits", "additions", "deletions", "changed_files", "author_login",
    "repo_full_name", "title",
)
# Tie-break order of issue rows after ingested_at and updated_at.
ISSUE_TIES = (
    "issue_number", "repo_id", "state", "created_at", "closed_at", "comments", "labels",
    "author_login", "repo_full_name", "title",
)
SNAPSHOT_ORDER = ("ingested_at", "updated_at")


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the greatest ``newest_first`` values, NULLs last.

    ``tie_break`` columns (compared descending) only make the choice among
    rows that tie on ``newest_first`` repeatable; any of them is correct.
    Applying it twice changes nothing.
    """
    order: list[Column] = [F.col(c).desc_nulls_last() for c in newest_first]
    order += [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__latest_rank"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def _latest(
    df: DataFrame, key: str, ties: Sequence[str], columns: Sequence[str] | None
) -> DataFrame:
    if columns is None:
        rest = [c for c in ties if c in df.columns]
        return latest_by_key(df, [key], SNAPSHOT_ORDER, rest)
    wanted = set(columns)
    last = max((i for i, c in enumerate(ties) if c in wanted), default=-1)
    prefix = [c for c in ties[: last + 1] if c in df.columns]
    keep = [key, *SNAPSHOT_ORDER, *prefix] + [c for c in columns if c not in prefix]
    keep = [c for i, c in enumerate(keep) if c not in keep[:i]]
    narrow = latest_by_key(df.select(*keep), [key], SNAPSHOT_ORDER, prefix)
    return narrow.select(*[c for c in columns])


def latest_pull_requests(
    pull_requests: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Raw pull-request snapshots reduced to the latest one per ``pr_id``.

    Newest means the greatest ``ingested_at``, then the greatest
    ``updated_at``. With ``columns``, only those columns are returned and
    only the tie-break prefix they need is read.
    """
    return _latest(pull_requests, "pr_id", PULL_REQUEST_TIES, columns)


def latest_issues(issues: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Raw issue rows reduced to the latest one per ``issue_id``."""
    return _latest(issues, "issue_id", ISSUE_TIES, columns)


def newest_repositories(repos: DataFrame, column: str) -> DataFrame:
    """``repo_id`` and one value of ``column`` per repository, from its newest landed row.

    A repository fetched by several ingest runs has a row for each; joining
    them all would repeat its activity.
    """
    newest = F.max(F.struct("ingested_at", "updated_at", column))
    return repos.groupBy("repo_id").agg(newest[column].alias(column))
