"""Landed activity datasets: their declared schemas and how to read them.

Each dataset is one Parquet file or directory named ``<table>.parquet`` in a
data folder. Reads go through ``spark.read.parquet`` so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared raw schemas of the five landed datasets, in landed column order.
RAW_SCHEMAS: dict[str, str] = {
    "repos": (
        "repo_id bigint, full_name string, owner_login string, name string, "
        "description string, language string, stargazers_count bigint, "
        "forks_count bigint, watchers_count bigint, open_issues_count bigint, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, topics string, "
        "ingested_at timestamp_ntz"
    ),
    "commits": (
        "sha string, repo_id bigint, repo_full_name string, author_login string, "
        "author_name string, author_email string, message string, "
        "committed_at timestamp_ntz, ingested_at timestamp_ntz"
    ),
    "pull_requests": (
        "pr_id bigint, pr_number bigint, repo_id bigint, repo_full_name string, "
        "title string, state string, author_login string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, closed_at timestamp_ntz, merged_at timestamp_ntz, "
        "comments int, review_comments int, commits int, additions int, "
        "deletions int, changed_files int, ingested_at timestamp_ntz"
    ),
    "issues": (
        "issue_id bigint, issue_number bigint, repo_id bigint, repo_full_name string, "
        "title string, state string, author_login string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, closed_at timestamp_ntz, comments int, "
        "labels string, ingested_at timestamp_ntz"
    ),
    "contributors": (
        "repo_id bigint, repo_full_name string, contributor_login string, "
        "contributor_name string, contributions int, contributor_type string, "
        "ingested_at timestamp_ntz"
    ),
}

# Fields an ingest must fill; a NULL here is a defect of the landed data.
REQUIRED_FIELDS: dict[str, tuple[str, ...]] = {
    "repos": ("repo_id", "full_name"),
    "commits": ("sha", "repo_id", "repo_full_name", "committed_at"),
    "pull_requests": ("pr_id", "pr_number", "repo_id", "repo_full_name", "state"),
    "issues": ("issue_id", "issue_number", "repo_id", "repo_full_name", "state"),
    "contributors": ("repo_id", "repo_full_name", "contributions"),
}

# Columns that identify a record of each landed dataset.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "repos": ("repo_id", "full_name"),
    "commits": ("sha",),
    "pull_requests": ("pr_id",),
    "issues": ("issue_id",),
}

TRACKED_REPOS_SCHEMA = "full_name string, added_at timestamp_ntz"
API_PAGES_SCHEMA = (
    "fetch_id bigint, entity string, repo_full_name string, page int, status int, "
    "fetched_at timestamp_ntz, body string"
)
REVIEW_EVENTS_SCHEMA = (
    "event_id bigint, pr_id bigint, actor_login string, action string, acted_at timestamp_ntz, "
    "ingested_at timestamp_ntz"
)

ACTIVITY_TABLES = (
    "repos",
    "tracked_repos",
    "commits",
    "pull_requests",
    "issues",
    "contributors",
    "api_pages",
)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a landed dataset or input table."""
    ddl = RAW_SCHEMAS.get(table) or {
        "tracked_repos": TRACKED_REPOS_SCHEMA,
        "api_pages": API_PAGES_SCHEMA,
        "review_events": REVIEW_EVENTS_SCHEMA,
    }[table]
    return StructType.fromDDL(ddl)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one dataset of a data folder as it was landed."""
    return spark.read.parquet(table_path(data_dir, table))


class Tables:
    """Lazy access to the datasets of one data folder by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.data_dir, table)
        return self._cache[table]
