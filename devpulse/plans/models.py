"""The model graph: every staging and analytics model over one set of tables.

``Models`` wires the model functions together the way the layers depend on
each other, building each model's plan once per instance.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from devpulse.plans import marts, staging
from devpulse.sources.tables import Tables

# Published layers: staging models first, then the analytics models.
STAGING_MODELS = ("stg_repos", "stg_commits", "stg_pull_requests", "stg_issues", "stg_contributors")
ANALYTICS_MODELS = (
    "dim_repos",
    "dim_users",
    "fct_commits",
    "fct_pull_requests",
    "fct_issues",
    "agg_repo_activity",
    "agg_language_trends",
    "agg_contributor_stats",
)


class Models:
    """Lazily built model DataFrames over the raw tables of ``tables``.

    ``tables`` needs attributes ``repos``, ``commits``, ``pull_requests``,
    ``issues`` and ``contributors``; a ``Tables`` or any namespace will do.
    """

    def __init__(self, tables: Tables):
        self.tables = tables

    @cached_property
    def stg_repos(self) -> DataFrame:
        return staging.stg_repos(self.tables.repos)

    @cached_property
    def stg_commits(self) -> DataFrame:
        return staging.stg_commits(self.tables.commits)

    @cached_property
    def stg_pull_requests(self) -> DataFrame:
        return staging.stg_pull_requests(self.tables.pull_requests)

    @cached_property
    def stg_issues(self) -> DataFrame:
        return staging.stg_issues(self.tables.issues)

    @cached_property
    def stg_contributors(self) -> DataFrame:
        return staging.stg_contributors(self.tables.contributors)

    @cached_property
    def dim_repos(self) -> DataFrame:
        return marts.dim_repos(self.stg_repos, self.stg_contributors)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.stg_commits)

    @cached_property
    def fct_commits(self) -> DataFrame:
        return marts.fct_commits(self.stg_commits, self.stg_repos)

    @cached_property
    def fct_pull_requests(self) -> DataFrame:
        return marts.fct_pull_requests(self.stg_pull_requests, self.stg_repos)

    @cached_property
    def fct_issues(self) -> DataFrame:
        return marts.fct_issues(self.stg_issues, self.stg_repos)

    def _pull_requests_for(self, columns: list[str]) -> DataFrame:
        """Latest pull requests with just ``columns``; the published table if set."""
        if "stg_pull_requests" in self.__dict__:
            return self.stg_pull_requests.select(*columns)
        return staging.stg_pull_requests(self.tables.pull_requests, columns)

    @cached_property
    def agg_repo_activity(self) -> DataFrame:
        prs = self._pull_requests_for(
            ["repo_id", "pr_created_at", "pr_merged_at", "lines_added", "lines_deleted"]
        )
        return marts.agg_repo_activity(self.stg_commits, prs, self.stg_issues)

    @cached_property
    def agg_language_trends(self) -> DataFrame:
        prs = self._pull_requests_for(["repo_id", "pr_created_at", "pr_merged_at"])
        return marts.agg_language_trends(self.stg_repos, self.stg_commits, prs)

    @cached_property
    def agg_contributor_stats(self) -> DataFrame:
        prs = self._pull_requests_for(["author_login", "repo_id", "pr_merged_at"])
        return marts.agg_contributor_stats(self.stg_commits, prs, self.stg_issues)

    def with_models(self, frames: dict[str, DataFrame]) -> Models:
        """A model graph in which the named models are the given frames.

        Used to build the analytics layer from published staging tables, so
        the staging work (such as the pull-request reduction) runs once, and
        to test published tables rather than recomputing them.
        """
        other = Models(self.tables)
        for name, df in frames.items():
            if name not in STAGING_MODELS + ANALYTICS_MODELS:
                raise KeyError(f"unknown model {name!r}")
            other.__dict__[name] = df
        return other

    def model(self, name: str) -> DataFrame:
        if name not in STAGING_MODELS + ANALYTICS_MODELS:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)
