"""One table for dashboards: activity by month, language and owner, with every subtotal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions import month_start
from devpulse.operators.latest import newest_repositories
from devpulse.plans.models import Models

MEASURES = ("commits", "prs_opened", "prs_merged", "issues_opened", "issues_closed")
LEVELS = ("month", "language", "owner")
COMMITS_PER_TASK = 100_000
#: The levels that each kind of row tells apart; it takes the others together.
GROUPINGS = (
    ("month", "language", "owner"), ("month", "language"), ("month",), (), ("language", "owner"), ("language",), ("owner", "month"), ("owner",))


def _events(facts: DataFrame, times: dict[str, str]) -> DataFrame:
    """One row per fact and measure it counts in; all but the first measure need their time."""
    first = next(iter(times))
    events = F.array(*[F.struct(F.lit(name).alias("measure"), month_start(time).alias("month")) for name, time in times.items()])
    counted = F.filter(events, lambda event: (event["measure"] == first) | event["month"].isNotNull())
    return facts.select("repo_id", F.col("primary_language").alias("language"), F.inline(counted))


def _first_of_author(kept: tuple[str, ...]) -> Column:
    """1 in one row of each author and combination of the ``kept`` levels, else 0.

    The rows' order starts with ``kept`` and goes on in the order of LEVELS, from the
    last to the first again, so that several calls share one sort.
    """
    after = LEVELS.index(kept[-1]) + 1 if kept else 0
    rest = [level for level in LEVELS[after:] + LEVELS[:after] if level not in kept]
    order = Window.partitionBy("author", *kept).orderBy(*(rest or ["author"]))
    return (F.row_number().over(order) == 1).cast("long")


def _partitions(commits: DataFrame) -> int:
    """So many that a task sorts about as many commits however large the table is."""
    return max(int(commits.sparkSession.conf.get("spark.sql.shuffle.partitions")), commits.count() // COMMITS_PER_TASK + 1)


def _authors(commits: DataFrame, partitions: int) -> DataFrame:
    """Commits with an author, and for each subtotal, by its number in GROUPINGS, whether the author is new to it."""
    known = commits.filter("author IS NOT NULL").repartition(partitions, "author")
    return known.select(*LEVELS, *[_first_of_author(kept).alias(f"authors_{i}") for i, kept in enumerate(GROUPINGS)])


def dashboard_cube(models: Models) -> DataFrame:
    """Commits, their distinct authors, pull requests and issues for each month, language and owner, and all subtotals.

    An author counts once in every subtotal. One row is marked for each, so that
    the marks add up like the other measures and only their sums go into the cube.
    """
    events = reduce(DataFrame.union, [
        _events(models.fct_commits, {"commits": "committed_at"}),
        _events(models.fct_pull_requests, {"prs_opened": "pr_created_at", "prs_merged": "pr_merged_at"}),
        _events(models.fct_issues, {"issues_opened": "issue_created_at", "issues_closed": "issue_closed_at"})])
    owners = newest_repositories(models.tables.repos, "owner_login").withColumnRenamed("owner_login", "owner")
    counts = events.groupBy("repo_id", "month", "language").agg(
        *[F.count_if(F.col("measure") == name).alias(name) for name in MEASURES]).join(owners, "repo_id", "left").drop("repo_id")
    authors = _authors(models.fct_commits.select(
        "repo_id", month_start("committed_at").alias("month"), F.col("primary_language").alias("language"),
        F.col("author_login").alias("author")).join(owners, "repo_id", "left"), _partitions(models.tables.commits))
    marks = [f"authors_{i}" for i in range(len(GROUPINGS))]
    sums = [F.sum(name).alias(name) for name in (*MEASURES, *marks)]
    cube = counts.unionByName(authors.groupBy(*LEVELS).agg(*[F.sum(name).alias(name) for name in marks]), allowMissingColumns=True).groupBy(
        *LEVELS).agg(*sums).cube(*LEVELS).agg(*[(F.grouping(level) == 1).alias(f"all_{level}s") for level in LEVELS], *sums)
    authors_of = [F.when(reduce(Column.__and__, [F.col(f"all_{level}s") == F.lit(level not in kept) for level in LEVELS]), F.col(mark))
                  for kept, mark in zip(GROUPINGS, marks, strict=True)]
    zero = lambda value, name: F.coalesce(value, F.lit(0).cast("long")).alias(name)
    return cube.select(
        "all_months", "month", "all_languages", "language", "all_owners", "owner", zero(F.col("commits"), "commits"),
        zero(F.coalesce(*authors_of), "authors"), *[zero(F.col(name), name) for name in MEASURES[1:]])
