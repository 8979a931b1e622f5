"""Estimates with bounded error, for groups too large to count exactly.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``). Both keep a small
fixed-size buffer per group that tasks merge map-side, so a hot group adds
no more shuffle volume than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions import hours_between
from devpulse.operators.latest import latest_pull_requests

# Relative standard deviation of the distinct-count sketch: 16,384 registers
# per group, about 1% typical error and well inside 5% in practice.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_unique_commit_authors(commits: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Commits and estimated distinct commit authors per repository.

    The sketch of a small repository holds its few authors only and is exact.
    """
    return commits.groupBy("repo_id").agg(
        F.count("*").alias("commits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author_login", lg_registers)).alias("est_authors"),
    )


def approx_daily_active_authors(commits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Commits and estimated distinct commit authors per calendar day."""
    return (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy(F.col("committed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("commits"),
            F.approx_count_distinct("author_login", rsd).alias("est_authors"),
        )
    )


def approx_merge_time_quantiles(
    pull_requests: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of hours to merge per repository."""
    merged = latest_pull_requests(pull_requests, ["repo_id", "created_at", "merged_at"]).filter(F.col("merged_at").isNotNull())
    hours = hours_between("created_at", "merged_at")
    return (
        merged.groupBy("repo_id")
        .agg(
            F.count("*").alias("merged_prs"),
            F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "repo_id",
            "merged_prs",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
        )
    )


def heavy_hitter_authors(commits: DataFrame, share: float = 0.01) -> DataFrame:
    """Commit authors with at least ``share`` of all commit rows.

    Counts are exact: per-author counts are combined map-side before the
    shuffle, so their cost is one partial aggregate per task, and the total
    row count enters as a scalar subquery rather than a join.
    """
    total = commits.agg(F.count("*")).scalar()
    return (
        commits.filter(F.col("author_login").isNotNull())
        .groupBy("author_login")
        .agg(F.count("*").alias("est_commits"))
        .filter(F.col("est_commits") >= total * F.lit(share))
    )
