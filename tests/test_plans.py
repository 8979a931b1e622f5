"""Plan properties that keep the jobs fit for large inputs.

Each job's physical plan (as ``explain`` prints it) must avoid operators
that do not scale: cartesian products, nested-loop joins and row-at-a-time
Python. Aggregates over latest pull-request snapshots must not read the
wide text columns they do not use.
"""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from devpulse import jobs

# Jobs that only run a stream, write or ask a remote service in their body; their returned frame is a plain read.
SKIP = {"stream_ingest_commits", "stream_latest_pull_requests", "stream_repo_commit_counts", "stream_first_reviews",
        "fetch_live_service"}
JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and name not in SKIP
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_unscalable_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["agg_repo_activity", "agg_language_trends",
                                  "agg_contributor_stats", "monthly_repo_activity",
                                  "pr_size_distribution", "merge_time_by_size"])
def test_pull_request_aggregates_skip_wide_text(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    pr_scans = [s for s in schemas if "pr_id" in s]
    assert pr_scans
    for s in pr_scans:
        assert "title" not in s and "repo_full_name" not in s, s


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.agg_contributor_stats(spark, sf0001))
    assert "PushedFilters: [IsNotNull(author_login)" in plan
