"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from devpulse import jobs
from tests.compare import duckdb_with_tables


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _within(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_unique_commit_authors_within_bound(spark, data_dir):
    got = {r.repo_id: (r.commits, r.est_authors)
           for r in jobs.approx_unique_commit_authors(spark, data_dir).collect()}
    con = duckdb_with_tables(data_dir)
    exact = con.execute(
        "SELECT repo_id, count(*), count(DISTINCT author_login) FROM commits GROUP BY repo_id"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for repo_id, commits, authors in exact:
        assert got[repo_id][0] == commits
        assert _within(got[repo_id][1], authors), (repo_id, got[repo_id], authors)


def test_daily_active_authors_within_bound(spark, data_dir):
    got = {r.day: (r.commits, r.est_authors)
           for r in jobs.approx_daily_active_authors(spark, data_dir).collect()}
    con = duckdb_with_tables(data_dir)
    exact = con.execute(
        "SELECT CAST(committed_at AS DATE), count(*), count(DISTINCT author_login) FROM commits "
        "WHERE committed_at IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for day, commits, authors in exact:
        assert got[day][0] == commits and _within(got[day][1], authors)


def test_merge_time_quantiles_rank_within_bound(spark, data_dir):
    got = {r.repo_id: r for r in jobs.approx_merge_time_quantiles(spark, data_dir).collect()}
    hours = {}
    for r in jobs.fct_pull_requests(spark, data_dir).filter("is_merged").collect():
        hours.setdefault(r.repo_id, []).append(r.hours_to_merge)
    assert set(got) == set(hours)
    for repo_id, all_values in hours.items():
        assert got[repo_id].merged_prs == len(all_values)
        values = sorted(v for v in all_values if v is not None)
        n = len(values)
        if n == 0:
            assert got[repo_id].p50_hours is None
            continue
        for q, est in ((0.5, got[repo_id].p50_hours), (0.9, got[repo_id].p90_hours)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (repo_id, q, est)


def test_heavy_hitters_cover_every_one_percent_author(spark, data_dir):
    got = {r.author_login: r.est_commits for r in jobs.heavy_hitter_authors(spark, data_dir).collect()}
    con = duckdb_with_tables(data_dir)
    n = con.execute("SELECT count(*) FROM commits").fetchall()[0][0]
    counts = dict(con.execute(
        "SELECT author_login, count(*) FROM commits WHERE author_login IS NOT NULL GROUP BY 1"
    ).fetchall())
    for login, c in counts.items():
        if c >= 0.01 * n:
            assert login in got
        if c < 0.009 * n:
            assert login not in got
    for login, est in got.items():
        assert abs(est - counts[login]) <= 0.001 * n
