"""Ingest from API pages, checked against a plain-Python reading of the pages."""

from __future__ import annotations

import json

import pytest

from devpulse import jobs
from devpulse.plans import ingest
from devpulse.sources.tables import table_path

LANDED = {
    "commits": ["sha", "repo_id", "repo_full_name", "author_login", "author_name", "author_email",
                "message", "committed_at"],
    "pulls": ["pr_id", "pr_number", "repo_id", "repo_full_name", "title", "state", "author_login",
              "created_at", "updated_at", "closed_at", "merged_at", "comments", "review_comments",
              "commits", "additions", "deletions", "changed_files"],
    "issues": ["issue_id", "issue_number", "repo_id", "repo_full_name", "title", "state",
               "author_login", "created_at", "updated_at", "closed_at", "comments", "labels"],
    "contributors": ["repo_id", "repo_full_name", "contributor_login", "contributor_name",
                     "contributions", "contributor_type"],
}


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def _pages(spark, data_dir):
    return [r.asDict() for r in spark.read.parquet(table_path(data_dir, "api_pages")).collect()]


def _repos(spark, data_dir):
    return [r.asDict() for r in spark.read.parquet(table_path(data_dir, "repos")).collect()]


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_ingest_repos_one_row_per_good_page(spark, data_dir):
    df = jobs.ingest_repos(spark, data_dir)
    pages = [p for p in _pages(spark, data_dir) if p["entity"] == "repos" and p["status"] == 200]
    good = [json.loads(p["body"]) for p in pages]
    good = [o for o in good if o.get("id") is not None and o.get("full_name") is not None]
    got = sorted((r.repo_id, r.full_name, r.topics) for r in df.collect())
    assert got == sorted((o["id"], o["full_name"], ",".join(o.get("topics") or [])) for o in good)


def test_whole_repo_rejection_withholds_the_batch(spark, odd):
    pages = spark.read.parquet(table_path(odd, "api_pages"))
    repos = spark.read.parquet(table_path(odd, "repos"))
    per_record = ingest.ingest_list_entity(pages, repos, "pulls")
    whole = ingest.ingest_list_entity(pages, repos, "pulls", reject_whole_repo=True)
    bad_repos = {r.repo_full_name for r in per_record.rejected.collect()}
    assert bad_repos, "the odd rows hold rejected pull requests"
    kept = {r.repo_full_name for r in whole.rows.collect()}
    assert not (kept & bad_repos)
    assert whole.rows.count() < per_record.rows.count()


@pytest.mark.parametrize("entity", ["repos", "commits", "pulls", "issues", "contributors"])
def test_landing_parsed_records_gives_the_same_ingest(spark, odd, entity, tmp_path):
    pages = spark.read.parquet(table_path(odd, "api_pages"))
    repos = spark.read.parquet(table_path(odd, "repos"))
    direct = ingest.ingest_entity(pages, repos, entity)
    landed = direct.landed(str(tmp_path / "parsed"))
    assert "record" not in landed.parsed.columns
    assert _rows(landed.rows, landed.rows.columns) == _rows(direct.rows, direct.rows.columns)
    assert sorted(map(tuple, landed.rejected.collect())) == sorted(map(tuple, direct.rejected.collect()))
