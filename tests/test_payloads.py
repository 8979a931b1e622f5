"""Record-level payload cases of the ingest, on made-up API records.

Every record here is made up for the test; each one isolates one shape the
service can send: null or empty nested objects, absent versus null keys,
over-long text, pull requests listed as issues, anonymous contributors.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from devpulse.plans import ingest

PAGE_SCHEMA = (
    "fetch_id long, entity string, repo_full_name string, page int, status int, "
    "fetched_at timestamp_ntz, body string"
)
REPOS_SCHEMA = "repo_id long, full_name string"
FETCHED = dt.datetime(2026, 1, 9, 6, 0, 0)


def _pages(spark, entity, records, repo="acme/alpha"):
    return spark.createDataFrame(
        [(1, entity, repo, 1, 200, FETCHED, json.dumps(records))], PAGE_SCHEMA
    )


@pytest.fixture(scope="module")
def repos(spark):
    return spark.createDataFrame([(7, "acme/alpha")], REPOS_SCHEMA)


def _ingest(spark, repos, entity, records, repo="acme/alpha"):
    result = ingest.ingest_list_entity(_pages(spark, entity, records, repo), repos, entity)
    return (
        sorted(result.rows.drop("ingested_at").collect(), key=repr),
        sorted(tuple(r) for r in result.rejected.collect()),
        [r.repo_full_name for r in result.skipped.collect()],
    )


def test_commit_author_shapes(spark, repos):
    records = [
        {"sha": "a1", "author": None, "commit": {"author": {"name": "N", "email": "e", "date": "2024-05-01T10:00:00Z"}, "message": "m"}},
        {"sha": "a2", "author": {}, "commit": {"author": None, "message": "x" * 501}},
        {"sha": "a3"},
        {"sha": "a4", "author": {"login": "bob"}, "commit": {"author": {"date": "2024-05-01T12:00:00+02:00"}, "message": None}},
    ]
    rows, rejected, skipped = _ingest(spark, repos, "commits", records)
    got = {r.sha: r for r in rows}
    assert got["a1"].author_login is None and got["a1"].author_name == "N"
    assert got["a1"].committed_at == dt.datetime(2024, 5, 1, 10, 0)
    assert got["a2"].author_login is None and got["a2"].author_name is None
    assert got["a2"].message == "x" * 500
    assert (got["a3"].author_name, got["a3"].committed_at, got["a3"].message) == (None, None, "")
    assert got["a4"].author_login == "bob" and got["a4"].message is None
    assert got["a4"].committed_at == dt.datetime(2024, 5, 1, 10, 0)
    assert all(r.repo_id == 7 for r in rows)
    assert rejected == [] and skipped == []


def test_commit_rejections_keep_the_rest(spark, repos):
    records = [
        {"commit": {"message": "no sha"}},
        {"sha": "b2", "commit": {"author": {"date": "2024-02-30T00:00:00Z"}}},
        {"sha": "b3", "commit": {"author": {"date": "2024-02-28T00:00:00Z"}}},
    ]
    rows, rejected, _ = _ingest(spark, repos, "commits", records)
    assert [r.sha for r in rows] == ["b3"]
    assert rejected == [
        (1, "commits", "acme/alpha", 1, 0, "missing_field"),
        (1, "commits", "acme/alpha", 1, 1, "bad_timestamp"),
    ]


def test_pull_request_counters_absent_versus_null(spark, repos):
    base = {"number": 1, "title": "t" * 301, "state": "open", "user": None,
            "created_at": "2024-01-01T00:00:00Z", "updated_at": "2024-01-02T00:00:00Z"}
    records = [
        dict(base, id=1),
        dict(base, id=2, user={}, additions=None, deletions=3),
        dict(base, id=3, user={"login": "cy"}, comments=4),
    ]
    rows, _, _ = _ingest(spark, repos, "pulls", records)
    got = {r.pr_id: r for r in rows}
    assert (got[1].additions, got[1].comments, got[1].author_login) == (0, 0, None)
    assert (got[2].additions, got[2].deletions, got[2].author_login) == (None, 3, None)
    assert (got[3].comments, got[3].author_login) == (4, "cy")
    assert len(got[1].title) == 300
    assert got[1].merged_at is None


def test_pull_request_missing_title_or_id_is_rejected_alone(spark, repos):
    records = [
        {"id": 1, "number": 1, "title": None, "state": "open"},
        {"number": 2, "title": "x", "state": "open"},
        {"id": 3, "number": 3, "title": "ok", "state": "closed"},
    ]
    rows, rejected, _ = _ingest(spark, repos, "pulls", records)
    assert [r.pr_id for r in rows] == [3]
    assert [r[-1] for r in rejected] == ["missing_field", "missing_field"]


def test_issue_pull_request_markers_and_labels(spark, repos):
    base = {"title": "t", "state": "open", "created_at": "2024-01-01T00:00:00Z"}
    records = [
        dict(base, id=1, number=1, pull_request={}),
        dict(base, id=2, number=2, pull_request=None),
        dict(base, id=3, number=3, labels=[]),
        dict(base, id=4, number=4, labels=[{"name": "b"}, {"name": "a b"}], comments=2),
        dict(base, id=5, number=5),
    ]
    rows, _, _ = _ingest(spark, repos, "issues", records)
    got = {r.issue_id: r for r in rows}
    assert set(got) == {3, 4, 5}
    assert (got[3].labels, got[4].labels, got[5].labels) == ("", "b,a b", "")
    assert (got[4].comments, got[5].comments) == (2, 0)


def test_contributor_types(spark, repos):
    records = [
        {"type": "Anonymous", "login": "ghost", "name": "Someone", "contributions": 3},
        {"login": "ann", "contributions": 5},
        {"login": "ci[bot]", "type": "Bot"},
        {"login": "odd", "type": None, "contributions": None},
    ]
    rows, _, _ = _ingest(spark, repos, "contributors", records)
    got = sorted(((r.contributor_login, r.contributor_name, r.contributor_type, r.contributions)
                  for r in rows), key=repr)
    assert got == sorted([
        (None, "Someone", "Anonymous", 3),
        ("ann", None, "User", 5),
        ("ci[bot]", None, "Bot", 0),
        ("odd", None, None, None),
    ], key=repr)


def test_unknown_repo_is_skipped_and_reported(spark, repos):
    rows, rejected, skipped = _ingest(
        spark, repos, "commits", [{"sha": "c1"}], repo="acme/Alpha "
    )
    assert rows == [] and rejected == [] and skipped == ["acme/Alpha "]


def test_repo_objects(spark):
    bodies = [
        json.dumps({"id": 7, "full_name": "acme/alpha", "name": "alpha", "owner": {"login": "acme"},
                    "topics": ["x", "y"], "created_at": "2020-01-01T00:00:00Z"}),
        json.dumps({"full_name": "acme/beta"}),
        json.dumps({"message": "Not Found"}),
    ]
    pages = spark.createDataFrame(
        [(1, "repos", "acme/alpha", 1, 200, FETCHED, bodies[0]),
         (1, "repos", "acme/beta", 1, 200, FETCHED, bodies[1]),
         (1, "repos", "acme/gone", 1, 404, FETCHED, bodies[2])],
        PAGE_SCHEMA,
    )
    result = ingest.ingest_repos(pages)
    rows = result.rows.collect()
    assert [(r.repo_id, r.owner_login, r.topics, r.stargazers_count) for r in rows] == [
        (7, "acme", "x,y", None)]
    assert [tuple(r) for r in result.rejected.collect()] == [
        (1, "repos", "acme/beta", 1, 0, "missing_field")]
    assert [(r.repo_full_name, r.reason) for r in result.skipped.collect()] == [
        ("acme/gone", "status 404")]


def test_ingested_at_is_batch_time_plus_position(spark, repos):
    batch = dt.datetime(2026, 1, 9, 7, 0, 0)
    pages = _pages(spark, "commits", [{"sha": "p0"}, {"sha": "p1"}])
    rows = ingest.ingest_list_entity(pages, repos, "commits", batch_ts=batch).rows
    got = {r.sha: r.ingested_at for r in rows.select("sha", "ingested_at").collect()}
    assert got == {"p0": batch, "p1": batch + dt.timedelta(microseconds=1)}
    assert rows.schema["ingested_at"].dataType.simpleString() == "timestamp_ntz"
    assert rows.filter(F.col("ingested_at").isNull()).count() == 0
