"""Models updated batch by batch equal models built from all rows so far."""

from __future__ import annotations

import datetime as dt
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from devpulse.plans import mart_updates
from devpulse.plans.models import ANALYTICS_MODELS, Models
from devpulse.sources.tables import RAW_SCHEMAS, read_table
from tests.compare import normalised_rows


def _tables(spark, folder):
    return {name: read_table(spark, folder, name) for name in RAW_SCHEMAS}


def _assert_current(updates, tables, day):
    so_far = {name: rows.filter(F.col("ingested_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")) for name, rows in tables.items()}
    full = Models(SimpleNamespace(**so_far))
    for name in ANALYTICS_MODELS:
        expected, found = full.model(name), updates.model(name)
        rows = found.collect()
        assert not rows or found.columns == expected.columns, name
        assert normalised_rows(rows) == normalised_rows(expected.collect()), (name, day)


def test_every_batch_equals_a_full_rebuild(spark, odd):
    tables = _tables(spark, odd)
    updates = mart_updates.MartUpdates(spark, tempfile.mkdtemp(prefix="marts-"))
    days = mart_updates.batch_dates(tables)
    assert len(days) > 1
    for day in days:
        assert updates.apply(tables, day)
        _assert_current(updates, tables, day)
    assert updates.report().count() == len(days) * len(ANALYTICS_MODELS)


def _made_up(spark, day_of_repo):
    """Two pull requests, a commit and an issue of one repository; all values are made up for the test."""
    at = lambda day: dt.datetime(2026, 1, day, 12)
    values = {
        "repos": [{"repo_id": 1, "full_name": "a/b", "language": "Go", "stargazers_count": 3, "ingested_at": at(day_of_repo)},
                  {"repo_id": 1, "full_name": "a/b", "language": "Rust", "stargazers_count": 4, "ingested_at": at(4)}],
        "commits": [{"sha": "c1", "repo_id": 1, "repo_full_name": "a/b", "author_login": "ann", "committed_at": at(1), "ingested_at": at(1)}],
        "pull_requests": [
            {"pr_id": 7, "pr_number": 1, "repo_id": 1, "state": "open", "author_login": "ann", "created_at": at(1), "ingested_at": at(1)},
            {"pr_id": 7, "pr_number": 1, "repo_id": 1, "state": "closed", "author_login": "ann", "created_at": at(1), "merged_at": at(2), "ingested_at": at(3)},
            {"pr_id": 8, "pr_number": 2, "repo_id": 1, "state": "open", "author_login": "bob", "created_at": at(1), "ingested_at": at(3)},
            {"pr_id": 8, "pr_number": 2, "repo_id": 2, "state": "open", "author_login": "bob", "created_at": at(1), "ingested_at": at(4)}],
        "issues": [{"issue_id": 5, "issue_number": 3, "repo_id": 1, "state": "open", "created_at": at(1), "ingested_at": at(1)}],
        "contributors": [],
    }
    tables = {}
    for name, schema in RAW_SCHEMAS.items():
        columns = [column.split()[0] for column in schema.split(", ")]
        tables[name] = spark.createDataFrame([tuple(row.get(c) for c in columns) for row in values[name]], schema)
    return tables


def test_late_repositories_and_moved_pull_requests_correct_earlier_rows(spark):
    tables = _made_up(spark, day_of_repo=2)
    updates = mart_updates.MartUpdates(spark, tempfile.mkdtemp(prefix="marts-"))
    languages = []
    for day in mart_updates.batch_dates(tables):
        updates.apply(tables, day)
        _assert_current(updates, tables, day)
        languages += [row.primary_language for row in updates.model("fct_commits").collect()]
    assert languages == [None, "Go", "Go", "Rust"]
    assert {row.pr_id: row.repo_id for row in updates.model("fct_pull_requests").collect()} == {7: 1, 8: 2}


def test_a_stopped_batch_runs_again(spark, monkeypatch):
    tables = _made_up(spark, day_of_repo=1)
    updates = mart_updates.MartUpdates(spark, tempfile.mkdtemp(prefix="marts-"))
    first, *later = mart_updates.batch_dates(tables)
    updates.apply(tables, first)
    for broken in ("_write", "_aggregates"):
        original = getattr(mart_updates.MartUpdates, broken)

        def stop(self, name, *args):
            # Facts are written, then the run ends before the summary or the aggregates.
            if broken == "_aggregates" or name == "pull_request_summary":
                raise RuntimeError("stopped")
            return original(self, name, *args)

        monkeypatch.setattr(mart_updates.MartUpdates, broken, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            updates.apply(tables, later[0])
        monkeypatch.setattr(mart_updates.MartUpdates, broken, original)
    assert updates.apply(tables, later[0])
    _assert_current(updates, tables, later[0])
    assert not updates.apply(tables, later[0]) and not updates.apply(tables, first)
    _assert_current(updates, tables, later[0])


def test_names_are_stored_once_per_author(spark):
    # An author of many repositories; all values are made up for the test.
    tables = _made_up(spark, day_of_repo=1)
    tables["commits"] = spark.range(40).select(
        F.format_string("c%02d", "id").alias("sha"), (F.col("id") % 20).alias("repo_id"), F.lit("a/b").alias("repo_full_name"),
        F.lit("ann").alias("author_login"), F.format_string("Ann %02d", "id").alias("author_name"), F.lit("ann@example.com").alias("author_email"),
        F.lit("fix").alias("message"), F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("committed_at"),
        F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("ingested_at"))
    root = tempfile.mkdtemp(prefix="marts-")
    updates = mart_updates.MartUpdates(spark, root)
    day = mart_updates.batch_dates(tables)[0]
    updates.apply(tables, day)
    _assert_current(updates, tables, day)
    with_names = [name for name in ("commit_summary", "author_summary") if "identity" in spark.read.parquet(f"{root}/{name}").columns]
    assert with_names == ["author_summary"]
    assert spark.read.parquet(f"{root}/author_summary").count() == 1
