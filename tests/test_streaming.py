"""Streaming jobs give the batch answer, across arrival order and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from devpulse.functions import ntz_literal
from devpulse.operators.latest import latest_pull_requests
from devpulse.plans import incremental, ingest
from devpulse.sources.tables import read_table
from devpulse.streaming import file_stream, ingest_commits, latest_pull_requests as latest_stream
from devpulse.streaming import repo_commit_counts
from tests.compare import duckdb_with_tables, normalised_rows


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _arrive_in_two_waves(df, folder, split_col, run_between):
    """Land ``df`` in ``folder`` as two waves of files, newest rows first.

    ``run_between`` runs after each wave, standing in for a query stopped
    and restarted from its checkpoint.
    """
    cut = df.agg(F.percentile_approx(split_col, 0.5)).first()[0]
    bound = ntz_literal(cut) if isinstance(cut, dt.datetime) else F.lit(cut)
    late = F.coalesce(F.col(split_col) > bound, F.lit(False))
    late_first = df.filter(late)
    early_later = df.filter(~late)
    for i, wave in enumerate((late_first, early_later)):
        wave.repartition(3).write.mode("append").parquet(folder)
        run_between(i)


def test_stream_ingest_commits_equals_batch_ingest(spark, data_dir):
    pages = read_table(spark, data_dir, "api_pages")
    repos = read_table(spark, data_dir, "repos")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    source = f"{work}/in/api_pages.parquet"

    def run(_):
        stream = file_stream(spark, f"{work}/in", "api_pages", max_files_per_trigger=2)
        ingest_commits.start(stream, f"{work}/landed", f"{work}/checkpoint").awaitTermination()

    _arrive_in_two_waves(pages, source, "page", run)
    got = ingest_commits.result(spark, f"{work}/landed", repos)
    want = ingest.ingest_list_entity(pages, repos, "commits")
    assert normalised_rows(got.rows.collect()) == normalised_rows(want.rows.collect())
    assert normalised_rows(got.rejected.collect()) == normalised_rows(want.rejected.collect())
    assert normalised_rows(got.skipped.collect()) == normalised_rows(want.skipped.collect())


def test_stream_latest_pull_requests_equals_latest_snapshots(spark, data_dir):
    prs = read_table(spark, data_dir, "pull_requests")
    work = tempfile.mkdtemp(prefix="stream-pulls-")
    table = incremental.pull_request_table(spark, f"{work}/table", prs.schema)

    def run(_):
        stream = file_stream(spark, f"{work}/in", "pull_requests", max_files_per_trigger=1)
        latest_stream.start(stream, table, f"{work}/checkpoint").awaitTermination()

    _arrive_in_two_waves(prs, f"{work}/in/pull_requests.parquet", "ingested_at", run)
    assert normalised_rows(table.read().collect()) == normalised_rows(
        latest_pull_requests(prs).collect()
    )


def test_stream_repo_commit_counts_equal_batch_counts(spark, data_dir):
    commits = read_table(spark, data_dir, "commits")
    work = tempfile.mkdtemp(prefix="stream-counts-")

    def run(_):
        stream = file_stream(spark, f"{work}/in", "commits", max_files_per_trigger=2)
        repo_commit_counts.start(stream, f"{work}/counts", f"{work}/checkpoint").awaitTermination()

    _arrive_in_two_waves(commits, f"{work}/in/commits.parquet", "committed_at", run)
    got = normalised_rows(repo_commit_counts.totals(spark, f"{work}/counts").collect())
    con = duckdb_with_tables(data_dir)
    want = normalised_rows(con.execute(
        "SELECT repo_id, count(*), count(DISTINCT sha), max(committed_at), max(ingested_at) "
        "FROM commits GROUP BY repo_id"
    ).fetchall())
    assert got == want
