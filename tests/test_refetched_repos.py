"""Repositories that several ingest runs fetched count once."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from devpulse.plans import analytics, checks
from devpulse.sources.tables import RAW_SCHEMAS, read_table
from tests.compare import normalised_rows


def test_a_second_fetch_changes_no_result(spark, sf0001):
    tables = {name: read_table(spark, sf0001, name) for name in RAW_SCHEMAS}
    older = tables["repos"].withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 1 DAY")).withColumns(
        {"language": F.lit("old"), "full_name": F.lit("old/name")})
    twice = tables | {"repos": tables["repos"].union(older)}
    for analysis in (
        lambda t: analytics.merge_time_by_size(t["pull_requests"], t["repos"]),
        lambda t: analytics.stale_open_pull_requests(t["pull_requests"], t["repos"]),
        lambda t: checks.repo_name_mismatches(SimpleNamespace(**t)),
    ):
        once = normalised_rows(analysis(tables).collect())
        assert normalised_rows(analysis(twice).collect()) == once
