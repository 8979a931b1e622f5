"""Publishing: raw loads reconcile, model layers are complete and reruns agree."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from devpulse.plans import publish
from devpulse.plans.models import ANALYTICS_MODELS, STAGING_MODELS, Models
from devpulse.sources.tables import RAW_SCHEMAS, Tables


def test_build_marts_publishes_every_model_twice_alike(spark, sf0001):
    models = Models(Tables(spark, sf0001))
    root = tempfile.mkdtemp(prefix="marts-")
    first = sorted(tuple(r) for r in publish.build_marts(models, root).collect())
    second = sorted(tuple(r) for r in publish.build_marts(models, root).collect())
    assert first == second
    assert [m for _, m, _ in first] == sorted(STAGING_MODELS + ANALYTICS_MODELS)
    counts = {m: n for _, m, n in first}
    assert counts["fct_commits"] == models.stg_commits.count()
    assert counts["stg_pull_requests"] == models.tables.pull_requests.select("pr_id").distinct().count()


def test_load_raw_tables_reconciles(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="raw-")
    datasets = {name: getattr(t, name) for name in RAW_SCHEMAS}
    report = publish.load_raw_tables(spark, datasets, root).collect()
    assert {r.table_name for r in report} == {f"raw_{n}" for n in RAW_SCHEMAS}
    assert all(r.match and r.parquet_count == r.table_count for r in report)
    again = publish.load_raw_tables(spark, datasets, root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))
    # Columns load by name: a dataset with its columns in another order and case still fits.
    shuffled = datasets["commits"].select(*[c.upper() for c in reversed(datasets["commits"].columns)])
    publish.load_raw_tables(spark, {"commits": shuffled}, root)
    assert spark.table("raw.raw_commits").columns == [c.upper() for c in reversed(datasets["commits"].columns)]


def test_refresh_all_returns_the_data_test_report(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="refresh-")
    report = publish.refresh_all(spark, t.api_pages, t.repos, t.tracked_repos, root).collect()
    assert len(report) == 45
    assert {r.rule for r in report} == {"not_null", "unique", "accepted_values",
                                        "relationships", "merged_after_created"}


def test_models_as_session_views(spark, sf0001):
    names = publish.register_views(Models(Tables(spark, sf0001)))
    assert len(names) == 13
    got = spark.sql(
        "SELECT sum(total_commits) FROM agg_repo_activity"
    ).first()[0]
    assert got == spark.sql("SELECT count(*) FROM stg_commits").first()[0]


def test_facts_keep_their_rows_when_repositories_are_fetched_twice(spark, sf0001):
    once, twice = Tables(spark, sf0001), Tables(spark, sf0001)
    again = once.repos.withColumn("ingested_at", F.timestamp_add("DAY", F.lit(1), "ingested_at"))
    twice.repos = once.repos.union(again)
    before, after = Models(once), Models(twice)
    for fact in ("fct_commits", "fct_pull_requests", "fct_issues"):
        assert getattr(after, fact).count() == getattr(before, fact).count()
    totals = ["primary_language", "total_commits", "total_prs"]
    rows = lambda m: sorted(map(tuple, m.agg_language_trends.select(totals).collect()))
    assert rows(after) == rows(before)
    assert after.stg_repos.count() == after.dim_repos.count() == 2 * before.stg_repos.count()
