"""Checks report planted violations, and only those."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.functions import hours_between, parse_utc_timestamp, percent_text
from devpulse.plans import checks
from devpulse.sources.tables import RAW_SCHEMAS, Tables, read_table


def _tables(spark, data_dir):
    return SimpleNamespace(**{t: read_table(spark, data_dir, t) for t in RAW_SCHEMAS})


def test_duplicate_keys_count_planted_repeats(spark, sf001):
    t = _tables(spark, sf001)
    # Made-up repeats: one commit row landed twice more.
    one = t.commits.limit(1)
    t.commits = t.commits.unionByName(one).unionByName(one)
    sha = one.first().sha
    got = {(r.table_name, r.key_value): r.occurrences for r in checks.duplicate_keys(t).collect()}
    base = t.commits.filter(F.col("sha") == sha).count()
    assert got[("commits", sha)] == base


def test_unexpected_states_reports_case_and_space_variants(spark, sf001):
    t = _tables(spark, sf001)
    # Made-up states: a capitalised and a padded variant of valid values.
    bad = t.issues.limit(2).withColumn(
        "state", F.when(F.col("issue_id") % 2 == 0, "Open").otherwise("closed ")
    )
    t.issues = t.issues.unionByName(bad)
    got = {(r.table_name, r.state) for r in checks.unexpected_states(t).collect()}
    want = {("issues", s) for s in (r.state for r in bad.collect())}
    assert want <= got
    assert all(s not in ("open", "closed") for _, s in got)


def test_orphan_facts_finds_unknown_repo(spark, sf001):
    t = _tables(spark, sf001)
    # Made-up orphans: three commits moved to a repo id no repository has.
    t.commits = t.commits.unionByName(t.commits.limit(3).withColumn("repo_id", F.lit(-7).cast("long")))
    got = {(r.table_name, r.repo_id): r.rows for r in checks.orphan_facts(t).collect()}
    assert got[("commits", -7)] == 3


def test_merged_before_created_reports_hours_early(spark):
    # Made-up pull requests: one merged two clock hours before it was created.
    rows = spark.createDataFrame(
        [(1, 5, "2024-01-01 10:01:00", "2024-01-01 08:59:00", "2026-01-01 00:00:00"),
         (2, 5, "2024-01-01 10:01:00", "2024-01-01 10:30:00", "2026-01-01 00:00:00")],
        "pr_id long, repo_id long, created_at string, merged_at string, ingested_at string",
    ).select(
        "pr_id", "repo_id",
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("created_at", "merged_at", "ingested_at")],
        F.col("created_at").cast("timestamp_ntz").alias("updated_at"),
    )
    got = [(r.pr_id, r.hours_early) for r in checks.merged_before_created(rows).collect()]
    assert got == [(1, 2)]


def test_schema_drift_reports_missing_extra_and_type(spark, sf001):
    t = _tables(spark, sf001)
    # A made-up drift: one column dropped, one added, one retyped.
    t.issues = t.issues.drop("labels").withColumn("extra_col", F.lit(1)).withColumn(
        "comments", F.col("comments").cast("long"))
    got = {(r.table_name, r.column_name, r.problem) for r in checks.schema_drift_report(spark, t).collect()}
    assert got == {("issues", "labels", "missing"), ("issues", "extra_col", "extra"),
                   ("issues", "comments", "type")}


def test_schema_drift_fails_on_missing_required_column(spark, sf001):
    t = _tables(spark, sf001)
    t.commits = t.commits.drop("sha")
    with pytest.raises(checks.MissingRequiredColumns):
        checks.schema_drift_report(spark, t)


def test_declared_schemas_parse():
    for ddl in RAW_SCHEMAS.values():
        assert StructType.fromDDL(ddl).fields


def test_timestamp_parsing_is_utc_and_rejects_garbage(spark):
    # Made-up timestamp texts, including malformed ones.
    texts = ["2024-07-26T14:29:00Z", "2024-07-26T14:29:00+02:00", "2024-07-26 14:29:00",
             "2024-13-45T00:00:00Z", "garbage", None,
             "14:29:00", "2024-07", "2024-07-26T14:29Z", "2024-07-26", "2024-07-26T14:29:00.5+0530"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r.p for r in df.select(parse_utc_timestamp("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [None if g is None else g.isoformat() for g in got] == [
        "2024-07-26T14:29:00", "2024-07-26T12:29:00", "2024-07-26T14:29:00", None, None, None,
        None, None, "2024-07-26T14:29:00", "2024-07-26T00:00:00", "2024-07-26T08:59:00.500000"]


def test_hour_boundaries_and_percent_text(spark):
    # Made-up time pairs and ratios around hour boundaries and rounding edges.
    df = spark.createDataFrame(
        [("2024-01-10 10:59:00", "2024-01-10 11:01:00", 2, 3),
         ("2024-01-10 10:01:00", "2024-01-10 10:59:00", 1, 2),
         ("2024-01-10 11:01:00", "2024-01-10 09:59:00", 23, 80),
         ("2024-01-10 00:00:00", "2024-01-12 00:00:00", 0, 0)],
        "a string, b string, n long, d long",
    )
    got = df.select(
        hours_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")),
        percent_text("n", "d"),
    ).collect()
    assert [tuple(r) for r in got] == [(1, "66.7%"), (0, "50%"), (-2, "28.7%"), (48, "0%")]


def test_report_lands_offending_rows_of_failing_rules(spark, sf001):
    import os
    import tempfile

    from devpulse.plans.models import Models
    from devpulse.sources.tables import Tables

    root = tempfile.mkdtemp(prefix="report-")
    report = checks.write_report(Models(Tables(spark, sf001)), root).collect()
    failing = [r for r in report if not r.passed]
    assert failing
    for r in failing:
        name = "__".join(p for p in (r.model, r.column_name, r.rule) if p)
        path = os.path.join(root, "violations", f"{name}.parquet")
        rows = spark.read.parquet(path).count()
        assert rows >= 1
        if r.rule == "not_null":
            assert rows == r.failures


def test_repo_name_split_and_join(spark):
    from devpulse.functions import join_repo_name, split_repo_name

    # Made-up repository names, one without an owner part.
    df = spark.createDataFrame([("acme/alpha",), ("loner",)], "full_name string")
    got = df.select(split_repo_name("full_name").alias("p")).select(
        "p.owner", "p.name", join_repo_name("p.owner", "p.name").alias("back")
    ).collect()
    assert [tuple(r) for r in got] == [("acme", "alpha", "acme/alpha"), ("loner", None, "loner")]


def test_preview_takes_first_rows_by_key(spark, sf001):
    from devpulse.operators import preview

    commits = read_table(spark, sf001, "commits")
    got = [r.sha for r in preview(commits, ["sha", "repo_id"], ["sha"], 5).collect()]
    assert got == sorted(r.sha for r in commits.select("sha").collect())[:5]


def test_source_freshness_names_stale_and_empty_tables(spark, sf0001, caplog):
    from datetime import datetime

    t = Tables(spark, sf0001)
    t.issues = t.issues.limit(0)
    newest = t.commits.agg({"ingested_at": "max"}).first()[0]
    out = {r.table_name: r for r in checks.source_freshness(t, ["commits", "issues"], newest.replace(
        microsecond=0)).collect()}
    assert out["commits"].status == "pass" and -1 / 3600 < out["commits"].age_hours <= 0
    assert (out["issues"].status, out["issues"].age_hours) == ("error", None)
    assert "issues is stale" in caplog.text and "commits" not in caplog.text
    old = checks.source_freshness(t, ["commits"], datetime(2030, 1, 1)).first()
    assert old.status == "error"
