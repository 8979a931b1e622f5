"""Data-quality checks over the raw tables and the published models.

A check returns the offending rows, or a count of them per rule. Counting
checks are grouped so that each table or model is scanned once for all of
its NULL counts, and key checks aggregate per key before they join, so a
hot repository or key costs one partial aggregate per task, not a skewed
join.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.functions import hours_between, ntz_literal
from devpulse.functions.buckets import DISCUSSION_LABELS, PR_SIZE_LABELS
from devpulse.operators.latest import latest_pull_requests, newest_repositories
from devpulse.plans.models import Models
from devpulse.runs import run_concurrently
from devpulse.sources.tables import KEY_COLUMNS, RAW_SCHEMAS, REQUIRED_FIELDS

logger = logging.getLogger(__name__)

# Pull-request and issue states the service may report.
ACCEPTED_STATES = ("open", "closed")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _lit_str(value: str) -> Column:
    return F.lit(value).cast("string")


# ------------------------------------------------------------------ rule set


@dataclass(frozen=True)
class Rule:
    """One data test: a model, a column ('' for row-level rules) and a kind."""

    model: str
    column: str
    rule: str
    values: tuple[str, ...] = ()


def _model_rules(model: str, not_null=(), unique=(), accepted=None, related=None) -> list[Rule]:
    rules = [Rule(model, c, "not_null") for c in not_null]
    rules += [Rule(model, c, "unique") for c in unique]
    if accepted:
        rules.append(Rule(model, accepted[0], "accepted_values", tuple(accepted[1])))
    if related:
        rules.append(Rule(model, related, "relationships"))
    return rules


# The 45 data tests of the staging and analytics models.
DATA_TESTS: tuple[Rule, ...] = tuple(
    _model_rules("stg_repos", ["repo_id", "repo_full_name", "primary_language"],
                 ["repo_id", "repo_full_name"])
    + _model_rules("stg_commits", ["commit_id", "repo_id", "committed_at"], ["commit_id"])
    + _model_rules("stg_pull_requests", ["pr_id", "repo_id", "pr_state"], ["pr_id"],
                   ("pr_state", ACCEPTED_STATES))
    + _model_rules("stg_issues", ["issue_id", "repo_id", "issue_state"], ["issue_id"],
                   ("issue_state", ACCEPTED_STATES))
    + _model_rules("stg_contributors", ["repo_id", "contribution_count"])
    + _model_rules("dim_repos", ["repo_id", "repo_full_name", "primary_language"],
                   ["repo_id", "repo_full_name"])
    + _model_rules("dim_users", ["user_login", "total_commits"], ["user_login"])
    + _model_rules("fct_commits", ["commit_id", "repo_id", "committed_at"], ["commit_id"],
                   related="repo_id")
    + _model_rules("fct_pull_requests", ["pr_id", "repo_id"], ["pr_id"],
                   ("pr_size", PR_SIZE_LABELS), related="repo_id")
    + _model_rules("fct_issues", ["issue_id", "repo_id"], ["issue_id"],
                   ("discussion_level", DISCUSSION_LABELS), related="repo_id")
    + [Rule("fct_pull_requests", "", "merged_after_created")]
)


def rule_violations(models: Models, rule: Rule) -> DataFrame:
    """The rows (or, for value rules, the values) that make ``rule`` fail."""
    df = models.model(rule.model)
    c = F.col(rule.column) if rule.column else None
    if rule.rule == "not_null":
        return df.filter(c.isNull())
    if rule.rule == "unique":
        return df.filter(c.isNotNull()).groupBy(rule.column).count().filter(F.col("count") > 1)
    if rule.rule == "accepted_values":
        return (
            df.filter(c.isNotNull() & ~c.isin(*rule.values)).groupBy(rule.column).count()
        )
    if rule.rule == "relationships":
        parent = models.dim_repos.select(c.alias("__parent"))
        return df.filter(c.isNotNull()).join(parent, c == F.col("__parent"), "left_anti")
    if rule.rule == "merged_after_created":
        return df.filter(F.col("pr_merged_at") < F.col("pr_created_at"))
    raise ValueError(f"unknown rule {rule.rule!r}")


def _row_rule_counts(models: Models, model: str, rules: Sequence[Rule]) -> DataFrame:
    """NULL and event-order failures of one model, all in a single pass."""
    df = models.model(model)
    cols = []
    for i, r in enumerate(rules):
        if r.rule == "not_null":
            pred = F.col(r.column).isNull()
        else:
            pred = F.col("pr_merged_at") < F.col("pr_created_at")
        cols.append(F.count_if(pred).alias(f"f{i}"))
    wide = df.agg(*cols)
    stacked = ", ".join(
        f"'{r.model}', '{r.column}', '{r.rule}', f{i}" for i, r in enumerate(rules)
    )
    return wide.selectExpr(
        f"stack({len(rules)}, {stacked}) AS (model, column_name, rule, failures)"
    ).select("model", "column_name", "rule", F.col("failures").cast("long"))


_RULE_SCHEMA = "model string, column_name string, rule string"


def _value_rule_counts(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Failures of every unique and accepted-values rule, in one shuffle.

    Each rule contributes its candidate values as (model, column, rule,
    value-as-text) rows: all non-NULL values for a unique rule, values
    outside the list for an accepted-values rule. One grouping by rule and
    value then counts repeats and distinct bad values for all rules at once.
    """
    spark = models.tables.repos.sparkSession
    parts = []
    for r in rules:
        c = F.col(r.column)
        df = models.model(r.model)
        keep = c.isNotNull() if r.rule == "unique" else c.isNotNull() & ~c.isin(*r.values)
        parts.append(df.filter(keep).select(
            _lit_str(r.model).alias("model"), _lit_str(r.column).alias("column_name"),
            _lit_str(r.rule).alias("rule"), c.cast("string").alias("value"),
        ))
    per_value = _union(parts).groupBy("model", "column_name", "rule", "value").count()
    failing = per_value.filter(
        (F.col("rule") == "accepted_values") | (F.col("count") > 1)
    ).groupBy("model", "column_name", "rule").agg(F.count("*").alias("failures"))
    listed = spark.createDataFrame([(r.model, r.column, r.rule) for r in rules], _RULE_SCHEMA)
    return listed.join(failing, ["model", "column_name", "rule"], "left").select(
        "model", "column_name", "rule",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def _relationship_counts(models: Models, rules: Sequence[Rule]) -> DataFrame:
    """Rows whose repo_id is missing from dim_repos, for every fact at once.

    Facts are rolled up per (model, repo_id) before the anti join, so the
    join sees one row per key and model however hot a repository is.
    """
    spark = models.tables.repos.sparkSession
    per_key = _union(
        models.model(r.model).filter(F.col(r.column).isNotNull()).groupBy(
            _lit_str(r.model).alias("model"), _lit_str(r.column).alias("column_name"),
            F.col(r.column).alias("k"),
        ).agg(F.count("*").alias("n"))
        for r in rules
    )
    parent = models.dim_repos.select(F.col("repo_id").alias("k"))
    orphans = per_key.join(parent, "k", "left_anti").groupBy("model", "column_name").agg(
        F.sum("n").alias("failures")
    )
    listed = spark.createDataFrame([(r.model, r.column, r.rule) for r in rules], _RULE_SCHEMA)
    return listed.join(orphans, ["model", "column_name"], "left").select(
        "model", "column_name", "rule",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )


def run_data_tests(models: Models, rules: Sequence[Rule] = DATA_TESTS) -> DataFrame:
    """Evaluate every rule into one report: failures and pass/fail per rule.

    NULL and event-order rules take one aggregate per model; unique and
    accepted-values rules share one shuffle; relationship rules share one
    anti join of per-key rollups.
    """
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        if r.rule in ("not_null", "merged_after_created"):
            by_model.setdefault(r.model, []).append(r)
    parts = [_row_rule_counts(models, m, rs) for m, rs in by_model.items()]
    value_rules = [r for r in rules if r.rule in ("unique", "accepted_values")]
    if value_rules:
        parts.append(_value_rule_counts(models, value_rules))
    related = [r for r in rules if r.rule == "relationships"]
    if related:
        parts.append(_relationship_counts(models, related))
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def write_report(models: Models, root: str, rules: Sequence[Rule] = DATA_TESTS) -> DataFrame:
    """Run the data tests, land the report and the offending rows of each failing rule.

    The report (one row per rule) is written first and read back; only its
    45 rows reach the driver, to pick the failing rules whose violations are
    then written under ``root/violations``.
    """
    spark = models.tables.repos.sparkSession
    run_data_tests(models, rules).write.mode("overwrite").parquet(f"{root}/report.parquet")
    report = spark.read.parquet(f"{root}/report.parquet")
    failing = {(r.model, r.column_name, r.rule) for r in report.filter(~F.col("passed")).collect()}

    def land(rule: Rule) -> None:
        name = "__".join(p for p in (rule.model, rule.column, rule.rule) if p)
        rule_violations(models, rule).write.mode("overwrite").parquet(
            f"{root}/violations/{name}.parquet"
        )

    run_concurrently([
        partial(land, rule) for rule in rules if (rule.model, rule.column, rule.rule) in failing
    ])
    return report


# ------------------------------------------------------------ raw-table checks


def null_required_fields(tables) -> DataFrame:
    """Per raw table and required field: rows where the field is NULL."""
    parts = []
    for table, fields in REQUIRED_FIELDS.items():
        df = getattr(tables, table)
        wide = df.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
        stacked = ", ".join(f"'{f}', `{f}`" for f in fields)
        parts.append(
            wide.selectExpr(f"stack({len(fields)}, {stacked}) AS (column_name, null_rows)")
            .select(_lit_str(table).alias("table_name"), "column_name",
                    F.col("null_rows").cast("long"))
        )
    return _union(parts).filter(F.col("null_rows") > 0)


def duplicate_keys(tables) -> DataFrame:
    """Key values occurring in more than one row of a raw table."""
    parts = []
    for table, keys in KEY_COLUMNS.items():
        df = getattr(tables, table)
        for key in keys:
            parts.append(
                df.filter(F.col(key).isNotNull())
                .groupBy(F.col(key).alias("key_value"))
                .agg(F.count("*").alias("occurrences"))
                .filter(F.col("occurrences") > 1)
                .select(_lit_str(table).alias("table_name"), _lit_str(key).alias("column_name"),
                        F.col("key_value").cast("string"), "occurrences")
            )
    return _union(parts)


def unexpected_states(tables) -> DataFrame:
    """Non-NULL pull-request and issue states other than 'open' and 'closed'."""
    parts = [
        getattr(tables, t)
        .filter(F.col("state").isNotNull() & ~F.col("state").isin(*ACCEPTED_STATES))
        .groupBy("state")
        .agg(F.count("*").alias("rows"))
        .select(_lit_str(t).alias("table_name"), "state", "rows")
        for t in ("pull_requests", "issues")
    ]
    return _union(parts)


def orphan_facts(tables) -> DataFrame:
    """Activity rows whose repo_id has no repos row, per table and repo_id."""
    repo_ids = tables.repos.select("repo_id")
    parts = [
        getattr(tables, t)
        .filter(F.col("repo_id").isNotNull())
        .groupBy("repo_id", "repo_full_name")
        .agg(F.count("*").alias("rows"))
        .join(repo_ids, "repo_id", "left_anti")
        .groupBy("repo_id")
        .agg(F.min("repo_full_name").alias("repo_full_name"), F.sum("rows").alias("rows"))
        .select(_lit_str(t).alias("table_name"), "repo_id", "repo_full_name", "rows")
        for t in ("commits", "pull_requests", "issues")
    ]
    return _union(parts)


def repo_name_mismatches(tables) -> DataFrame:
    """Activity rows whose repo_full_name differs from the repos table's name."""
    names = newest_repositories(tables.repos, "full_name").withColumnRenamed("full_name", "expected_full_name")
    parts = [
        getattr(tables, t)
        .groupBy("repo_id", "repo_full_name")
        .agg(F.count("*").alias("rows"))
        .join(names, "repo_id")
        .filter(~F.col("repo_full_name").eqNullSafe(F.col("expected_full_name")))
        .select(_lit_str(t).alias("table_name"), "repo_id", "repo_full_name",
                "expected_full_name", "rows")
        for t in ("commits", "pull_requests", "issues", "contributors")
    ]
    return _union(parts)


def merged_before_created(pull_requests: DataFrame) -> DataFrame:
    """Latest pull-request snapshots merged strictly before they were created."""
    latest = latest_pull_requests(pull_requests, ["pr_id", "repo_id", "created_at", "merged_at"])
    return latest.filter(
        F.col("merged_at").isNotNull() & (F.col("merged_at") < F.col("created_at"))
    ).select(
        "pr_id",
        "repo_id",
        "created_at",
        "merged_at",
        hours_between("merged_at", "created_at").alias("hours_early"),
    )


def commit_time_outliers(commits: DataFrame, since: str = "2024-01-01 00:00:00") -> DataFrame:
    """Commits without a date, dated before ``since``, or after their ingestion."""
    ts = F.col("committed_at")
    start = F.lit(since).cast("timestamp_ntz")
    issue = (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts < start, F.lit("before_window"))
        .when(ts > F.col("ingested_at"), F.lit("after_ingest"))
    )
    return (
        commits.select("sha", "repo_id", "committed_at", "ingested_at", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def reopened_issue_close_times(issues: DataFrame) -> DataFrame:
    """Issues whose state and close time disagree."""
    closed = F.col("closed_at")
    problem = (
        F.when(closed < F.col("created_at"), F.lit("closed_before_created"))
        .when((F.col("state") == "open") & closed.isNotNull(), F.lit("open_with_close_time"))
        .when((F.col("state") == "closed") & closed.isNull(), F.lit("closed_without_time"))
    )
    return issues.select(
        "issue_id", "repo_id", "state", "created_at", "closed_at", problem.alias("problem")
    ).filter(F.col("problem").isNotNull())


def table_row_counts(tables, names: Sequence[str]) -> DataFrame:
    """Row count of every named table, repeats and NULLs included."""
    return _union(
        getattr(tables, n).agg(_lit_str(n).alias("table_name"), F.count("*").alias("row_count"))
        for n in names
    )


def contributor_type_breakdown(contributors: DataFrame) -> DataFrame:
    """Contributor rows per contributor type, NULL being its own group."""
    return contributors.groupBy("contributor_type").agg(F.count("*").alias("count"))


def source_freshness(
    tables, names: Sequence[str], as_of: datetime, warn_hours: float = 24, error_hours: float = 168
) -> DataFrame:
    """Age of every table's newest row at ``as_of``, with a status; empty tables are errors.

    Logs a warning that names each table whose status isn't 'pass'.
    """
    newest = F.max("ingested_at")
    age = F.timestamp_diff("MICROSECOND", newest, ntz_literal(as_of)) / F.lit(3.6e9)
    status = (
        F.when(age.isNull() | (age > error_hours), "error").when(age > warn_hours, "warn").otherwise("pass"))
    report = _union(
        getattr(tables, n).agg(
            _lit_str(n).alias("table_name"), newest.alias("newest_ingested_at"), age.alias("age_hours"),
            status.alias("status"))
        for n in names
    )
    for row in report.filter("status != 'pass'").collect():
        logger.warning("%s is stale: status %s, newest row %s", row.table_name, row.status, row.newest_ingested_at)
    return report


# ------------------------------------------------------------- schema drift


class MissingRequiredColumns(RuntimeError):
    """A landed dataset lacks a column its ingest must fill."""


def schema_differences(table: str, actual: StructType) -> list[tuple]:
    """Differences between a dataset's schema and its declared raw schema."""
    declared = {f.name.lower(): f.dataType.simpleString()
                for f in StructType.fromDDL(RAW_SCHEMAS[table]).fields}
    present = {f.name.lower(): f.dataType.simpleString() for f in actual.fields}
    rows = []
    for name, typ in declared.items():
        if name not in present:
            rows.append((table, name, "missing", typ, None))
        elif present[name] != typ:
            rows.append((table, name, "type", typ, present[name]))
    for name, typ in present.items():
        if name not in declared:
            rows.append((table, name, "extra", None, typ))
    return rows


_DRIFT_SCHEMA = (
    "table_name string, column_name string, problem string, "
    "declared_type string, actual_type string"
)


def schema_drift_report(spark: SparkSession, tables, fail_on_missing_required: bool = True
                        ) -> DataFrame:
    """Every column or type difference between landed and declared schemas.

    Only the datasets' schemas are read, never their rows. Raises
    ``MissingRequiredColumns`` when a required column is absent.
    """
    rows = []
    for table in RAW_SCHEMAS:
        rows += schema_differences(table, getattr(tables, table).schema)
    if fail_on_missing_required:
        missing = [(t, c) for t, c, p, _, _ in rows
                   if p == "missing" and c in REQUIRED_FIELDS.get(t, ())]
        if missing:
            raise MissingRequiredColumns(f"required columns missing: {missing}")
    return spark.createDataFrame(rows, _DRIFT_SCHEMA)
