"""The analytics models, brought up to date with each ingest instead of rebuilt.

A batch holds the rows that one day's ingest added to the five raw tables. Facts
are stored by the day their rows came in. A batch writes its own partition, and
rewrites an earlier one only where it changes a row there: a newer snapshot
supersedes an older one, or a repository turns out to have another language.
Superseded snapshots stay in their partition, marked with the day.

Every fact partition has a summary per repository and author, and the commits one
more per author, for names and emails. The aggregates and the user dimension are
added up from these, so that no batch reads old activity rows to count them again.
The contributor model comes first: it has one row per author and repository, so
the others count authors and repositories there.

All a batch writes follows from its rows and the earlier partitions, and its report
comes last. A batch that stopped midway is thus simply run again, and one with a
report is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.plans import marts, staging
from devpulse.plans.publish import publish_table
from devpulse.runs import run_concurrently
from devpulse.sources.tables import RAW_SCHEMAS

#: The database that holds the models kept current here.
CURRENT_LAYER = "analytics_current"
FACTS = ("fct_commits", "fct_pull_requests", "fct_issues")
CONTRIBUTORS = "agg_contributor_stats"
REPORT = "batch_date date, model string, row_count bigint"
KEYS = "repo_id bigint, author_login string, n bigint"


def batch_dates(tables: Mapping[str, DataFrame]) -> list[dt.date]:
    """The days on which any table took in rows, oldest first; one value per ingest run."""
    days = [tables[name].select(F.col("ingested_at").cast("date").alias("day")).distinct() for name in RAW_SCHEMAS]
    return [row.day for row in reduce(DataFrame.union, days).distinct().filter("day IS NOT NULL").orderBy("day").collect()]


def rows_of_day(rows: DataFrame, day: dt.date) -> DataFrame:
    """Rows taken in on one day, by a range that reaches the scan."""
    start = F.lit(day).cast("timestamp_ntz")
    return rows.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 1 DAY")))


def _span() -> tuple[Column, Column, Column]:
    return F.count("*").alias("n"), F.min("committed_at").alias("first"), F.max("committed_at").alias("last")


class MartUpdates:
    """The eight models below ``root``, published in the ``analytics_current`` layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def report(self) -> DataFrame:
        """Rows of each model after each finished batch."""
        return self._stored("report", StructType.fromDDL(REPORT)).select("batch_date", "model", "row_count")

    def apply(self, tables: Mapping[str, DataFrame], day: dt.date) -> bool:
        """Bring every model up to date with the rows of ``day``; False if that was done before."""
        if not self.report().filter(F.col("batch_date") == F.lit(day)).isEmpty():
            return False
        new = {name: rows_of_day(tables[name], day) for name in RAW_SCHEMAS}
        run_concurrently([
            partial(self._write, "repos", staging.stg_repos(new["repos"]), day),
            partial(self._write, "people", self._listed_people(new["contributors"]), day),
            partial(self._write, "commit_summary", self._commit_summary(new["commits"]), day),
            partial(self._write, "author_summary", self._author_summary(staging.stg_commits(new["commits"])), day),
        ])
        repos = self._stored("repos", staging.stg_repos(tables["repos"]).schema)
        run_concurrently([
            partial(self._update_commits, new["commits"], repos, day),
            partial(self._update_pull_requests, new["pull_requests"], repos, day),
            partial(self._update_issues, new["issues"], repos, day),
        ])
        publish_table(self._contributor_stats(), CURRENT_LAYER, CONTRIBUTORS, self.root)
        models = self._aggregates(repos)
        run_concurrently([partial(publish_table, rows, CURRENT_LAYER, name, self.root) for name, rows in models.items()])
        run_concurrently([partial(self._publish_fact, name) for name in FACTS])
        counts = [self.model(name).agg(F.lit(name).alias("model"), F.count("*").alias("row_count"))
                  for name in (*models, CONTRIBUTORS, *FACTS)]
        self._write("report", reduce(DataFrame.union, counts).coalesce(1), day)
        return True

    def model(self, name: str) -> DataFrame:
        """A model as of the last batch."""
        if name not in FACTS:
            return self.spark.table(f"{CURRENT_LAYER}.{name}")
        unwritten = self.spark.createDataFrame([], "superseded_on date, batch_date date")
        rows = self.spark.read.parquet(f"{self.root}/{name}") if self._exists(name) else unwritten
        return rows.filter("superseded_on IS NULL").drop("superseded_on", "batch_date")

    # ------------------------------------------------------------ storage

    def _stored(self, name: str, schema: StructType) -> DataFrame:
        """Every partition of a dataset; no rows before the first is written."""
        if "batch_date" not in schema.names:
            schema = StructType([*schema.fields]).add("batch_date", "date")
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, day: dt.date | None = None) -> None:
        """Replace the partitions that ``rows`` belong to, all of them to ``day`` if given."""
        rows = rows if day is None else rows.withColumn("batch_date", F.lit(day))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(
            f"{self.root}/{name}")

    # ------------------------------------------------------------ facts

    def _update_fact(
        self, name: str, new: DataFrame, repos: DataFrame, day: dt.date, superseded: Callable[[DataFrame], DataFrame] | None = None,
    ) -> list[dt.date]:
        """Write a batch's rows and every earlier partition in which it changes a row; the days written."""
        new = new.withColumn("superseded_on", F.lit(None).cast("date")).withColumn("batch_date", F.lit(day))
        old = self._stored(name, new.schema).filter(F.col("batch_date") < F.lit(day))
        in_batch = repos.filter(F.col("batch_date") == F.lit(day)).select("repo_id").distinct()
        language = marts.repo_language(repos.join(in_batch, "repo_id", "left_semi")).select(
            "repo_id", F.col("primary_language").alias("language"), F.lit(True).alias("fetched"))
        other_language = F.col("fetched") & ~F.col("language").eqNullSafe(F.col("primary_language"))
        revised = old.join(language, "repo_id", "left").withColumn("revised", F.coalesce(other_language, F.lit(False))).withColumn(
            "primary_language", F.when(F.col("fetched"), F.col("language")).otherwise(F.col("primary_language")))
        if superseded:
            revised = superseded(revised)
        days = [row.batch_date for row in revised.filter("revised").select("batch_date").distinct().collect()]
        rows = new.unionByName(revised.select(new.columns).filter(F.col("batch_date").isin(days))) if days else new
        self._write(name, rows)
        return [*days, day]

    def _update_commits(self, commits: DataFrame, repos: DataFrame, day: dt.date) -> None:
        self._update_fact("fct_commits", marts.fct_commits(staging.stg_commits(commits), repos), repos, day)

    def _update_issues(self, issues: DataFrame, repos: DataFrame, day: dt.date) -> None:
        new = marts.fct_issues(staging.stg_issues(issues), repos)
        self._update_fact("fct_issues", new, repos, day)
        self._write("issue_summary", new.groupBy("repo_id", "author_login").agg(
            F.count("*").alias("n"), F.count_if("is_closed").alias("closed"), F.sum("hours_to_close").alias("hours"),
            F.count("hours_to_close").alias("timed")), day)

    def _update_pull_requests(self, pull_requests: DataFrame, repos: DataFrame, day: dt.date) -> None:
        newer = pull_requests.select("pr_id", F.lit(True).alias("again")).distinct()

        def supersede(old: DataFrame) -> DataFrame:
            # Rows that a stopped run of this batch has marked count as well: their summary may be missing.
            marked = F.col("superseded_on") == F.lit(day)
            hit = F.col("again") & (F.col("superseded_on").isNull() | marked)
            return old.join(newer, "pr_id", "left").withColumn("revised", F.col("revised") | F.coalesce(hit, F.lit(False))).withColumn(
                "superseded_on", F.when(hit, F.lit(day)).otherwise(F.col("superseded_on")))

        new = marts.fct_pull_requests(staging.stg_pull_requests(pull_requests), repos)
        days = self._update_fact("fct_pull_requests", new, repos, day, supersede)
        current = F.col("superseded_on").isNull()
        lines = F.col("lines_added").cast("long") + F.col("lines_deleted").cast("long")
        of_current = lambda value: F.when(current, value)
        facts = self._stored("fct_pull_requests", new.schema.add("superseded_on", "date")).filter(F.col("batch_date").isin(days))
        self._write("pull_request_summary", facts.groupBy("batch_date", "repo_id", "author_login").agg(
            F.count_if(current).alias("n"), F.count_if(current & F.col("is_merged")).alias("merged"),
            F.sum(of_current(F.col("hours_to_merge"))).alias("hours"), F.count(of_current(F.col("hours_to_merge"))).alias("timed"),
            F.sum(of_current(lines)).alias("lines"), F.count(of_current(lines)).alias("sized")))

    def _exists(self, name: str) -> bool:
        return not self._stored(name, StructType()).isEmpty()

    def _publish_fact(self, name: str) -> None:
        """Publish a fact by name as soon as it has rows."""
        if self._exists(name):
            columns = ", ".join(self.model(name).columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {CURRENT_LAYER}.{name} AS SELECT {columns} FROM parquet.`{self.root}/{name}` "
                           "WHERE superseded_on IS NULL")

    # ------------------------------------------------------------ summaries and aggregates

    @staticmethod
    def _listed_people(contributors: DataFrame) -> DataFrame:
        return contributors.select("repo_id", "contributor_type", "contributor_login").distinct()

    @staticmethod
    def _commit_summary(commits: DataFrame) -> DataFrame:
        return commits.groupBy("repo_id", "repo_full_name", "author_login").agg(*_span())

    @staticmethod
    def _author_summary(commits: DataFrame) -> DataFrame:
        newest = F.struct("committed_at", "commit_id")
        return commits.filter("author_login IS NOT NULL").groupBy("author_login").agg(
            *_span(), F.max(newest).alias("newest"), F.max_by(F.struct("author_name", "author_email"), newest).alias("identity"))

    def _commits(self) -> DataFrame:
        return self._stored("commit_summary", StructType.fromDDL(
            "repo_id bigint, repo_full_name string, author_login string, n bigint, first timestamp_ntz, last timestamp_ntz"))

    def _pull_requests(self) -> DataFrame:
        return self._stored("pull_request_summary", StructType.fromDDL(
            f"{KEYS}, merged bigint, hours bigint, timed bigint, lines bigint, sized bigint")).filter("n > 0")

    def _issues(self) -> DataFrame:
        return self._stored("issue_summary", StructType.fromDDL(f"{KEYS}, closed bigint, hours bigint, timed bigint"))

    def _contributor_stats(self) -> DataFrame:
        """The contributor model, from the summaries of all partitions."""
        by_author = lambda rows: rows.filter("author_login IS NOT NULL").groupBy("author_login", "repo_id")
        # Dealt out by the keys of the joins that follow, the rows move once for both.
        commits = self._commits().drop("batch_date").filter("author_login IS NOT NULL").repartition("author_login", "repo_id")
        return marts.contributor_stats(
            commits.groupBy("author_login", "repo_id", "repo_full_name").agg(
                F.sum("n").alias("total_commits"), F.min("first").alias("first_commit_at"), F.max("last").alias("latest_commit_at")),
            by_author(self._pull_requests()).agg(F.sum("n").alias("total_prs"), F.sum("merged").alias("merged_prs")),
            by_author(self._issues()).agg(F.sum("n").alias("total_issues_opened")))

    def _aggregates(self, repos: DataFrame) -> dict[str, DataFrame]:
        """The dimensions and the other aggregates, from the summaries of all partitions and the contributor model."""
        commits, pulls, issues, contributors = self._commits(), self._pull_requests(), self._issues(), self.model(CONTRIBUTORS)
        authors = self._stored("author_summary", StructType.fromDDL(
            "author_login string, n bigint, first timestamp_ntz, last timestamp_ntz, "
            "newest struct<committed_at: timestamp_ntz, commit_id: string>, identity struct<author_name: string, author_email: string>"))
        people = self._stored("people", StructType.fromDDL("repo_id bigint, contributor_type string, contributor_login string"))

        span = (F.sum("n").alias("total_commits"), F.min("first").alias("first_commit_at"))
        mean = lambda total, count: F.try_divide(F.sum(total).cast("double"), F.sum(count))
        languages = marts.repo_language(repos).filter("primary_language IS NOT NULL")
        by_language = lambda rows: rows.join(languages, "repo_id").groupBy("primary_language")
        repos_of_author = contributors.groupBy("author_login").agg(F.count_distinct("repo_id").alias("repos_contributed_to"))
        # Each row of the contributor model is one more author of its repository.
        of_repo = commits.select("repo_id", "repo_full_name", "n", "first", "last", F.lit(0).alias("authors")).unionByName(
            contributors.select("repo_id", "repo_full_name", F.lit(0).alias("n"), F.lit(1).alias("authors")), allowMissingColumns=True)
        return {
            "dim_repos": marts.dim_repos(repos, people),
            "dim_users": authors.groupBy("author_login").agg(
                F.max_by("identity", "newest").alias("identity"), *span, F.max("last").alias("latest_commit_at"),
            ).join(repos_of_author, "author_login").select(
                F.col("author_login").alias("user_login"), F.col("identity.author_name").alias("user_name"),
                F.col("identity.author_email").alias("user_email"),
                "total_commits", "repos_contributed_to", "first_commit_at", "latest_commit_at"),
            "agg_repo_activity": marts.repo_activity(
                of_repo.groupBy("repo_id", "repo_full_name").agg(
                    *span, F.max("last").alias("last_commit_at"), F.sum("authors").alias("unique_commit_authors")),
                pulls.groupBy("repo_id").agg(
                    F.sum("n").alias("total_prs"), F.sum("merged").alias("merged_prs"), mean("hours", "timed").alias("avg_merge"),
                    mean("lines", "sized").alias("avg_lines")),
                issues.groupBy("repo_id").agg(
                    F.sum("n").alias("total_issues"), F.sum("closed").alias("closed_issues"), mean("hours", "timed").alias("avg_close"))),
            "agg_language_trends": marts.language_trends(
                marts.language_totals(repos),
                by_language(commits).agg(F.sum("n").alias("total_commits"), F.count_distinct("author_login").alias("unique_contributors")),
                by_language(pulls).agg(F.sum("n").alias("total_prs"), mean("hours", "timed").alias("avg_hours_to_merge"))),
        }


def update_marts(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Apply every batch of the tables, oldest first; rows of each model after each batch."""
    updates = MartUpdates(tables["repos"].sparkSession, root)
    for day in batch_dates(tables):
        updates.apply(tables, day)
    return updates.report()
