"""Incremental maintenance: newest rows per key, and a commit fact that only grows.

Each ingest run's rows are merged with the stored snapshot of a table into a new
snapshot that keeps the newest row per key. The commit fact grows by appending
only the rows ingested after the newest ``ingested_at`` already processed; that
mark is stored with each run, so a run that stopped before is redone without
adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from devpulse.functions import ntz_literal
from devpulse.operators.latest import ISSUE_TIES, PULL_REQUEST_TIES, latest_by_key
from devpulse.plans import marts, staging


class Snapshots:
    """A table that grows batch by batch, as a snapshot for each batch below ``path``.

    ``combine`` brings the stored rows and a batch's down to what the table keeps.

    Batches are numbered from 0. A batch reads the snapshot before it and
    writes its own, so one that stopped midway, or comes again, is simply
    repeated. How long to keep old snapshots is up to whoever runs the job.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path.rstrip("/"), combine
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Write the snapshot after ``batch``."""
        stored = self.read(before=batch)
        self.combine(rows.select(stored.columns).union(stored)).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest snapshot, or the newest before a batch; no rows if there is none."""
        try:
            every = self.spark.read.schema(StructType([*self.schema]).add("batch", "integer")).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        every = every if before is None else every.filter(F.col("batch") < before)
        newest = every.agg(F.max("batch")).first()[0]
        return every.filter(F.col("batch") == newest).drop("batch")


def newest_rows(keys: Sequence[str], newest_first: Sequence[str], tie_break: Sequence[str] = ()) -> Callable[[DataFrame], DataFrame]:
    """Keep one row per key; a row replaces a stored one only if it is newer."""
    return lambda rows: latest_by_key(rows, keys, newest_first, [c for c in tie_break if c in rows.columns])


def pull_request_table(spark: SparkSession, path: str, schema: StructType) -> Snapshots:
    """The newest pull-request snapshot per ``pr_id``."""
    return Snapshots(spark, path, schema, newest_rows(["pr_id"], ["ingested_at", "updated_at"], PULL_REQUEST_TIES))


def issue_table(spark: SparkSession, path: str, schema: StructType) -> Snapshots:
    """The newest row per ``issue_id``."""
    return Snapshots(spark, path, schema, newest_rows(["issue_id"], ["ingested_at", "updated_at"], ISSUE_TIES))


def pull_request_versions(spark: SparkSession, path: str) -> Snapshots:
    """Every version of a pull request, told apart by ``updated_at``."""
    schema = StructType.fromDDL(
        "pr_id bigint, updated_at timestamp_ntz, ingested_at timestamp_ntz, repo_id bigint, state string, "
        "closed_at timestamp_ntz, merged_at timestamp_ntz")
    return Snapshots(spark, path, schema, newest_rows(["pr_id", "updated_at"], ["ingested_at", "closed_at", "merged_at", "state", "repo_id"]))


def pull_request_history(versions: DataFrame) -> DataFrame:
    """Versions with their validity periods; the newest of each pull request is current."""
    following = F.lead("updated_at").over(Window.partitionBy("pr_id").orderBy("updated_at"))
    return versions.withColumn("valid_to", following).select(
        "pr_id", F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "repo_id", "state", "closed_at", "merged_at")


def ingest_run_dates(rows: DataFrame) -> list:
    """The ingest runs in a table, as the distinct dates of ``ingested_at``.

    NULL (rows without an ingest time) comes first. This lists run dates,
    a handful per ingest schedule, not data rows.
    """
    dates = rows.select(F.col("ingested_at").cast("date").alias("d")).distinct()
    return [r["d"] for r in dates.orderBy(F.col("d").asc_nulls_first()).collect()]


def rows_of_run(rows: DataFrame, run_date) -> DataFrame:
    d = F.col("ingested_at").cast("date")
    return rows.filter(d.isNull() if run_date is None else d == F.lit(run_date))


def upsert_by_run(table: Snapshots, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` into ``table`` one ingest run at a time, oldest first."""
    for batch, run_date in enumerate(ingest_run_dates(rows)):
        table.merge(rows_of_run(rows, run_date), batch)
    return table.read()


class IncrementalCommitFact:
    """The commit fact, extended run by run from newly ingested commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def marks(self) -> dict[int, object]:
        """The newest ``ingested_at`` after each finished run; one small row per run."""
        try:
            stored = self.spark.read.schema("run int, mark timestamp_ntz").parquet(f"{self.path}/marks")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(stored.collect())

    def read(self) -> DataFrame:
        """All rows added by finished runs."""
        return self.spark.read.parquet(*[f"{self.path}/rows/run={run}" for run in self.marks()])

    def run(self, commits: DataFrame, repos: DataFrame) -> int:
        """Add the fact rows of commits ingested after the stored mark."""
        marks = self.marks()
        number = max(marks, default=-1) + 1
        mark = marks.get(number - 1)
        new = commits
        if marks:
            new = commits.filter(F.col("ingested_at").isNotNull() if mark is None else F.col("ingested_at") > ntz_literal(mark))
        out = f"{self.path}/rows/run={number}"
        marts.fct_commits(staging.stg_commits(new), staging.stg_repos(repos)).write.mode("overwrite").parquet(out)
        # The mark is read back from what was written: one column, no rescan of the input.
        newest = self.spark.read.parquet(out).agg(F.max("ingested_at")).first()[0] or mark
        self.spark.createDataFrame([(number, newest)], "run int, mark timestamp_ntz").coalesce(1).write.mode("append").parquet(
            f"{self.path}/marks")
        return number
