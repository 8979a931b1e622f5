"""Where jobs write: a fresh run folder inside the session's shared folder.

Clusters name a shared, durable folder in ``spark.checkpoint.dir``; jobs
that land datasets, load tables, publish models or keep streaming state
write below it, in a new folder per run, so a run never touches another
run's files and an executor lost mid-run only costs a recomputation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
#: Whether Spark removes a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it must be set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{shared_root(spark)}/devpulse-runs/{job}-{uuid.uuid4().hex}"


def write_dataset(df: DataFrame, path: str) -> None:
    """Land a dataset as Parquet, replacing what an earlier run left there."""
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    What follows depends on files that every executor can read, not on the
    steps before, so a lost executor costs only its own tasks. Nothing needs
    the shuffle files of those steps any more, and Spark removes them at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(steps: Sequence[Callable[[], T]], max_workers: int = 8) -> list[T]:
    """Run independent Spark actions from several driver threads at once.

    Each step submits its own jobs; the scheduler interleaves their tasks,
    so small jobs no longer wait for each other. Results keep the order of
    ``steps``; the first failure is raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
