"""Running commit totals per repository over the commit stream.

Each micro-batch is counted per repository and commit and written as a partition of
its own, which a replay after a restart writes again. Reading adds the batches
up, so late and repeated rows count like any other and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COUNTS = "repo_id bigint, sha string, n bigint, last_commit_at timestamp_ntz, last_ingested_at timestamp_ntz"


def start(commits_stream: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start counting streamed commits below ``path``."""

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("repo_id", "sha").agg(
            F.count("*").alias("n"), F.max("committed_at").alias("last_commit_at"), F.max("ingested_at").alias("last_ingested_at"),
        ).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = commits_stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Commit rows, distinct commits and newest times per repository."""
    newest = [F.max(c).alias(c) for c in ("last_commit_at", "last_ingested_at")]
    commits = spark.read.schema(COUNTS).parquet(path).groupBy("repo_id", "sha").agg(F.sum("n").alias("n"), *newest)
    return commits.groupBy("repo_id").agg(F.sum("n").alias("commits"), F.count("*").alias("distinct_commits"), *newest)
