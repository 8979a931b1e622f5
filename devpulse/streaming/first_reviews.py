"""Each pull request's wait for its first review, kept up to date while both stream in.

Pull requests and reviews arrive in any order and with any delay, so nothing can be
forgotten: a batch adds the earliest times of each person and pull request to
the stored ones and writes them as a new snapshot. A batch replayed after a
restart starts from the snapshot before it and writes the same one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions import hours_between
from devpulse.plans.collaboration import REVIEWS
from devpulse.plans.incremental import Snapshots

#: Per pull request and person: whether they wrote it, its creation, and their first review.
SEEN = "pr_id bigint, login string, wrote boolean, created_at timestamp_ntz, acted_at timestamp_ntz"


def _earliest(seen: DataFrame) -> DataFrame:
    return seen.groupBy("pr_id", "login").agg(
        F.max("wrote").alias("wrote"), F.min("created_at").alias("created_at"), F.min("acted_at").alias("acted_at"))


def snapshots(spark: SparkSession, path: str) -> Snapshots:
    """The stored state below ``path``."""
    return Snapshots(spark, path, SEEN, _earliest)


def start(
    pull_requests_stream: DataFrame, review_events_stream: DataFrame, table: Snapshots, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Start merging both streams into ``table``."""
    no_time = F.lit(None).cast("timestamp_ntz")
    written = pull_requests_stream.select(
        "pr_id", F.col("author_login").alias("login"), F.lit(True).alias("wrote"), "created_at", no_time.alias("acted_at"))
    reviewed = review_events_stream.filter(F.col("action").isin(*REVIEWS) & F.col("actor_login").isNotNull()).select(
        "pr_id", F.col("actor_login").alias("login"), F.lit(False).alias("wrote"), no_time.alias("created_at"), "acted_at")
    writer = written.union(reviewed).writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def waits(seen: DataFrame) -> DataFrame:
    """Pull requests that someone else has reviewed, with the hours until then."""
    return seen.groupBy("pr_id").agg(
        F.min("created_at").alias("created_at"), F.min(F.when(~F.col("wrote"), F.col("acted_at"))).alias("first_reviewed_at"),
        F.max("wrote").alias("landed")).filter("landed AND first_reviewed_at IS NOT NULL").select(
        "pr_id", "created_at", "first_reviewed_at", hours_between("created_at", "first_reviewed_at").alias("hours_to_review"))
