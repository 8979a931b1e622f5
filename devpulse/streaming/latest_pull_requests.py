"""A table of the latest snapshot of every pull request, kept current by a stream.

Each micro-batch is merged into the stored table by ``pr_id``; a row only replaces
the stored one when it is newer, so rows arriving late or out of order never
overwrite newer ones. A batch replayed after a restart writes the same snapshot
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from devpulse.plans.incremental import Snapshots


def start(
    pull_requests_stream: DataFrame, table: Snapshots, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Start merging streamed snapshots into ``table``."""
    writer = pull_requests_stream.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
