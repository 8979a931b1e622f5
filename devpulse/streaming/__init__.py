"""Structured Streaming jobs: continuous ingest, latest snapshots, running counts.

Each job reads a landed table as a file stream, processes every micro-batch
with ``foreachBatch`` and writes idempotently, keyed by the batch id, so a
query restarted from its checkpoint neither loses nor repeats rows.
"""

from devpulse.streaming.sources import file_stream

__all__ = ["file_stream"]
