"""Continuous commit ingest from API pages as they land.

Which pages an ingest may use depends on the other pages of the same fetch
(the first short page, gaps, the cap, later copies of a page), and pages
may arrive in any order. So each micro-batch lands two things, keyed by
its batch id: the metadata of its pages and the parsed records of its
commit pages. The page cap is then decided over all landed metadata and
joined to the landed records. Parsing, the expensive part, happens once
per page as it arrives; the decision is a small join that is always
current and never double counts, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.plans.ingest import IngestResult, parse_commits, split_resolved
from devpulse.sources.pages import PAGE_KEYS, cap_pages, one_copy, page_records, page_versions

ENTITY = "commits"


def _land_batch(out_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        pages = batch.filter(F.col("entity") == ENTITY).persist()
        page_versions(pages).write.mode("overwrite").parquet(f"{out_dir}/pages/batch={batch_id}")
        parse_commits(page_records(pages, [ENTITY])).drop("record").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/records/batch={batch_id}")
        pages.select("repo_full_name").distinct().write.mode("overwrite").parquet(
            f"{out_dir}/targets/batch={batch_id}"
        )
        pages.unpersist()

    return land


def start(
    pages_stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start landing page metadata and parsed commit records per micro-batch."""
    writer = pages_stream.writeStream.foreachBatch(_land_batch(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def result(
    spark: SparkSession, out_dir: str, repos: DataFrame, batch_ts: dt.datetime | None = None
) -> IngestResult:
    """Commit rows, rejected records and skipped repos from everything landed so far."""
    meta = spark.read.parquet(f"{out_dir}/pages")
    kept = cap_pages(meta, carry=("batch",)).select(*PAGE_KEYS, "fetched_at", "version", "batch")
    records = spark.read.parquet(f"{out_dir}/records")
    chosen = one_copy(records.join(kept, PAGE_KEYS + ["fetched_at", "version", "batch"]), ("batch",))
    targets = spark.read.parquet(f"{out_dir}/targets")
    return split_resolved(chosen, targets, repos, ENTITY, batch_ts)


def write_quarantine(result_: IngestResult, path: str) -> None:
    """Write the rejected records to the quarantine sink."""
    result_.rejected.write.mode("overwrite").parquet(path)
