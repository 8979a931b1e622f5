"""Weighted rendezvous sharding of records by a stable key.

Every record scores each shard from a hash of its key and the shard's number
and goes to the highest score, so where a record lies depends on nothing but
its key and the shards' weights. Adding a shard moves only the records that
the new shard wins; a shard of weight 2 receives twice the records of a shard
of weight 1.

Null keys hash alike and share a shard. Repeated keys share a shard and get
slots of their own. Null texts count as no bytes. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together when slots are dealt; a bucket is one window group.
SLOT_BUCKET_ROWS = 10_000


def _bid(key: Column, shard: int, weight: float) -> Column:
    """A shard's score for a key: -weight / ln(u), u uniform in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that a key belongs to."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    bids = [_bid(key, shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def with_slots(df: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    No shard is sorted as a whole: rows are numbered inside small hash
    buckets of their key, and each bucket starts where the counts of the
    shard's earlier buckets end.
    """
    rows = df.select(key).count()
    buckets = max(1, -(-rows // SLOT_BUCKET_ROWS))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(shard, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(shard, "_bucket").orderBy(key)
    return (
        bucketed.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [shard, "_bucket"])
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_bucket", "_start", "_place")
    )


def assign_shards(df: DataFrame, weights: Sequence[float], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every record: key, byte size, text checksum, shard, slot and next shard.

    ``grown_shard`` is where the record would lie if one more shard of the
    mean weight joined: its present shard or the new one.
    """
    grown = [*weights, sum(weights) / len(weights)]
    body = F.coalesce(F.col(text), F.lit(""))
    placed = df.select(
        F.col(key),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
    )
    return with_slots(placed, "shard", key).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
