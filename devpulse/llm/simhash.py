"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their 64-bit hash. Documents are linked when their fingerprints
differ in at most ``distance`` bits, and linked documents form components.

Fingerprints of which ``distance`` bits may differ agree wholly on some of six
bit groups, so distinct fingerprints meet by each choice of groups that must
agree. Those that meet are searched with a hierarchical index: sorted by Gray
rank, neighbours share many bits; each node holds the bits that all below it
share, differences add up on the way down, and a whole node is left out as
soon as they exceed the distance.

Null and empty texts have fingerprint zero and link like any other. Documents
with equal texts have equal fingerprints. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components
from devpulse.runs import stored

BIT_GROUPS = 6
FANOUT = 16
ROWS_AT_ONCE = 256


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The text's SimHash as an unsigned number; A-Z count as a-z, white space is ASCII's."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], seed) for a, b in zip(starts, starts[size:])], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``code``, the fingerprint as a signed number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                codes = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes.view(np.int64))], [key, "code"])

    schema = docs.select(F.col(key), F.lit(0).cast("long").alias("code")).schema
    return docs.select(key, text).mapInArrow(hashed, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the Gray sequence, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Codes in Gray order below nodes that hold the bits their codes share."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, zeros, levels = self.codes, ~self.codes, []
        while True:
            levels.append((ones, ones | zeros))
            if len(ones) <= FANOUT:
                break
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        levels.reverse()
        self._levels = [(levels[0][0], levels[0][1])]
        for (_, above), (ones, shared) in zip(levels, levels[1:]):
            self._levels.append((ones, shared & ~np.repeat(above, FANOUT)[:len(shared)]))

    def near(self, code: np.uint64, distance: int) -> np.ndarray:
        """Positions in ``codes`` of those within ``distance`` bits of ``code``."""
        nodes, spent = np.arange(len(self._levels[0][0])), 0
        for level, (bits, own) in enumerate(self._levels):
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                spent = np.repeat(spent, FANOUT)[nodes < len(bits)]
                nodes = nodes[nodes < len(bits)]
            spent = spent + np.bitwise_count((bits[nodes] ^ code) & own[nodes])
            nodes, spent = nodes[spent <= distance], spent[spent <= distance]
        return nodes


def linking_edges(codes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between distinct codes.

    It connects what the links connect with fewer edges than codes. The index
    is rebuilt over the codes not yet reached whenever half of them are.
    """
    edges: list[tuple[int, int]] = []
    if len(codes) <= 2 * FANOUT and (
            np.bitwise_count(codes[:, None] ^ codes) <= distance).sum() == len(codes):
        return edges
    index, queue = GrayIndex(codes), []
    left = np.ones(len(codes), bool)
    first = 0
    while True:
        if not queue:
            while first < len(left) and not left[first]:
                first += 1
            if first == len(left):
                return edges
            left[first] = False
            queue.append(index.codes[first])
        code = queue.pop()
        near = index.near(code, distance)
        near = near[left[near]]
        left[near] = False
        found = index.codes[near]
        edges += [(int(code), int(other)) for other in found]
        queue.extend(found)
        if len(left) > 4 * FANOUT and 2 * left.sum() < len(left):
            index, first = GrayIndex(index.codes[left]) if left.any() else index, 0
            left = np.ones(len(index.codes), bool) if left.any() else left


def close_codes(codes: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct ``code`` within ``distance`` bits."""
    if not 0 <= distance < BIT_GROUPS:
        raise ValueError(f"distance must be from 0 to {BIT_GROUPS - 1}")
    bounds = [64 * g // BIT_GROUPS for g in range(BIT_GROUPS + 1)]
    groups = [sum(1 << b for b in range(low, high)) for low, high in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(groups, BIT_GROUPS - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    meeting = codes.select("code", F.explode(F.array(*(
        F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)))).alias("_at")).select("code", "_at.table", "_at.bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows in, edges out; a group may go on in the next batch."""
        rest = np.empty((0, 3), np.int64)
        for batch in chain_end(batches):
            if batch is not None:
                rows = np.column_stack([batch.column(c).to_numpy() for c in range(3)])
                rest = np.concatenate([rest, rows])
            ends = np.flatnonzero((rest[1:, 1:] != rest[:-1, 1:]).any(1)) + 1
            bounds = np.concatenate([[0], ends, [len(rest)] if batch is None else []]).astype(np.int64)
            edges = [edge for i in np.flatnonzero(np.diff(bounds) > 1) for edge in linking_edges(
                rest[bounds[i]:bounds[i + 1], 0].view(np.uint64), distance)]
            rest = rest[bounds[-1]:].copy()
            if edges:
                both = np.array(edges, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return meeting.repartition("table", "bits").sortWithinPartitions("table", "bits").select(
        "code", F.col("table").cast("long").alias("table"), "bits").mapInArrow(link, "a long, b long")


def chain_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4,
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the least key reachable."""
    coded = stored(fingerprints(docs, key=key, text=text, shingle=shingle), "fingerprints")
    codes = coded.groupBy("code").agg(F.min(key).alias("_least"))
    roots = connected_components(close_codes(codes, distance))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "root", F.coalesce("root", "code"))
    components = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    return coded.join(rooted.join(components, "root").select("code", "component_id"), "code").select(
        key, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller key; null keys stay."""
    later = near_duplicates(docs, key=key, text=text, **settings).filter(F.col(key) != F.col("component_id"))
    return docs.join(later.select(key).distinct(), key, "left_anti").select(docs.columns)
