"""How the wording of each source differs from other sources of its language.

Texts are cut into terms by Arrow's own functions: lower case for ASCII, a
split at everything that is neither a letter nor beyond ASCII, a dictionary of
the terms, and grouped counts. Each task merges its counts before they are
shuffled. The merged counts are then dealt into shards by language and term;
a shard holds its terms as columns of numbers, one for each source, and
computes all their divergences at once. Only sums for each pair of sources and
the best terms of each shard leave it.

A term takes part in a language once enough documents of it hold the term.
The share of a term is smoothed, p = 1 + floor(10^9 (count + 2) / (N + 2 V)) for V
terms with N occurrences in the group, and two shares differ by
floor((p - q)^2 / (p + q)). All of this is whole-number arithmetic.

Null texts, languages and sources are read as empty. Repeated rows count each
for itself. Sources without any term still take part, every term at count 0.
An empty table gives no rows. Texts of any length are read whole, and columns
other than the three are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.runs import stored

#: What separates terms: every ASCII character that is no letter.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Texts are split together up to so many bytes, and a task's counts are handed on beyond so many rows.
BYTES_AT_ONCE, COUNTS_AT_ONCE = 8_000_000, 1_000_000
#: About so many counts go into one shard.
SHARD_COUNTS = 200_000
GROUP = ["lang", "source"]
BILLION = 10**9


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded length of text, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _merged(tables: list[pa.Table]) -> pa.Table:
    """Counts of the same group and term added up."""
    counts = pa.concat_tables(tables).group_by([*GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return counts.select([*GROUP, "term", "n_sum", "docs_sum"]).rename_columns([*GROUP, "term", "n", "docs"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that hold it, by language and source."""
    waiting: list[pa.Table] = []
    for batch in batches:
        for part in _slices(batch):
            words = pc.split_pattern_regex(pc.ascii_lower(part.column(2)), SEPARATORS)
            terms = pc.list_flatten(words).dictionary_encode()
            each = pa.table({"row": pc.list_parent_indices(words), "code": terms.indices})
            by_text = each.group_by(["row", "code"]).aggregate([([], "count_all")])
            rows = by_text["row"]
            groups = pa.table({"lang": part.column(0), "source": part.column(1)}).take(rows)
            # Codes are cheaper to group by than the terms themselves.
            by_group = groups.append_column("code", by_text["code"]).append_column("n", by_text["count_all"]).group_by(
                [*GROUP, "code"]).aggregate([("n", "sum"), ("n", "count")])
            waiting.append(pa.table({
                "lang": by_group["lang"], "source": by_group["source"], "term": terms.dictionary.take(by_group["code"]),
                "n": by_group["n_sum"], "docs": by_group["n_count"]}))
        if sum(table.num_rows for table in waiting) > COUNTS_AT_ONCE:
            waiting = [_merged(waiting)]
            if waiting[0].num_rows > COUNTS_AT_ONCE // 2:
                yield from waiting.pop().to_batches()
    if waiting:
        yield from _merged(waiting).to_batches()


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), in two steps that stay within 64 bits."""
    divisor = np.asarray(total, np.int64) + 2 * terms
    whole, rest = np.divmod((counts + 2) * 10**5, divisor)
    return 1 + whole * 10**4 + rest * 10**4 // divisor


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_divergences(top: int):
    """Per shard: the summed difference of each pair of sources, and each source's most typical terms."""

    def compute(counts: pa.Table, groups: pa.Table) -> pa.Table:
        sources = groups["source"].to_pylist()
        totals, kept = groups["total"].to_numpy(), groups["terms"].to_numpy()
        lang = groups["lang"][0].as_py() if sources else None
        found = []
        if counts.num_rows and sources:
            terms = counts["term"].combine_chunks().dictionary_encode()
            place = {source: i for i, source in enumerate(sources)}
            row = np.fromiter(map(place.__getitem__, counts["source"].to_pylist()), np.int64, counts.num_rows)
            table = np.zeros((len(sources), len(terms.dictionary)), np.int64)
            table[row, terms.indices.to_numpy()] = counts["n"].to_numpy()
            p = shares(table, totals[:, None], kept[0])
            q = shares(table.sum(axis=0), totals.sum(), kept[0])
            names = terms.dictionary.to_pylist()
            for i, source in enumerate(sources):
                found += [(lang, source, "pair", sources[j], int(differences(p[i], p[j]).sum())) for j in range(len(sources)) if j != i]
                typical = np.flatnonzero((table[i] > 0) & (p[i] > q))
                value = differences(p[i, typical], q[typical])
                best = sorted(zip((-value).tolist(), (names[t].encode() for t in typical)))[:top]
                found += [(lang, source, "term", name.decode(), -minus) for minus, name in best]
        columns = zip(*found) if found else [()] * 5
        return pa.table(dict(zip([*GROUP, "part", "item", "value"], map(pa.array, columns, [pa.string()] * 4 + [pa.int64()]))))

    return compute


def source_divergences(docs: DataFrame, *, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` from 1 per source and part.

    Part ``pair`` has every other source of the language and how far the two
    differ over all terms; part ``term`` the ``top`` terms that the source uses
    more than its language does.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")))
    partial = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    counts = stored(partial.filter("term != ''").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).select("lang", "term")
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    vocabulary = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = texts.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left").join(
        vocabulary, "lang", "left").fillna(0, ["total", "terms"])

    shards = 1 + counts.count() // SHARD_COUNTS
    dealt = counts.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        _shard_divergences(top), "lang string, source string, part string, item string, value long")
    # Languages without a kept term have pairs too, at no difference.
    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.filter("terms = 0").join(other, "lang").filter("source != item").select(
        *GROUP, F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    values = parts.unionByName(none).groupBy(*GROUP, "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        *GROUP, "part", "item", "value", "rank")
