"""Finding benchmark items in documents, also with a few characters changed.

Of an item cut into one piece more than it may have edits, at least one piece
must occur unchanged in any copy. All pieces are searched at once; where one
is hit, the text around it is compared with the whole item by Myers'
bit-parallel edit distance. Letter case and the amount of white space do not
count.

Items shorter than ``least`` characters may have no edits and must stand between
other characters than letters and digits, or they would be found within words.

Null and empty texts hold nothing, and null and empty items are in none. Equal
items are each reported. Repeated documents are reported as often as they occur.
An empty table, of documents or of items, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

#: Benchmark characters searched in one pass over the documents; larger benchmarks take more passes.
CHARACTERS_A_PASS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern_bits: dict[str, int], length: int, text: str) -> int:
    """The least number of edits that turn some part of ``text`` into the pattern."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    rises, falls, score = full, 0, length
    best = score
    for character in text:
        equal = pattern_bits.get(character, 0)
        vertical = equal | falls
        across = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(across | rises) & full, rises & across
        score += bool(up & last) - bool(down & last)
        best = min(best, score)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(vertical | up)) & full, up & vertical & full
    return best


class ItemFinder:
    """Search for a set of items with an edit budget in proportion to their length."""

    def __init__(self, items: tuple[str, ...], edit_rate: float, least: int):
        self.items, self.pieces, self._bits, self.least = items, ahocorasick.Automaton(), {}, least
        self.budgets = [int(len(item) * edit_rate) if len(item) >= least else 0 for item in items]
        at: dict[str, list[tuple[int, int]]] = {}
        for i, (item, budget) in enumerate(zip(items, self.budgets)):
            bounds = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for low, high in zip(bounds, bounds[1:]):
                at.setdefault(item[low:high], []).append((i, high))
        for piece, places in at.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def bits(self, i: int) -> dict[str, int]:
        """For each character of item ``i`` the places where it stands."""
        if i not in self._bits:
            found: dict[str, int] = {}
            for place, character in enumerate(self.items[i]):
                found[character] = found.get(character, 0) | 1 << place
            self._bits[i] = found
        return self._bits[i]

    def find(self, text: str) -> dict[int, int]:
        """Items found in a plain text, with their least number of edits."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, places in self.pieces.iter(text):
            for i, high in places:
                start, budget = end + 1 - high, self.budgets[i]
                if found.get(i) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                item = self.items[i]
                if len(item) < self.least:
                    around = text[max(0, start - 1):start] + text[end + 1:end + 2]
                    if not any(map(str.isalnum, around)):
                        found[i] = 0
                    continue
                if text.startswith(item, max(start, 0)):
                    found[i] = 0
                    continue
                window = text[max(0, start - budget):start + len(item) + budget]
                edits = edit_distance_within(self.bits(i), len(item), window)
                if edits <= budget:
                    found[i] = min(edits, found.get(i, edits))
        return found


@lru_cache(maxsize=2)
def finder(items: tuple[str, ...], edit_rate: float, least: int) -> ItemFinder:
    """The finder, built once in each Python worker."""
    return ItemFinder(items, edit_rate, least)


def find_items(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", edit_rate: float = 0.05, least: int = 40,
) -> DataFrame:
    """``key``, ``item`` and ``edits`` for every benchmark item that a document holds."""
    wanted = benchmark.filter(F.length(item_text) > 0)
    size = wanted.agg(F.sum(F.length(item_text))).first()[0] or 0
    passes = 1 + size // CHARACTERS_A_PASS
    schema = docs.select(F.col(key)).schema.add("_item", IntegerType()).add("edits", IntegerType())
    out = None
    for number in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64(item_text), F.lit(passes)) == number).select(item, item_text)
        rows = [(row[0], plain(row[1])) for row in part.collect()]
        rows = [row for row in rows if row[1]]
        texts = tuple(t for _, t in rows)

        def search(batches: Iterator[pa.RecordBatch], texts: tuple[str, ...] = texts) -> Iterator[pa.RecordBatch]:
            search_in = finder(texts, edit_rate, least).find if texts else lambda _: {}
            for batch in batches:
                hits = [(row, i, edits) for row, t in enumerate(batch.column(1))
                        for i, edits in search_in(plain(t.as_py())).items()]
                at, items, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, pa.int32()),
                     pa.array(edits, pa.int32())], [key, "_item", "edits"])

        names = docs.sparkSession.createDataFrame(
            [(i, item_id) for i, (item_id, _) in enumerate(rows)],
            part.select(F.lit(0).alias("_item"), item).schema)
        hits = docs.select(key, text).mapInArrow(search, schema).join(F.broadcast(names), "_item").select(
            key, item, "edits")
        out = hits if out is None else out.union(hits)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without those that hold a benchmark item; null keys stay."""
    hits = find_items(docs, benchmark, key=key, **settings)
    return docs.join(hits.select(key).distinct(), key, "left_anti").select(docs.columns)
