"""BPE encoding with an automaton that reads tokens, for vocabularies of lower-case words.

The merges are compiled into a deterministic automaton whose arcs are labelled
with tokens. It starts with one state that loops over all characters, where
any spelling is allowed. Each merge then adds its gadget: wherever the two
parts could follow each other, an arc for the merged token leads past both,
and the state after the first part no longer lets the second one follow. In
the end the only path that spells a word is its BPE encoding, so a word is
encoded by looking up transitions from left to right. Decoding emits the
labels of the arcs.

Null texts are encoded like empty ones, to no ids. Texts of any length are
encoded whole, rows repeat as given, and an empty table gives an empty one.
Other columns may have any names but those that a function adds.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Token names write every byte as a printable character.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: White space for Python but not for the tokenizer.
NO_SPACE = "\x1c\x1d\x1e\x1f"
#: A Python worker that remembers more characters of encoded words than this forgets them before the next text.
KNOWN_CHARACTERS = 6_000_000
#: Ids of encoded texts are handed on in parts of about so many.
IDS_AT_ONCE = 1_000_000


def read_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer file with vocabulary and merges; by default the one for words in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


class MergeAutomaton:
    """Which token may follow which, compiled merge by merge.

    ``state[t]`` is where the arcs of token t lead, -1 behind the last token of
    a word. Tokens that leave the same states share a row of ``leaves``, whose
    bits are the states. States and rows are split only when a merge tells
    their tokens apart.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        merges = [tuple(pair) for pair in merges]
        merged = {left + right for left, right in merges}
        size = max(vocabulary.values(), default=-1) + 1
        self.state, self._row = [-1] * size, [0] * size
        # How many tokens share a row, and lead to a state. No state has arcs for row 0, and words begin in state 0.
        self._sharing, self._into = [0, 0], [1]
        self._leaves = np.zeros((256, 33), np.uint8)
        self._leaves[1, 0] = 1
        for token, i in vocabulary.items():
            if token not in merged:
                self._row[i] = 1
                self._sharing[1] += 1
                if not token.endswith(word_end):
                    self.state[i] = 0
                    self._into[0] += 1
        for left, right in merges:
            self._add_gadget(vocabulary[left], vocabulary[right], vocabulary[left + right])
        width = self._leaves.shape[1]
        self.leaves, self.offset = self._leaves[:len(self._sharing)].tobytes(), [row * width for row in self._row]
        self.inner = {token: i for token, i in vocabulary.items() if not token.endswith(word_end)}
        self.last = {token[:len(token) - len(word_end)]: i for token, i in vocabulary.items() if token.endswith(word_end)}
        self.longest = max(map(len, [*self.inner, *self.last]), default=0)

    def _add_gadget(self, left: int, right: int, merged: int) -> None:
        state, row, leaves = self.state, self._row, self._leaves
        between = state[left]
        if not leaves[row[right], between >> 3] >> (between & 7) & 1:
            return  # an earlier merge always comes between the two
        row[merged], state[merged] = row[left], state[right]
        self._sharing[row[left]] += 1
        if state[right] >= 0:
            self._into[state[right]] += 1
        if self._into[between] > 1:
            between = state[left] = self._copy_state(between)
        # Of three equal parts in a row the first two merge, so the merged token can't follow either.
        for token in {right, merged} if left == right else {right}:
            self._forbid(between, token)

    def _copy_state(self, old: int) -> int:
        """A state of its own for one of the tokens that lead to ``old``, with the same arcs."""
        new, rows = len(self._into), len(self._sharing)
        self._into[old] -= 1
        self._into.append(1)
        if new >> 3 == self._leaves.shape[1]:
            self._leaves = np.pad(self._leaves, ((0, 0), (0, new >> 3 | 1)))
        arcs = self._leaves[:rows, old >> 3] >> (old & 7) & 1
        self._leaves[:rows, new >> 3] &= 255 - (1 << (new & 7))
        self._leaves[:rows, new >> 3] |= arcs << (new & 7)
        return new

    def _forbid(self, state: int, token: int) -> None:
        """Take the token's arc away from a state."""
        old = self._row[token]
        if self._sharing[old] > 1:
            new = self._row[token] = len(self._sharing)
            self._sharing[old] -= 1
            self._sharing.append(1)
            if new == len(self._leaves):
                self._leaves = np.pad(self._leaves, ((0, new), (0, 0)))
            self._leaves[new] = self._leaves[old]
        self._leaves[self._row[token], state >> 3] &= 255 - (1 << (state & 7))

    def encode(self, word: str) -> list[int]:
        """The ids on the path that spells ``word``.

        Long tokens are tried first. Each beginning of a word has one path of
        its own, so a place that leads nowhere is never reached again.
        """
        end, start, here, stop = len(word), 0, 0, len(word)
        state, offset, leaves, inner, last = self.state, self.offset, self.leaves, self.inner, self.last
        ids, places = [], []
        while start < end:
            stop = min(stop, start + self.longest)
            while stop > start:
                token = last.get(word[start:]) if stop == end else inner.get(word[start:stop])
                if token is not None and leaves[offset[token] + (here >> 3)] >> (here & 7) & 1:
                    ids.append(token)
                    places.append((start, here))
                    start, here, stop = stop, state[token], end
                    break
                stop -= 1
            else:
                stop = start - 1
                start, here = places.pop()
                ids.pop()
        return ids


class WordBpe:
    """Encoder and decoder for one tokenizer file of byte-level word pieces.

    Texts are composed (NFC), put in lower case and split into words by the
    file's own pattern. Added tokens, such as marks for the end of a text,
    are recognised in the text as it stands.
    """

    def __init__(self, file: bytes):
        settings = json.loads(file)
        model = settings["model"]
        self.labels = {i: token for token, i in model["vocab"].items()}
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.labels |= {i: token for token, i in added.items()}
        self._automaton = MergeAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._tokenizer = tokenizers.Tokenizer.from_str(file.decode())
        pattern, = (step["pattern"]["Regex"] for step in settings["pre_tokenizer"]["pretokenizers"] if "pattern" in step)
        self._words = regex.compile(pattern)
        self._added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._characters = {b: chr(b) for b in PRINTABLE}
        self._characters |= dict(zip(sorted({*range(256)} - {*PRINTABLE}), map(chr, range(256, 512))))
        self._marks = {token: self._packed([i]) for token, i in added.items()}
        self._bytes = {character: b for b, character in self._characters.items()}
        self._space = regex.compile(r"\s+")
        self._known: dict[str, tuple[bytes, str]] = {}
        self._ids: dict[str, list[int]] = {}
        self._remembered = 0

    def _packed(self, ids: list[int]) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and their labels."""
        return np.array(ids, "<u4").tobytes(), " ".join(map(self.labels.__getitem__, ids))

    def _learn(self, chunk: str) -> tuple[bytes, str]:
        """Packed ids and labels of a piece of text without white space."""
        words = self._words.findall(chunk)
        if not chunk.isascii() and "Cn" in map(unicodedata.category, chunk):
            # Characters newer than this Python: whether they are letters is for the tokenizer to say.
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(chunk))
            words = [bytes(map(self._bytes.__getitem__, word)).decode() for word, _ in split]
        for word in words:
            if word not in self._ids:
                self._ids[word] = self._automaton.encode(word.encode().decode("latin-1").translate(self._characters))
        return self._packed(list(chain.from_iterable(map(self._ids.__getitem__, words))))

    def _word_arcs(self, text: str) -> list[tuple[bytes, str]]:
        """Packed ids and labels of the text between white space. Each piece and each word is encoded once."""
        known = self._known
        if self._remembered > KNOWN_CHARACTERS:
            known.clear()
            self._ids.clear()
            self._remembered = 0
        # Letter by letter, a capital sigma becomes the same small one everywhere.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = list(filter(None, self._space.split(text))) if any(map(text.__contains__, NO_SPACE)) else text.split()
        for chunk in set(chunks).difference(known):
            known[chunk] = self._learn(chunk)
            self._remembered += len(chunk)
        return list(map(known.__getitem__, chunks))

    def _arcs(self, text: str) -> list[tuple[bytes, str]]:
        """Packed ids and labels of each word and added token of a text."""
        arcs, start = [], 0
        for mark in self._added.finditer(text):
            arcs += self._word_arcs(text[start:mark.start()])
            arcs.append(self._marks[mark[0]])
            start = mark.end()
        return arcs + self._word_arcs(text[start:])

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(ids for ids, _ in self._arcs(text)), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, and SHA-256 of the packed ids and of the decoded text."""
        arcs = self._arcs(text)
        ids = b"".join([ids for ids, _ in arcs])
        decoded = " ".join([labels for _, labels in arcs])
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@lru_cache(maxsize=2)
def codec(file: bytes) -> WordBpe:
    """The codec, compiled once in each Python worker."""
    return WordBpe(file)


def encode_documents(docs: DataFrame, file: bytes, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it."""
    others = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(file)
        for batch in batches:
            found, first, waiting = [], 0, 0
            for row, value in enumerate(batch.column(len(others)), 1):
                found.append(bpe.encode(value.as_py() or ""))
                waiting += len(found[-1])
                if waiting >= IDS_AT_ONCE or row == batch.num_rows:
                    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                    columns = batch.slice(first, len(found)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*columns, lists], [*others, ids])
                    found, first, waiting = [], row, 0

    schema = docs.select(*others, F.lit(None).cast("array<int>").alias(ids)).schema
    return docs.select(*others, text).mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, file: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the text they decode to."""
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(file)
        for batch in batches:
            rows = [bpe.digests(value.as_py() or "") for value in batch.column(1)]
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, (pa.int64(), pa.string(), pa.string()))], [key, *names])

    schema = docs.select(F.col(key), F.lit(0).cast("long").alias(names[0]), *(F.lit("").alias(n) for n in names[1:])).schema
    return docs.select(key, text).mapInArrow(digest, schema)
