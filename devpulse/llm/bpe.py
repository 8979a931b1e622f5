"""Byte-level BPE encoding and decoding of documents.

A vocabulary of ranked byte strings becomes a sentencepiece BPE model as it
stands: every token is a piece whose bytes are written as printable
characters and whose score is its negative rank, and the normaliser changes
nothing, so the model merges in the order of the ranks. Texts are split by a
pattern, each part is encoded on its own, and decoding maps ids back to bytes.

Null texts are encoded like empty ones, to no ids. Rows repeat as given.
Texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: Words, contractions, numbers, other signs, white space. No two of the first four can start
#: at the same place but for the signs, so the most frequent stands first.
SPLIT_PATTERN = r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A Python worker that remembers more parts than this forgets them before the next texts.
KNOWN_PARTS = 400_000
#: Texts are handled together up to so many characters.
CHARACTERS_AT_ONCE = 2_000_000


def read_vocabulary(path: str | None = None) -> bytes:
    """The lines ``<base64 of a token> <rank>``; by default of the file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


def _byte_characters() -> list[str]:
    """A printable character for each byte: itself, or one from 256 on where it has none."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def bpe_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model for tokens in order of rank."""
    characters = _byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>" if b"<unk>" not in tokens else "⁇", type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_piece = model.pieces[-1].piece
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, vocabulary.splitlines()))
        self.tokens = [token for _, token in ranked]
        self._whole = {token: i for i, token in enumerate(self.tokens)}
        self._characters = dict(enumerate(_byte_characters()))
        self._model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(self.tokens))
        self._parts = regex.compile(pattern)
        self._known: dict[str, tuple[int, ...]] = {}

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of parts; the vocabulary's own tokens need no merging."""
        data = [part.encode() for part in parts]
        merged = [d for d in data if d not in self._whole]
        ids = self._model.encode([d.decode("latin-1").translate(self._characters) for d in merged], num_threads=1)
        self._known |= {part: (self._whole[d],) for part, d in zip(parts, data) if d in self._whole}
        self._known |= zip([part for part, d in zip(parts, data) if d not in self._whole], map(tuple, ids))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text. Parts that occur in several are merged once."""
        split = [self._parts.findall(text) for text in texts]
        known = self._known
        if len(known) > KNOWN_PARTS:
            known.clear()
        self._learn(list(set().union(*split).difference(known)))
        return [list(chain.from_iterable(map(known.__getitem__, parts))) for parts in split]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> ByteBpe:
    """The codec, built once in each Python worker."""
    return ByteBpe(vocabulary)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with the texts of their last column, a bounded length at a time."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        first, texts, length = 0, [], 0
        for row, text in enumerate(column):
            texts.append(text.as_py() or "")
            length += len(texts[-1])
            if length >= CHARACTERS_AT_ONCE or row + 1 == len(column):
                yield batch.slice(first, len(texts)), texts
                first, texts, length = row + 1, [], 0


def encode_documents(docs: DataFrame, vocabulary: bytes, *, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in place of it."""
    others = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(vocabulary)
        for part, texts in _texts(batches):
            found = encoder.encode_all(texts)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.fromiter(chain.from_iterable(found), np.int32, ends[-1])
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], [*others, ids])

    schema = docs.select(*others, F.lit(None).cast("array<int>").alias(ids)).schema
    return docs.select(*others, text).mapInArrow(encode, schema)


def round_trip_digests(docs: DataFrame, vocabulary: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens, and digests of its ids and of the bytes they decode to."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        numbers = list(map(str, range(len(bpe.tokens))))
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for part, texts in _texts(batches):
            found = bpe.encode_all(texts)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(map(len, found), pa.int64(), size=len(found)),
                pa.array([sha(" ".join(map(numbers.__getitem__, ids)).encode()) for ids in found], pa.string()),
                pa.array([sha(bpe.decode(ids)) for ids in found], pa.string()),
            ], [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = docs.select(F.col(key), F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"),
                         F.lit("").alias("decoded_sha256")).schema
    return docs.select(key, text).mapInArrow(digest, schema)
