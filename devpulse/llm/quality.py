"""Quality scores for documents from their nearest labelled neighbours.

A text becomes counts of neighbouring character kinds and its repetitiveness,
both over the whole text. The latent-semantic projection of these features is
fitted on a bounded sample of labelled documents, ``per_class`` of each
label, whose vectors every task receives. Each document is compared with all
of them, block by block, and its ``neighbours`` nearest vote for their label
with a weight that rises with cosine similarity.

Null texts count as empty; an empty text has features of its own and gets a
score like any other. Labels other than 0 and 1 and null labels are not
learned from. Without labelled documents every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character kinds: letters one by one, then groups.
_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\x0b\x0c", ".", ",", "!?", "|", "*#%&$@", ";:\"'()-"]
KINDS = 26 + len(_GROUPS) + 9
#: Bands of compressed size over size, and of length, each marked by one feature.
RATIO_BANDS = np.array([0.02, 0.05, 0.1, 0.2, 0.3, 0.36, 0.42, 0.5, 0.6, 0.8])
FEATURES = KINDS * KINDS + len(RATIO_BANDS) + 1
BLOCK = 256


def _kind_table() -> np.ndarray:
    """The kind of each byte; bytes of characters beyond ASCII fall into eight kinds."""
    kinds = np.full(256, KINDS - 1, np.int64)
    kinds[97:123] = np.arange(26)
    for i, group in enumerate(_GROUPS):
        kinds[list(group.encode())] = 26 + i
    kinds[128:] = 26 + len(_GROUPS) + np.arange(128) % 8
    return kinds


_KINDS = _kind_table()


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of features for each text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        data = (text or "").encode()
        kinds = _KINDS[np.frombuffer(data, np.uint8)]
        pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) if len(data) > 1 else 0
        row[:KINDS * KINDS] = np.sqrt(pairs)
        row[:KINDS * KINDS] /= max(1.0, float(np.sqrt(max(0, len(data) - 1))))
        ratio = len(zlib.compress(data, 1)) / len(data) if data else 1.0
        row[KINDS * KINDS + np.searchsorted(RATIO_BANDS, ratio)] = 0.5
    return out


@dataclass
class NeighbourModel:
    """Labelled documents as unit vectors in a latent space."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, *, dimensions: int, neighbours: int) -> NeighbourModel:
        """Weigh features by rarity and keep the leading singular directions."""
        weights = (1 + np.log((1 + len(features)) / (1 + (features > 0).sum(0)))).astype(np.float32)
        weighted = features * weights
        basis = np.linalg.qr(weighted.T @ np.random.default_rng(0).standard_normal(
            (len(weighted), dimensions + 16)).astype(np.float32))[0]
        for _ in range(3):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        _, _, directions = np.linalg.svd(weighted @ basis, full_matrices=False)
        projection = (basis @ directions[:dimensions].T).astype(np.float32)
        model = cls(weights, projection, np.empty(0), labels.astype(np.float32), neighbours)
        model.vectors = model.vectors_of(features)
        return model

    def vectors_of(self, features: np.ndarray) -> np.ndarray:
        latent = (features * self.weights) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of label 1 among each text's neighbours, weighted by similarity."""
        cosines = self.vectors_of(text_features(texts)) @ self.vectors.T
        k = min(self.neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-3) ** 8
        return (weights * self.labels[nearest]).sum(1) / weights.sum(1)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a key belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == 0, F.lit(False))


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_class: int = 1500, dimensions: int = 64, neighbours: int = 15,
) -> NeighbourModel | None:
    """Fit on up to ``per_class`` documents of each label, drawn by a hash of their key.

    Rows of the held-out fold are left out. Only the sample's features reach
    the driver.
    """
    known = labels.filter(~held_out(F.col(key))).groupBy(key).agg(F.max(label).alias("_label"))
    drawn = None
    for value in (0, 1):
        part = known.filter(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(per_class)
        drawn = part if drawn is None else drawn.union(part)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                rows = text_features(part.column(1).to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in rows], pa.binary())], ["label", "features"])

    sample = docs.join(F.broadcast(drawn), key).select(F.col("_label").cast("int"), text).mapInArrow(
        features, "label int, features binary").toArrow()
    if not sample.num_rows:
        return None
    rows = np.stack([np.frombuffer(x.as_py(), np.float16) for x in sample["features"]]).astype(np.float32)
    return NeighbourModel.fit(rows, sample["label"].to_numpy(), dimensions=dimensions, neighbours=neighbours)


def score_quality(
    docs: DataFrame, model: NeighbourModel | None, *, key: str = "doc_id", text: str = "text", threshold: float = 0.3,
) -> DataFrame:
    """``key``, ``held_out``, ``score`` (higher: likelier good) and ``predicted`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                found = model.scores(part.column(1).to_pylist()) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.clip(found, 0, 1).astype(np.float64))], [key, "score"])

    schema = docs.select(F.col(key), F.lit(0.0).alias("score")).schema
    return docs.select(key, text).mapInArrow(score, schema).select(
        key, held_out(F.col(key)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
              threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below the threshold."""
    model = fit_quality(docs, labels, key=key, text=text)
    place = docs.columns.index(text)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                yield part.filter(pa.array(model.scores(part.column(place).to_pylist()) >= threshold))

    return docs.mapInArrow(good, docs.schema) if model else docs
