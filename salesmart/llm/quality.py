"""Score texts by the labels of their nearest neighbours among labelled texts.

Texts become counts of byte pairs and of word repetitions. A truncated singular value
decomposition of the labelled texts' weighted counts gives latent-semantic vectors. The labelled
vectors are a table of bounded size and are broadcast; every document is compared with all of
them by cosine, in blocks of one matrix product each, and its nearest ones vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import text_chunks, word_hashes

FEATURES = 4096 + 2


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of log-scaled counts: byte pairs, words equal to the previous one, all words."""
    for _, data, offsets in text_chunks(column):
        pair = (data[:-1].astype(np.int64) * 37 + data[1:].astype(np.int64) * 101) % 4096
        words, _, _, at = word_hashes(data, offsets)
        again = np.r_[False, words[1:] == words[:-1]] if len(words) else np.zeros(0, bool)
        out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
        for i in range(len(out)):
            a, b = offsets[i], offsets[i + 1]
            if b - a > 1:
                out[i, :4096] = np.bincount(pair[a:b - 1], minlength=4096) / (b - a)
            if at[i + 1] > at[i]:
                out[i, 4096] = again[at[i] + 1:at[i + 1]].mean() if at[i + 1] - at[i] > 1 else 0
                out[i, 4097] = 0.05
        yield np.sqrt(out)


@dataclass
class NeighbourModel:
    """Labelled latent-semantic vectors and the projection that puts a text among them."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = ((counts - self.mean) * self.scale) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        likeness = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, nearest, 1), 1e-6) ** 2
        return (weight * self.labels[nearest]).sum(1) / weight.sum(1)


def fit(texts: pa.Array, labels: np.ndarray, axes: int = 48) -> NeighbourModel:
    counts = np.concatenate(list(features(texts)))
    mean, scale = counts.mean(0), 1 / (counts.std(0) + 0.01)
    scaled = (counts - mean) * scale
    # The labelled texts are fewer than the features, so their products give the axes.
    values, left = np.linalg.eigh((scaled @ scaled.T).astype(np.float64))
    top = np.argsort(-values)[:axes]
    top = top[values[top] > 1e-6]
    found = (scaled.T @ left[:, top] / np.sqrt(values[top])).astype(np.float32)
    model = NeighbourModel(mean, scale, found, np.zeros((0, len(top)), np.float32), labels.astype(np.float32))
    model.vectors = model.project(counts)
    return model


ACCEPT = 0.3


def learn(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "quality", examples: int = 2000) -> NeighbourModel | None:
    """Fit on at most ``examples`` labelled texts, as many of each label as there are up to half.

    The examples are those with the smallest id hashes. None without any labelled text.
    """
    known = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_id is not null and _label in (0, 1)")
    half = [known.where(f"_label = {x}").orderBy(F.xxhash64("_id"), "_id").limit(examples // 2) for x in (0, 1)]
    chosen = half[0].unionByName(half[1])
    table = documents.join(F.broadcast(chosen), F.col(id) == F.col("_id")).select(
        F.col(text).alias("text"), "_label").orderBy(F.xxhash64("_id"), "text").limit(examples).toArrow()
    if not len(table):
        return None
    texts = table["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    return fit(texts, table["_label"].to_numpy())


def score_quality(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Add ``score``, from 0 to 1: how far the most similar labelled texts carry label 1.

    Only the text decides: null texts are scored as empty ones, and repeated texts alike. Without
    any labelled text every score is 0.5.
    """
    model = learn(documents, labels, id, text, **options)
    if model is None:
        return documents.withColumn("score", F.lit(0.5))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(counts) for counts in features(texts)]
        return pa.array(np.concatenate(parts).astype(float) if parts else [], pa.float64())

    return documents.withColumn("score", score(F.col(text)))
