"""Text quality: random-indexing word vectors pooled per document, scored by a small network.

Every word (by hash) has a fixed sparse index vector.  Its word vector is the
sum of its neighbours' index vectors over the whole corpus.  A document is
described by the mean of its word vectors and by how much neighbouring words
repeat each other; a two-layer network trained with numpy turns that into a
probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.llm.matrices import summed
from panelfold.llm.samples import labelled_sample
from panelfold.llm.words import LETTERS_AND_SIGNS, Words, split_words, text_slices

BUCKETS = 1 << 15
SIZE = 64  # of a word vector
REACH = 2  # neighbours to either side
HIDDEN = 32


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _index_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's index vector holds 1 and -1."""
    plus = (words.hashes >> np.uint64(40)) % np.uint64(SIZE)
    minus = (plus + np.uint64(1) + (words.hashes >> np.uint64(50)) % np.uint64(SIZE - 1)) % np.uint64(SIZE)
    return plus.astype(np.int64), minus.astype(np.int64)


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets from every text of the corpus, as ``BUCKETS`` rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS * SIZE, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = split_words(part, LETTERS_AND_SIGNS)
                rows, (plus, minus), owner = _buckets(words) * SIZE, _index_places(words), words.owners()
                for gap in range(1, REACH + 1):
                    same = np.flatnonzero(owner[gap:] == owner[:-gap])
                    for one, other in ((same, same + gap), (same + gap, same)):
                        np.add.at(total, rows[one] + plus[other], 1)
                        np.add.at(total, rows[one] + minus[other], -1)
        return total

    total = summed(documents.select(text), counted, np.int64)
    vectors = (total if len(total) else np.zeros(BUCKETS * SIZE)).reshape(BUCKETS, SIZE).astype(np.float64)
    # What every word has in common is taken out.
    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
    common = vectors.sum(axis=0) / max(sizes.sum(), 1)
    vectors = vectors / np.maximum(sizes, 1) - common * (sizes > 0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    words = split_words(texts, LETTERS_AND_SIGNS)
    out = np.zeros((len(texts), SIZE + 3))
    counts = words.counts()
    full = counts > 0
    if full.any():
        first = words.first[:-1][full]
        out[full, :SIZE] = np.add.reduceat(vectors[_buckets(words)], first, axis=0) / counts[full, None]
        owner, hashes = words.owners(), words.hashes
        same = np.zeros(len(hashes))
        same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        out[full, SIZE] = np.add.reduceat(same, first) / counts[full]
        lengths = (words.ends - words.starts).astype(np.float64)
        out[full, SIZE + 1] = np.log(np.add.reduceat(lengths, first) / counts[full])
        out[full, SIZE + 2] = np.linalg.norm(out[full, :SIZE], axis=1)
    return out


def document_vector(text: Column, vectors: np.ndarray) -> Column:
    """Mean word vector of each whole text and three figures about it; zeros for null and wordless texts."""

    @F.arrow_udf("array<double>")
    def pooled(texts: pa.Array) -> pa.Array:
        rows = [_pooled(part, vectors) for part in text_slices(texts)]
        flat = np.concatenate(rows) if rows else np.zeros((0, SIZE + 3))
        offsets = np.arange(len(flat) + 1, dtype=np.int32) * (SIZE + 3)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()))

    return pooled(text)


@dataclass
class QualityNetwork:
    """A two-layer network over standardised document vectors."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.maximum(scaled @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, labels: np.ndarray, epochs: int = 60, rate: float = 3e-3, seed: int = 7) -> QualityNetwork:
    """Trains on document vectors with labels 0 and 1; a fifth of them sets the temperature.

    With a single label, or none, every score tends to that label, or is 0.5.
    """
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    mean = x.mean(axis=0) if len(x) else np.zeros(width)
    spread = x.std(axis=0) + 1e-6 if len(x) else np.ones(width)
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if len(labels):
        weights[2] = rng.normal(0, HIDDEN**-0.5, HIDDEN)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    scaled = np.clip((x - mean) / spread, -8, 8)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            if not len(rows):
                continue
            steps += 1
            inner = np.maximum(scaled[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * weights[2] * (inner > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)
    model = QualityNetwork(mean, spread, weights[0], weights[1], weights[2], float(weights[3][0]))
    if len(held):
        logits = model.logits(x[held])
        losses = {
            t: np.mean(np.logaddexp(0, -np.where(labels[held] > 0, 1, -1) * logits / t)) for t in np.geomspace(0.25, 8, 41)
        }
        model.temperature = float(min(losses, key=losses.get))
    return model


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: QualityNetwork


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 5000) -> QualityModel:
    """Word vectors from all documents; the network from up to ``per_class`` labelled ones of either class."""
    vectors = word_vectors(documents)
    sample = labelled_sample(documents, labels, label, per_class)
    rows = sample.select("doc_id", document_vector(F.col("text"), vectors).alias("vector"), "label").toArrow().sort_by("doc_id")
    x = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE + 3)
    return QualityModel(vectors, train(x, rows["label"].to_numpy()))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that each whole text is of good quality.  Null is scored as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.network.scores(_pooled(part, model.vectors)) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(text)
