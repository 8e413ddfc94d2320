"""Toxicity: a convolutional text classifier trained with numpy.

Words are embedded by hash, together with their first bytes so that
inflected forms share what they have in common.  Filters over one, two and
three words slide over the whole text, and the strongest response of each
decides.  The threshold is calibrated for each language, which is guessed
from the text's function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.llm.samples import labelled_sample
from panelfold.llm.words import LETTERS_ONLY, split_words, text_slices

BUCKETS = 1 << 15
SIZE = 12  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
PREFIXES = (4, 5)  # bytes

# Frequent function words by which a text's language is guessed.
LANGUAGE_WORDS = {
    "en": "the of and to in is that for with this are was",
    "fr": "le les des et est une du dans pour par sur avec",
    "de": "der die und das ist ein nicht zu den von mit auf",
    "es": "el los las que y en por con del se para su",
}


@dataclass
class WordBuckets:
    """Buckets of the words of several texts, and where each text's words begin."""

    ids: np.ndarray
    first: np.ndarray


def _buckets(texts: pa.Array) -> WordBuckets:
    words = split_words(texts, LETTERS_ONLY)
    hashes = [words.hashes, *(words.prefixes(n) + np.uint64(n) for n in PREFIXES)]
    return WordBuckets(np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in hashes], axis=1), words.first)


def _language_table() -> np.ndarray:
    table = np.zeros((BUCKETS, len(LANGUAGE_WORDS)), np.int64)
    for n, listed in enumerate(LANGUAGE_WORDS.values()):
        table[_buckets(pa.array([listed])).ids[:, 0], n] = 1
    return table


def _per_text(values: np.ndarray, first: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """Reduces the rows of each text; 0 for texts without words."""
    out = np.zeros((len(first) - 1, values.shape[1]), values.dtype)
    full = first[:-1] < first[1:]
    if full.any():
        out[full] = reduce.reduceat(values, first[:-1][full], axis=0)
    return out


@dataclass
class TextConvolution:
    """Weights of the network; ``thresholds`` and ``scale`` turn its output into a score."""

    embedding: np.ndarray
    kernels: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    output: np.ndarray
    bias: float
    thresholds: np.ndarray
    scale: float = 1.0

    def responses(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; beyond a text's end there is nothing."""
        x = self.embedding[ids[:, 0]]
        for column in ids.T[1:]:
            x = x + self.embedding[column]
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(ids))
        out = []
        for kernel in self.kernels:
            total = x @ kernel[0]
            for k in range(1, len(kernel)):
                total[:-k] += (x[k:] @ kernel[k]) * (left[:-k] > k)[:, None]
            out.append(total)
        return np.concatenate(out, axis=1)

    def logits(self, words: WordBuckets) -> np.ndarray:
        pooled = _per_text(self.responses(words.ids, words.first), words.first, np.maximum)
        return np.maximum(pooled, 0) @ self.output + self.bias

    def languages(self, words: WordBuckets) -> np.ndarray:
        counts = _per_text(_language_table()[words.ids[:, 0]], words.first, np.add)
        return counts.argmax(axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = _buckets(texts)
        margin = self.logits(words) - self.thresholds[self.languages(words)]
        return 1 / (1 + np.exp(-np.clip(self.scale * margin, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 700, rate: float = 0.05, seed: int = 7) -> TextConvolution:
    """Trains on lower-cased texts with labels 0 and 1; a fifth of them calibrates the thresholds.

    Weights are updated at least ``steps`` times, in whole passes, and both labels weigh the same.

    Without examples of both labels every score is 0.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    kernels = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    model = TextConvolution(
        rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32),
        kernels,
        np.full(FILTERS * len(WIDTHS), 0.1, np.float32),
        0.0,
        np.full(len(LANGUAGE_WORDS), np.inf),
    )
    if len(set(labels.tolist())) < 2:
        return model
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]

    def split(rows: np.ndarray) -> tuple[list[WordBuckets], list[np.ndarray]]:
        groups = np.array_split(rows, max(1, -(-len(rows) // 32)))
        return [_buckets(texts.take(pa.array(g))) for g in groups], [labels[g] for g in groups]

    parts, answers = split(used)

    # The first dimension starts as the log-odds of each bucket, which the filters read at once.
    seen = np.zeros((2, BUCKETS))
    for words, y in zip(parts, answers):
        owner = np.repeat(np.arange(len(y)), np.diff(words.first))
        pairs = np.unique(np.concatenate([owner * BUCKETS + column for column in words.ids.T]))
        np.add.at(seen, (y[pairs // BUCKETS], pairs % BUCKETS), 1)
    totals = np.bincount(labels[used], minlength=2)
    odds = np.log((seen[1] + 1) / (totals[1] + 2)) - np.log((seen[0] + 1) / (totals[0] + 2))
    odds[(seen.sum(axis=0) < 3)] = 0
    model.embedding[:, 0] = odds / 4
    for kernel in kernels:
        kernel[0, 0] = np.abs(kernel[0, 0]) + 0.5

    weights = [model.embedding, *kernels, model.output]
    squares = [np.full_like(w, 1e-3) for w in weights]

    def step(n: int, at: np.ndarray | slice, slope: np.ndarray) -> None:
        squares[n][at] += slope**2
        weights[n][at] -= rate * slope / np.sqrt(squares[n][at])

    bias_square = 1e-3
    balance = totals.sum() / (2 * np.maximum(totals, 1))
    for _ in range(-(-steps // len(parts))):
        for part in rng.permutation(len(parts)):
            words, y = parts[part], answers[part]
            full = np.flatnonzero(np.diff(words.first))
            if not len(full):
                continue
            ids = words.ids
            responses = model.responses(ids, words.first)
            pooled = _per_text(responses, words.first, np.maximum)
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.output + model.bias, -30, 30))) - y
            error *= balance[y]
            back = error[:, None] * model.output * (pooled > 0)
            step(len(weights) - 1, slice(None), active.T @ error / len(y) + 1e-4 * model.output)
            slope = float(error.mean())
            bias_square += slope**2
            model.bias -= rate * slope / np.sqrt(bias_square)
            # Only the strongest position of each filter in each text is changed.
            top = np.empty((len(full), pooled.shape[1]), np.int64)
            for row, text in enumerate(full):
                a, b = words.first[text], words.first[text + 1]
                top[row] = a + responses[a:b].argmax(axis=0)
            changes: dict[str, list[np.ndarray]] = {"rows": [], "slopes": []}
            for n, (kernel, width) in enumerate(zip(kernels, WIDTHS)):
                columns = slice(n * FILTERS, (n + 1) * FILTERS)
                slope_out = back[full][:, columns] / len(y)
                grown = np.zeros_like(kernel)
                for k in range(width):
                    at = top[:, columns] + k
                    inside = at < words.first[full + 1][:, None]
                    rows = ids[np.minimum(at, len(ids) - 1)]
                    x = model.embedding[rows].sum(axis=2)
                    g = slope_out * inside
                    grown[k] = np.einsum("df,dfs->sf", g, x)
                    slopes = g[:, :, None] * kernel[k].T[None]
                    for column in range(rows.shape[2]):
                        changes["rows"].append(rows[:, :, column].ravel())
                        changes["slopes"].append(slopes.reshape(-1, SIZE))
                step(n + 1, slice(None), grown + 1e-4 * kernel)
            rows, place = np.unique(np.concatenate(changes["rows"]), return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, place, np.concatenate(changes["slopes"]).astype(np.float32))
            step(0, rows, total)

    parts, answers = split(held)
    logits, languages = (np.concatenate([f(words) for words in parts]) for f in (model.logits, model.languages))
    y = np.concatenate(answers)
    model.thresholds = np.full(len(LANGUAGE_WORDS), _threshold(logits, y))
    for language in range(len(LANGUAGE_WORDS)):
        own = languages == language
        if min(np.bincount(y[own], minlength=2)) >= 20:
            model.thresholds[language] = _threshold(logits[own], y[own])
    return model


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the range where they are fewest."""
    order = np.argsort(logits, kind="stable")
    values, y = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + (1 - y).sum() - np.concatenate([[0], np.cumsum(1 - y)])
    best = np.flatnonzero(errors == errors.min())
    padded = np.concatenate([[values[0] - 1], values, [values[-1] + 1]]) if len(values) else np.zeros(2)
    return float((padded[best[0]] + padded[best[-1] + 1]) / 2)


def train_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000) -> TextConvolution:
    """Trains on up to ``per_class`` labelled documents of either class (``doc_id, text`` and ``doc_id, toxic``)."""
    sample = labelled_sample(documents, labels, label, per_class).select(
        "doc_id", F.lower(F.coalesce(F.col("text"), F.lit(""))).alias("text"), "label"
    )
    rows = sample.toArrow().sort_by("doc_id")
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy())


def toxicity(text: Column, model: TextConvolution) -> Column:
    """Score of each whole text from 0 to 1; at 0.5 and above it counts as toxic.  Null is scored as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return scored(F.lower(text))
