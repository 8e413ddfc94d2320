"""Masked pseudo-likelihood: how well a text's words are predicted by the words around them.

The most frequent words have tokens of their own; all others share a few
classes by hash.  A small network sees two words on either side of a masked
one and gives a distribution over these tokens.  It is trained with numpy
on every word of every text, each partition on its own texts, and the
partitions' weights are averaged after every pass.  A word's probability is
that of its token times the word's share of the token's occurrences, which
comes from a table of all the corpus's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.llm.matrices import summed
from panelfold.llm.words import LETTERS_ONLY, Words, mix, split_words, text_slices
from panelfold.sources.sinks import checkpoint_dir

GROUPS = 32  # the tokens form a square: groups of as many tokens
TOKENS = GROUPS * GROUPS
SHARED = 64  # tokens that stand for classes of rarer words
EDGE = TOKENS  # stands before and after a text
SIZE = 16
HIDDEN = 48
OFFSETS = (-2, -1, 1, 2)
SHAPES = ((TOKENS + 1, SIZE), (len(OFFSETS) * SIZE, HIDDEN), (HIDDEN,), (HIDDEN, GROUPS), (GROUPS, HIDDEN, GROUPS), (GROUPS, GROUPS))


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (its hash) and ``n``, how often it occurs, for every word of all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words, counts = np.unique(split_words(part, LETTERS_ONLY).hashes, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "n": counts.astype(np.int64)})

    counts = documents.select(F.lower(text)).mapInArrow(counted, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Tokens of words: ``tokens`` belong to the ``frequent`` hashes, in ascending order; other words share classes."""

    frequent: np.ndarray
    tokens: np.ndarray
    class_sizes: np.ndarray  # occurrences of the words of each class

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        top = counts.orderBy(F.desc("n"), "word").limit(TOKENS - SHARED).collect()
        sizes = np.zeros(SHARED, np.int64)
        for row in counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("class")).agg(F.sum("n").alias("n")).collect():
            sizes[row["class"]] = row["n"]
        for row in top:
            sizes[row["word"] & (SHARED - 1)] -= row["n"]
        frequent = np.array([row["word"] for row in top], np.int64).view(np.uint64)
        order = np.argsort(frequent)
        return cls(frequent[order], _spread(SHARED + order), sizes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's token, and its class or -1 if the token is its own."""
        classes = (hashes % np.uint64(SHARED)).astype(np.int64)
        tokens = _spread(classes)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            own = self.frequent[at] == hashes
            tokens[own] = self.tokens[at[own]]
            classes[own] = -1
        return tokens, classes


def _spread(ranks: np.ndarray) -> np.ndarray:
    # Neighbouring ranks go to different groups, which evens the groups out.
    return (ranks % GROUPS * GROUPS + ranks // GROUPS).astype(np.int16)


class Windows:
    """The tokens around each word of several texts."""

    def __init__(self, tokens: np.ndarray, words: Words):
        reach = max(OFFSETS)
        self._at = np.arange(len(tokens)) + reach * (words.owners() + 1)
        self._padded = np.full(len(tokens) + reach * len(words.first), EDGE, np.int16)
        self._padded[self._at] = tokens

    def around(self, rows: np.ndarray) -> np.ndarray:
        return self._padded[self._at[rows][:, None] + np.array(OFFSETS)]


def _softmax(x: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By row, the logarithm of the wanted column's share, and what gives all shares when divided: parts and their sum."""
    x -= x.max(axis=1, keepdims=True)
    picked = x[np.arange(len(x)), wanted]
    parts = np.exp(x, out=x)
    total = parts.sum(axis=1, keepdims=True)
    return picked - np.log(total[:, 0]), parts, total


@dataclass
class WindowNetwork:
    """Weights in the order of ``SHAPES``; a word's probability is that of its group times that within the group."""

    weights: list[np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 7) -> WindowNetwork:
        rng = np.random.default_rng(seed)
        scales = (0.3, (len(OFFSETS) * SIZE) ** -0.5, 0, 0.05, 0.05, 0)
        return cls([(rng.normal(0, 1, s) * scale).astype(np.float32) for s, scale in zip(SHAPES, scales)])

    @classmethod
    def unpacked(cls, flat: np.ndarray) -> WindowNetwork:
        ends = np.cumsum([int(np.prod(s)) for s in SHAPES])
        return cls([part.reshape(s).astype(np.float32) for part, s in zip(np.split(flat, ends[:-1]), SHAPES)])

    def packed(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def run(self, contexts: np.ndarray, targets: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each target; with a ``rate``, the weights take one step towards them."""
        embedding, inward, bias, outer, inner, inner_bias = self.weights
        x = embedding[contexts].reshape(len(contexts), -1)
        hidden = x @ inward
        hidden += bias
        np.tanh(hidden, out=hidden)
        group, member = (targets // GROUPS).astype(np.int64), targets % GROUPS
        rows = np.arange(len(targets))
        found, outer_shares, outer_total = _softmax(hidden @ outer, group)
        # Rows of one group lie together in a table with room for the largest group, so that one product serves all.
        sizes = np.bincount(group, minlength=GROUPS)
        order = np.argsort(group, kind="stable")
        at = np.empty(len(rows), np.int64)
        at[order] = rows - np.repeat(np.cumsum(sizes) - sizes, sizes)
        room = int(sizes.max(initial=0))
        at += group * room

        def by_group(values: np.ndarray) -> np.ndarray:
            table = np.zeros((GROUPS * room, values.shape[1]), np.float32)
            table[at] = values
            return table.reshape(GROUPS, room, -1)

        def by_row(table: np.ndarray) -> np.ndarray:
            return table.reshape(GROUPS * room, -1)[at]

        sorted_hidden = by_group(hidden)
        logits = by_row(sorted_hidden @ inner)
        logits += inner_bias[group]
        within, shares, total = _softmax(logits, member)
        found += within
        if rate:
            shares /= total
            outer_shares /= outer_total
            shares[rows, member] -= 1
            error = by_group(shares)
            back = by_row(error @ inner.transpose(0, 2, 1))
            steps = (rate / np.sqrt(np.maximum(sizes, 1) * len(targets))).astype(np.float32)
            inner -= steps[:, None, None] * (sorted_hidden.transpose(0, 2, 1) @ error)
            inner_bias -= steps[:, None] * error.sum(axis=1)
            outer_shares[rows, group] -= 1
            back += outer_shares @ outer.T
            outer -= rate * (hidden.T @ outer_shares) / len(targets)
            back *= 1 - hidden**2
            into = (back @ inward.T).reshape(-1)
            inward -= rate * (x.T @ back) / len(targets)
            bias -= rate * back.mean(axis=0)
            flat = contexts.reshape(-1).astype(np.int64)
            times = np.maximum(np.bincount(flat, minlength=TOKENS + 1), 1)[:, None]
            cells = (flat[:, None] * SIZE + np.arange(SIZE)).reshape(-1)
            change = np.bincount(cells, into, embedding.size).reshape(embedding.shape)
            embedding -= (rate * change / np.sqrt(times * len(targets))).astype(np.float32)
        return found


@dataclass
class MaskedModel:
    counts: DataFrame
    vocabulary: Vocabulary
    network: WindowNetwork


def train_masked_model(
    documents: DataFrame, text: str = "text", passes: int = 1, batch: int = 1024, rate: float = 0.5
) -> MaskedModel:
    """Trains on every word of every text once: each pass predicts its share of the words, other ones than the others."""
    checkpoint_dir(documents.sparkSession)
    lower = documents.select(F.lower(text).alias("text"))
    counts = word_counts(documents, text).checkpoint()
    vocabulary = Vocabulary.of(counts)
    network = WindowNetwork.fresh()
    size = len(network.packed())
    for turn in range(passes):
        start = network.packed()

        def trained(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            own = WindowNetwork.unpacked(start)
            n = 0
            for records in batches:
                for part in text_slices(records.column(0)):
                    words = split_words(part, LETTERS_ONLY)
                    tokens, _ = vocabulary.look_up(words.hashes)
                    windows = Windows(tokens, words)
                    drawn = mix(np.arange(len(tokens), dtype=np.uint64) + words.hashes)
                    rows = np.flatnonzero(drawn % np.uint64(passes) == turn)
                    # In an order of their own, so that a step doesn't see a single text.
                    rows = rows[np.argsort(mix(drawn[rows]))]
                    for at in range(0, len(rows), batch):
                        some = rows[at : at + batch]
                        own.run(windows.around(some), tokens[some], rate / (1 + turn))
                    n += len(rows)
            return np.append(own.packed().astype(np.float64) * n, n)

        total = summed(lower, trained)
        if len(total) and total[size]:
            network = WindowNetwork.unpacked(total[:size] / total[size])
    return MaskedModel(counts, vocabulary, network)


def _scored(vocabulary: Vocabulary, network: WindowNetwork):
    """A row with the score of each text, and one for each of its distinct words without a token of their own.

    A text's score lacks the logarithms of these words' counts.
    """
    class_logs = np.append(np.log(vocabulary.class_sizes + 1.0), 0.0)  # the last one is for class -1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch.column(2)):
                keys, ids = (batch.column(k).slice(done, len(part)) for k in (0, 1))
                done += len(part)
                words = split_words(part, LETTERS_ONLY)
                tokens, classes = vocabulary.look_up(words.hashes)
                windows = Windows(tokens, words)
                logs = -class_logs[classes]
                for start in range(0, len(tokens), 1 << 13):
                    rows = np.arange(start, min(start + (1 << 13), len(tokens)))
                    logs[rows] += network.run(windows.around(rows), tokens[rows])
                sums = np.concatenate([[0.0], np.cumsum(logs)])
                rare = np.flatnonzero(classes >= 0)
                owner, hashes = words.owners()[rare], words.hashes[rare]
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])])[: len(owner)])
                none = len(new)
                key = keys.to_numpy()
                yield pa.record_batch({
                    "key": np.concatenate([key, key[owner[new]]]),
                    # A text's own row joins no word; its key spreads such rows out.
                    "word": np.concatenate([key, hashes[new].view(np.int64)]),
                    "times": np.concatenate([np.zeros(len(part), np.int64), np.diff(np.append(new, len(owner)))]),
                    "doc_id": pa.concat_arrays([ids, pa.nulls(none, ids.type)]),
                    "n_words": pa.concat_arrays([pa.array(words.counts(), pa.int64()), pa.nulls(none, pa.int64())]),
                    "score": pa.concat_arrays([pa.array(sums[words.first[1:]] - sums[words.first[:-1]]), pa.nulls(none, pa.float64())]),
                })

    return scored


def pseudo_likelihood(documents: DataFrame, model: MaskedModel, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_likelihood`` of every document; the figures are 0 for null and wordless texts.

    A word that the model's corpus lacks counts as one that occurred once.
    Repeated rows and null ids stay.  Other columns are left out.
    """
    keyed = documents.select(F.monotonically_increasing_id().alias("key"), "doc_id", F.lower(text).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    parts = keyed.mapInArrow(
        _scored(model.vocabulary, model.network),
        f"key long, word long, times long, doc_id {id_type}, n_words long, score double",
    )
    # Logarithms are added up as whole numbers, since sums of floats depend on their order.
    log = F.round(F.log("n") * 2.0**32).cast("long")
    return (
        parts.join(model.counts.where("n > 1").select("word", log.alias("log")), "word", "left")
        .groupBy("key")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            (F.max("score") + F.coalesce(F.sum(F.col("times") * F.col("log")), F.lit(0)) / 2.0**32).alias("log_likelihood"),
        )
        .drop("key")
    )
