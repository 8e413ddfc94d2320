"""Document fingerprints from a text's least expected byte windows.

Every window of 32 bytes gets a rank by how rare its entropy is in the
corpus.  Windows that are the rarest of their surroundings often enough
become features; their hashes go into a chain of Bloom filters of fixed
size.  Two fingerprints are as alike as their filters overlap beyond what
chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.llm.words import RangeHasher, mix, text_bytes, text_slices

WINDOW = 32  # bytes of a feature
AROUND = 32  # neighbouring windows that compete
WINS = 8  # of those contests a feature has to win
SHORT_RUN = 8  # bytes of a feature where a text is too short for contests
SLICE_BYTES = 1 << 18  # looked at together; some twenty numbers are kept for every byte
LEVELS = 256  # steps of entropy that are told apart
FILTER_BITS = 2048
FILTER_FEATURES = 128
HASHES = 5

_TERMS = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """Entropy of the bytes in each full window of ``raw``, from 0 to ``LEVELS - 1``."""
    n = len(raw)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before = np.zeros(n, np.uint8)  # equal bytes among the WINDOW - 1 before each one
    after = np.zeros(n, np.uint8)
    for lag in range(1, WINDOW):
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    # A window gains the next byte and loses its first one; sums of n log n follow.
    gained = _TERMS[before + 1] - _TERMS[before]
    lost = _TERMS[after + 1] - _TERMS[after]
    first = np.minimum(before[:WINDOW], np.arange(WINDOW))
    sums = np.empty(n - WINDOW + 1)
    sums[0] = (_TERMS[first + 1] - _TERMS[first]).sum()
    # The byte that comes in is counted in the window that has already lost its first byte.
    sums[1:] = sums[0] + np.cumsum(gained[WINDOW:] - lost[: n - WINDOW])
    entropy = np.log2(WINDOW) - sums / WINDOW
    return np.clip(np.rint(entropy * ((LEVELS - 1) / np.log2(WINDOW))), 0, LEVELS - 1).astype(np.int64)


def _window_owners(at: np.ndarray, n_windows: int) -> np.ndarray:
    """The text that each window lies in, or -1 where it crosses into the next text."""
    owners = np.repeat(np.arange(len(at) - 1), np.diff(at))
    return np.where(owners[:n_windows] == owners[WINDOW - 1 :], owners[:n_windows], -1) if n_windows else owners[:0]


def entropy_ranks(df: DataFrame, text: str = "text") -> list[int]:
    """Rank of each entropy level, 0 for the rarest, from all windows of all texts; equal counts rank by level."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), SLICE_BYTES):
                raw, at = text_bytes(part)
                levels = entropy_levels(raw)
                totals += np.bincount(levels[_window_owners(at, len(levels)) >= 0], minlength=LEVELS)
        yield pa.record_batch({"level": np.arange(LEVELS), "n": totals})

    counts = df.select(text).mapInArrow(counted, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    found = np.zeros(LEVELS, np.int64)
    for row in counts.collect():  # one row per level
        found[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(found, kind="stable")] = np.arange(LEVELS)
    return ranks.tolist()


def _features(raw: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every feature, in order of position."""
    hasher = RangeHasher(raw)
    levels = entropy_levels(raw)
    n = len(levels)
    owners = _window_owners(at, n)
    chosen = np.zeros(0, np.int64)
    if n:
        # Rarest first, then leftmost; windows across texts never win.
        keys = (np.where(owners >= 0, ranks[levels], LEVELS) << 40) + np.arange(n)
        best = keys.copy()
        step = 1
        while step < AROUND:
            best[:-step] = np.minimum(best[:-step], best[step:])
            step *= 2
        contests = max(n - AROUND + 1, 0)
        inside = (owners[:contests] >= 0) & (owners[:contests] == owners[AROUND - 1 :])
        wins = np.bincount(best[:contests][inside] & ((1 << 40) - 1), minlength=n)
        chosen = np.flatnonzero(wins >= WINS)
    # Texts without a winner, mostly short ones, are represented by all their short runs of bytes.
    bare = np.flatnonzero((np.bincount(owners[chosen], minlength=len(at) - 1) == 0) & (np.diff(at) > 0))
    runs = np.maximum(at[bare + 1] - at[bare] - SHORT_RUN + 1, 1)
    starts = np.arange(runs.sum()) + np.repeat(at[bare] - np.cumsum(runs) + runs, runs)
    ends = np.minimum(starts + SHORT_RUN, np.repeat(at[bare + 1], runs))
    owner = np.concatenate([owners[chosen], np.repeat(bare, runs)])
    hashes = np.concatenate([hasher.hashes(chosen, chosen + WINDOW), hasher.hashes(starts, ends)])
    order = np.argsort(owner, kind="stable")
    return owner[order], hashes[order]


def fingerprint_texts(texts: pa.Array, ranks: Sequence[int]) -> list[bytes]:
    """Fingerprints of the texts: a chain of Bloom filters each, none for an empty text."""
    out: list[bytes] = []
    table = np.asarray(ranks)
    for part in text_slices(texts, SLICE_BYTES):
        raw, at = text_bytes(part)
        owner, hashes = _features(raw, at, table)
        # A repeated feature counts once, where it occurs first.
        by_hash = np.lexsort((np.arange(len(owner)), hashes, owner))
        again = np.zeros(len(owner), bool)
        again[by_hash[1:]] = (hashes[by_hash[1:]] == hashes[by_hash[:-1]]) & (owner[by_hash[1:]] == owner[by_hash[:-1]])
        owner, hashes = owner[~again], hashes[~again]
        counts = np.bincount(owner, minlength=len(part))
        filters = -(-counts // FILTER_FEATURES)
        first = np.concatenate([[0], np.cumsum(filters)])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        bits = np.zeros((first[-1], FILTER_BITS), bool)
        for k in range(HASHES):
            bits[first[owner] + nth // FILTER_FEATURES, mix(hashes + np.uint64(k)) % np.uint64(FILTER_BITS)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    return out


def likeness(one: bytes, other: bytes) -> float:
    """Overlap of two fingerprints beyond chance, 0 to 1; equal ones give 1, an empty one and another 0."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other))
    if len(a) > len(b):
        a, b = b, a
    in_a, in_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row, n in zip(a, in_a):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance, most = n * in_b / FILTER_BITS, np.minimum(n, in_b)
        total += n * float(np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max())
    return total / int(in_a.sum())


def fingerprint(text: Column, ranks: Sequence[int]) -> Column:
    """Fingerprint of each whole text as binary; null and empty texts have an empty one."""

    @F.arrow_udf("binary")
    def made(texts: pa.Array) -> pa.Array:
        # Equal texts of a batch are looked at once.
        coded = pc.dictionary_encode(pc.fill_null(texts.cast(pa.string()), ""))
        return pa.array(fingerprint_texts(coded.dictionary, ranks), pa.binary()).take(coded.indices)

    return made(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x or b"", y or b"") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return compared(one, other)
