"""Words of Arrow text columns as 64-bit hashes, computed with numpy on the UTF-8 bytes.

No Python string is made per word, so a task reads a few hundred megabytes
a minute.  A column is handled in slices of whole texts; memory is bounded
by the slice size or, beyond it, by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

# Byte classes: 0 separates words, a change of class ends one.
SPACES = [0x20, *range(0x09, 0x0E)]
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[SPACES] = 0
LETTERS_ONLY = np.zeros(256, np.uint8)
LETTERS_ONLY[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LETTERS_AND_SIGNS = LETTERS_ONLY + 2 * (BY_SPACE - LETTERS_ONLY)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column, each of ``max_bytes`` at most or a single text; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


class RangeHasher:
    """Hashes of any byte ranges of one byte string, each in constant time."""

    def __init__(self, raw: np.ndarray):
        powers, self._inverse = _power_tables(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Words:
    """Words of several texts: text ``i`` has the words ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ranges: RangeHasher

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Hashes of each word's first ``n_bytes`` bytes, or of the whole word if it is shorter."""
        return self.ranges.hashes(self.starts, np.minimum(self.ends, self.starts + n_bytes))

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: pa.Array, classes: np.ndarray = BY_SPACE) -> Words:
    """Splits texts into runs of bytes of one class; class 0 lies between words."""
    raw, at = text_bytes(texts)
    kinds = classes[raw]
    turns = np.zeros(len(raw) + 1, bool)
    turns[1:-1] = kinds[1:] != kinds[:-1]
    turns[at] = True
    cuts = np.flatnonzero(turns)
    starts, ends = cuts[:-1], cuts[1:]
    keep = kinds[starts] > 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    ranges = RangeHasher(raw)
    return Words(ranges.hashes(starts, ends), np.searchsorted(starts, at), starts, ends, ranges)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs begin.

    A text of fewer words has one run of all its words; one without words has none.
    """
    counts = words.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    ends = np.repeat(words.first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < ends
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else out
        out = out * np.uint64(_BASE) + np.where(inside, word, np.uint64(0))
    return mix(out), first
