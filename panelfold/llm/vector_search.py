"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  A block of them is stored as bit
slices: one bitmap per component and binary digit.  A query adds the slices
that its own components select with bitmap arithmetic, which yields the
slices of every row's score.  The best rows are then found from the most
significant slice downward; rows still tied at the boundary are taken by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Slices = list[np.ndarray]


def _slices(values: np.ndarray, n_bits: int) -> Slices:
    """Bitmaps of the binary digits of non-negative integers, lowest first."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    return [
        np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view(np.uint64)
        for b in range(n_bits)
    ]


def _add(total: Slices, term: Slices, shift: int) -> None:
    """Adds ``term * 2**shift`` to ``total`` in place, a ripple-carry adder over bitmaps."""
    carry = None
    at = shift
    while at - shift < len(term) or carry is not None:
        s = term[at - shift] if at - shift < len(term) else None
        while at >= len(total):
            total.append(np.zeros_like(term[0]))
        old = total[at]
        if s is None:
            total[at] = old ^ carry
            carry = old & carry
            if not carry.any():
                break
        elif carry is None:
            total[at] = old ^ s
            carry = old & s
        else:
            half = old ^ s
            total[at] = half ^ carry
            carry = (old & s) | (half & carry)
        at += 1


class SlicedIndex:
    """Bit slices of a block of integer vectors; rows are ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        widths = [int(h - l).bit_length() for l, h in zip(self.low.tolist(), self.high.tolist())]
        self.up = [_slices((v - l).astype(np.uint64), w) for v, l, w in zip(vectors.T, self.low, widths)]
        self.down = [_slices((h - v).astype(np.uint64), w) for v, h, w in zip(vectors.T, self.high, widths)]
        self.all = _slices(np.ones(len(ids), np.uint64), 1)[0]

    def top(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows of highest score, ties to the smaller id; ``without`` takes no part."""
        total: Slices = [np.zeros_like(self.all)]
        base = 0
        for d, q in enumerate(query.tolist()):
            # A negative factor adds the distance from the highest value instead.
            slices = self.up[d] if q >= 0 else self.down[d]
            base += q * int(self.low[d] if q >= 0 else self.high[d])
            q = abs(q)
            while q and slices:
                shift = (q & -q).bit_length() - 1
                _add(total, slices, shift)
                q &= q - 1
        rest = self.all.copy()
        for row in range(*np.searchsorted(self.ids, [without, without + 1])):
            rest[row // 64] &= ~np.uint64(1 << (row % 64))
        sure = np.zeros_like(rest)
        n_sure = 0
        for digit in reversed(total):
            ones = rest & digit
            n = int(np.bitwise_count(ones).sum())
            if n_sure + n > k:
                rest = ones
            else:
                sure |= ones
                n_sure += n
                rest &= ~digit
        rows = np.concatenate([_rows(sure), _rows(rest)[: k - n_sure]])
        scores = np.full(len(rows), base, np.int64)
        for b, digit in enumerate(total):
            bit = (digit[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)
            scores += bit.astype(np.int64) << b
        return self.ids[rows], scores


def _rows(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


def _quantised(vectors: pa.ChunkedArray, levels: int, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), width), np.int64)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(lists)), sizes), column] = np.floor(levels * values)
    return out


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    levels: int = 64,
    block_rows: int = 65_536,
    query_rows: int = 2_048,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of highest score for every query, without the query's own row.

    A component ``x`` counts as ``floor(levels * x)``; the score is the
    integer inner product, ties go to the smaller id.  Returns ``query_id,
    rank`` (from 1)``, vec_id, score``.  Vectors that are null or hold a null,
    NaN or infinite component take no part; shorter vectors are filled up
    with zeros; other columns are ignored.  A repeated query id is asked once.  Scores must fit 64 bits.

    Vectors are spread by hash over blocks, and every block meets every group
    of queries in one task, which then holds ``block_rows + query_rows``
    vectors or so.  Both sizes trade copies of the input (one per block or
    group) against memory; set both high for very large tables.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(
            F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")
        ).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    n_blocks = max(1, -(-vectors.count() // block_rows))
    n_groups = max(1, -(-queries.count() // query_rows))

    def cells(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own).cast("long")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
            "vec_id",
            "embedding",
        )

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(asked):
            sizes = [int(np.diff(np.asarray(t["embedding"].combine_chunks().offsets)).max()) for t in (rows, asked)]
            index = SlicedIndex(rows["vec_id"].to_numpy(), _quantised(rows["embedding"], levels, max(sizes)))
            for query, vector in zip(asked["vec_id"].to_pylist(), _quantised(asked["embedding"], levels, max(sizes))):
                ids, scores = index.top(vector, k, query)
                found.append((np.full(len(ids), query, np.int64), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = (
        cells(vectors, "block", n_blocks, "group", n_groups)
        .groupBy("block", "group")
        .cogroup(cells(queries, "group", n_groups, "block", n_blocks).groupBy("block", "group"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
