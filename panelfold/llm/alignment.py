"""Alignment of the tokens that two tokenizers make of the same texts.

Both cut the same bytes.  Where a token of A and one of B end at the same
byte, a group of tokens is complete; tokens whose bytes overlap are linked.

All documents of a batch are merged in lockstep.  One state vector holds a
pointer into the tokens of A and one into those of B per document.  Every
step links the two tokens pointed at and moves past the one that ends first,
or past both, which cuts off a group; finished documents leave the vector.
Long documents enter it as several sections, cut where both sides have a
token end, so that one long text doesn't keep the steps going for itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.llm.byte_bpe import ByteTokens
from panelfold.llm.sentencepieces import MARK, WordTable
from panelfold.llm.words import text_slices
from panelfold.sources.sinks import fresh_staging

SECTION_TOKENS = 512
SECTION_TRIES = 32
SLICE_BYTES = 2 << 20
MOST_SENT = 1 << 20  # pairs whose counts every task gets; the others are joined
MOST_HELD = 1 << 21  # distinct pairs that a task holds while it counts


class Vocabulary:
    """The bytes of every token of a vocabulary, laid end to end."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.octets = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.octets[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def piece_bytes(table: WordTable) -> list[bytes]:
    """The bytes of every piece: marks are spaces, byte pieces their byte."""
    processor = table.processor
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
    return [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)
    ]


def pair_type(n_a: int, n_b: int) -> str:
    """The integers that hold a pair of ids, ``a * n_b + b``."""
    return "<u8" if n_a * n_b >> 32 else "<u4"


def sections(a_ends: np.ndarray, b_ends: np.ndarray, tokens: int = SECTION_TOKENS) -> list[tuple[int, int]]:
    """How many tokens of A and of B lie before each section of one document.

    A section begins at the first common end among the ``SECTION_TRIES``
    tokens that follow each ``tokens``-th token of A; without one there it
    is longer.
    """
    near = np.arange(tokens, len(a_ends) - SECTION_TRIES, tokens)
    if not len(near):
        return [(0, 0)]
    tried = near[:, None] + np.arange(SECTION_TRIES)
    at = np.searchsorted(b_ends, a_ends[tried])
    common = b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends[tried]
    rows = np.flatnonzero(common.any(axis=1))
    column = common[rows].argmax(axis=1)
    return [(0, 0), *zip((tried[rows, column] + 1).tolist(), (at[rows, column] + 1).tolist())]


@dataclass
class Merged:
    """Linked tokens of A and B in order of position, and which tokens end a group."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def merge(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> Merged:
    """Merges all sections in lockstep.

    ``a_first`` and ``b_first`` say where the tokens of each section begin
    and where the last one's end; the ends of a section's last tokens agree.
    """
    a_last, b_last = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    # A section has fewer links than tokens, so each has room of its own.
    room = a_first[:-1] + b_first[:-1]
    a_linked = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    b_linked = np.zeros(len(a_linked), np.int32)
    state = np.stack([a_first[:-1], b_first[:-1], room, a_first[1:]])
    state = state[:, a_first[1:] > a_first[:-1]]
    while state.shape[1]:
        a, b, to, _ = state
        a_linked[to] = a
        b_linked[to] = b
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        a_last[a[cut]] = True
        b_last[b[cut]] = True
        state[0] += a_end <= b_end
        state[1] += b_end <= a_end
        state[2] += 1
        done = cut & (state[0] == state[3])
        if done.any():
            state = state[:, ~done]
    used = a_linked >= 0
    return Merged(a_linked[used], b_linked[used], a_last, b_last)


class Aligner:
    """Aligns batches of texts; one per task."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a_tokens, self.b_words = ByteTokens(tokenizer, special=False), WordTable(model, 200_000)
        a_tokens, b_tokens = self.a_tokens.octets, piece_bytes(self.b_words)
        self.a, self.b = Vocabulary(a_tokens), Vocabulary(b_tokens)
        # Each id as text, followed by what can stand behind it within and at the end of a group.
        self.labels = np.array(
            [f"{i}{mark}" for n, marks in ((len(a_tokens), ",|"), (len(b_tokens), ",;")) for mark in marks for i in range(n)], object
        )

    def _checked(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of A and B per text, none where the tokens of either don't give back a space and the text."""
        none = np.zeros(0, "<u4")
        a = [self.a_tokens.encode(" " + t) for t in texts]
        b = [np.frombuffer(self.b_words.encode(t), "<u4") for t in texts]
        for n, text in enumerate(texts):
            spaced = b" " + text.encode()
            if not text or self.a.joined(a[n]).tobytes() != spaced or self.b.joined(b[n]).tobytes() != spaced:
                a[n] = b[n] = none
        return a, b

    def align(self, texts: list[str]) -> list[dict]:
        """Per text: numbers of tokens, groups and links, the digest of the groups, and the pair of ids of every link."""
        a, b = self._checked(texts)
        a_ids, b_ids = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_at, b_at = (np.concatenate([[0], np.cumsum([len(x) for x in side])]) for side in (a, b))
        # Ends count on over the whole batch, in which both sides have the same bytes.
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        starts = [
            (a_at[n] + i, b_at[n] + j)
            for n in range(len(texts))
            for i, j in sections(a_ends[a_at[n] : a_at[n + 1]], b_ends[b_at[n] : b_at[n + 1]])
        ]
        a_first, b_first = np.array([*starts, (len(a_ids), len(b_ids))], np.int64).T
        found = merge(a_ends, b_ends, a_first, b_first)

        # Tokens of both sides in the order in which the groups list them.
        a_cuts, b_cuts = np.flatnonzero(found.a_last) + 1, np.flatnonzero(found.b_last) + 1
        in_a, in_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        listed = np.empty(len(a_ids) + len(b_ids), np.int64)
        n_a, n_b = len(self.a.sizes), len(self.b.sizes)
        listed[np.arange(len(a_ids)) + np.repeat(b_cuts - in_b, in_a)] = a_ids + n_a * found.a_last
        listed[np.arange(len(b_ids)) + np.repeat(a_cuts, in_b)] = b_ids + 2 * n_a + n_b * found.b_last
        pairs = a_ids[found.a] * n_b + b_ids[found.b]
        link_at = np.searchsorted(found.a, a_at)
        group_at = np.searchsorted(a_cuts, a_at, "right")
        rows = []
        for n in range(len(texts)):
            groups = "".join(self.labels[listed[a_at[n] + b_at[n] : a_at[n + 1] + b_at[n + 1]]].tolist())[:-1]
            own = np.sort(pairs[link_at[n] : link_at[n + 1]])
            rows.append(
                {
                    "n_a": len(a[n]),
                    "n_b": len(b[n]),
                    "n_groups": int(group_at[n + 1] - group_at[n]),
                    "n_links": len(own),
                    "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                    "pairs": own.astype(pair_type(n_a, n_b)).tobytes(),
                }
            )
        return rows


_ALIGNED = pa.struct(
    [(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string()), ("pairs", pa.binary())]
)


def count_pairs(aligned: DataFrame, dtype: str) -> DataFrame:
    """``pair`` and ``n``, how many links of all rows hold it; every task counts its own rows first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype).astype(np.int64)
            new, times = np.unique(new, return_counts=True)
            both = np.concatenate([pairs, new])
            pairs, where = np.unique(both, return_inverse=True)
            counts = np.bincount(where, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > MOST_HELD:
                yield pa.record_batch({"pair": pairs, "n": counts})
                pairs, counts = pairs[:0], counts[:0]
        yield pa.record_batch({"pair": pairs, "n": counts})

    return aligned.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_from(counts: DataFrame, most: int) -> int:
    """The least power of two from which at most ``most`` pairs have that count or a higher one."""
    power = F.floor(F.log2("n") + 1e-9).cast("int")
    total = 0
    for row in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # 64 rows at most
        total += row["count"]
        if total > most:
            return 2 << row["power"]
    return 1


def align_tokens(documents: DataFrame, tokenizer: str, model: bytes, text: str = "text", most_sent: int = MOST_SENT) -> DataFrame:
    """Aligns the tokens of every text under a byte-level ``tokenizers`` file (A) and a SentencePiece model (B).

    Both are given by their content and see a space before the text.
    Returns per row ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` pairs of overlapping tokens, ``groups_sha256`` (digest of
    the ids as ``a1,a2|b1;a3|b2,b3``), ``count_sum`` (over the links, how
    many links of the corpus have the same two ids) and ``n_best`` (links
    with the highest such count of their B id, ties included).

    Null and empty texts, and those that the tokens don't give back exactly,
    have no tokens: zeros and an empty digest.  Repeated rows count each by
    themselves; other columns are left out.

    The counts of up to ``most_sent`` frequent pairs go to every task, those
    of all rarer pairs are joined, so neither grows with the corpus.
    """
    spark = documents.sparkSession

    @F.arrow_udf("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(tokenizer, model)
        for batch in batches:
            rows = [row for part in text_slices(batch, SLICE_BYTES) for row in aligner.align(part.to_pylist())]
            yield pa.array(rows, _ALIGNED)

    stage = fresh_staging(spark)
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), aligned(F.col(text)).alias("_found"))
    found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "_found.*").write.option("compression", "zstd").parquet(
        f"{stage}/aligned"
    )
    rows = spark.read.parquet(f"{stage}/aligned")

    n_b = WordTable(model).processor.vocab_size()
    dtype = pair_type(len(ByteTokens(tokenizer).octets), n_b)
    count_pairs(rows, dtype).write.parquet(f"{stage}/counts")
    counts = spark.read.parquet(f"{stage}/counts")
    b = F.col("pair") % n_b
    highest = counts.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))  # a row per token of B
    rated = counts.withColumn("b", b).join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    least = frequent_from(counts, most_sent)
    sent = rated.where(F.col("n") >= least).toArrow().sort_by("pair")
    known, times, best = (sent[c].to_numpy() for c in ("pair", "n", "best"))
    shared = spark.sparkContext.broadcast((known, times, best.astype(np.int64)))

    def looked_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands among the frequent ones, and whether it does."""
        known = shared.value[0]
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        return at, known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

    @F.arrow_udf("n_best long, count_sum long")
    def frequent(batch: pa.Array) -> pa.Array:
        sums = []
        for pairs in batch:
            at, is_known = looked_up(np.frombuffer(pairs.as_buffer() or b"", dtype).astype(np.int64))
            at = at[is_known]
            sums.append({"n_best": int(shared.value[2][at].sum()), "count_sum": int(shared.value[1][at].sum())})
        return pa.array(sums, pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))

    result = rows.withColumn("_sums", frequent(F.col("pairs"))).select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "_sums.*"
    )
    if least > 1:

        def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, packed in zip(batch.column(0), batch.column(1)):
                    pairs = np.frombuffer(packed.as_buffer(), dtype).astype(np.int64)
                    pairs, times = np.unique(pairs[~looked_up(pairs)[1]], return_counts=True)
                    if len(pairs):
                        yield pa.record_batch({"row": np.full(len(pairs), row.as_py()), "pair": pairs, "times": times})

        others = (
            rows.select("row", "pairs")
            .mapInArrow(rare, "row long, pair long, times long")
            .join(rated.where(F.col("n") < least), "pair")
            .groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
        )
        result = result.join(others, "row", "left").withColumns(
            {
                "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
                "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0)),
            }
        )
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
