"""N-gram Jaccard join: documents that share most of their word shingles.

Candidates come from an LSH forest.  Each tree sorts documents by a label of
MinHash values, so that those under one node of its prefix trie stand next to
each other.  Prefixes are as long as they can be for pairs at the threshold
to be found with the wanted recall.  Documents connected by matched
neighbours are then compared exactly, each text being sent there once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.llm.components import connected_components
from panelfold.llm.words import mix, shingles, split_words, text_slices
from panelfold.sources.sinks import checkpoint_dir, fresh_staging

TREES = 30
FULL_LABEL = 12
BLOCK_TEXTS = 2048  # texts compared with each other in one task
BLOCK_SHINGLES = 4_000_000
RARE = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin."""
    hashes, first = shingles(split_words(texts), size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def labels(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A label of ``FULL_LABEL`` bytes per tree for each set of shingles, one byte of a MinHash value each."""
    found = np.empty((len(starts), TREES * FULL_LABEL), np.uint8)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for n, factor in enumerate(mix(np.arange(1, TREES * FULL_LABEL + 1, dtype=np.uint64)) if len(starts) else []):
        drawn = (short ^ np.uint32(factor >> np.uint64(32))) * np.uint32((factor & np.uint64(0xFFFFFFFF)) | np.uint64(1))
        found[:, n] = (np.minimum.reduceat(drawn, starts) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return found


def signature(text: Column, size: int) -> Column:
    """``same`` (equal for equal shingle sets), ``n_shingles`` and the ``labels`` of all trees, none without words."""

    @F.arrow_udf("struct<same:binary,n_shingles:int,labels:binary>")
    def signed(texts: pa.Array) -> pa.Array:
        rows: list[tuple[bytes, int, bytes | None]] = []
        for part in text_slices(texts):
            hashes, first = shingle_sets(part, size)
            counts = np.diff(first)
            full = counts > 0
            starts = first[:-1][full]
            same = np.zeros((len(part), 2), np.uint64)
            if len(starts):
                same[full, 0] = np.add.reduceat(hashes, starts)
                same[full, 1] = np.add.reduceat(mix(hashes), starts)
            own = iter(labels(hashes, starts))
            rows += [(s.tobytes(), n, next(own).tobytes() if n else None) for s, n in zip(same, counts.tolist())]
        kinds = {"same": pa.binary(), "n_shingles": pa.int32(), "labels": pa.binary()}
        columns = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], list(kinds))

    return signed(text)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix under which a pair at the threshold meets in some tree with probability ``recall``.

    Each MinHash value of two sets is equal with a probability that is their
    Jaccard similarity.  If no length is good enough, the prefix is one value.
    """
    length = FULL_LABEL
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def matched_neighbours(copies: DataFrame, length: int) -> DataFrame:
    """Edges ``a, b`` that connect all ``copy`` whose labels share a prefix of ``length`` values in some tree.

    Every tree's labels are sorted, and only neighbours are compared, so a
    node with very many documents is dealt out like any other part of the
    order.  Where a node goes on in the next task, its documents at the
    borders are connected afterwards.
    """
    label = f"substring(labels, tree * {FULL_LABEL} + 1, {FULL_LABEL})"
    order = ["tree", "label", "copy"]
    trees = (
        copies.where("labels IS NOT NULL")
        .select("copy", "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .selectExpr("tree", f"{label} AS label", "copy")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None

        def border(node: bytes, copy: int) -> pa.RecordBatch:
            return pa.record_batch([pa.array([copy]), pa.array([None], pa.int64()), pa.array([node], pa.binary())], ["a", "b", "node"])

        for batch in batches:
            if not batch.num_rows:
                continue
            tree, copy = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            nodes = np.empty((len(copy), 1 + length), np.uint8)
            nodes[:, 0] = tree
            nodes[:, 1:] = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(copy), -1)[:, :length]
            if before is None:
                yield border(nodes[0].tobytes(), int(copy[0]))
            else:
                nodes, copy = np.vstack([before[0], nodes]), np.append(before[1], copy)
            new = np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1))
            # Every row of a node is connected with its first one, which keeps paths short.
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            yield pa.record_batch([pa.array(copy[~new]), pa.array(copy[first[~new]]), pa.nulls(int((~new).sum()), pa.binary())], ["a", "b", "node"])
            before = nodes[-1:], copy[first[-1:]]
        if before is not None:
            yield border(before[0].tobytes(), int(before[1][0]))

    found = trees.mapInArrow(matched, "a long, b long, node binary").checkpoint()
    borders = found.where("node IS NOT NULL").select("node", "a")  # two rows per task
    ends = borders.join(borders.groupBy("node").agg(F.min("a").alias("b")), "node").select("a", "b")
    return found.where("node IS NULL").select("a", "b").unionByName(ends).where("a != b").distinct()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts = np.diff(np.append(starts, len(hashes)))
    often = np.repeat(counts, counts)
    shared = np.zeros((n, n), np.float32)
    # Rare shingles pair by pair, common ones as columns of a matrix.
    some = (often > 1) & (often <= RARE)
    h, o = hashes[some], owner[some]
    for gap in range(1, RARE):
        at = np.flatnonzero(h[gap:] == h[:-gap])
        if not len(at):
            break
        np.add.at(shared, (o[at], o[at + gap]), 1)
    shared += shared.T
    columns = np.repeat(np.cumsum(counts > RARE) - 1, counts)[often > RARE]
    owner = owner[often > RARE]
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        table = np.zeros((n, int(columns[b - 1]) - start + 1), np.float32)
        table[owner[a:b], columns[a:b] - start] = 1
        shared += table @ table.T
    return shared


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    sizes = np.array([len(s) for s in sets])
    shared = _shared(sets).astype(np.float64)
    linked = shared / np.maximum(sizes[:, None] + sizes[None] - shared, 1) >= threshold - 1e-12
    np.fill_diagonal(linked, False)
    return linked


def _least_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The least id that each row reaches over links."""
    least = ids.copy()
    rows, columns = np.nonzero(linked)
    while True:
        new = least.copy()
        np.minimum.at(new, rows, least[columns])
        if (new == least).all():
            return least
        least = new


def _compare(threshold: float, size: int):
    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        low, high = key[-2].as_py(), key[-1].as_py()
        rows = rows.sort_by([("component", "ascending"), ("copy", "ascending")])
        ids, components = rows["copy"].to_numpy(), rows["component"].to_numpy()
        blocks, weights = rows["block"].to_numpy(), rows["n_same"].to_numpy()
        sets: list[np.ndarray] = []
        for part in text_slices(rows["text"].combine_chunks()):
            hashes, first = shingle_sets(part, size)
            sets += np.split(hashes, first[1:-1])
        links = np.zeros(len(ids), np.int64)
        least = ids.copy()
        bounds = np.flatnonzero(np.concatenate([[True], components[1:] != components[:-1], [True]]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            linked = _linked(sets[a:b], threshold)
            if low != high:  # pairs within a block are another task's
                linked &= blocks[a:b, None] != blocks[None, a:b]
            links[a:b] = linked @ weights[a:b]
            least[a:b] = _least_reachable(linked, ids[a:b])
        return pa.table({"copy": ids, "least": least, "links": links})

    return compared


def near_duplicates(
    documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999, text: str = "text"
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold``.  ``n_links`` counts the
    documents linked to this one; a class holds everything connected by
    links and is named for its least ``doc_id``.  Shorter texts have one
    shingle of all their words.  Null texts and texts without words are
    linked to each other.  A null ``doc_id`` stays in the result but never
    names a class.  Repeated rows are documents of their own, with the
    same ``doc_id``.  Other columns are left out.

    Documents with equal sets are compared once.  Connected candidates
    beyond ``BLOCK_TEXTS`` are split into blocks, and each pair of blocks is
    compared in a task of its own, so no group is ever held whole; only
    counts and one link per document leave the task.

    ``recall`` is the share of pairs at the threshold that are to become
    candidates.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    stage = fresh_staging(spark)
    # Rows get keys of their own, since ids can be null or repeated.
    keyed = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    keyed.select("*", signature(F.col("text"), size).alias("_s")).select("row", "doc_id", "text", "_s.*").write.parquet(stage)
    signed = spark.read.parquet(stage)
    copies = signed.groupBy("same").agg(
        F.min("row").alias("copy"), F.count("*").alias("n_same"), F.first("n_shingles").alias("n_shingles"), F.first("labels").alias("labels")
    ).checkpoint()

    candidates = connected_components(matched_neighbours(copies, prefix_length(threshold, recall)))
    members = candidates.select(F.col("node").alias("copy"), F.col("root").alias("component")).join(
        copies.select("copy", "n_same", "n_shingles"), "copy"
    )
    sizes = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("n_blocks")
    )
    members = members.join(sizes, "component").checkpoint()
    n_bins = max(1, math.ceil(members.count() / (BLOCK_TEXTS // 4)))
    alone = F.col("n_blocks") == 1
    block = F.pmod(F.xxhash64("copy"), F.col("n_blocks"))
    cells = (
        members.withColumn("block", block)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
        .select(
            "copy",
            "component",
            "n_same",
            "block",
            # Small components share a task.
            F.when(alone, F.pmod(F.xxhash64("component"), F.lit(n_bins).cast("long"))).otherwise(F.col("component")).alias("bin"),
            alone.alias("alone"),
            F.least("block", "_other").alias("low"),
            F.greatest("block", "_other").alias("high"),
        )
    )
    texts = signed.select(F.col("row").alias("copy"), "text")
    found = (
        texts.join(cells, "copy")
        .groupBy("alone", "bin", "low", "high")
        .applyInArrow(_compare(threshold, size), "copy long, least long, links long")
        .checkpoint()
    )
    classes = connected_components(found.select(F.col("copy").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("copy").agg(F.sum("links").alias("links"))
    known = (
        copies.select("same", "copy", "n_same")
        .join(classes.select(F.col("node").alias("copy"), "root"), "copy", "left")
        .join(links, "copy", "left")
        .select(
            "same",
            F.coalesce("root", "copy").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("n_same") - 1).alias("n_links"),
        )
    )
    least = signed.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    names = known.join(least, "same").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = known.join(names, "root").select("same", "class_id", "n_links")
    return signed.select("doc_id", "same").join(named, "same").select("doc_id", "class_id", "n_links")
