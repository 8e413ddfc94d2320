"""Trie of the turns that conversations begin with, and what sharing them saves.

The trie is built like a van Emde Boas layout.  Sequences of turns are cut at
half the greatest depth.  The prefixes before the cut form an upper trie; the
rests form lower forests, one under each prefix, which is named by a digest.
Equal sequences are merged, and both halves are cut again, all tries of one
height together, until every trie is one turn high.  Then totals are grafted
upward: a forest's totals go to all nodes between its root and the root of
the trie above it, from the lowest forests to the highest.  So every node
takes part in as many steps as the depth can be halved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfold.sources.sinks import checkpoint_dir

ROOT = b""
NAME_BYTES = 16
IDS_PER_PIECE = 8192


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation, its rows in order of ``turn``, null first; null texts become empty."""
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = F.sort_array(F.collect_list(F.struct("turn", *texts)))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_names(turns: Column) -> Column:
    """For every turn, a name of the turns up to it and the code points of its text."""

    @F.arrow_udf("array<struct<name:binary,chars:long>>")
    def named(batch: pa.Array) -> pa.Array:
        rows = []
        for turns in batch.to_pylist():
            digest, names = hashlib.sha256(), []
            for turn in turns or []:
                role, text = ((turn or {}).get(c) or "" for c in ("role", "text"))
                for part in (role.encode(), text.encode()):
                    digest.update(len(part).to_bytes(8, "little") + part)
                names.append({"name": digest.copy().digest()[:NAME_BYTES], "chars": len(text)})
            rows.append(names)
        return pa.array(rows, pa.list_(pa.struct([("name", pa.binary()), ("chars", pa.int64())])))

    return named(turns)


def _halved(forest: DataFrame, half: int) -> DataFrame:
    """The upper tries and lower forests of sequences cut after ``half`` turns, equal sequences merged."""
    seq = F.col("seq")
    upper = F.struct("root", "depth", F.slice(seq, 1, half).alias("seq"))
    lower = F.struct(
        F.get(seq, F.lit(half - 1))["name"].alias("root"),
        (F.col("depth") + half).alias("depth"),
        F.slice(seq, F.lit(half + 1), F.greatest(F.size(seq) - half, F.lit(0))).alias("seq"),
    )
    parts = F.when(F.size(seq) > half, F.array(upper, lower)).otherwise(F.array(upper))
    cut = forest.select(F.explode(parts).alias("_part"), "n_convs", "conv_id").select("_part.*", "n_convs", "conv_id")
    return cut.groupBy("root", "depth", "seq").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def _grafted(totals: DataFrame, forest: DataFrame, half: int) -> DataFrame:
    """Adds the totals of forests that hang ``half`` turns below a cut to the nodes of the trie above them."""
    hung = (
        totals.where((F.col("depth") - 1) % (2 * half) == half)
        .groupBy(F.col("parent").alias("_cut"))
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    paths = forest.where((F.col("depth") % (2 * half) == 0) & (F.size("seq") == half)).select(
        F.try_element_at("seq", F.lit(-1))["name"].alias("_cut"), F.col("seq.name").alias("_path")
    )
    added = hung.join(paths, "_cut").select(F.explode("_path").alias("name"), "n_leaves", "saved_tokens")
    return (
        totals.unionByName(added, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.max("parent").alias("parent"),
            F.max("depth").alias("depth"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )
    )


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 per ``name`` of its members' decimal ``conv_id``, ascending and joined by commas; null ids are left out.

    The ids of one name can be any number: tasks join ranges of them, and
    only these pieces meet in the task that makes the digest.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids = None, []

        def piece() -> pa.RecordBatch:
            return pa.record_batch({"name": pa.array([name], pa.binary()), "first": [ids[0]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for next_name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (next_name != name or len(ids) == IDS_PER_PIECE):
                    yield piece()
                    ids = []
                name = next_name
                ids.append(conv_id)
        if ids:
            yield piece()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = digest = None

        def row() -> pa.RecordBatch:
            return pa.record_batch({"name": pa.array([name], pa.binary()), "ends_sha256": [digest.hexdigest()]})

        for batch in batches:
            for next_name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if next_name == name and digest:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    yield row()
                name, digest = next_name, hashlib.sha256(ids.encode())
        if digest:
            yield row()

    ordered = members.where("conv_id IS NOT NULL").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    pieces = ordered.mapInArrow(joined, "name binary, first long, ids string")
    return pieces.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digested, "name binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of turns that conversations begin with, the empty one included.

    ``conversations`` has ``conv_id`` (an integer) and ``turns``, an array
    of ``role`` and ``text``, as :func:`gather_turns` makes it.  Null turns,
    roles and texts count as empty, null arrays as conversations without
    turns.  Repeated rows are members of their own, and rows without an id
    count but are not named.  An empty table gives no rows.

    Members of a node are the conversations that begin with its turns.  The
    result has ``conv_id`` (the node's smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` members, ``n_children``, ``n_leaves``
    below or at the node, ``saved_tokens`` (code points that need no second
    pass if each node's last text is read once for all its members, summed
    over its subtree) and ``ends_sha256`` (digest of the ids of members that
    end here).
    """
    checkpoint_dir(conversations.sparkSession)
    whole = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), prefix_names(F.col("turns")).alias("seq")).checkpoint()
    members = whole.select(F.coalesce(F.try_element_at("seq", F.lit(-1))["name"], F.lit(ROOT)).alias("name"), "conv_id")

    deepest = whole.agg(F.max(F.size("seq"))).first()[0] or 0
    height = 1 << max(deepest - 1, 0).bit_length()
    forest = (
        whole.where(F.size("seq") > 0)
        .groupBy(F.lit(ROOT).alias("root"), F.lit(0).cast("long").alias("depth"), "seq")
        .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    )
    forests = {}
    half = height // 2
    while half:
        forest = forests[half] = _halved(forest, half).checkpoint()
        half //= 2

    turn = F.col("seq")[0]
    nodes = forest.select(
        turn["name"].alias("name"),
        F.col("root").alias("parent"),
        (F.col("depth") + 1).alias("depth"),
        "n_convs",
        "conv_id",
        ((F.col("n_convs") - 1) * turn["chars"]).alias("saved"),
    )
    top = whole.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nodes = nodes.unionByName(
        top.select(
            F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
            "n_convs", "conv_id", F.lit(0).cast("long").alias("saved"),
        )
    )
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    totals = nodes.select(
        "name", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), F.col("saved").alias("saved_tokens")
    )
    half = 1
    while half < height:
        totals = _grafted(totals, forests[half], half).checkpoint()
        half *= 2
    below = totals.where("depth = 1").agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved"))
    totals = totals.where("depth > 0").select("name", "n_leaves", "saved_tokens").unionByName(
        below.select(F.lit(ROOT).alias("name"), F.coalesce("_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("_saved", F.lit(0)).alias("saved_tokens"))
    )
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "name")
        .join(member_digests(members), "name", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
