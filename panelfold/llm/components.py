"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfold.sources.sinks import checkpoint_dir


def _towards_least(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Links neighbours of each node to the least of them; the larger neighbours only, or the smaller ones and itself."""
    least = edges.groupBy("a").agg(F.min("b").alias("_least")).select(
        F.col("a").alias("_a"), F.least("a", "_least").alias("least")
    )
    joined = edges.join(least, F.col("a") == F.col("_a"))
    if keep_larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select(F.col("_a").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node with an edge (``a, b``) to another.

    Nodes are 64-bit integers.  Edges are turned into stars around the least
    node, alternately by the larger and by the smaller neighbours, until
    they stay the same; the number of rounds grows with the logarithm of the
    largest component.  Each round is cut off from its history by a
    checkpoint.
    """
    checkpoint_dir(edges.sparkSession)
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _towards_least(_towards_least(both, True), False).checkpoint()
