"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of up to ``per_class`` documents labelled 1 and as many labelled 0.

    The documents with the smallest hashes of ``doc_id`` are taken, so that
    reruns agree.  Null and other labels are left out.  The chosen ids are at
    most ``2 * per_class`` rows, which bounds the broadcast side of the join.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")
