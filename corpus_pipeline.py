"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Every stage takes the documents its predecessor kept.  :func:`run` writes
each stage's result as Parquet to the shared checkpoint folder and reads it
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfold.llm.jobs import piece_model, read_table
from panelfold.llm.mixing import mix_sources, repeating_weights, word_count
from panelfold.llm.near_duplicates import near_duplicates
from panelfold.llm.quality import quality, train_quality
from panelfold.llm.sentencepieces import encode_and_decode
from panelfold.llm.toxicity import toxicity, train_toxicity
from panelfold.sources.sinks import checkpoint_dir, fresh_staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return docs.where(toxicity(F.col("text"), train_toxicity(docs, read_table(spark, sf_dir, "labels"))) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality(F.col("text"), train_quality(docs, read_table(spark, sf_dir, "labels"))) >= 0.5)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own per row, written so that it stays the same, and the key's name.

    Ids can be null or repeated.
    """
    row = free_name("_row", docs)
    path = fresh_staging(spark)
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it, whatever the case of its letters."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the least id, null last; a repeated row stays once."""
    keyed, row = _with_row_keys(spark, docs)
    classes = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "class_id")
    ids = keyed.select(F.col(row).alias("_key"), "doc_id").join(classes, "_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_key")
    first = ids.groupBy("class_id").agg(F.min(order)["_key"].alias(row)).select(row)
    return keyed.join(first, row, "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    keyed, row = _with_row_keys(spark, docs)
    sized = keyed.select(F.col(row).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, repeating_weights(keyed), keep=("_row",)).where("copies > 0")
    copies = mixed.select(F.col("_row").alias(row), F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return keyed.join(copies.select(row), row).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    coded = encode_and_decode(docs.select("doc_id", "source", "text"), piece_model())
    return coded.select(
        "doc_id",
        "source",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = os.path.join(checkpoint_dir(spark), f"corpus-pipeline-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
