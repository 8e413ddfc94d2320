"""Ready-to-run jobs over a folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each job takes a Spark session and the folder that holds the tables as
``<name>.parquet``, works on every row of them and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfold.llm.alignment import align_tokens
from panelfold.llm.likelihood import pseudo_likelihood, train_masked_model
from panelfold.llm.mixing import mix_sources, repeating_weights, word_count
from panelfold.llm.near_duplicates import near_duplicates
from panelfold.llm.quality import quality, train_quality
from panelfold.llm.sentencepieces import encode_and_decode
from panelfold.llm.token_counts import count_tokens, pieces_of
from panelfold.llm.token_files import read_tokens, write_tokens
from panelfold.llm.toxicity import toxicity, train_toxicity
from panelfold.llm.vector_search import top_k
from panelfold.sources.sinks import fresh_staging
from panelfold.sources.snapshots import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def byte_tokenizer(path: str | None = None) -> str:
    """Content of a byte-level ``tokenizers`` file, by default the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the text they decode to."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model(model_path))
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best-scoring vectors for every vector whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    ranked = top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def unigram_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: tokens of its text under the model file's pieces and scores, read as a unigram vocabulary."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, pieces_of(piece_model(model_path))).select("doc_id", "n_tokens")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, summed log-probability of each word given its neighbours, and the mean."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudo_likelihood(documents, train_masked_model(documents)).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", F.col("n_words"))
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near copies and how many documents it is linked to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def _decided(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probability of good quality; a third of the labels is held out from training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = _remainder(3) == 1
    return _decided(documents, held_out, quality(F.col("text"), train_quality(documents, labels.where(~held_out))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity score; a fifth of the labels is held out from training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = _remainder(5) == 0
    return _decided(documents, held_out, toxicity(F.col("text"), train_toxicity(documents, labels.where(~held_out))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words a mix of one and a half times the corpus takes from it.

    Sources weigh 3, 1, 2 and so on in order of their names.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(documents, repeating_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def written_tokens(
    spark: SparkSession, tables_dir: str, target: str | None = None, tokenizer_path: str | None = None, end_id: int = 2
) -> DataFrame:
    """Writes the token ids of all documents as files of compressed planes and tells per document what they hold.

    ``end_id`` follows every document.  Without a ``target`` the files go to a
    new folder in shared storage.
    """
    folder = target or fresh_staging(spark)
    write_tokens(read_table(spark, tables_dir, "documents"), folder, byte_tokenizer(tokenizer_path), end_id)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Per document: how the tokens of a byte-level tokenizer and of a SentencePiece model line up."""
    return align_tokens(read_table(spark, tables_dir, "documents"), byte_tokenizer(tokenizer_path), piece_model(model_path))
