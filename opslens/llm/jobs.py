"""Corpus jobs over a folder of tables: each takes the session and the folder and returns its whole result."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm import (
    clusters, decontamination, html_text, licenses, near_duplicates, neighbours, packing, pii, quality, repeated_passages,
    token_files, word_model,
)
from opslens.llm.storage import new_folder

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer that the jobs use, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def surrogate_key() -> str:
    """The secret that surrogates for private data depend on: ``SURROGATE_KEY``, else one drawn for this process alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read back from them."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_file(), end_id=2,
                                  word_by_word=True)
    return token_files.read_token_files(spark, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file(), end_id=1, word_by_word=True)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License statements and notices in every document of the corpus."""
    return licenses.license_report(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return html_text.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word groups are at least 85 % similar."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words=3, percent=85)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that also start anywhere else."""
    left = repeated_passages.repeated_passages(table(spark, root, "documents"), min_bytes=200, keep_first=False)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", n_removed.alias("n_removed"),
                       F.array_size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def private_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data and secrets replaced, what was replaced, and a check that no values were merged."""
    return pii.checked_report(table(spark, root, "documents"), surrogate_key())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is accepted."""
    return quality.quality_report(table(spark, root, "documents"), table(spark, root, "labels"))


def word_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word model of six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return word_model.word_model_scores(table(spark, root, "documents"), held_out=part == 2, tuning=part == 3)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with 64 components in one of 40 clusters."""
    return clusters.cluster(table(spark, root, "embeddings"), k=40, rounds=5, dims=64, seed="2")
