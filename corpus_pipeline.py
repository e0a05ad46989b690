"""From raw documents to training tokens, in stages that are stored one after another.

Texts of poor quality go, one of each group of near-copies stays, texts with
benchmark passages go, secrets are masked, and what is left is encoded.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meeplelens.llm import decontamination, piece_codec, quality, secret_scan, shingle_join
from meeplelens.session import fresh_dir

NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; rows without an id stay."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    poor = quality.score_quality(docs, labels).where("predicted = 0").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, once; rows without an id stay."""
    groups = shingle_join.near_copies(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    spread = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("component_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    dropped = spread.where("first_id < doc_id OR copies > 1").select("doc_id", "first_id")
    repeated = dropped.where("first_id = doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark; rows without an id stay."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    leaks = decontamination.find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with secrets in their texts replaced; ``n_chars`` follows the new text."""
    masked = secret_scan.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document: doc_id, ids."""
    return piece_codec.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has stored in the shared folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        out = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
