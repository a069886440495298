"""The corpus operators over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import exact_dedup, filter_audit, grade_model, license_scan, near_dedup, packing, quality_rules, sentence_pieces, sharding, substring_dedup, toxicity
from reviewlens.llm.common import read_documents


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentence_piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    return sentence_pieces.round_trip_digests(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model", tokenizers))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.judge_documents(read_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    return packing.packed_piece_digests(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json", tokenizers))


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_documents(read_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.scan_licenses(read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_dedup.find_near_duplicates(read_documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return substring_dedup.repeat_digests(read_documents(spark, folder))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from the table of labels: 0 for poor texts, 1 for good ones that are toxic, 2 for the others."""
    documents = read_documents(spark, folder)
    ratings = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality * (2 - toxic) as grade")
    return grade_model.grade_documents(documents, grade_model.train(documents, ratings))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return filter_audit.audit_filters(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents. One in four, by a checksum of the doc_id, is held out: its label is never learned."""
    documents = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return toxicity.score_documents(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
