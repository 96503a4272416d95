"""The text operators applied to the tables of a folder; each query takes (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, exact_dedup, language, licenses, mixing, near_dedup, packing, passages, quality, toxicity, warc


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 2048 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept."""
    return quality.judge(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix with source weights 1, 2, 3 takes of each document."""
    return mixing.mix_report(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that stand in several places, and which of them to remove."""
    return passages.repeated_passages(_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return language.identify(_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan(_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of each document, and whether it is the one to keep."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All web pages written to archives and read back, repeated payloads as revisits."""
    return warc.archive_pages(_table(spark, sf_dir, "pages"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-duplicates of each document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as byte-level BPE tokens and back: how many there are, and checksums of the ids and of the decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.encode(_table(spark, sf_dir, "documents"), file)
    tokens = tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids"
    )
    return bpe.decode(tokens, file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
