"""The corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from workweb.llm import bpe, decontamination, languages, licenses, lines, pii, secret_scan, shingle_join, toxicity, vector_search, warc, whitening

#: The vocabulary with which documents are encoded, in the folder TOKENIZER_DIR.
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the terms that reveal it."""
    return pii.personal_data_report(_table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, encoded keys confirmed by their structure."""
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences under which each document stands."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's tokens and of their decoding."""
    return bpe.encoding_report(_table(spark, tables_dir, "documents"), tokenizer_file())


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat no earlier line of the corpus."""
    return lines.line_report(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labels."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record in a new web archive, found by its URL."""
    return warc.archive_and_read(_table(spark, tables_dir, "pages")).drop("html")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components of all distinct ones."""
    return whitening.whitened_components(_table(spark, tables_dir, "embeddings"))


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from those that name theirs."""
    return languages.predict_languages(_table(spark, tables_dir, "documents"))
