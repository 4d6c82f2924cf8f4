"""Runnable jobs on the corpus tables; each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inspectra.llm import (decontamination, html_text, jaccard_join, language_model, mixing, packing, quality,
                           secret_scan, vector_search)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into rows of equal length."""
    return packing.packed_tokens(_table(spark, tables_dir, "documents"), vocabulary_file())


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return language_model.language_model_scores(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secret_scan.secret_spans(_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"),
                                              _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, repeated so that large sources don't drown small ones, in random order."""
    return mixing.mixed_sources(_table(spark, tables_dir, "documents"))
