"""The text operators applied to whole tables of a folder, one function (spark, root) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultline.llm import byte_pairs, contamination, mixing, near_text, near_vectors, private_data, quality, secrets, toxicity, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secrets_report(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items or edited copies of them."""
    return contamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixing.mix_report(_table(spark, root, "documents"))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return private_data.private_data_report(_table(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return near_vectors.near_vectors(_table(spark, root, "embeddings"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC bundles and read every record back."""
    return warc.archive_report(_table(spark, root, "pages"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_text.near_duplicates(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document by a byte-level BPE vocabulary, checked by decoding them again.

    ``ranks`` is a file of token ranks, by default the vocabulary for many languages in the folder TOKENIZER_DIR.
    """
    ranks = ranks or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return byte_pairs.tokens_report(_table(spark, root, "documents"), byte_pairs.read_ranks(ranks))
