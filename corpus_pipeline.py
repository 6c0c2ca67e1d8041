"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, mask, mix.

Each stage takes (spark, docs, root) and returns what the next one works on;
``root`` is the folder with the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.contamination import drop_contaminated
from vaultline.llm.mixing import mix_documents
from vaultline.llm.near_text import near_duplicates
from vaultline.llm.private_data import mask_private_data
from vaultline.llm.quality import keep_good
from vaultline.session import free_shuffle_files, new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    free_shuffle_files(spark)
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights; ``mix_repeats`` says how often to train on a document."""
    return mix_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("private_data", masked_documents),
    ("mixing", mixed_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes Parquet that the next one reads."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
