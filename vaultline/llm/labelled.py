"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir


def held_out(id_col: str = "doc_id") -> Column:
    """Every fifth document by the CRC-32 of its id is kept from fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """About ``most_rows`` rows (text, label) of labelled documents that are not held out.

    Rows are chosen by a hash of their id, so reruns agree. Equal texts count
    once, or a much copied text with a wrong label would teach its words. Only
    the ids of the sample, at most about ``most_rows``, are broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    usable = labels.where(~held_out() & F.col(label).isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return (rows.select("text", "label", F.sha2(F.coalesce("text", F.lit("")), 256).alias("print"))
            .dropDuplicates(["print"]).select("text", "label").checkpoint())
