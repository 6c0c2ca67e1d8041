"""Streaming log ingestion and hourly log counts from landed logs read as a stream.

Landed copies are deduplicated by (network, block hash, log index) in the
stream's state, so a log landed again in a later batch, or replayed after a
restart, is never decoded twice. Every batch writes its own folders
(``batch_id=<n>``) in overwrite mode, which makes a replayed batch rewrite the
same files instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_time
from vaultline.plans.ingest import chain_sorted, check_all, ingest_counts, write_decoded
from vaultline.sources.logs import LOG_KEY, matched_logs
from vaultline.specs import SHAPES
from vaultline.streaming.common import run_available

# Row ids of streamed tables are the batch id times this plus the row's number
# in chain order within the batch: unique per table, ordered within a batch.
BATCH_ID_STRIDE = 1 << 32


def log_ingest_stream(spark: SparkSession, logs: DataFrame, subs: DataFrame, out_root: str,
                      checkpoint: str) -> DataFrame:
    """Decode subscribed logs as they land; counts per table once the stream has caught up."""
    deduped = matched_logs(logs, subs).dropDuplicates(list(LOG_KEY))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # land the batch by table first, as the batch ingest does: each shape's
        # decoder then reads only its own tables' files, and the batch's
        # lineage (with the deduplication state) runs once
        landed = f"{out_root}/_landed/batch_id={batch_id}"
        chain_sorted(batch).write.mode("overwrite").partitionBy("table_name").parquet(landed)
        # read with the written schema, so an empty batch reads back as no rows
        selected = spark.read.schema(batch.schema).parquet(landed)
        write_decoded(check_all(selected), SHAPES, out_root, batch_id, batch_id * BATCH_ID_STRIDE)

    run_available(deduped.writeStream.foreachBatch(per_batch), checkpoint)
    return ingest_counts(spark, subs, out_root)


def stream_hourly_log_counts(spark: SparkSession, logs: DataFrame, subs: DataFrame, out_root: str,
                             checkpoint: str) -> DataFrame:
    """Distinct subscribed logs per event table and hour of block time, late logs included.

    No watermark closes an hour: the counts are kept in the stream's state and
    the whole (small) table of counts is rewritten after every batch.
    """
    counts = (matched_logs(logs, subs).dropDuplicates(list(LOG_KEY))
              .withColumn("block_hour", F.date_trunc("hour", block_time(F.col("block_number"))))
              .groupBy("table_name", "block_hour").agg(F.count(F.lit(1)).alias("log_count")))
    path = f"{out_root}/hourly_log_counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint)
    return spark.read.parquet(path).select("table_name", "block_hour", "log_count")
