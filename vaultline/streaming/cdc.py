"""Keeping replicas of the vault tables current from the change feed read as a stream.

Stored replicas are partitioned by (table, key bucket). Each micro-batch
resolves its own winners, reads only the buckets it touches, merges them with
the stored rows under the same rule as the batch job (latest timestamp, delete
wins a tie) and overwrites just those buckets. Deleted ids stay as tombstones,
so an older update that arrives after a delete loses to it. Merging is
idempotent, so a replayed batch or a restart after any batch leaves the same
replicas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.sinks import read_stored
from vaultline.sources.cdc import (REPLICA_COLUMNS, REPLICA_KEY, REPLICA_LAYOUT, latest_changes, live_replicas,
                                   parse_changes, unparsable)
from vaultline.streaming.common import run_available

BUCKETS = 16
BUCKET = "bucket"


def _bucket_of() -> F.Column:
    return F.pmod(F.xxhash64("table_name", "rindexer_id"), F.lit(BUCKETS)).cast("int")


def merge_winners(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Latest version per key over stored rows and new winners, a delete winning a tie."""
    both = stored.select(*REPLICA_COLUMNS, "is_deleted").unionByName(winners.select(*REPLICA_COLUMNS, "is_deleted"))
    payload = [c for c in REPLICA_COLUMNS if c not in REPLICA_KEY] + ["is_deleted"]
    merged = both.groupBy(*REPLICA_KEY).agg(F.max_by(F.struct(*payload), F.struct("version", "is_deleted")).alias("w"))
    return merged.select(*REPLICA_KEY, *[F.col(f"w.{c}").alias(c) for c in payload])


def cdc_apply_stream(spark: SparkSession, changes: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Apply the change feed batch by batch; returns the live replicas once caught up."""
    replicas = f"{out_root}/replicas"
    layout = {**REPLICA_LAYOUT, BUCKET: "int"}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_changes(batch).persist()
        unparsable(parsed).write.mode("overwrite").parquet(f"{out_root}/unparsable/batch_id={batch_id}")
        winners = latest_changes(parsed).withColumn(BUCKET, _bucket_of()).persist()
        try:
            touched = [f"{r[0]}/{r[1]}" for r in winners.select("table_name", BUCKET).distinct().collect()]
            if not touched:
                return
            stored = (read_stored(spark, replicas, layout)
                      .where(F.concat_ws("/", "table_name", F.col(BUCKET).cast("string")).isin(touched)))
            merged = merge_winners(stored, winners).withColumn(BUCKET, _bucket_of())
            staging = f"{out_root}/_staging/batch_id={batch_id}"
            # one task per (table, bucket) so each bucket folder gets one file per batch
            (merged.repartition("table_name", BUCKET)
             .write.mode("overwrite").partitionBy("table_name", BUCKET).parquet(staging))
        finally:
            winners.unpersist()
            parsed.unpersist()
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name", BUCKET).parquet(replicas))

    run_available(changes.writeStream.foreachBatch(per_batch), checkpoint)
    return live_replicas(read_stored(spark, replicas, layout))
