"""Maintaining the daily vault mart from the replicated vault tables read as streams.

Each micro-batch is first stored with every version seen so far (by batch and
block month), then the daily groups it touches are recomputed under the
live-row rule over all stored versions and upserted into the mart, months at a
time. Groups whose live rows are gone are removed. Because both writes are
keyed by the batch id or by the group, a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_date, month_key
from vaultline.operators import marts as mart_ops
from vaultline.plans import sinks
from vaultline.operators.flows import EVENT_KEY, conform_flows, vault_events
from vaultline.operators.live import live_rows
from vaultline.plans.refresh import read_daily, upsert_changed, write_daily
from vaultline.streaming.common import run_available


def daily_summary_stream(spark: SparkSession, streams: dict[str, DataFrame], out_root: str,
                         checkpoint: str) -> DataFrame:
    """Upsert the daily mart after every batch of the four vault-table streams."""
    events = vault_events(streams)
    stored = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in events.schema.fields)}, {sinks.MONTH} int"
    seen_path = f"{out_root}/seen_versions"
    mart_path = f"{out_root}/daily_vault_summary"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(sinks.MONTH, month_key(block_date(F.col("block_number"))))
         .write.mode("overwrite").partitionBy(sinks.MONTH)
         .parquet(f"{seen_path}/batch_id={batch_id}"))
        seen = spark.read.schema(stored).parquet(seen_path)
        if sinks.table_exists(spark, mart_path):
            upsert_changed(spark, seen, batch, mart_path, f"{out_root}/_staging/batch_id={batch_id}")
        else:
            flows = conform_flows(live_rows(seen.drop(sinks.MONTH), EVENT_KEY))
            write_daily(mart_ops.daily_summary_with_raw(flows), mart_path)

    run_available(events.writeStream.foreachBatch(per_batch), checkpoint)
    return read_daily(spark, mart_path)
