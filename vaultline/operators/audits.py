"""Audits of the raw feeds: landed logs per landing day and change records per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_epoch_seconds
from vaultline.sources.cdc import is_json_object

LOG_KEY = ("network", "block_hash", "log_index")


def _floor_seconds(micros):
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def log_landing_audit(logs: DataFrame, subs: DataFrame, network: str = "ethereum") -> DataFrame:
    """Per UTC landing day: rows, distinct logs, repeats, reorged, foreign and off-range rows, lag.

    Distinct logs are counted by first grouping on (day, log key) and then on
    the day, so the repeat count needs no distinct aggregate over raw rows.
    The per-contract block ranges form a small table joined by address.
    """
    ranges = (subs.groupBy(F.lower(F.trim("contract_address")).alias("_addr"))
              .agg(F.min("start_block").alias("_lo"), F.max("end_block").alias("_hi")))
    rows = (logs.withColumn("_addr", F.lower("address"))
            .join(ranges, "_addr", "left")
            .select(F.to_date("landed_at").alias("landing_date"), *LOG_KEY,
                    F.col("removed"),
                    (F.col("network") != F.lit(network)).alias("_foreign"),
                    (F.col("_lo").isNotNull() & ~F.col("block_number").between(F.col("_lo"), F.col("_hi"))).alias("_off"),
                    _floor_seconds(F.unix_micros("landed_at")
                                   - block_epoch_seconds(F.col("block_number")) * F.lit(1_000_000)).alias("_lag")))
    per_log = rows.groupBy("landing_date", *LOG_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("removed").alias("r"), F.count_if("_foreign").alias("o"),
        F.count_if("_off").alias("f"), F.max("_lag").alias("lag"))
    per_day = per_log.groupBy("landing_date").agg(
        F.sum("n").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_logs"),
        F.sum("r").alias("removed_rows"), F.sum("o").alias("other_network_rows"),
        F.sum("f").alias("off_range_rows"), F.max("lag").alias("max_lag_seconds"))
    return per_day.select(
        "landing_date", F.col("landed_rows").cast("long"), F.col("distinct_logs").cast("long"),
        (F.col("landed_rows") - F.col("distinct_logs")).cast("long").alias("repeated_rows"),
        F.col("removed_rows").cast("long"), F.col("other_network_rows").cast("long"),
        F.col("off_range_rows").cast("long"), F.col("max_lag_seconds").cast("long"))


CHANGE_IDENTITY = ("_peerdb_uid", "_peerdb_timestamp", "_peerdb_destination_table_name", "_peerdb_data",
                   "_peerdb_record_type", "_peerdb_match_data", "_peerdb_unchanged_toast_columns")


def change_feed_audit(changes: DataFrame) -> DataFrame:
    """Per batch: record types, repeats, bad payloads, timestamp span, late records, replays.

    A record is late when its timestamp is below the greatest timestamp of all
    lower batches; that running maximum is computed over the small per-batch
    table. A batch is a replay when every one of its records occurs, identical
    apart from the batch id, more than once in the whole feed.
    """
    # copies of one record share a window partition, so no partition grows with the feed
    same_record = Window.partitionBy(*CHANGE_IDENTITY)
    tagged = changes.withColumn("_copies", F.count(F.lit(1)).over(same_record))
    per_uid = tagged.groupBy("_peerdb_batch_id", "_peerdb_uid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_peerdb_record_type") == 0).alias("ins"),
        F.count_if(F.col("_peerdb_record_type") == 1).alias("upd"),
        F.count_if(F.col("_peerdb_record_type") == 2).alias("del"),
        F.count_if(~is_json_object("_peerdb_data")).alias("bad"),
        F.min("_peerdb_timestamp").alias("lo"), F.max("_peerdb_timestamp").alias("hi"),
        F.min("_copies").alias("min_copies"))
    batches = per_uid.groupBy("_peerdb_batch_id").agg(
        F.sum("n").alias("records"), F.sum("ins").alias("inserts"), F.sum("upd").alias("updates"),
        F.sum("del").alias("deletes"), F.count(F.lit(1)).alias("uids"), F.sum("bad").alias("bad_payloads"),
        F.min("lo").alias("min_timestamp"), F.max("hi").alias("max_timestamp"),
        F.min("min_copies").alias("min_copies"))
    earlier = Window.orderBy("_peerdb_batch_id").rowsBetween(Window.unboundedPreceding, -1)
    watermark = batches.select("_peerdb_batch_id", F.max("max_timestamp").over(earlier).alias("prior_max"))
    late = (changes.select("_peerdb_batch_id", "_peerdb_timestamp").join(watermark, "_peerdb_batch_id")
            .groupBy("_peerdb_batch_id")
            .agg(F.count_if(F.col("_peerdb_timestamp") < F.col("prior_max")).alias("late_records")))
    out = batches.join(late, "_peerdb_batch_id", "left")
    return out.select(
        F.col("_peerdb_batch_id").alias("batch_id"),
        *[F.col(c).cast("long").alias(c) for c in ("records", "inserts", "updates", "deletes")],
        (F.col("records") - F.col("uids")).cast("long").alias("repeated_records"),
        F.col("bad_payloads").cast("long"), "min_timestamp", "max_timestamp",
        F.coalesce(F.col("late_records"), F.lit(0)).cast("long").alias("late_records"),
        (F.col("min_copies") > 1).alias("replayed"))
