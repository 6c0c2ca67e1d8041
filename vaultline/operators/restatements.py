"""How far the net flow of each day, as first published, was changed later.

The versions of a replicated row tell what was known when. One pass over them
resolves each row twice: as it was when its day was published, and as it is now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.amounts import asset_decimals, block_date, exact_sum_or_zero, scale_exact
from vaultline.operators.flows import EVENT_KEY


def daily_flow_restatements(events: DataFrame, delay_hours: int = 24) -> DataFrame:
    """First and final net flow per day and asset, and the rows that were added, removed or changed between.

    ``events`` holds all versions of the vault rows. A day is published ``delay_hours``
    after it ends, from the versions synced until then. Repeated copies of a version
    collapse before the shuffle; the distinct versions of one row are few.
    """
    versions = events.groupBy(*EVENT_KEY).agg(F.collect_set(F.struct(
        F.col("_peerdb_version").alias("version"), F.col("_peerdb_is_deleted").alias("deleted"),
        block_date(F.col("block_number")).alias("day"), "assets", F.col("_peerdb_synced_at").alias("synced"))).alias("all"))

    def state(seen: F.Column, day: F.Column) -> F.Column:
        """A row as the latest of the versions seen, if it then counts for ``day``."""
        latest = F.array_max(seen)
        return F.when((latest["deleted"] == F.lit(False)) & (latest["day"] == day), latest)
    day = F.col("transaction_date")
    published = F.timestamp_seconds(F.unix_seconds(F.date_add(day, 1).cast("timestamp")) + delay_hours * 3600)
    states = (versions.select(*EVENT_KEY, "all", F.explode(F.array_distinct(F.transform("all", lambda v: v["day"]))).alias("transaction_date"))
              .withColumn("first", state(F.filter("all", lambda v: v["synced"] < published), day))
              .withColumn("final", state(F.col("all"), day)))
    was, remains = F.col("first").isNotNull(), F.col("final").isNotNull()
    sign = F.when(F.col("transaction_type") == "deposit", F.lit(1)).otherwise(F.lit(-1))
    days = states.where(was | remains).groupBy("transaction_date", "vault_asset").agg(
        exact_sum_or_zero(F.col("first.assets") * sign).alias("before"), exact_sum_or_zero(F.col("final.assets") * sign).alias("after"),
        F.count_if(remains & ~was).alias("added_rows"), F.count_if(was & ~remains).alias("removed_rows"),
        F.count_if(was & remains & ~F.col("first.assets").eqNullSafe(F.col("final.assets"))).alias("changed_rows"))
    decimals = asset_decimals(F.col("vault_asset"))
    return days.select("transaction_date", "vault_asset", scale_exact(F.col("before"), decimals).alias("first_net_flow"),
                       scale_exact(F.col("after"), decimals).alias("final_net_flow"),
                       scale_exact(F.try_subtract("after", "before"), decimals).alias("restated_by"),
                       "added_rows", "removed_rows", "changed_rows")
