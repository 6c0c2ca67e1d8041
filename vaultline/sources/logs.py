"""Selecting the landed logs that feed the subscribed event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Subscriptions are a configuration table (one row per contract and event); the
# selector broadcasts them only while they stay under this many rows.
MAX_BROADCAST_SUBSCRIPTIONS = 10_000

SELECTED_COLUMNS = ("table_name", "network", "address", "topics", "data", "tx_hash", "block_number",
                    "block_hash", "tx_index", "log_index", "landed_at")
LOG_KEY = ("network", "block_hash", "log_index")


def subscription_routes(subs: DataFrame) -> DataFrame:
    """Routing keys of the subscriptions: network, lower-case address and selector, block range."""
    return subs.select(
        "table_name", "network",
        F.lower(F.trim("contract_address")).alias("_addr"),
        F.lower(F.trim("topic0")).alias("_topic0"),
        "start_block", "end_block")


def _bounded_subscriptions(subs: DataFrame):
    rows = subs.select("network", "start_block", "end_block").limit(MAX_BROADCAST_SUBSCRIPTIONS + 1).collect()
    return rows if len(rows) <= MAX_BROADCAST_SUBSCRIPTIONS else None


def matched_logs(logs: DataFrame, subs: DataFrame) -> DataFrame:
    """Every landed copy of a subscribed log, tagged with its table; not deduplicated.

    When the subscriptions are small (checked), their networks and block span
    are pushed into the Parquet scan and the routing table is broadcast, so the
    large log table is never shuffled for the match.
    """
    routes = subscription_routes(subs)
    candidates = logs.where((F.col("removed") == F.lit(False)) & (F.size("topics") > 0))
    bounded = _bounded_subscriptions(subs)
    if bounded is not None:
        if not bounded:
            return (logs.limit(0).select(F.lit(None).cast("string").alias("table_name"), *logs.columns)
                    .select(*SELECTED_COLUMNS))
        lo = min(r.start_block for r in bounded)
        hi = max(r.end_block for r in bounded)
        networks = sorted({r.network for r in bounded})
        candidates = candidates.where(F.col("block_number").between(lo, hi) & F.col("network").isin(networks))
        routes = F.broadcast(routes)
    keyed = (candidates.withColumn("_addr", F.lower("address"))
             .withColumn("_topic0", F.lower(F.get("topics", 0))))
    joined = keyed.join(routes, ["network", "_addr", "_topic0"]).where(
        F.col("block_number").between(F.col("start_block"), F.col("end_block")))
    return joined.select("table_name", "network", F.col("_addr").alias("address"), "topics", "data",
                         "tx_hash", "block_number", "block_hash", "tx_index", "log_index", "landed_at")


def dedupe_landings(matched: DataFrame) -> DataFrame:
    """One row per log (network, block hash, log index), carrying its earliest landing."""
    payload = [c for c in matched.columns if c not in LOG_KEY]
    first = matched.groupBy(*LOG_KEY).agg(F.min_by(F.struct(*payload), F.col("landed_at")).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c not in LOG_KEY else F.col(c)
                          for c in SELECTED_COLUMNS])


def log_select(logs: DataFrame, subs: DataFrame, tables=None) -> DataFrame:
    """Landed logs of subscribed contracts and events, once each, tagged with their table.

    ``tables`` restricts the selection to some event tables before the match,
    so a job that needs one event shape never deduplicates the others.
    """
    if tables is not None:
        subs = subs.where(F.col("table_name").isin(list(tables)))
    return dedupe_landings(matched_logs(logs, subs))
