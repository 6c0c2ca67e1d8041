"""The flow fact: one signed row per live deposit or withdrawal of both vaults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.amounts import asset_decimals, block_time, scale_exact
from vaultline.operators.live import live_rows
from vaultline.specs import VAULTS

# Columns of the fact with their types, as it is stored.
FLOW_LAYOUT = {
    "event_id": "bigint", "vault_address": "string", "actor_address": "string", "beneficiary_address": "string",
    "recipient_address": "string", "assets_raw": "decimal(38,0)", "shares_raw": "decimal(38,0)",
    "assets_normalized": "double", "shares_normalized": "double", "net_assets_flow": "double",
    "net_shares_flow": "double", "tx_hash": "string", "block_number": "bigint", "block_hash": "string",
    "tx_index": "int", "log_index": "int", "approximate_timestamp": "timestamp", "transaction_date": "date",
    "vault_asset": "string", "transaction_type": "string", "flow_direction": "string", "flow_multiplier": "int",
}
FLOW_COLUMNS = tuple(FLOW_LAYOUT)

EVENT_KEY = ("vault_asset", "transaction_type", "rindexer_id")


# Replicated columns a flow can carry, with their types.
EVENT_COLUMNS = {
    "contract_address": "string", "sender": "string", "owner": "string", "receiver": "string",
    "assets": "decimal(38,0)", "shares": "decimal(38,0)", "tx_hash": "string", "block_number": "bigint",
    "block_hash": "string", "tx_index": "int", "log_index": "int", "_peerdb_synced_at": "timestamp",
}
# What the marts and most reports read: everything else can stay unread.
MART_INPUT = ("contract_address", "sender", "assets", "shares", "block_number")


def vault_events(tables: dict[str, DataFrame], columns=None) -> DataFrame:
    """All replicated vault rows in one layout, tagged with table, asset and type.

    Unioning before the live-row rule lets one exchange, keyed on
    (asset, type, id), resolve the versions of all four tables. ``columns``
    limits the payload that is read; the others become null literals, so the
    latest-version aggregate carries, and the scan reads, only what the
    caller needs.
    """
    keep = set(EVENT_COLUMNS) if columns is None else set(columns)
    parts = []
    for v in VAULTS:
        for kind, name in (("deposit", v.deposit_table), ("withdrawal", v.withdraw_table)):
            df = tables[name]

            def col(c, df=df, kind=kind):
                if c in keep and (c != "receiver" or kind == "withdrawal"):
                    return F.col(c)
                return F.lit(None).cast(EVENT_COLUMNS[c])

            parts.append(df.select(
                F.lit(name).alias("table_name"),
                F.lit(v.asset).alias("vault_asset"), F.lit(kind).alias("transaction_type"),
                "rindexer_id", *[col(c).alias(c) for c in EVENT_COLUMNS],
                "_peerdb_is_deleted", "_peerdb_version"))
    return reduce(DataFrame.unionByName, parts)


def conform_flows(live: DataFrame) -> DataFrame:
    """Give live deposits and withdrawals the fact's signed layout."""
    is_deposit = F.col("transaction_type") == F.lit("deposit")
    multiplier = F.when(is_deposit, F.lit(1)).otherwise(F.lit(-1))
    decimals = asset_decimals(F.col("vault_asset"))
    ts = block_time(F.col("block_number"))
    return live.select(
        F.col("rindexer_id").alias("event_id"),
        F.col("contract_address").alias("vault_address"),
        F.col("sender").alias("actor_address"),
        F.col("owner").alias("beneficiary_address"),
        F.col("receiver").alias("recipient_address"),
        F.col("assets").alias("assets_raw"),
        F.col("shares").alias("shares_raw"),
        scale_exact(F.col("assets"), decimals).alias("assets_normalized"),
        scale_exact(F.col("shares"), decimals).alias("shares_normalized"),
        # the sign is applied to the exact amount, so a zero never becomes -0.0
        scale_exact(F.col("assets") * multiplier, decimals).alias("net_assets_flow"),
        scale_exact(F.col("shares") * multiplier, decimals).alias("net_shares_flow"),
        "tx_hash", "block_number", "block_hash", "tx_index", "log_index",
        ts.alias("approximate_timestamp"),
        F.to_date(ts).alias("transaction_date"),
        "vault_asset", "transaction_type",
        F.when(is_deposit, F.lit("inflow")).otherwise(F.lit("outflow")).alias("flow_direction"),
        multiplier.alias("flow_multiplier"),
    )


def vault_flows(tables: dict[str, DataFrame], columns=None) -> DataFrame:
    """The flow fact from the four replicated vault tables (``columns``: see ``vault_events``)."""
    return conform_flows(live_rows(vault_events(tables, columns), EVENT_KEY))
