"""Staged vault models: live deposits and withdrawals, renamed and scaled.

Each staged model keeps the latest version of every replicated row, drops
deleted ids, renames the columns for analysts and adds token-unit amounts, an
estimated timestamp, the asset label and the transaction type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_time, scale_exact
from vaultline.operators.live import live_rows
from vaultline.specs import VaultSpec

DEPOSIT_COLUMNS = (
    "deposit_id", "vault_address", "depositor_address", "beneficiary_address",
    "deposited_assets_raw", "deposited_shares_raw", "deposited_assets_normalized",
    "deposited_shares_normalized", "tx_hash", "block_number", "block_hash", "tx_index",
    "log_index", "approximate_timestamp", "vault_asset", "transaction_type",
)
WITHDRAWAL_COLUMNS = (
    "withdrawal_id", "vault_address", "withdrawer_address", "recipient_address", "owner_address",
    "withdrawn_assets_raw", "withdrawn_shares_raw", "withdrawn_assets_normalized",
    "withdrawn_shares_normalized", "tx_hash", "block_number", "block_hash", "tx_index",
    "log_index", "approximate_timestamp", "vault_asset", "transaction_type",
)

_TAIL = ("tx_hash", "block_number", "block_hash", "tx_index", "log_index")


def stage_deposits(raw: DataFrame, vault: VaultSpec) -> DataFrame:
    """Live deposits of one vault in the staged deposit layout, from their replicated versions."""
    return deposit_layout(live_rows(raw), vault)


def stage_withdrawals(raw: DataFrame, vault: VaultSpec) -> DataFrame:
    """Live withdrawals of one vault in the staged withdrawal layout, from their replicated versions."""
    return withdrawal_layout(live_rows(raw), vault)


def deposit_layout(live: DataFrame, vault: VaultSpec) -> DataFrame:
    """Rename and scale deposits that are known to be live."""
    return live.select(
        F.col("rindexer_id").alias("deposit_id"),
        F.col("contract_address").alias("vault_address"),
        F.col("sender").alias("depositor_address"),
        F.col("owner").alias("beneficiary_address"),
        F.col("assets").alias("deposited_assets_raw"),
        F.col("shares").alias("deposited_shares_raw"),
        scale_exact(F.col("assets"), vault.decimals).alias("deposited_assets_normalized"),
        scale_exact(F.col("shares"), vault.share_decimals).alias("deposited_shares_normalized"),
        *_TAIL,
        block_time(F.col("block_number")).alias("approximate_timestamp"),
        F.lit(vault.asset).alias("vault_asset"),
        F.lit("deposit").alias("transaction_type"),
    )


def withdrawal_layout(live: DataFrame, vault: VaultSpec) -> DataFrame:
    """Rename and scale withdrawals that are known to be live."""
    return live.select(
        F.col("rindexer_id").alias("withdrawal_id"),
        F.col("contract_address").alias("vault_address"),
        F.col("sender").alias("withdrawer_address"),
        F.col("receiver").alias("recipient_address"),
        F.col("owner").alias("owner_address"),
        F.col("assets").alias("withdrawn_assets_raw"),
        F.col("shares").alias("withdrawn_shares_raw"),
        scale_exact(F.col("assets"), vault.decimals).alias("withdrawn_assets_normalized"),
        scale_exact(F.col("shares"), vault.share_decimals).alias("withdrawn_shares_normalized"),
        *_TAIL,
        block_time(F.col("block_number")).alias("approximate_timestamp"),
        F.lit(vault.asset).alias("vault_asset"),
        F.lit("withdrawal").alias("transaction_type"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view and return it."""
    df.createOrReplaceTempView(name)
    return df
