"""Daily vault mart and user mart built from the flow fact.

Sums run on exact raw integers and are scaled to token units once at the end,
so totals do not depend on row order and a user who deposits 0.1 and 0.2 and
withdraws 0.3 is exactly balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.amounts import asset_decimals, exact_sum_or_zero, scale_exact, sum_of_sums

DAILY_KEY = ("transaction_date", "vault_asset", "vault_address")

DAILY_COLUMNS = (
    "transaction_date", "vault_asset", "vault_address", "total_transactions", "deposit_count",
    "withdrawal_count", "unique_users", "unique_depositors", "unique_withdrawers",
    "total_deposits_assets", "total_withdrawals_assets", "total_deposits_shares",
    "total_withdrawals_shares", "net_assets_flow", "net_shares_flow", "avg_deposit_size_assets",
    "avg_withdrawal_size_assets", "min_block_number", "max_block_number",
)
# exact sums stored next to the public columns, for running totals over the stored mart
DAILY_RAW_COLUMNS = ("deposits_assets_raw", "withdrawals_assets_raw", "net_assets_raw")
# Columns of the stored daily mart with their types.
DAILY_LAYOUT = {
    "transaction_date": "date", "vault_asset": "string", "vault_address": "string",
    **dict.fromkeys(DAILY_COLUMNS[3:9], "bigint"), **dict.fromkeys(DAILY_COLUMNS[9:17], "double"),
    **dict.fromkeys(DAILY_COLUMNS[17:], "bigint"), **dict.fromkeys(DAILY_RAW_COLUMNS, "decimal(38,0)"),
}

USER_KEY = ("user_address", "vault_asset", "vault_address")

USER_COLUMNS = (
    "user_address", "vault_asset", "vault_address", "total_transactions", "total_deposits",
    "total_withdrawals", "first_transaction_time", "last_transaction_time",
    "first_transaction_date", "last_transaction_date", "total_deposited_assets",
    "total_withdrawn_assets", "net_assets_position", "total_deposited_shares",
    "total_withdrawn_shares", "net_shares_position", "avg_deposit_size", "avg_withdrawal_size",
    "user_type", "activity_level",
)
# Columns of the stored user mart with their types.
USER_LAYOUT = {
    "user_address": "string", "vault_asset": "string", "vault_address": "string",
    **dict.fromkeys(USER_COLUMNS[3:6], "bigint"), **dict.fromkeys(USER_COLUMNS[6:8], "timestamp"),
    **dict.fromkeys(USER_COLUMNS[8:10], "date"), **dict.fromkeys(USER_COLUMNS[10:18], "double"),
    "user_type": "string", "activity_level": "string",
}


def _directional_sums(is_deposit):
    """Exact sums by direction: 0 without rows, null past 10^38 - 1."""
    return [exact_sum_or_zero(F.when(side, F.col(amount))).alias(name) for side, amount, name in (
        (is_deposit, "assets_raw", "dep_assets"), (~is_deposit, "assets_raw", "wd_assets"),
        (is_deposit, "shares_raw", "dep_shares"), (~is_deposit, "shares_raw", "wd_shares"))]


def daily_summary_with_raw(flows: DataFrame) -> DataFrame:
    """Daily mart plus the exact raw sums used by running totals.

    Distinct users are counted in two aggregation levels, first per
    (day, vault, actor) and then per (day, vault), instead of three distinct
    aggregates that would expand every row three times. The first level
    combines map-side, so a router account that acts in a tenth of all rows
    shrinks to one row per day and vault before the shuffle.
    """
    is_deposit = F.col("transaction_type") == F.lit("deposit")
    per_actor = flows.groupBy(*DAILY_KEY, "actor_address").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_deposit).alias("n_dep"),
        *_directional_sums(is_deposit),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
    )
    has_actor = F.col("actor_address").isNotNull()
    daily = per_actor.groupBy(*DAILY_KEY).agg(
        F.sum("n").alias("total_transactions"),
        F.sum("n_dep").alias("deposit_count"),
        F.sum(F.col("n") - F.col("n_dep")).alias("withdrawal_count"),
        F.count("actor_address").alias("unique_users"),
        F.count_if(has_actor & (F.col("n_dep") > 0)).alias("unique_depositors"),
        F.count_if(has_actor & (F.col("n") > F.col("n_dep"))).alias("unique_withdrawers"),
        *[sum_of_sums(F.col(c)).alias(c) for c in ("dep_assets", "wd_assets", "dep_shares", "wd_shares")],
        F.min("min_block").alias("min_block_number"),
        F.max("max_block").alias("max_block_number"),
    )
    dec = asset_decimals(F.col("vault_asset"))
    deposits = scale_exact(F.col("dep_assets"), dec)
    withdrawals = scale_exact(F.col("wd_assets"), dec)
    return daily.select(
        *DAILY_KEY,
        "total_transactions", "deposit_count", "withdrawal_count",
        "unique_users", "unique_depositors", "unique_withdrawers",
        deposits.alias("total_deposits_assets"),
        withdrawals.alias("total_withdrawals_assets"),
        scale_exact(F.col("dep_shares"), dec).alias("total_deposits_shares"),
        scale_exact(F.col("wd_shares"), dec).alias("total_withdrawals_shares"),
        scale_exact(F.try_subtract("dep_assets", "wd_assets"), dec).alias("net_assets_flow"),
        scale_exact(F.try_subtract("dep_shares", "wd_shares"), dec).alias("net_shares_flow"),
        F.when(F.col("deposit_count") > 0, deposits / F.col("deposit_count")).alias("avg_deposit_size_assets"),
        F.when(F.col("withdrawal_count") > 0, withdrawals / F.col("withdrawal_count")).alias("avg_withdrawal_size_assets"),
        "min_block_number", "max_block_number",
        F.col("dep_assets").alias("deposits_assets_raw"),
        F.col("wd_assets").alias("withdrawals_assets_raw"),
        F.try_subtract("dep_assets", "wd_assets").alias("net_assets_raw"),
    )


def daily_vault_summary(flows: DataFrame) -> DataFrame:
    """One row per (date, asset, vault) with activity; quiet days have no row."""
    return daily_summary_with_raw(flows).select(*DAILY_COLUMNS)


def user_activity(flows: DataFrame) -> DataFrame:
    """Lifetime activity per (user, asset, vault); null actors form one group."""
    is_deposit = F.col("transaction_type") == F.lit("deposit")
    users = flows.groupBy(F.col("actor_address").alias("user_address"), "vault_asset", "vault_address").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_deposit).alias("total_deposits"),
        F.count_if(~is_deposit).alias("total_withdrawals"),
        F.min("approximate_timestamp").alias("first_transaction_time"),
        F.max("approximate_timestamp").alias("last_transaction_time"),
        *_directional_sums(is_deposit),
    )
    dec = asset_decimals(F.col("vault_asset"))
    deposited = scale_exact(F.col("dep_assets"), dec)
    withdrawn = scale_exact(F.col("wd_assets"), dec)
    net_raw = F.try_subtract("dep_assets", "wd_assets")
    n = F.col("total_transactions")
    return users.select(
        *USER_KEY, "total_transactions", "total_deposits", "total_withdrawals",
        "first_transaction_time", "last_transaction_time",
        F.to_date("first_transaction_time").alias("first_transaction_date"),
        F.to_date("last_transaction_time").alias("last_transaction_date"),
        deposited.alias("total_deposited_assets"),
        withdrawn.alias("total_withdrawn_assets"),
        scale_exact(net_raw, dec).alias("net_assets_position"),
        scale_exact(F.col("dep_shares"), dec).alias("total_deposited_shares"),
        scale_exact(F.col("wd_shares"), dec).alias("total_withdrawn_shares"),
        scale_exact(F.try_subtract("dep_shares", "wd_shares"), dec).alias("net_shares_position"),
        F.when(F.col("total_deposits") > 0, deposited / F.col("total_deposits")).alias("avg_deposit_size"),
        F.when(F.col("total_withdrawals") > 0, withdrawn / F.col("total_withdrawals")).alias("avg_withdrawal_size"),
        F.when(net_raw > 0, F.lit("Net Depositor")).when(net_raw < 0, F.lit("Net Withdrawer"))
        .otherwise(F.lit("Balanced")).alias("user_type"),
        F.when(n >= 10, F.lit("High Activity")).when(n >= 3, F.lit("Medium Activity"))
        .otherwise(F.lit("Low Activity")).alias("activity_level"),
    )
