"""Publish the dashboard tables from the stored fact and marts.

No report goes back to the replicated vault tables, whose versions are resolved
once, when the warehouse is built. Each report is written to a table of its own,
which replaces the earlier one. Reports on recent days read only the months that
these days fall into.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import reports
from vaultline.plans import sinks
from vaultline.plans import warehouse as store

#: The column of each report that its control total adds up.
CONTROL = {
    "daily_volume_usdc": "daily_deposits", "daily_volume_weth": "daily_deposits", "vault_growth": "daily_net_flow",
    "top_users": "total_deposited_assets", "vault_utilization": "total_volume_deposited", "transaction_sizes": "max_size",
    "large_transactions": "assets_normalized", "cross_vault_users": "usdc_transactions",
}


def stored_reports(spark: SparkSession, warehouse: str, as_of: str, utilization_days: int = 30,
                   large_days: int = 7, top: int = 10) -> dict[str, DataFrame]:
    """Every dashboard report as a lazy plan over the stored models."""
    def since(days: int) -> dt.date:
        return dt.date.fromisoformat(as_of) - dt.timedelta(days)
    flows, users = f"{warehouse}/{store.FLOWS}", store.read_users(spark, f"{warehouse}/{store.USERS}")
    daily = partial(store.read_daily, spark, f"{warehouse}/{store.DAILY}")
    return {
        "daily_volume_usdc": reports.daily_volume(daily(), "USDC"),
        "daily_volume_weth": reports.daily_volume(daily(), "WETH"),
        "vault_growth": reports.vault_growth(daily()),
        "top_users": reports.top_users(users, top),
        "vault_utilization": reports.vault_utilization(daily(since(utilization_days)), as_of, utilization_days),
        "transaction_sizes": reports.transaction_sizes(store.read_flows(spark, flows)),
        "large_transactions": reports.large_transactions(store.read_flows(spark, flows, since(large_days)), as_of, large_days),
        "cross_vault_users": reports.cross_vault_users(users),
    }


def publish(spark: SparkSession, warehouse: str, as_of: str) -> DataFrame:
    """Write every report under ``warehouse``/dashboard; one row per report with its rows and control total."""
    found = stored_reports(spark, warehouse, as_of)
    paths = {name: f"{warehouse}/dashboard/{name}" for name in found}
    sinks.run_together(partial(df.write.mode("overwrite").parquet, paths[name]) for name, df in found.items())
    return reduce(DataFrame.unionByName, [
        spark.read.schema(df.schema).parquet(paths[name]).agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(CONTROL[name]), F.lit(0)).cast("double").alias("control_total"))
        .select(F.lit(name).alias("report_name"), "row_count", "control_total") for name, df in found.items()])
