"""The stored models of one warehouse folder: the flow fact and the two marts built from it.

Reports and refreshes read them back with their declared columns, so an empty
model is an empty table, and recent-days reports read only the months they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import marts as mart_ops
from vaultline.operators.flows import FLOW_COLUMNS, FLOW_LAYOUT
from vaultline.plans import sinks

FLOWS, DAILY, USERS = "vault_flows", "daily_vault_summary", "user_activity"


def store_flows(flows: DataFrame, path: str) -> DataFrame:
    """Write the flow fact by month, sorted by day, asset and block, and read it back."""
    sinks.monthly_table_sink(flows, path, "transaction_date", ["transaction_date", "vault_asset", "block_number"])
    return read_flows(flows.sparkSession, path)


def read_flows(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The stored flow fact, from the month of ``since`` on."""
    return sinks.read_months(spark, path, FLOW_LAYOUT, since).select(*FLOW_COLUMNS)


def read_daily(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The stored daily mart with its exact sums, from the month of ``since`` on."""
    return sinks.read_months(spark, path, mart_ops.DAILY_LAYOUT, since).drop(sinks.MONTH)


def store_users(flows: DataFrame, path: str) -> DataFrame:
    """Build the user mart, write it sorted by asset and user, and read it back."""
    sinks.sorted_table_sink(mart_ops.user_activity(flows), path, ["vault_asset", "user_address"])
    return read_users(flows.sparkSession, path)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored user mart."""
    return sinks.read_stored(spark, path, mart_ops.USER_LAYOUT)


def is_built(spark: SparkSession, warehouse: str) -> bool:
    """Whether the fact and both marts are stored."""
    return all(sinks.table_exists(spark, f"{warehouse}/{model}/_SUCCESS") for model in (FLOWS, DAILY, USERS))
