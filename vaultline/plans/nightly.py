"""The nightly build: staged views, the fact, both marts, the column rules, row counts.

Models are built in dependency order. The fact is written once and both marts
read it back, so the live-row resolution of the replicated tables runs once
per build. The daily mart is upserted when it already exists, using the
newest sync time seen by the previous build as the change boundary, and
built in full otherwise. Rule failures are stored and reported, never fatal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import marts as mart_ops
from vaultline.operators import quality as quality_ops
from vaultline.operators.flows import vault_flows
from vaultline.operators.staging import publish_view
from vaultline.plans import sinks
from vaultline.plans import warehouse as store
from vaultline.plans.refresh import read_daily, upsert_touched_days, write_daily

MODEL_ORDER = ("stg_usdc_deposits", "stg_usdc_withdrawals", "stg_weth_deposits", "stg_weth_withdrawals",
               "vault_flows", "daily_vault_summary", "user_activity")
STATE = "_refresh_state"


def _newest_sync(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select("_peerdb_synced_at") for df in tables.values()]).agg(
        F.max("_peerdb_synced_at").alias("synced_until"))


def refresh_all(spark: SparkSession, tables: dict[str, DataFrame], staged: dict[str, DataFrame],
                warehouse: str) -> DataFrame:
    """Build or refresh every model under ``warehouse``; one row per model with counts and failures."""
    for name, df in staged.items():
        publish_view(df, name)

    flows = store.store_flows(vault_flows(tables), f"{warehouse}/{store.FLOWS}")

    daily_path = f"{warehouse}/{store.DAILY}"
    state_path = f"{warehouse}/{STATE}"
    if sinks.table_exists(spark, daily_path) and sinks.table_exists(spark, state_path):
        # as text in the session's time zone: a collected timestamp would be in the local one
        since = spark.read.parquet(state_path).select(F.col("synced_until").cast("string")).first()[0]
        # a build that saw no rows left nothing to compare with
        upsert_touched_days(spark, tables, daily_path, since or "0001-01-01", f"{warehouse}/_staging/{store.DAILY}")
    else:
        write_daily(mart_ops.daily_summary_with_raw(flows), daily_path)
    _newest_sync(tables).coalesce(1).write.mode("overwrite").parquet(state_path)
    users = store.store_users(flows, f"{warehouse}/{store.USERS}")

    models = {**staged, "vault_flows": flows, "daily_vault_summary": read_daily(spark, daily_path), "user_activity": users}
    report_path = f"{warehouse}/quality_report"
    quality_ops.quality_report(models).coalesce(1).write.mode("overwrite").parquet(report_path)
    failures = (spark.read.parquet(report_path).groupBy("model_name")
                .agg(F.sum("failures").cast("long").alias("rule_failures")))
    counts = reduce(DataFrame.unionByName, [
        models[m].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model_name"), "row_count")
        for m in MODEL_ORDER])
    return (counts.join(failures, "model_name", "left")
            .select("model_name", "row_count",
                    F.coalesce("rule_failures", F.lit(0)).cast("long").alias("rule_failures")))
