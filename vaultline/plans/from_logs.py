"""The whole path in one job: landed logs, event tables, flow fact, marts and column rules.

Decoded vault events are final, so they take the place of the replicated vault
tables' live rows, and no versions have to be resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import marts as mart_ops
from vaultline.operators import quality, staging
from vaultline.operators.flows import conform_flows, vault_events
from vaultline.plans import ingest
from vaultline.plans import warehouse as store
from vaultline.plans.refresh import read_daily, write_daily
from vaultline.specs import VAULT_TABLES, VAULTS


def _as_replicated(events: DataFrame) -> DataFrame:
    """Give decoded events the columns that replication adds; each event is its only version."""
    return events.withColumns({"_peerdb_synced_at": F.lit(None).cast("timestamp"), "_peerdb_is_deleted": F.lit(False),
                               "_peerdb_version": F.lit(1).cast("long")})


def staged_models(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four staged models over decoded vault events, published as views."""
    models = {}
    for v in VAULTS:
        models[f"stg_{v.key}_deposits"] = staging.deposit_layout(tables[v.deposit_table], v)
        models[f"stg_{v.key}_withdrawals"] = staging.withdrawal_layout(tables[v.withdraw_table], v)
    return {name: staging.publish_view(df, name) for name, df in models.items()}


def warehouse_from_logs(spark: SparkSession, logs: DataFrame, subs: DataFrame, warehouse: str) -> DataFrame:
    """Build every table under ``warehouse`` from landed logs and return the daily vault mart."""
    ingest.log_ingest(spark, logs, subs, warehouse)
    tables = {t: ingest.read_events(spark, warehouse, t) for t in VAULT_TABLES}
    flows = store.store_flows(conform_flows(vault_events({t: _as_replicated(df) for t, df in tables.items()})),
                              f"{warehouse}/{store.FLOWS}")
    write_daily(mart_ops.daily_summary_with_raw(flows), f"{warehouse}/{store.DAILY}")
    daily = read_daily(spark, f"{warehouse}/{store.DAILY}")
    models = {**staged_models(tables), "vault_flows": flows, "daily_vault_summary": daily,
              "user_activity": store.store_users(flows, f"{warehouse}/{store.USERS}")}
    quality.quality_report(models).coalesce(1).write.mode("overwrite").parquet(f"{warehouse}/quality_report")
    return daily
