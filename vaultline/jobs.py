"""Runnable jobs: each takes a session and the folder holding the input tables.

Every function here reads the Parquet tables it needs from ``root`` (one
``<name>.parquet`` per table), runs one job of the package and returns its
result as a DataFrame. Jobs that build tables write them under a fresh folder
in the session's shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import audits as audit_ops
from vaultline.operators import behaviour as behaviour_ops
from vaultline.operators import flows as flow_ops
from vaultline.operators import holders as holder_ops
from vaultline.operators import lending as lending_ops
from vaultline.operators import marts as mart_ops
from vaultline.operators import outflows as outflow_ops
from vaultline.operators import quality as quality_ops
from vaultline.operators import reports as report_ops
from vaultline.operators import restatements as restatement_ops
from vaultline.operators import retype as retype_ops
from vaultline.operators import staging as stage_ops
from vaultline.operators import vault_events as vault_event_ops
from vaultline.operators.decode import check_and_decode
from vaultline.operators.live import live_rows
from vaultline.plans import dashboard, from_logs, ingest, nightly, refresh
from vaultline.plans import warehouse as store
from vaultline.plans.sinks import read_stored
from vaultline.session import new_work_dir, use_utc
from vaultline.sources import cdc as cdc_sources
from vaultline.sources import logs as log_sources
from vaultline.sources.tables import SCHEMAS, read_table, read_vault_tables, table_path
from vaultline.specs import REPLICATED_TABLES, SHAPES_BY_KEY, USDC, VAULT_TABLES, WETH, tables_of_shape
from vaultline.streaming import alerts as stream_alerts
from vaultline.streaming import cdc as stream_cdc
from vaultline.streaming import common as streaming_common
from vaultline.streaming import daily as stream_daily
from vaultline.streaming import logs as stream_logs


# ---------------------------------------------------------------- staging


def _staged(spark: SparkSession, root: str, vault, kind: str) -> DataFrame:
    use_utc(spark)
    if kind == "deposit":
        df = stage_ops.stage_deposits(read_table(spark, root, vault.deposit_table), vault)
    else:
        df = stage_ops.stage_withdrawals(read_table(spark, root, vault.withdraw_table), vault)
    name = f"stg_{vault.key}_{'deposits' if kind == 'deposit' else 'withdrawals'}"
    return stage_ops.publish_view(df, name)


def stg_usdc_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Live USDC vault deposits, renamed and scaled, published as a view."""
    return _staged(spark, root, USDC, "deposit")


def stg_usdc_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Live USDC vault withdrawals, renamed and scaled, published as a view."""
    return _staged(spark, root, USDC, "withdrawal")


def stg_weth_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Live WETH vault deposits, renamed and scaled, published as a view."""
    return _staged(spark, root, WETH, "deposit")


def stg_weth_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Live WETH vault withdrawals, renamed and scaled, published as a view."""
    return _staged(spark, root, WETH, "withdrawal")


# ---------------------------------------------------------------- fact and marts


def flows_in_plan(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The flow fact as a lazy plan over the four replicated vault tables.

    ``columns`` names the replicated columns the caller needs (all by default);
    the rest are never read.
    """
    use_utc(spark)
    return flow_ops.vault_flows(read_vault_tables(spark, root), columns)


def daily_in_plan(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart with exact raw sums, as a lazy plan."""
    return mart_ops.daily_summary_with_raw(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def users_in_plan(spark: SparkSession, root: str) -> DataFrame:
    return mart_ops.user_activity(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def vault_flows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the flow fact and write it partitioned by month, sorted by day, asset, block."""
    return store.store_flows(flows_in_plan(spark, root), target or new_work_dir(spark, "vault_flows"))


def daily_vault_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the daily vault mart and write it partitioned by month."""
    target = target or new_work_dir(spark, "daily_vault_summary")
    refresh.write_daily(daily_in_plan(spark, root), target)
    return refresh.read_daily(spark, target)


def user_activity(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the user mart and write it sorted by asset and user."""
    return store.store_users(flows_in_plan(spark, root, flow_ops.MART_INPUT), target or new_work_dir(spark, "user_activity"))


# ---------------------------------------------------------------- dashboard reports


def vault_growth(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative and daily net flow per asset for the growth chart."""
    return report_ops.vault_growth(daily_in_plan(spark, root))


def vault_growth_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily net flow relative to the cumulative flow before it."""
    return report_ops.vault_growth_rate(daily_in_plan(spark, root))


def daily_volume_usdc(spark: SparkSession, root: str) -> DataFrame:
    """Daily USDC vault volume series, newest first."""
    return report_ops.daily_volume(daily_in_plan(spark, root), "USDC")


def daily_volume_weth(spark: SparkSession, root: str) -> DataFrame:
    """Daily WETH vault volume series, newest first."""
    return report_ops.daily_volume(daily_in_plan(spark, root), "WETH")


def top_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k (user, vault) rows with the largest deposits."""
    return report_ops.top_users(users_in_plan(spark, root), k)


def vault_utilization(spark: SparkSession, root: str, as_of: str = "2025-05-09", days: int = 30) -> DataFrame:
    """Recent activity per asset over the trailing window."""
    return report_ops.vault_utilization(daily_in_plan(spark, root), as_of, days)


def transaction_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Size distribution per asset and transaction type."""
    return report_ops.transaction_sizes(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def large_transactions(spark: SparkSession, root: str, as_of: str = "2025-05-09", days: int = 7) -> DataFrame:
    """Recent large flows with a USD estimate."""
    return report_ops.large_transactions(flows_in_plan(spark, root, flow_ops.MART_INPUT + ("tx_hash", "log_index")), as_of, days)


def cross_vault_users(spark: SparkSession, root: str) -> DataFrame:
    """Users active in both vaults."""
    return report_ops.cross_vault_users(users_in_plan(spark, root))


# ---------------------------------------------------------------- log selection and decoding


def _logs_and_subscriptions(spark: SparkSession, root: str):
    use_utc(spark)
    return read_table(spark, root, "chain_logs"), read_table(spark, root, "subscriptions")


def log_select(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed logs, once each, tagged with the event table they feed."""
    logs, subs = _logs_and_subscriptions(spark, root)
    return log_sources.log_select(logs, subs)


def selected_events(spark: SparkSession, root: str, shape_key: str) -> DataFrame:
    """Decoded rows of one event shape as a lazy plan (no row ids, nothing written)."""
    logs, subs = _logs_and_subscriptions(spark, root)
    selected = log_sources.log_select(logs, subs, tables_of_shape(shape_key))
    return ingest.decode_in_plan(selected, SHAPES_BY_KEY[shape_key])


def _decode_job(spark: SparkSession, root: str, shape_key: str, out_root: str | None = None) -> DataFrame:
    logs, subs = _logs_and_subscriptions(spark, root)
    out_root = out_root or new_work_dir(spark, f"decode_{shape_key}")
    selected = log_sources.log_select(logs, subs, tables_of_shape(shape_key))
    return ingest.write_shape(selected, SHAPES_BY_KEY[shape_key], out_root)


def log_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Decode all subscribed logs into 34 event tables plus quarantine; counts per table."""
    logs, subs = _logs_and_subscriptions(spark, root)
    out_root = out_root or new_work_dir(spark, "log_ingest")
    return ingest.log_ingest(spark, logs, subs, out_root)


def nonempty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replicated event tables that received selected logs, with their log counts."""
    logs, subs = _logs_and_subscriptions(spark, root)
    selected = log_sources.log_select(logs, subs, REPLICATED_TABLES)
    return selected.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def decode_core_supply(spark: SparkSession, root: str) -> DataFrame:
    """Decode core supply logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_supply")


def decode_core_withdraw(spark: SparkSession, root: str) -> DataFrame:
    """Decode core withdraw logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_withdraw")


def decode_core_borrow(spark: SparkSession, root: str) -> DataFrame:
    """Decode core borrow logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_borrow")


def decode_core_repay(spark: SparkSession, root: str) -> DataFrame:
    """Decode core repay logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_repay")


def decode_core_supply_collateral(spark: SparkSession, root: str) -> DataFrame:
    """Decode core supply collateral logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_supply_collateral")


def decode_core_withdraw_collateral(spark: SparkSession, root: str) -> DataFrame:
    """Decode core withdraw collateral logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_withdraw_collateral")


def decode_core_liquidate(spark: SparkSession, root: str) -> DataFrame:
    """Decode core liquidate logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_liquidate")


def decode_core_flash_loan(spark: SparkSession, root: str) -> DataFrame:
    """Decode core flash loan logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_flash_loan")


def decode_core_create_market(spark: SparkSession, root: str) -> DataFrame:
    """Decode core create market logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_create_market")


def decode_core_accrue_interest(spark: SparkSession, root: str) -> DataFrame:
    """Decode core accrue interest logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_accrue_interest")


def decode_core_set_fee(spark: SparkSession, root: str) -> DataFrame:
    """Decode core set fee logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "core_set_fee")


def decode_allocator_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator withdrawal logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_withdrawal")


def decode_allocator_reallocate_to(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator reallocate to logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_reallocate_to")


def decode_allocator_set_admin(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator set admin logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_set_admin")


def decode_allocator_set_fee(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator set fee logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_set_fee")


def decode_allocator_transfer_fee(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator transfer fee logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_transfer_fee")


def decode_allocator_set_flow_caps(spark: SparkSession, root: str) -> DataFrame:
    """Decode allocator set flow caps logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "allocator_set_flow_caps")


def decode_vault_deposit(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault deposit logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_deposit")


def decode_vault_withdraw(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault withdraw logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_withdraw")


def decode_vault_accrue_interest(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault accrue interest logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_accrue_interest")


def decode_vault_reallocate_supply(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault reallocate supply logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_reallocate_supply")


def decode_vault_reallocate_withdraw(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault reallocate withdraw logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_reallocate_withdraw")


def decode_vault_set_cap(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault set cap logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_set_cap")


def decode_vault_set_fee(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault set fee logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_set_fee")


def decode_vault_skim(spark: SparkSession, root: str) -> DataFrame:
    """Decode vault skim logs into their event tables and quarantine the rest."""
    return _decode_job(spark, root, "vault_skim")


def decode_factory_create_vault(spark: SparkSession, root: str) -> DataFrame:
    """Decode factory create vault logs into their event table and quarantine the rest."""
    return _decode_job(spark, root, "factory_create_vault")


# ---------------------------------------------------------------- lending and vault event analytics


def _decoded(spark: SparkSession, root: str, *shape_keys: str) -> list[DataFrame]:
    """Decoded rows of several shapes from one shared log selection."""
    logs, subs = _logs_and_subscriptions(spark, root)
    tables = [t for k in shape_keys for t in tables_of_shape(k)]
    selected = log_sources.log_select(logs, subs, tables)
    return [ingest.decode_in_plan(selected, SHAPES_BY_KEY[k]) for k in shape_keys]


def market_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily supply, withdraw, borrow and repay counts and volumes per market."""
    return lending_ops.market_daily_activity(
        *_decoded(spark, root, "core_supply", "core_withdraw", "core_borrow", "core_repay"))


def market_liquidations(spark: SparkSession, root: str) -> DataFrame:
    """Liquidation totals per market."""
    return lending_ops.market_liquidations(*_decoded(spark, root, "core_liquidate"))


def market_registry(spark: SparkSession, root: str) -> DataFrame:
    """Markets created in range, their parameters and the supply that followed."""
    return lending_ops.market_registry(*_decoded(spark, root, "core_create_market", "core_supply"))


def interest_accrual_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily accrued interest per market."""
    return lending_ops.interest_accrual_daily(*_decoded(spark, root, "core_accrue_interest"))


def borrower_positions(spark: SparkSession, root: str) -> DataFrame:
    """Net borrow shares per market and borrower."""
    return lending_ops.borrower_positions(
        *_decoded(spark, root, "core_borrow", "core_repay", "core_liquidate"))


def fee_history(spark: SparkSession, root: str) -> DataFrame:
    """Every fee change of the core, the allocator and both vaults, with the previous fee."""
    return vault_event_ops.fee_history(
        *_decoded(spark, root, "core_set_fee", "allocator_set_fee", "vault_set_fee"))


def vault_caps_current(spark: SparkSession, root: str) -> DataFrame:
    """Current supply cap per vault and market, exact beyond 38 digits."""
    logs, subs = _logs_and_subscriptions(spark, root)
    shape = SHAPES_BY_KEY["vault_set_cap"]
    selected = log_sources.log_select(logs, subs, tables_of_shape(shape.key))
    checked = check_and_decode(selected, shape).where(F.col("_reject").isNull())
    return vault_event_ops.vault_caps_current(checked)


def flow_caps_current(spark: SparkSession, root: str) -> DataFrame:
    """Current allocator flow caps per vault and market."""
    return vault_event_ops.flow_caps_current(*_decoded(spark, root, "allocator_set_flow_caps"))


def vault_allocation_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Net reallocated amount per vault and market."""
    return vault_event_ops.vault_allocation_by_market(
        *_decoded(spark, root, "vault_reallocate_supply", "vault_reallocate_withdraw"))


def vault_total_assets_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing total assets per vault from interest accruals."""
    return vault_event_ops.vault_total_assets_daily(*_decoded(spark, root, "vault_accrue_interest"))


def allocator_flow_cap_usage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each vault's allocator flow caps public reallocations used, per market and day."""
    return vault_event_ops.allocator_flow_cap_usage(
        *_decoded(spark, root, "allocator_set_flow_caps", "allocator_reallocate_to", "allocator_withdrawal"))


def vault_realized_yield(spark: SparkSession, root: str) -> DataFrame:
    """What each vault earned per day, net of deposits and withdrawals."""
    return vault_event_ops.vault_realized_yield(
        *_decoded(spark, root, "vault_accrue_interest", "vault_deposit", "vault_withdraw"))


def vault_fee_income(spark: SparkSession, root: str) -> DataFrame:
    """Daily fee income of each vault at the share price of that moment."""
    return vault_event_ops.vault_fee_income(
        *_decoded(spark, root, "vault_accrue_interest", "vault_deposit", "vault_withdraw"))


def liquidation_bad_debt_by_collateral(spark: SparkSession, root: str) -> DataFrame:
    """Bad debt and seized collateral of liquidations per collateral token."""
    return lending_ops.liquidation_bad_debt_by_collateral(*_decoded(spark, root, "core_liquidate", "core_create_market"))


def market_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Closing supplied, borrowed, available and collateral assets of every lending market."""
    return lending_ops.market_balance_sheet(*_decoded(
        spark, root, "core_supply", "core_withdraw", "core_borrow", "core_repay", "core_accrue_interest",
        "core_supply_collateral", "core_withdraw_collateral", "core_liquidate", "core_create_market"))


def market_borrow_rates(spark: SparkSession, root: str) -> DataFrame:
    """Yearly borrow rate of every lending market and day, weighted by how long each rate held."""
    return lending_ops.market_borrow_rates(*_decoded(spark, root, "core_accrue_interest"))


def account_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Who lends, borrows, posts collateral and holds vault shares, since when, and where each account began."""
    lent, taken, borrowed, repaid, posted, released, liquidated, *vaults = _decoded(
        spark, root, "core_supply", "core_withdraw", "core_borrow", "core_repay", "core_supply_collateral",
        "core_withdraw_collateral", "core_liquidate", "vault_deposit", "vault_withdraw")
    return holder_ops.account_footprint([lent, taken], [borrowed, repaid], [posted, released], liquidated, vaults)


def warehouse_from_logs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build event tables, flow fact and marts from the landed logs; returns the daily vault mart."""
    logs, subs = _logs_and_subscriptions(spark, root)
    return from_logs.warehouse_from_logs(spark, logs, subs, warehouse or new_work_dir(spark, "warehouse_from_logs"))


# ---------------------------------------------------------------- quality checks and audits


def staged_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four staged models as lazy plans, keyed by model name."""
    return {
        "stg_usdc_deposits": stg_usdc_deposits(spark, root),
        "stg_usdc_withdrawals": stg_usdc_withdrawals(spark, root),
        "stg_weth_deposits": stg_weth_deposits(spark, root),
        "stg_weth_withdrawals": stg_weth_withdrawals(spark, root),
    }


def staging_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and time span of the four staged models."""
    return quality_ops.staging_coverage(staged_models(spark, root))


def _all_models(spark: SparkSession, root: str, work: str) -> dict[str, DataFrame]:
    """Staged views plus the fact and marts, the fact written once and reused by the marts."""
    models = staged_models(spark, root)
    flows = store.store_flows(flows_in_plan(spark, root), f"{work}/{store.FLOWS}")
    models["vault_flows"] = flows
    models["daily_vault_summary"] = mart_ops.daily_vault_summary(flows)
    models["user_activity"] = mart_ops.user_activity(flows)
    return models


def quality_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Failures of the 71 declared column rules, stored as a table."""
    work = target or new_work_dir(spark, "quality_report")
    report = quality_ops.quality_report(_all_models(spark, root, work))
    report.coalesce(1).write.mode("overwrite").parquet(f"{work}/quality_report")
    return spark.read.parquet(f"{work}/quality_report").select(*quality_ops.REPORT_COLUMNS)


def _live_deposits(spark: SparkSession, root: str) -> DataFrame:
    tables = read_vault_tables(spark, root)
    both = tables["usdc_vault_deposit"].withColumn("_table", F.lit("usdc_vault_deposit")).unionByName(
        tables["weth_vault_deposit"].withColumn("_table", F.lit("weth_vault_deposit")))
    return live_rows(both, ("_table", "rindexer_id"))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily deposit counts per vault contract: replicated tables against the trusted export."""
    use_utc(spark)
    return quality_ops.reconcile_counts(_live_deposits(spark, root), read_table(spark, root, "trusted_deposits"))


def reconcile_sample(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Differences between the largest live deposits and the trusted export."""
    use_utc(spark)
    return quality_ops.reconcile_sample(_live_deposits(spark, root), read_table(spark, root, "trusted_deposits"), k)


def block_gaps(spark: SparkSession, root: str, min_gap: int = 3600) -> DataFrame:
    """Long stretches without events in each replicated vault table."""
    use_utc(spark)
    blocks = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "block_number")
        for name, df in read_vault_tables(spark, root).items()])
    return quality_ops.block_gaps(blocks, min_gap)


def source_freshness(spark: SparkSession, root: str, as_of: str = "2025-05-10 00:00:00",
                     limit_seconds: int = 86400) -> DataFrame:
    """Age of the newest synced row of each replicated table."""
    use_utc(spark)
    tables = dict(read_vault_tables(spark, root))
    tables["loose_market_supply"] = read_table(spark, root, "loose_market_supply")
    return quality_ops.source_freshness(tables, as_of, limit_seconds)


def column_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, longest value and narrowest type of each loosely typed supply column."""
    return retype_ops.column_type_profile(read_table(spark, root, "loose_market_supply"))


def event_table_retype(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed lending supply rows; malformed rows are written aside with their failed rules."""
    use_utc(spark)
    work = target or new_work_dir(spark, "event_table_retype")
    good, bad = retype_ops.retype_supply(read_table(spark, root, "loose_market_supply"))
    good.write.mode("overwrite").parquet(f"{work}/typed")
    bad.write.mode("overwrite").parquet(f"{work}/rejected")
    return spark.read.parquet(f"{work}/typed").select(*retype_ops.TYPED_SUPPLY_COLUMNS)


def log_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed log feed per landing day: repeats, reorged copies, foreign and off-range rows, lag."""
    logs, subs = _logs_and_subscriptions(spark, root)
    return audit_ops.log_landing_audit(logs, subs)


def change_feed_audit(spark: SparkSession, root: str) -> DataFrame:
    """Change feed per batch: record types, repeats, bad payloads, late records and replays."""
    return audit_ops.change_feed_audit(read_table(spark, root, "change_records"))


def cdc_replicate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current vault rows rebuilt from the change feed, one stored replica per destination."""
    work = target or new_work_dir(spark, "cdc_replicate")
    parsed = cdc_sources.parse_changes(read_table(spark, root, "change_records"))
    cdc_sources.unparsable(parsed).write.mode("overwrite").parquet(f"{work}/unparsable")
    (cdc_sources.latest_changes(parsed).write.mode("overwrite")
     .partitionBy("table_name").parquet(f"{work}/replicas"))
    return cdc_sources.live_replicas(read_stored(spark, f"{work}/replicas", cdc_sources.REPLICA_LAYOUT))


def vault_change_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every state of every vault row in the change feed, from when to when; one stored history per destination."""
    work = target or new_work_dir(spark, "vault_change_history")
    parsed = cdc_sources.parse_changes(read_table(spark, root, "change_records"))
    cdc_sources.unparsable(parsed).write.mode("overwrite").parquet(f"{work}/unparsable")
    (cdc_sources.change_history(parsed).write.mode("overwrite")
     .partitionBy("table_name").parquet(f"{work}/history"))
    return read_stored(spark, f"{work}/history", cdc_sources.HISTORY_LAYOUT).select(*cdc_sources.HISTORY_LAYOUT)


# ---------------------------------------------------------------- refreshes and the nightly build


def daily_summary_incremental(spark: SparkSession, root: str, cutoff: str = refresh.DEFAULT_CUTOFF,
                              target: str | None = None) -> DataFrame:
    """Daily mart after two loads, the second appending only dates after the first's latest."""
    use_utc(spark)
    work = target or new_work_dir(spark, "daily_summary_incremental")
    return refresh.two_load_refresh(spark, read_vault_tables(spark, root), f"{work}/daily_vault_summary",
                                    cutoff, upsert=False, staging=f"{work}/_staging")


def daily_summary_upsert(spark: SparkSession, root: str, cutoff: str = refresh.DEFAULT_CUTOFF,
                         target: str | None = None) -> DataFrame:
    """Daily mart after two loads, the second recomputing every touched day."""
    use_utc(spark)
    work = target or new_work_dir(spark, "daily_summary_upsert")
    return refresh.two_load_refresh(spark, read_vault_tables(spark, root), f"{work}/daily_vault_summary",
                                    cutoff, upsert=True, staging=f"{work}/_staging")


def refresh_all(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Nightly build of all models with row counts and rule failures per model."""
    use_utc(spark)
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    return nightly.refresh_all(spark, read_vault_tables(spark, root), staged_models(spark, root), warehouse)


def dashboard_refresh(spark: SparkSession, root: str, warehouse: str | None = None, as_of: str = "2025-05-09") -> DataFrame:
    """Publish all dashboard tables from the stored models of a warehouse, built first if it has none."""
    use_utc(spark)
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    if not store.is_built(spark, warehouse):
        refresh_all(spark, root, warehouse)
    return dashboard.publish(spark, warehouse, as_of)


# ---------------------------------------------------------------- user behaviour


def user_daily_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running net position of every user per vault over the days they acted."""
    return behaviour_ops.user_daily_positions(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly first-action cohorts and their activity in later weeks."""
    return behaviour_ops.user_cohort_retention(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def flow_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Deposit share of the top 1% and top 10 depositors per vault."""
    return behaviour_ops.flow_concentration(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of addresses that act for one another."""
    return behaviour_ops.wallet_clusters(spark, flows_in_plan(spark, root, flow_ops.MART_INPUT + ("owner", "receiver")))


def vault_outflow_stress(spark: SparkSession, root: str) -> DataFrame:
    """The worst net outflow of each vault within any hour, day and week."""
    return outflow_ops.vault_outflow_stress(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def daily_flow_restatements(spark: SparkSession, root: str, delay_hours: int = 24) -> DataFrame:
    """How far each day's net flow, as first published, was changed by late, corrected and deleted rows."""
    use_utc(spark)
    events = flow_ops.vault_events(read_vault_tables(spark, root), ("assets", "block_number", "_peerdb_synced_at"))
    return restatement_ops.daily_flow_restatements(events, delay_hours)


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users and depositors per day and asset."""
    return behaviour_ops.approx_daily_unique_users(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def approx_transaction_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate size percentiles per asset and type."""
    return behaviour_ops.approx_transaction_sizes(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def vault_share_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily implied share price per vault."""
    return behaviour_ops.vault_share_price(flows_in_plan(spark, root, flow_ops.MART_INPUT))


def depositor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every share owner's position at the latest share price, beside what the owner paid in and took out."""
    return holder_ops.depositor_returns(flows_in_plan(spark, root, ("owner", "assets", "shares", "block_number")))


def owner_reward_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each share owner's part of a vault's weekly rewards, by shares held and for how long."""
    return holder_ops.owner_reward_shares(flows_in_plan(spark, root, ("owner", "shares", "block_number")))


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    return streaming_common.read_parquet_stream(spark, table_path(root, name), SCHEMAS[name])


def log_ingest_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Decode subscribed logs from the landed-log stream; counts per table once caught up."""
    use_utc(spark)
    work = out_root or new_work_dir(spark, "log_ingest_stream")
    return stream_logs.log_ingest_stream(spark, _stream(spark, root, "chain_logs"),
                                         read_table(spark, root, "subscriptions"),
                                         f"{work}/tables", f"{work}/_checkpoint")


def stream_hourly_log_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct subscribed logs per event table and block hour from the landed-log stream."""
    use_utc(spark)
    work = out_root or new_work_dir(spark, "stream_hourly_log_counts")
    return stream_logs.stream_hourly_log_counts(spark, _stream(spark, root, "chain_logs"),
                                                read_table(spark, root, "subscriptions"),
                                                f"{work}/tables", f"{work}/_checkpoint")


def cdc_apply_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Replicas of the four vault tables kept current from the change-feed stream."""
    use_utc(spark)
    work = out_root or new_work_dir(spark, "cdc_apply_stream")
    return stream_cdc.cdc_apply_stream(spark, _stream(spark, root, "change_records"),
                                       f"{work}/tables", f"{work}/_checkpoint")


def _vault_streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: _stream(spark, root, n) for n in VAULT_TABLES}


def daily_summary_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Daily vault mart maintained from the four vault-table streams."""
    use_utc(spark)
    work = out_root or new_work_dir(spark, "daily_summary_stream")
    return stream_daily.daily_summary_stream(spark, _vault_streams(spark, root), f"{work}/tables",
                                             f"{work}/_checkpoint")


def stream_large_transactions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One alert per large vault flow, from the first version of each row as it is synced."""
    use_utc(spark)
    work = out_root or new_work_dir(spark, "stream_large_transactions")
    events = flow_ops.vault_events(_vault_streams(spark, root))
    return stream_alerts.stream_large_transactions(spark, events, f"{work}/tables", f"{work}/_checkpoint")


def market_utilization_daily(spark: SparkSession, root: str) -> DataFrame:
    """Running supplied and borrowed balances per lending market and their ratio, day by day."""
    return lending_ops.market_utilization_daily(market_daily_activity(spark, root))
