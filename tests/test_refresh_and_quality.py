"""Refresh laws and planted faults for the column rules."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.ledger import ledger_tables
from vaultline.operators import flows as flow_ops
from vaultline.operators import marts, quality, staging
from vaultline.plans import refresh
from vaultline.sources.tables import read_vault_tables
from vaultline.specs import USDC


def _scratch():
    return tempfile.mkdtemp(prefix="vaultline-test-", dir="/tmp")


@pytest.mark.parametrize("cutoff", ["2020-01-01 00:00:00", "2025-03-01 00:00:00", "2025-05-01 12:00:00"])
def test_upsert_equals_full_build(spark, tables_dir, cutoff):
    tables = read_vault_tables(spark, tables_dir)
    work = _scratch()
    got = refresh.two_load_refresh(spark, tables, f"{work}/daily", cutoff, upsert=True, staging=f"{work}/s1")
    full = refresh.daily_from_tables(tables)
    assert_same_rows(got.collect(), full.collect())
    # running the second load again changes nothing
    refresh.upsert_touched_days(spark, tables, f"{work}/daily", cutoff, f"{work}/s2")
    assert_same_rows(refresh.read_daily(spark, f"{work}/daily").collect(), full.collect())


def test_upsert_removes_emptied_groups_and_months(spark):
    tables = ledger_tables(spark)
    work = _scratch()
    refresh.write_daily(refresh.daily_from_tables(tables), f"{work}/daily")
    # a later version deletes the only 2025-01 USDC deposit-free day's row: D's withdrawal
    later = dt.datetime(2025, 2, 1)
    wd = tables["usdc_vault_withdraw"]
    delete = wd.where(F.col("rindexer_id") == 2).withColumns({
        "_peerdb_version": F.lit(2).cast("long"), "_peerdb_is_deleted": F.lit(True),
        "_peerdb_synced_at": F.lit(later).cast("timestamp")})
    changed = dict(tables, usdc_vault_withdraw=wd.unionByName(delete))
    refresh.upsert_touched_days(spark, changed, f"{work}/daily", "2025-02-01 00:00:00", f"{work}/s")
    got = refresh.read_daily(spark, f"{work}/daily")
    assert_same_rows(got.collect(), refresh.daily_from_tables(changed).collect())
    assert got.where((F.col("transaction_date") == "2025-01-01") & (F.col("vault_asset") == "USDC")).count() == 0


def test_high_water_append_drops_late_rows(spark, tables_dir):
    tables = read_vault_tables(spark, tables_dir)
    work = _scratch()
    got = refresh.two_load_refresh(spark, tables, f"{work}/daily", "2025-03-01 00:00:00", upsert=False,
                                   staging=f"{work}/s")
    load1 = refresh.daily_from_tables(refresh.synced_before(tables, "2025-03-01 00:00:00"))
    high = load1.agg(F.max("transaction_date")).collect()[0][0]
    old = got.where(F.col("transaction_date") <= F.lit(high))
    assert_same_rows(old.collect(), load1.collect())


def test_rules_find_planted_faults(spark):
    tables = ledger_tables(spark)
    raw = tables["usdc_vault_deposit"]
    fault = (raw.where(F.col("rindexer_id") == 1)
             .withColumns({"sender": F.lit(None).cast("string"), "tx_hash": F.lit("0x" + "f" * 64),
                           "block_number": F.lit(21439520).cast("long")}))
    stg = staging.stage_deposits(raw.unionByName(fault.withColumn("rindexer_id", F.lit(1).cast("long"))
                                                 .withColumn("_peerdb_version", F.lit(0).cast("long")))
                                 .unionByName(fault.withColumn("rindexer_id", F.lit(9).cast("long"))), USDC)
    flows = flow_ops.vault_flows(tables).unionByName(
        flow_ops.vault_flows(tables).limit(1).withColumn("vault_asset", F.lit("DAI")))
    models = {"stg_usdc_deposits": stg, "vault_flows": flows,
              "daily_vault_summary": marts.daily_vault_summary(flows),
              "user_activity": marts.user_activity(flows)}
    report = {(r.model_name, r.column_name, r.rule): r.failures
              for r in quality.quality_report(models).collect()}
    assert report[("stg_usdc_deposits", "depositor_address", "not_null")] == 1
    assert report[("stg_usdc_deposits", "deposit_id", "unique")] == 0
    assert report[("vault_flows", "vault_asset", "accepted_values")] == 1
    assert report[("vault_flows", "tx_hash,log_index", "unique")] == 1
    assert report[("daily_vault_summary", "vault_asset", "accepted_values")] == 1
    assert report[("user_activity", "vault_asset", "accepted_values")] == 1
    assert sum(1 for k in report if k[0] == "stg_usdc_deposits") == 14


def test_coverage_keeps_empty_models(spark):
    tables = ledger_tables(spark)
    empty = tables["weth_vault_withdraw"].limit(0)
    models = {"stg_usdc_deposits": staging.stage_deposits(tables["usdc_vault_deposit"], USDC),
              "stg_usdc_withdrawals": staging.stage_withdrawals(tables["usdc_vault_withdraw"], USDC),
              "stg_weth_deposits": staging.stage_deposits(tables["weth_vault_deposit"], USDC),
              "stg_weth_withdrawals": staging.stage_withdrawals(empty, USDC)}
    rows = quality.staging_coverage(models).collect()
    assert [r.model_name for r in rows] == ["USDC Deposits", "USDC Withdrawals", "WETH Deposits", "WETH Withdrawals"]
    assert rows[3].record_count == 0 and rows[3].earliest_timestamp is None
