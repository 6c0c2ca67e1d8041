"""Stored models: dashboards, builds from logs, empty tables and several nights of refreshes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vaultline import jobs
from vaultline.operators import marts, quality
from vaultline.plans import dashboard, ingest, nightly, refresh
from vaultline.plans import warehouse as store
from vaultline.sources.tables import SCHEMAS, read_vault_tables, schema_of
from vaultline.specs import ALL_EVENT_TABLES, VAULT_TABLES, shape_of_table


def _scratch():
    return tempfile.mkdtemp(prefix="vaultline-test-", dir="/tmp")


@pytest.fixture(scope="module")
def empty_root(spark):
    """A folder whose tables have no rows."""
    root = _scratch()
    for name in SCHEMAS:
        spark.createDataFrame([], schema_of(name)).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_dashboards_equal_the_reports_from_raw_tables(spark, tables_dir):
    warehouse = _scratch()
    first = jobs.dashboard_refresh(spark, tables_dir, warehouse).collect()
    for name, column in dashboard.CONTROL.items():
        report = getattr(jobs, name)(spark, tables_dir)
        rows = report.collect()
        stored = spark.read.parquet(f"{warehouse}/dashboard/{name}")
        assert stored.columns == report.columns
        assert_same_rows(stored.collect(), rows)
        assert (name, len(rows), float(sum(r[column] or 0 for r in rows))) in [(r[0], r[1], pytest.approx(r[2])) for r in first]
    assert_same_rows(jobs.dashboard_refresh(spark, tables_dir, warehouse).collect(), first)


def test_recent_reports_read_only_their_months(spark, tables_dir):
    warehouse = _scratch()
    jobs.dashboard_refresh(spark, tables_dir, warehouse)
    reports = dashboard.stored_reports(spark, warehouse, "2025-05-09")
    for name, months in (("large_transactions", 1), ("vault_utilization", 2)):
        plan = reports[name]._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(month" in plan and ">= 20250" in plan, plan
        model = store.FLOWS if name == "large_transactions" else store.DAILY
        assert len({f.split("month=")[1][:6] for f in reports[name].inputFiles() if model in f}) >= months


def test_every_vault_job_runs_on_empty_tables(spark, empty_root):
    for name in ("vault_flows", "daily_vault_summary", "user_activity", "vault_growth", "daily_summary_incremental",
                 "daily_summary_upsert", "daily_summary_stream", "cdc_apply_stream", "stream_large_transactions",
                 "vault_outflow_stress", "daily_flow_restatements", "warehouse_from_logs", "decode_vault_deposit"):
        assert getattr(jobs, name)(spark, empty_root).collect() == [], name
    assert {r.failures for r in jobs.quality_report(spark, empty_root).collect()} == {0}
    assert [r.row_count for r in jobs.refresh_all(spark, empty_root).collect()] == [0] * 7
    assert {(r.row_count, r.control_total) for r in jobs.dashboard_refresh(spark, empty_root).collect()} == {(0, 0.0)}


def test_an_empty_mart_takes_every_date(spark, tables_dir):
    got = jobs.daily_summary_incremental(spark, tables_dir, cutoff="2020-01-01 00:00:00")
    assert_same_rows(got.collect(), jobs.daily_vault_summary(spark, tables_dir).collect())


def test_a_warehouse_from_logs(spark, tables_dir):
    warehouse = _scratch()
    daily = jobs.warehouse_from_logs(spark, tables_dir, warehouse).collect()
    for table in ALL_EVENT_TABLES:      # each table has the columns of its own event, also without logs
        assert set(spark.read.parquet(ingest.event_path(warehouse, table)).columns) == set(ingest.event_layout(shape_of_table(table)))
    counts = {r.table_name: r.rows_written for r in jobs.log_ingest(spark, tables_dir).collect()}
    assert sum(r.total_transactions for r in daily) == sum(counts[t] for t in VAULT_TABLES)
    events = [r for t in VAULT_TABLES for r in ingest.read_events(spark, warehouse, t).select("contract_address", "assets").collect()]
    per_vault = {a: sum(r.total_transactions for r in daily if r.vault_address == a) for a in {r.contract_address for r in events}}
    assert per_vault == {a: sum(r.contract_address == a for r in events) for a in per_vault}
    rules = spark.read.parquet(f"{warehouse}/quality_report")
    assert rules.count() == len(quality.MODEL_RULES)
    flows = store.read_flows(spark, f"{warehouse}/{store.FLOWS}")
    assert_same_rows(marts.daily_vault_summary(flows).collect(), daily)
    before = {t: ingest.read_events(spark, warehouse, t).collect() for t in VAULT_TABLES}
    assert_same_rows(jobs.warehouse_from_logs(spark, tables_dir, warehouse).collect(), daily)
    for t, rows in before.items():
        assert_same_rows(ingest.read_events(spark, warehouse, t).collect(), rows)


def test_an_absurd_amount_does_not_stop_the_marts(spark, tables_dir):
    tables = read_vault_tables(spark, tables_dir)
    huge = F.lit("9" * 38).cast("decimal(38,0)")
    raw = tables["usdc_vault_deposit"]
    tables["usdc_vault_deposit"] = raw.withColumn("assets", F.when(F.col("rindexer_id") <= 3, huge).otherwise(F.col("assets")))
    daily = refresh.daily_from_tables(tables).collect()
    assert any(r.total_deposits_assets is None and r.net_assets_flow is None and r.deposit_count > 0 for r in daily) or \
        max(r.total_deposits_assets for r in daily) >= 1e32
    assert len(daily) == len(refresh.daily_from_tables(read_vault_tables(spark, tables_dir)).collect())


def test_nightly_refreshes_equal_fresh_builds(spark, tables_dir):
    """Each night sees the rows synced until then: late, corrected and deleted ones among them."""
    from vaultline.operators import staging
    from vaultline.specs import VAULTS
    everything, warehouse = read_vault_tables(spark, tables_dir), _scratch()

    def staged(tables):
        return {f"stg_{v.key}_{kind}": stage(tables[t], v) for v in VAULTS for kind, stage, t in (
            ("deposits", staging.stage_deposits, v.deposit_table), ("withdrawals", staging.stage_withdrawals, v.withdraw_table))}
    for night in ("2025-02-01 00:00:00", "2025-02-02 00:00:00", "2025-04-15 12:00:00", "2030-01-01 00:00:00"):
        tables = refresh.synced_before(everything, night)
        report = {r.model_name: r.row_count for r in nightly.refresh_all(spark, tables, staged(tables), warehouse).collect()}
        fresh = refresh.daily_from_tables(tables).select(*marts.DAILY_COLUMNS).collect()
        assert_same_rows(refresh.read_daily(spark, f"{warehouse}/{store.DAILY}").collect(), fresh)
        assert report["daily_vault_summary"] == len(fresh) and report["vault_flows"] == sum(r.total_transactions for r in fresh)
