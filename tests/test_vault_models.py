"""The vault models and dashboard reports against independent SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vaultline import jobs
from vaultline.operators import equivalent_sql as ref

CASES = [
    ("stg_usdc_deposits", ref.STG_USDC_DEPOSITS_SQL, False),
    ("stg_usdc_withdrawals", ref.STG_USDC_WITHDRAWALS_SQL, False),
    ("stg_weth_deposits", ref.STG_WETH_DEPOSITS_SQL, False),
    ("stg_weth_withdrawals", ref.STG_WETH_WITHDRAWALS_SQL, False),
    ("vault_flows", ref.VAULT_FLOWS_SQL, False),
    ("daily_vault_summary", ref.DAILY_VAULT_SUMMARY_SQL, False),
    ("user_activity", ref.USER_ACTIVITY_SQL, False),
    ("vault_growth", ref.VAULT_GROWTH_SQL, True),
    ("vault_growth_rate", ref.VAULT_GROWTH_RATE_SQL, False),
    ("daily_volume_usdc", ref.DAILY_VOLUME_USDC_SQL, True),
    ("daily_volume_weth", ref.DAILY_VOLUME_WETH_SQL, True),
    ("top_users", ref.TOP_USERS_SQL, True),
    ("vault_utilization", ref.VAULT_UTILIZATION_SQL, False),
    ("transaction_sizes", ref.TRANSACTION_SIZES_SQL, True),
    ("large_transactions", ref.LARGE_TRANSACTIONS_SQL, False),
    ("cross_vault_users", ref.CROSS_VAULT_USERS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, name, sql, ordered):
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck.sql(sql)
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(df.collect(), expected.fetchall(), ordered=ordered)
