"""Staging, fact, marts and reports on a 12-row ledger with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.ledger import ADDR, ledger_tables
from vaultline.operators import flows as flow_ops
from vaultline.operators import marts


@pytest.fixture(scope="module")
def flows(spark):
    return flow_ops.vault_flows(ledger_tables(spark)).cache()


def test_fact_keeps_live_rows_and_repeats_ids(flows):
    rows = flows.collect()
    assert len(rows) == 11
    ids = sorted(r.event_id for r in rows)
    assert ids.count(1) == 4 and ids.count(2) == 4 and ids.count(3) == 2
    zero_sign = [r.net_assets_flow for r in rows]
    assert all(str(v) != "-0.0" for v in zero_sign)


def test_daily_summary(flows):
    daily = {(r.transaction_date.isoformat(), r.vault_asset): r
             for r in marts.daily_summary_with_raw(flows).collect()}
    expected = {
        ("2024-12-19", "USDC"): (3, 2, 10100.0, 100.0, 10000.0),
        ("2024-12-20", "USDC"): (1, 1, 10000.5, 0.0, 10000.5),
        ("2024-12-31", "USDC"): (1, 1, 2.5, 0.0, 2.5),
        ("2025-01-01", "USDC"): (1, 1, 0.0, 20000.0, -20000.0),
        ("2024-12-19", "WETH"): (1, 1, 0.1, 0.0, 0.1),
        ("2024-12-20", "WETH"): (1, 1, 0.2, 0.0, 0.2),
        ("2024-12-31", "WETH"): (1, 1, 0.0, 0.3, -0.3),
        ("2025-01-01", "WETH"): (2, 1, 3.4, 3.33, 0.07),
    }
    assert set(daily) == set(expected)
    for key, (events, users, dep, wd, net) in expected.items():
        r = daily[key]
        assert (r.total_transactions, r.unique_users) == (events, users), key
        assert r.total_deposits_assets == dep and r.total_withdrawals_assets == wd
        assert r.net_assets_flow == pytest.approx(net, abs=1e-12)
    assert daily[("2025-01-01", "USDC")].avg_deposit_size_assets is None


def test_user_classes(flows):
    users = {(r.user_address, r.vault_asset): r for r in marts.user_activity(flows).collect()}
    assert users[(ADDR["a"], "USDC")].user_type == "Balanced"
    assert users[(ADDR["a"], "WETH")].user_type == "Balanced"
    assert users[(ADDR["a"], "WETH")].activity_level == "Medium Activity"
    assert users[(ADDR["d"], "USDC")].user_type == "Net Withdrawer"
    for who in "bce":
        asset = "WETH" if who == "e" else "USDC"
        assert users[(ADDR[who], asset)].user_type == "Net Depositor"
        assert users[(ADDR[who], asset)].activity_level == "Low Activity"
