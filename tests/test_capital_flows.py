"""Outflow windows, allocator caps, realized yield and restated days against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.ledger import ledger_tables
from tests.test_event_analytics import ORDER, block_day, events, exact
from vaultline import jobs
from vaultline.functions.asof import with_last_setting
from vaultline.operators import equivalent_sql as sql
from vaultline.operators.flows import vault_events, vault_flows
from vaultline.operators.outflows import vault_outflow_stress
from vaultline.operators.restatements import daily_flow_restatements
from vaultline.specs import VAULTS

DECIMALS = {v.asset: v.decimals for v in VAULTS}


def place(r):
    return tuple(r[c] for c in ORDER)


def test_outflow_windows(spark, tables_dir, duck):
    rows = duck.sql(f"SELECT vault_asset, epoch(approximate_timestamp)::BIGINT, assets_raw::HUGEINT, flow_multiplier, actor_address "
                    f"FROM ({sql.VAULT_FLOWS_SQL}) WHERE assets_raw IS NOT NULL").fetchall()
    expected = []
    for asset in DECIMALS:
        mine = sorted((at, -int(raw) * sign, who or "") for a, at, raw, sign, who in rows if a == asset)
        for hours in (1, 24, 168):
            best, start, net = None, 0, 0
            for i, (at, out, _) in enumerate(mine):
                net += out
                while mine[start][0] <= at - hours * 3600:
                    net -= mine[start][1]
                    start += 1
                whole = i + 1 == len(mine) or mine[i + 1][0] != at
                if whole and (best is None or net > best[0]):
                    best = net, at, i + 1 - start, len({w for _, _, w in mine[start:i + 1]} - {""})
            end = dt.datetime.fromtimestamp(best[1], dt.timezone.utc).replace(tzinfo=None)
            expected.append((asset, hours, float(Decimal(best[0]).scaleb(-DECIMALS[asset])), end, *best[2:]))
    assert_same_rows(jobs.vault_outflow_stress(spark, tables_dir).collect(), expected)


def test_equal_windows_end_early_and_exclude_their_start(spark):
    flows = vault_flows(ledger_tables(spark))
    got = {(r.vault_asset, r.window_hours): r for r in vault_outflow_stress(flows, (1, 24)).collect()}
    # 20,000 USDC leave in one flow; within a day 2.5 came in one block before
    assert got["USDC", 1].worst_outflow == 19997.5 and got["USDC", 1].flows == 2
    assert got["WETH", 24].worst_outflow == 0.3 and got["WETH", 24].users == 1


FLOW_TYPES = "vault_asset string, actor_address string, assets_raw decimal(38,0), flow_multiplier int, approximate_timestamp timestamp"


def test_sums_past_the_limit_spoil_only_their_own_windows(spark):
    huge, at = Decimal(9 * 10**37), dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(hours=2)
    # made-up amounts: two of the huge ones pass 38 digits
    rows = [("USDC", "0xa", huge, 1, at), ("USDC", "0xa", huge, 1, at + dt.timedelta(seconds=12)),
            ("USDC", "0xb", Decimal(5), -1, later), ("USDC", None, Decimal(1), -1, later), ("USDC", "0xc", None, -1, later),
            ("USDC", "0xc", Decimal(100), -1, None), ("WETH", "0xa", huge, -1, at), ("WETH", "0xb", huge, -1, at)]
    got = vault_outflow_stress(spark.createDataFrame(rows, FLOW_TYPES)).collect()
    first, then = [t.replace(tzinfo=None) for t in (at, later)]
    assert_same_rows(got, [("USDC", 1, 6e-6, then, 2, 1), *[("USDC", h, -9e31, first, 1, 1) for h in (24, 168)],
                           *[("WETH", h, None, first, 2, 2) for h in (1, 24, 168)]])


def test_outflow_windows_are_differences_of_running_sums(spark):
    plan = vault_outflow_stress(spark.createDataFrame([], FLOW_TYPES))._jdf.queryExecution().analyzed().toString()
    # a frame that starts anywhere else is summed again from its start for every row
    assert set(re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", plan)) == {"unboundedpreceding$()"}


def test_flow_cap_usage(spark, tables_dir, events):
    caps = defaultdict(list)
    for r in events("allocator_set_flow_caps"):
        if r["market_id"] is not None:
            caps[r["vault"], r["market_id"]].append((*place(r), r["item_index"], r["max_in"], r["max_out"]))
    days = defaultdict(list)
    for shape, market, amount, side in (("allocator_reallocate_to", "supply_market_id", "supplied_assets", 0),
                                        ("allocator_withdrawal", "id", "withdrawn_assets", 1)):
        for r in events(shape):
            key = r["vault"], r[market]
            before = [c for c in caps[key] if c[:3] < place(r)]
            days[(*key, block_day(r["block_number"]))].append((side, r[amount], max(before)[4 + side] if before else None))
    expected = []
    for key, moves in days.items():
        sides = [[(a, c) for s, a, c in moves if s == side] for side in (0, 1)]
        used = [[a / c for a, c in side if a is not None and c] for side in sides]
        expected.append((*key, *map(len, sides), *[exact(a for a, _ in side) for side in sides],
                         *[sum(u) if u else None for u in used], sum(not c for _, _, c in moves)))
    assert any(r[7] is not None or r[8] is not None for r in expected)
    assert_same_rows(jobs.allocator_flow_cap_usage(spark, tables_dir).collect(), expected)


def test_last_setting_reaches_over_buckets(spark):
    rows = [("a", 1, 0, None), ("a", 1, 1, 10), ("a", 1, 2, None), ("a", 950, 0, None), ("a", 950, 1, 20), ("a", 951, 0, None), ("b", 990, 0, None)]
    df = spark.createDataFrame(rows, "k string, block_number long, log_index int, cap int")
    from pyspark.sql import functions as F
    got = with_last_setting(df, ["k"], ["block_number", "log_index"], F.col("cap"), "last", blocks_per_bucket=100).collect()
    assert {(r.k, r.block_number, r.log_index): r["last"] for r in got} == {
        ("a", 1, 0): None, ("a", 1, 1): None, ("a", 1, 2): 10, ("a", 950, 0): 10, ("a", 950, 1): 10, ("a", 951, 0): 20, ("b", 990, 0): None}


def test_realized_yield(spark, tables_dir, events):
    marks, flows = defaultdict(dict), defaultdict(list)
    for r in sorted(events("vault_accrue_interest"), key=place):
        if r["new_total_assets"] is not None:
            marks[r["contract_address"]][block_day(r["block_number"])] = (place(r), r["new_total_assets"])
    for side, shape in enumerate(("vault_deposit", "vault_withdraw")):
        for r in events(shape):
            flows[r["contract_address"]].append((place(r), side, r["assets"]))
    expected, gaps = [], 0
    for vault, days in marks.items():
        last = None
        for day, (at, closing) in sorted(days.items()):
            if last is None:
                expected.append((vault, day, closing, None, None, None, None, None))
            else:
                between = [[a for p, s, a in flows[vault] if s == side and last[0] < p <= at] for side in (0, 1)]
                inward, outward = map(exact, between)
                earned = closing - last[1] - inward + outward
                expected.append((vault, day, closing, last[1], inward, outward, earned, earned / last[1] if last[1] else None))
                gaps += (day - last[2]).days > 1
            last = at, closing, day
    assert gaps
    assert_same_rows(jobs.vault_realized_yield(spark, tables_dir).collect(), expected)


def restated(versions, delay):
    """(asset, type, id, version, deleted, block, assets, synced) to one row per day and asset."""
    rows = defaultdict(list)
    for asset, kind, rid, *version in versions:
        rows[asset, kind, rid].append(version)
    days = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (asset, kind, _), all_ in rows.items():
        sign = 1 if kind == "deposit" else -1
        for day in {block_day(v[2]) for v in all_}:
            until = dt.datetime.combine(day + dt.timedelta(1), dt.time()) + dt.timedelta(hours=delay)

            def state(seen):
                latest = max(seen, key=lambda v: v[0], default=None)
                return latest if latest and latest[1] is False and block_day(latest[2]) == day else None
            first, final = state([v for v in all_ if v[4] < until]), state(all_)
            if first or final:
                d = days[day, asset]
                d[0] += sign * int(first[3] or 0) if first else 0
                d[1] += sign * int(final[3] or 0) if final else 0
                d[2] += bool(final and not first)
                d[3] += bool(first and not final)
                d[4] += bool(first and final and first[3] != final[3])
    return [(day, asset, *[float(Decimal(x).scaleb(-DECIMALS[asset])) for x in (a, b, b - a)], *counts)
            for (day, asset), (a, b, *counts) in days.items()]


@pytest.mark.parametrize("delay", [24, 0])
def test_restated_days(spark, tables_dir, duck, delay):
    versions = []
    for v in VAULTS:
        for kind, table in (("deposit", v.deposit_table), ("withdrawal", v.withdraw_table)):
            versions += [(v.asset, kind, *r) for r in duck.sql(
                "SELECT rindexer_id, _peerdb_version, _peerdb_is_deleted, block_number, assets::HUGEINT, "
                f"timezone('UTC', _peerdb_synced_at) FROM {table}").fetchall()]
    got = jobs.daily_flow_restatements(spark, tables_dir, delay).collect()
    assert_same_rows(got, restated(versions, delay))
    assert any(r.added_rows for r in got) and any(r.changed_rows or r.removed_rows for r in got)


def test_a_correction_may_move_a_row_to_another_day(spark):
    from pyspark.sql import functions as F
    tables = ledger_tables(spark)
    raw = tables["usdc_vault_deposit"]
    moved = raw.where("rindexer_id = 2").withColumns({"_peerdb_version": F.lit(2).cast("long"), "block_number": F.lit(21439911).cast("long")})
    early = {t: df.withColumn("_peerdb_synced_at", F.lit("2024-12-20 12:00:00").cast("timestamp")) for t, df in tables.items()}
    early["usdc_vault_deposit"] = early["usdc_vault_deposit"].unionByName(moved)
    got = {(str(r.transaction_date), r.vault_asset): r for r in daily_flow_restatements(vault_events(early)).collect()}
    assert (got["2024-12-19", "USDC"].removed_rows, got["2024-12-19", "USDC"].restated_by) == (1, -10000.0)
    assert (got["2024-12-20", "USDC"].added_rows, got["2024-12-20", "USDC"].restated_by) == (1, 10000.0)


def test_fee_income(spark, tables_dir, events):
    flows = sorted((r["contract_address"], place(r), r["assets"] / r["shares"]) for shape in ("vault_deposit", "vault_withdraw")
                   for r in events(shape) if r["assets"] is not None and r["shares"])
    days = defaultdict(list)
    for r in events("vault_accrue_interest"):
        before = [f for f in flows if f[0] == r["contract_address"] and f[1] < place(r)]
        days[r["contract_address"], block_day(r["block_number"])].append((r["fee_shares"], before[-1][2] if before else None))
    expected = [(*key, exact(f for f, _ in fees), float(sum(f * p for f, p in fees if f is not None and p is not None)),
                 sum(bool(f) and p is None for f, p in fees)) for key, fees in days.items()]
    assert_same_rows(jobs.vault_fee_income(spark, tables_dir).collect(), expected)


def test_bad_debt_by_collateral(spark, tables_dir, events):
    from pyspark.sql import functions as F
    from vaultline.operators.lending import liquidation_bad_debt_by_collateral
    created, amounts = {}, ("seized_assets", "repaid_assets", "bad_debt_assets")
    for r in sorted(events("core_create_market"), key=place, reverse=True):
        created[r["id"]] = r["market_params_collateral_token"], r["market_params_loan_token"]
    rows = events("core_liquidate")

    def expected(known):
        groups = defaultdict(list)
        for r in rows:
            groups[known.get(r["id"], (None, None))].append(r)
        for key, rs in groups.items():
            sums = [exact(r[c] for r in rs) if key in known.values() else None for c in amounts]
            total = None if None in sums[1:] else sums[1] + sums[2]
            yield (*key, len({r["id"] for r in rs}), len(rs), sum((r["bad_debt_assets"] or 0) > 0 for r in rs), *sums,
                   sums[2] / total if total else None)
    assert_same_rows(jobs.liquidation_bad_debt_by_collateral(spark, tables_dir).collect(), list(expected(created)))
    liquidated, markets = jobs._decoded(spark, tables_dir, "core_liquidate", "core_create_market")
    # few markets are created and liquidated in range, so two liquidated ones take over the first creation's tokens
    ids = sorted({r["id"] for r in rows})[:2]
    tokens = created[min(events("core_create_market"), key=place)["id"]]
    moved = markets.withColumn("id", F.explode(F.array(*map(F.lit, ids))))
    got = liquidation_bad_debt_by_collateral(liquidated, moved).collect()
    assert len(got) == 2
    assert_same_rows(got, list(expected(dict.fromkeys(ids, tokens))))
