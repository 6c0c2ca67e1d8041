"""Balance sheets, borrow rates, row histories, returns, rewards and footprints against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.test_event_analytics import ORDER, block_day, events, exact
from vaultline import jobs
from vaultline.functions.amounts import sum_less
from vaultline.operators import equivalent_sql as sql
from vaultline.operators.flows import vault_flows
from vaultline.operators.lending import market_borrow_rates
from vaultline.sources.cdc import change_history, parse_changes

DAY, WEEK = 86_400, 7 * 86_400
EPOCH = dt.date(1970, 1, 1)


def block_second(block):
    return 1734648023 + (block - 21439512) * 12


def utc(second):
    return dt.datetime.fromtimestamp(second, dt.timezone.utc).replace(tzinfo=None)


def test_market_balance_sheet(spark, tables_dir, events):
    fields = {"core_supply": {"assets": "s"}, "core_withdraw": {"assets": "w"}, "core_borrow": {"assets": "b"},
              "core_repay": {"assets": "r"}, "core_accrue_interest": {"interest": "i"},
              "core_supply_collateral": {"assets": "cs"}, "core_withdraw_collateral": {"assets": "cw"},
              "core_liquidate": {"repaid_assets": "lr", "seized_assets": "ls", "bad_debt_assets": "d"}}
    parts, last = defaultdict(lambda: defaultdict(list)), {}
    for shape, names in fields.items():
        for r in events(shape):
            last[r["id"]] = max(last.get(r["id"], 0), r["block_number"])
            for field, part in names.items():
                parts[r["id"]][part].append(r[field])
    tokens = {}
    for r in sorted(events("core_create_market"), key=lambda r: [r[c] for c in ORDER]):
        tokens.setdefault(r["id"], (r["market_params_loan_token"], r["market_params_collateral_token"]))

    def balance(market, plus, minus):
        sums = [exact(parts[market][p]) for p in (*plus, *minus)]
        if None in sums:
            return None
        total = sum(sums[:len(plus)]) - sum(sums[len(plus):])
        return total if abs(total) < 10**38 else None
    expected = []
    for market, block in last.items():
        supplied, borrowed = balance(market, "si", "wd"), balance(market, "bi", ("r", "lr", "d"))
        free = None if supplied is None or borrowed is None else supplied - borrowed
        expected.append((market, *tokens.get(market, (None, None)), supplied, borrowed, free,
                         balance(market, ["cs"], ["cw", "ls"]), block))
    assert_same_rows(jobs.market_balance_sheet(spark, tables_dir).collect(), expected)


def test_a_balance_may_fit_when_its_parts_do_not(spark):
    most = 10**38 - 1
    rows = [(most, most, most, most), (-most, 5, 5, -most), (-most, most, most, -most), (most, 1, 0, None), (-5, -most, -5, -most),
            (1, None, 1, None)]
    df = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], "a string, b string, c string, t string")
    got = df.select(sum_less(*[df[c].cast("decimal(38,0)") for c in "abc"]).cast("string").alias("got"), "t").collect()
    assert [r.got for r in got] == [r.t for r in got]


def test_market_borrow_rates(spark, tables_dir, events):
    markets = defaultdict(list)
    for r in events("core_accrue_interest"):
        markets[r["id"]].append((*[r[c] for c in ORDER], r["prev_borrow_rate"]))
    held = defaultdict(lambda: [0, 0])
    for market, rows in markets.items():
        rows.sort(key=lambda r: r[:3])
        for before, (block, _, _, rate) in zip(rows, rows[1:]):
            at, end = block_second(before[0]), block_second(block)
            while at < end and rate is not None:
                cut = min(end, (at // DAY + 1) * DAY)
                day = held[market, EPOCH + dt.timedelta(at // DAY)]
                day[0], day[1] = day[0] + cut - at, day[1] + rate * (cut - at)
                at = cut
    expected = [(*key, s, total / s / 10**18 * 31_536_000) for key, (s, total) in held.items()]
    assert len(expected) > 100
    assert_same_rows(jobs.market_borrow_rates(spark, tables_dir).collect(), expected)


def test_another_accrual_at_the_same_rate_changes_nothing(spark):
    layout = "id string, block_number long, tx_index int, log_index int, prev_borrow_rate decimal(38,0)"
    rate = Decimal(10**9)
    rows = [("m", 21_500_000, 0, 0, Decimal(7)), ("m", 21_520_000, 0, 0, rate), ("m", 21_520_000, 0, 1, Decimal(5)), ("m", 21_520_010, 0, 0, None)]
    more = [*rows, ("m", 21_510_000, 3, 0, rate)]
    plain, split = (sorted(market_borrow_rates(spark.createDataFrame(r, layout)).collect()) for r in (rows, more))
    assert sum(r.covered_seconds for r in plain) == 240_000 and max(r.covered_seconds for r in plain) == DAY
    assert_same_rows(plain, split)
    assert all(abs(r.yearly_borrow_rate - 0.031536) < 1e-12 for r in plain)


def test_vault_change_history(spark, tables_dir, duck):
    got = jobs.vault_change_history(spark, tables_dir)
    rows = duck.sql("SELECT _peerdb_destination_table_name, _peerdb_data, _peerdb_match_data, _peerdb_timestamp, "
                    "_peerdb_record_type, _peerdb_uid FROM change_records").fetchall()
    states = defaultdict(dict)
    for table, data, match, at, kind, uid in rows:
        try:
            row = json.loads(data)
        except ValueError:
            continue
        number = row.get("rindexer_id", json.loads(match or "{}").get("rindexer_id"))
        states[table, number][at] = max(states[table, number].get(at, (-1,)), (kind, uid, data))
    expected = []
    for key, by_time in states.items():
        times = sorted(by_time)
        for at, until in zip(times, [*times[1:], None]):
            if by_time[at][0] != 2:
                row = json.loads(by_time[at][2])
                expected.append((*key, at, until, *[row.get(c) for c in ("contract_address", "sender", "owner", "receiver")],
                                 *[None if row[c] is None else int(row[c]) for c in ("assets", "shares")],
                                 *[row[c] for c in ("tx_hash", "block_number", "block_hash", "network", "tx_index", "log_index")]))
    found = got.collect()
    assert_same_rows(found, expected)
    current = {(r.table_name, r.rindexer_id) for r in jobs.cdc_replicate(spark, tables_dir).collect()}
    assert current == {(r.table_name, r.rindexer_id) for r in found if r.valid_to is None}


def test_repeated_records_and_ties_in_a_history(spark):
    def record(uid, at, kind, assets):
        return uid, at, "usdc_vault_deposit", json.dumps({"rindexer_id": 1, "assets": assets}), kind, "", 1, ""
    rows = [record("a", 10, 0, "1"), record("b", 20, 1, "2"), record("c", 20, 1, "3"), record("d", 30, 1, "4"), record("e", 30, 2, "4"),
            record("f", 10**15, 1, "5"), ("g", 40, "usdc_vault_deposit", '{"rindexer_id": 1, "ass', 1, "", 1, "")]
    layout = ("_peerdb_uid string, _peerdb_timestamp long, _peerdb_destination_table_name string, _peerdb_data string, "
              "_peerdb_record_type int, _peerdb_match_data string, _peerdb_batch_id long, _peerdb_unchanged_toast_columns string")
    for feed in (rows, rows[::-1] + rows):
        got = change_history(parse_changes(spark.createDataFrame(feed, layout))).collect()
        assert sorted((r.valid_from, r.valid_to or 0, int(r.assets)) for r in got) == [(10, 20, 1), (20, 30, 3), (10**15, 0, 5)]


@pytest.fixture(scope="module")
def flow_rows(duck):
    return duck.sql(f"SELECT vault_asset, beneficiary_address, epoch(approximate_timestamp)::BIGINT, flow_multiplier, "
                    f"assets_raw::HUGEINT, shares_raw::HUGEINT, transaction_date FROM ({sql.VAULT_FLOWS_SQL})").fetchall()


def test_depositor_returns(spark, tables_dir, flow_rows):
    digits = {"USDC": 6, "WETH": 18}
    owners, days = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0])
    for asset, owner, _, sign, assets, shares, day in flow_rows:
        if assets is not None and (shares or 0) > 0:
            days[asset, day][0] += assets
            days[asset, day][1] += shares
        if owner is not None:
            own = owners[asset, owner]
            own[sign < 0] += assets or 0
            own[2] += sign * (shares or 0)
    price = {asset: a / 10**digits[asset] / (s / 10**18) for (asset, _), (a, s) in sorted(days.items())}
    expected = []
    for (asset, owner), (paid, taken, net) in owners.items():
        paid, taken, value = paid / 10**digits[asset], taken / 10**digits[asset], net / 10**18 * price[asset]
        expected.append((asset, owner, paid, taken, net, value, (taken + value) / paid if paid and net >= 0 else None))
    assert any(r[6] is None for r in expected) and any(r[6] for r in expected)
    assert_same_rows(jobs.depositor_returns(spark, tables_dir).collect(), expected)


def test_owner_reward_shares(spark, tables_dir, flow_rows):
    moves, weeks = defaultdict(list), defaultdict(set)
    monday = lambda second: (second - 4 * DAY) // WEEK
    for asset, owner, at, sign, _, shares, _ in flow_rows:
        if owner is not None and shares is not None:
            moves[asset, owner].append((at, sign * shares))
            weeks[asset].add(monday(at))
    held = defaultdict(int)
    for (asset, owner), rows in moves.items():
        rows.sort()
        balance, end = 0, (max(weeks[asset]) + 1) * WEEK + 4 * DAY
        for (at, change), until in zip(rows, [*[r[0] for r in rows[1:]], end]):
            balance += change
            while at < until and balance > 0:
                cut = min(until, (monday(at) + 1) * WEEK + 4 * DAY)
                held[asset, monday(at), owner] += balance * (cut - at)
                at = cut
    totals = Counter()
    for (asset, week, _), amount in held.items():
        totals[asset, week] += amount
    expected = [(asset, EPOCH + dt.timedelta(4 + 7 * week), owner, amount / WEEK / 10**18, amount / totals[asset, week])
                for (asset, week, owner), amount in held.items()]
    assert_same_rows(jobs.owner_reward_shares(spark, tables_dir).collect(), expected)


SHARE_FLOWS = ("vault_asset string, beneficiary_address string, shares_raw decimal(38,0), flow_multiplier int, "
               "approximate_timestamp timestamp")


def test_account_footprint(spark, tables_dir, events):
    groups = [("on_behalf", ["core_supply", "core_withdraw"]), ("on_behalf", ["core_borrow", "core_repay"]),
              ("on_behalf", ["core_supply_collateral", "core_withdraw_collateral"]), ("borrower", ["core_liquidate"]),
              ("owner", ["vault_deposit", "vault_withdraw"])]
    accounts = defaultdict(lambda: ([0] * 5, set(), set(), []))
    for k, (who, shapes) in enumerate(groups):
        for r in (r for shape in shapes for r in events(shape)):
            counts, markets, vaults, seen = accounts[r[who]]
            counts[k] += 1
            (vaults if k == 4 else markets).add(r["contract_address"] if k == 4 else r["id"])
            seen.append((*[r[c] for c in ORDER], r["table_name"]))
    expected = [(who, *counts, len(markets), len(vaults), utc(block_second(min(seen)[0])), utc(block_second(max(seen)[0])), min(seen)[3])
                for who, (counts, markets, vaults, seen) in accounts.items()]
    assert_same_rows(jobs.account_footprint(spark, tables_dir).collect(), expected)
