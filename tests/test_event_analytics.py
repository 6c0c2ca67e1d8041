"""Lending and vault event analytics against plain-Python aggregation of independently decoded logs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tests.brute_decode import decode
from tests.compare import assert_same_rows
from vaultline import jobs
from vaultline.operators import equivalent_sql as sql
from vaultline.operators.decode import payload_columns
from vaultline.specs import SHAPES_BY_KEY, tables_of_shape

LIMIT = 10**38 - 1
ORDER = ("block_number", "tx_index", "log_index")


def block_day(b):
    return dt.datetime.fromtimestamp(1734648023 + (b - 21439512) * 12, dt.timezone.utc).date()


def exact(values):
    vals = [v for v in values if v is not None]
    total = sum(vals)
    return total if total <= LIMIT else None


@pytest.fixture(scope="module")
def events(duck):
    rel = duck.sql(sql.LOG_SELECT_SQL)
    cols = [d[0] for d in rel.description]
    logs = [dict(zip(cols, r)) for r in rel.fetchall()]

    def rows(shape_key):
        shape = SHAPES_BY_KEY[shape_key]
        out = []
        for log in logs:
            if log["table_name"] not in tables_of_shape(shape_key):
                continue
            for payload in decode(shape, list(log["topics"]), log["data"]) or []:
                out.append({**log, **dict(zip(payload_columns(shape), payload)), "contract_address": log["address"]})
        return out
    return rows


def test_market_daily_activity(spark, tables_dir, events):
    kinds = {"supply": "core_supply", "withdraw": "core_withdraw", "borrow": "core_borrow", "repay": "core_repay"}
    groups = defaultdict(lambda: {k: [] for k in kinds})
    for k, shape in kinds.items():
        for r in events(shape):
            groups[(r["id"], block_day(r["block_number"]))][k].append(r["assets"])
    expected = []
    for (mid, day), g in groups.items():
        sums = {k: exact(v) for k, v in g.items()}
        net = lambda a, b: None if a is None or b is None else a - b
        expected.append((mid, day, *[len(g[k]) for k in kinds], *sums.values(),
                         net(sums["supply"], sums["withdraw"]), net(sums["borrow"], sums["repay"])))
    assert_same_rows(jobs.market_daily_activity(spark, tables_dir).collect(), expected)


def test_borrower_positions(spark, tables_dir, events):
    g = defaultdict(lambda: {"b": [], "r": [], "l": [], "lb": []})
    for r in events("core_borrow"):
        g[(r["id"], r["on_behalf"])]["b"].append(r["shares"])
    for r in events("core_repay"):
        g[(r["id"], r["on_behalf"])]["r"].append(r["shares"])
    for r in events("core_liquidate"):
        g[(r["id"], r["borrower"])]["l"].append(r["repaid_shares"])
        g[(r["id"], r["borrower"])]["lb"].append(r["bad_debt_shares"])
    expected = []
    for (mid, who), x in g.items():
        b, rp, l1, l2 = exact(x["b"]), exact(x["r"]), exact(x["l"]), exact(x["lb"])
        liq = None if l1 is None or l2 is None or l1 + l2 > LIMIT else l1 + l2
        net = None if None in (b, rp, liq) else b - rp - liq
        expected.append((mid, who, len(x["b"]), len(x["r"]), len(x["l"]), b, rp, liq, net))
    assert_same_rows(jobs.borrower_positions(spark, tables_dir).collect(), expected)


def test_liquidations_and_interest(spark, tables_dir, events):
    g = defaultdict(list)
    for r in events("core_liquidate"):
        g[r["id"]].append(r)
    amounts = ("repaid_assets", "repaid_shares", "seized_assets", "bad_debt_assets", "bad_debt_shares")
    expected = [(mid, len(rs), len({r["caller"] for r in rs}), len({r["borrower"] for r in rs}),
                 *[exact(r[a] for r in rs) for a in amounts],
                 sum(1 for r in rs if (r["bad_debt_assets"] or 0) > 0),
                 min(r["block_number"] for r in rs), max(r["block_number"] for r in rs)) for mid, rs in g.items()]
    assert_same_rows(jobs.market_liquidations(spark, tables_dir).collect(), expected)
    d = defaultdict(list)
    for r in events("core_accrue_interest"):
        d[(r["id"], block_day(r["block_number"]))].append(r)
    expected = [(mid, day, len(rs), exact(r["interest"] for r in rs), exact(r["fee_shares"] for r in rs),
                 max((r["prev_borrow_rate"] for r in rs if r["prev_borrow_rate"] is not None), default=None))
                for (mid, day), rs in d.items()]
    assert_same_rows(jobs.interest_accrual_daily(spark, tables_dir).collect(), expected)


def test_vault_caps_keep_values_beyond_38_digits(spark, tables_dir, events):
    g = defaultdict(list)
    for r in events("vault_set_cap"):
        g[(r["contract_address"], r["id"])].append(r)
    expected = []
    for (addr, mid), rs in g.items():
        last = max(rs, key=lambda r: tuple(r[c] for c in ORDER))
        word = last["data"][2:].lower()[:64]
        value = int(word, 16)
        expected.append((addr, mid, str(value), last["block_number"], len(rs), value > LIMIT))
    assert_same_rows(jobs.vault_caps_current(spark, tables_dir).collect(), expected)


def test_flow_caps_and_allocations(spark, tables_dir, events):
    g = defaultdict(list)
    for r in events("allocator_set_flow_caps"):
        if r["market_id"] is not None:
            g[(r["vault"], r["market_id"])].append(r)
    expected = []
    for (vault, mid), rs in g.items():
        last = max(rs, key=lambda r: (*[r[c] for c in ORDER], r["item_index"]))
        expected.append((vault, mid, last["max_in"], last["max_out"], last["block_number"], len(rs)))
    assert_same_rows(jobs.flow_caps_current(spark, tables_dir).collect(), expected)
    a = defaultdict(lambda: {"s": [], "w": [], "b": []})
    for r in events("vault_reallocate_supply"):
        a[(r["contract_address"], r["id"])]["s"].append(r["supplied_assets"])
        a[(r["contract_address"], r["id"])]["b"].append(r["block_number"])
    for r in events("vault_reallocate_withdraw"):
        a[(r["contract_address"], r["id"])]["w"].append(r["withdrawn_assets"])
        a[(r["contract_address"], r["id"])]["b"].append(r["block_number"])
    expected = []
    for (addr, mid), x in a.items():
        s, w = exact(x["s"]), exact(x["w"])
        expected.append((addr, mid, len(x["s"]), len(x["w"]), s, w,
                         None if s is None or w is None else s - w, max(x["b"])))
    assert_same_rows(jobs.vault_allocation_by_market(spark, tables_dir).collect(), expected)


def test_fee_history_and_total_assets(spark, tables_dir, events):
    rows = ([("core_set_fee", r["contract_address"], r["id"], r["new_fee"], r) for r in events("core_set_fee")]
            + [("allocator_set_fee", r["contract_address"], r["vault"], r["fee"], r) for r in events("allocator_set_fee")]
            + [(r["table_name"], r["contract_address"], None, r["new_fee"], r) for r in events("vault_set_fee")])
    expected = []
    for src, addr, subj, fee, r in rows:
        earlier = [x for x in rows if x[:3] == (src, addr, subj)
                   and tuple(x[4][c] for c in ORDER) < tuple(r[c] for c in ORDER)]
        prev = max(earlier, key=lambda x: tuple(x[4][c] for c in ORDER))[3] if earlier else None
        expected.append((src, addr, subj, fee, prev, r["block_number"], r["log_index"]))
    assert_same_rows(jobs.fee_history(spark, tables_dir).collect(), expected)
    d = defaultdict(list)
    for r in events("vault_accrue_interest"):
        d[(r["contract_address"], block_day(r["block_number"]))].append(r)
    expected = []
    for (addr, day), rs in d.items():
        last = max(rs, key=lambda r: tuple(r[c] for c in ORDER))
        expected.append((addr, day, len(rs), last["new_total_assets"],
                         max((r["new_total_assets"] for r in rs if r["new_total_assets"] is not None), default=None),
                         exact(r["fee_shares"] for r in rs)))
    assert_same_rows(jobs.vault_total_assets_daily(spark, tables_dir).collect(), expected)


def test_market_utilization_daily(spark, tables_dir, events):
    kinds = {"supply": "core_supply", "withdraw": "core_withdraw", "borrow": "core_borrow", "repay": "core_repay"}
    days = defaultdict(lambda: {k: [] for k in kinds})
    for k, shape in kinds.items():
        for r in events(shape):
            days[(r["id"], block_day(r["block_number"]))][k].append(r["assets"])
    expected = []
    for mid in {m for m, _ in days}:
        supplied = borrowed = 0
        for day in sorted(d for m, d in days if m == mid):
            g = {k: exact(v) for k, v in days[(mid, day)].items()}
            ns = None if g["supply"] is None or g["withdraw"] is None else g["supply"] - g["withdraw"]
            nb = None if g["borrow"] is None or g["repay"] is None else g["borrow"] - g["repay"]
            supplied = None if supplied is None or ns is None or abs(supplied + ns) > LIMIT else supplied + ns
            borrowed = None if borrowed is None or nb is None or abs(borrowed + nb) > LIMIT else borrowed + nb
            util = borrowed / supplied if supplied and supplied > 0 and borrowed is not None else None
            expected.append((mid, day, ns, nb, supplied, borrowed, util))
    assert_same_rows(jobs.market_utilization_daily(spark, tables_dir).collect(), expected)
