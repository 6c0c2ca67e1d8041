"""Decoded event tables against a plain-Python decoder over the same selected logs."""

from __future__ import annotations

import pytest

from tests.brute_decode import decode
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from vaultline import jobs
from vaultline.operators import equivalent_sql as ref
from vaultline.operators.decode import event_columns, payload_columns
from vaultline.specs import CAP_ARRAY, SHAPES, tables_of_shape


def expected_rows(duck, shape):
    selected = duck.sql(ref.LOG_SELECT_SQL).fetchall()
    cols = [d[0] for d in duck.sql(ref.LOG_SELECT_SQL).description]
    rows = []
    tables = set(tables_of_shape(shape.key))
    for r in selected:
        log = dict(zip(cols, r))
        if log["table_name"] not in tables:
            continue
        decoded = decode(shape, list(log["topics"]), log["data"])
        if decoded is None:
            continue
        for payload in decoded:
            rows.append((log, payload))
    has_items = any(f.kind == CAP_ARRAY for f in shape.fields)
    item_pos = payload_columns(shape).index("item_index") if has_items else None

    def order(x):
        log, payload = x
        item = payload[item_pos] if has_items else 0
        return (log["table_name"], log["block_number"], log["tx_index"], log["log_index"],
                -1 if item is None else item, log["block_hash"])

    rows.sort(key=order)
    out, counters = [], {}
    for log, payload in rows:
        counters[log["table_name"]] = counters.get(log["table_name"], 0) + 1
        values = {"rindexer_id": counters[log["table_name"]], "contract_address": log["address"],
                  "table_name": log["table_name"], **dict(zip(payload_columns(shape), payload)),
                  **{c: log[c] for c in ("tx_hash", "block_number", "block_hash", "network", "tx_index", "log_index")}}
        out.append(tuple(values[c] for c in event_columns(shape)))
    return out


@pytest.mark.parametrize("shape", SHAPES, ids=[s.key for s in SHAPES])
def test_decode_matches_python_decoder(spark, duck, tables_dir, shape):
    df = getattr(jobs, f"decode_{shape.key}")(spark, tables_dir)
    assert list(df.columns) == event_columns(shape)
    assert_same_rows(df.collect(), expected_rows(duck, shape))


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb
    from pathlib import Path
    con = duckdb.connect()
    for f in Path(data_dir("odd")).glob("*.parquet"):
        con.sql(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    yield con
    con.close()


@pytest.mark.parametrize("key", ["core_liquidate", "core_create_market", "factory_create_vault",
                                 "allocator_set_flow_caps", "vault_set_cap", "vault_withdraw"])
def test_decode_odd_rows(spark, odd_duck, key):
    shape = next(s for s in SHAPES if s.key == key)
    df = getattr(jobs, f"decode_{key}")(spark, data_dir("odd"))
    assert_same_rows(df.collect(), expected_rows(odd_duck, shape))
