"""Approximate sketches within their bounds, the market registry, retyping and the column profile."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.brute_decode import decode
from tests.compare import assert_same_rows
from tests.test_event_analytics import LIMIT, ORDER
from vaultline import jobs
from vaultline.operators import equivalent_sql as sql
from vaultline.operators.decode import event_columns, payload_columns
from vaultline.plans.ingest import write_shape
from vaultline.sources.cdc import is_json_object
from vaultline.sources.logs import log_select
from vaultline.specs import SHAPES_BY_KEY
from vaultline.sources.tables import read_table


def test_approx_unique_users_within_five_percent(spark, tables_dir):
    approx = {(r.transaction_date, r.vault_asset): r for r in jobs.approx_daily_unique_users(spark, tables_dir).collect()}
    flows = jobs.flows_in_plan(spark, tables_dir)
    exact = flows.groupBy("transaction_date", "vault_asset").agg(
        F.count_distinct("actor_address").alias("u"),
        F.count_distinct(F.when(F.col("transaction_type") == "deposit", F.col("actor_address"))).alias("d"))
    for r in exact.collect():
        a = approx[(r.transaction_date, r.vault_asset)]
        assert abs(a.approx_unique_users - r.u) <= 0.05 * r.u
        assert abs(a.approx_unique_depositors - r.d) <= 0.05 * r.d


def test_approx_percentiles_rank_within_one_percent(spark, tables_dir):
    flows = jobs.flows_in_plan(spark, tables_dir)
    sizes = defaultdict(list)
    for r in flows.select("vault_asset", "transaction_type", "assets_normalized").collect():
        if r.assets_normalized is not None:
            sizes[(r.vault_asset, r.transaction_type)].append(r.assets_normalized)
    for r in jobs.approx_transaction_sizes(spark, tables_dir).collect():
        vals = sizes[(r.vault_asset, r.transaction_type)]
        n = len(vals)
        assert r.transaction_count == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (p - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - p - 0.01) * n


def test_market_registry(spark, tables_dir, duck):
    rel = duck.sql(sql.LOG_SELECT_SQL)
    cols = [d[0] for d in rel.description]
    logs = [dict(zip(cols, r)) for r in rel.fetchall()]

    def rows(key):
        shape = SHAPES_BY_KEY[key]
        return [{**log, **dict(zip(payload_columns(shape), p))} for log in logs if log["table_name"] == key
                for p in (decode(shape, list(log["topics"]), log["data"]) or [])]
    created, supply = defaultdict(list), rows("core_supply")
    for r in rows("core_create_market"):
        created[r["id"]].append(r)
    import datetime as dt
    expected = []
    for mid, rs in created.items():
        first = min(rs, key=lambda r: tuple(r[c] for c in ORDER))
        after = [s for s in supply if s["id"] == mid and s["block_number"] >= first["block_number"]]
        total = sum(s["assets"] for s in after if s["assets"] is not None)
        expected.append((mid, first["market_params_loan_token"], first["market_params_collateral_token"],
                         first["market_params_oracle"], first["market_params_irm"], first["market_params_lltv"],
                         first["block_number"],
                         dt.datetime.fromtimestamp(1734648023 + (first["block_number"] - 21439512) * 12,
                                                   dt.timezone.utc).replace(tzinfo=None),
                         len(after), total if total <= LIMIT else None))
    assert_same_rows(jobs.market_registry(spark, tables_dir).collect(), expected)


def test_retype_rejects_every_failing_row(spark, tables_dir):
    from vaultline.operators.retype import retype_supply
    loose = read_table(spark, tables_dir, "loose_market_supply")
    good, bad = retype_supply(loose)
    assert good.count() + bad.count() == loose.count()
    reasons = {r for row in bad.select("failed_rules").collect() for r in row.failed_rules}
    assert reasons and reasons <= {"contract_address", "caller", "on_behalf", "tx_hash", "block_hash", "id",
                                   "assets", "shares", "block_number", "tx_index", "log_index"}
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_column_profile_matches_python(spark, tables_dir):
    loose = read_table(spark, tables_dir, "loose_market_supply")
    rows = loose.collect()
    got = {r.column_name: r for r in jobs.column_type_profile(spark, tables_dir).collect()}
    assert len(got) == 16
    for field in loose.schema.fields:
        values = [r[field.name] for r in rows if r[field.name] is not None]
        p = got[field.name]
        assert (p.non_null_count, p.null_count) == (len(values), len(rows) - len(values))
        declared = field.dataType.simpleString().upper()
        if declared == "STRING":
            assert p.max_length == (max(len(v) for v in values) if values else None)
            ints = [int(v) for v in values if re.fullmatch(r"-?[0-9]+", v)]
            if not values:
                expected = "STRING"
            elif len(ints) < len(values):
                expected = "STRING"
            elif all(-2**31 <= v < 2**31 for v in ints):
                expected = "INT"
            elif all(-2**63 <= v < 2**63 for v in ints):
                expected = "BIGINT"
            elif all(abs(v) < 10**38 for v in ints):
                expected = "DECIMAL(38,0)"
            else:
                expected = "STRING"
            assert p.narrowest_type == expected, field.name
        elif declared.startswith("DECIMAL"):
            ints = [int(v) for v in values]
            assert p.max_length == (max(len(str(abs(v))) for v in ints) if ints else None)
            expected = ("INT" if all(-2**31 <= v < 2**31 for v in ints) else
                        "BIGINT" if all(-2**63 <= v < 2**63 for v in ints) else "DECIMAL(38,0)")
            assert p.narrowest_type == (expected if ints else declared), field.name
        elif declared == "BINARY":
            assert p.max_length == (max(len(v) for v in values) if values else None)
            assert p.narrowest_type == "BINARY"
        else:
            assert p.max_length is None and p.narrowest_type == declared


def test_retype_table_for_another_shape(spark):
    from vaultline.operators.retype import retype_table
    from vaultline.specs import SHAPES_BY_KEY
    # made-up loosely typed vault deposits: one clean row and one row per broken rule
    a, h = "0x" + "ab" * 20, "0x" + "cd" * 32
    base = dict(rindexer_id=1, contract_address=f"\t{a.upper()} ", sender=a, owner=a, assets="42", shares="7",
                tx_hash=h, block_number="100", block_hash=h, network="ethereum", tx_index="1", log_index="2",
                _peerdb_synced_at=None, _peerdb_is_deleted=False, _peerdb_version=1)
    broken = [dict(base, rindexer_id=2, assets="1e3"), dict(base, rindexer_id=3, shares="9" * 39),
              dict(base, rindexer_id=4, owner=h), dict(base, rindexer_id=5, tx_index=str(2**31)),
              dict(base, rindexer_id=6, assets=" 42")]
    schema = ("rindexer_id long, contract_address string, sender string, owner string, assets string, "
              "shares string, tx_hash string, block_number string, block_hash string, network string, "
              "tx_index string, log_index string, _peerdb_synced_at timestamp, _peerdb_is_deleted boolean, "
              "_peerdb_version long")
    loose = spark.createDataFrame([tuple(r.values()) for r in [base, *broken]], schema)
    good, bad = retype_table(loose, SHAPES_BY_KEY["vault_deposit"])
    rows = good.collect()
    assert [r.rindexer_id for r in rows] == [1] and rows[0].contract_address == a and str(rows[0].assets) == "42"
    assert {r.rindexer_id: r.failed_rules for r in bad.collect()} == {
        2: ["assets"], 3: ["shares"], 4: ["owner"], 5: ["tx_index"], 6: ["assets"]}


def test_payloads_must_be_one_strict_json_object(spark):
    # made up for the test: valid objects first, then damaged or other JSON
    good = ['{"rindexer_id": 1}', ' {"a": {"b": [1, null]}}\n', "{}"]
    bad = ['{"rindexer_id": 1} trailing', "{'rindexer_id': 1}", '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', '{"a": 1}}',
           '{"a": 1', "[1]", "7", "null", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, x string")
    got = [r.ok for r in rows.select("i", is_json_object("x").alias("ok")).orderBy("i").collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_event_without_logs_gives_an_empty_table(spark, tables_dir, tmp_path):
    selected = log_select(read_table(spark, tables_dir, "chain_logs"), read_table(spark, tables_dir, "subscriptions"))
    shape = SHAPES_BY_KEY["core_supply"]
    got = write_shape(selected.where("false"), shape, str(tmp_path))
    assert got.columns == event_columns(shape) and got.count() == 0
