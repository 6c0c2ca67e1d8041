"""Exact selection, chain-order numbering and connected components against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vaultline.functions.numbering import number_in_chain_order
from vaultline.functions.selection import select_kth
from vaultline.functions.components import component_labels


def test_select_kth_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in ("hot", "small", "neg"):
        n = {"hot": 3000, "small": 7, "neg": 300}[g]
        for _ in range(n):
            if g == "neg":
                v = rng.choice([-1e9, -3.5, -0.0, 0.0, 1e-12, 2.0, 2.0, 2.0, rng.uniform(-100, 100)])
            else:
                v = rng.choice([rng.lognormvariate(5, 4), 10000.0, 10000.0, 0.5, 0.0])
            rows.append((g, float(v)))
    df = spark.createDataFrame(rows, "g string, v double")
    by_group: dict[str, list] = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    wanted = [(g, f"k{k}", k) for g, vs in by_group.items()
              for k in sorted({1, 2, len(vs) // 4 + 1, len(vs) // 2 + 1, len(vs)})]
    ranks = spark.createDataFrame(wanted, "g string, _tag string, _k long")
    got = {(r.g, r._tag): r.value for r in select_kth(df, ["g"], "v", ranks).collect()}
    for g, tag, k in wanted:
        assert got[(g, tag)] == sorted(by_group[g])[k - 1], (g, k)


def test_numbering_is_dense_and_in_chain_order(spark):
    rng = random.Random(3)
    rows = [(t, rng.randint(0, 5000), rng.randint(0, 3), i) for t in ("a", "b") for i in range(400)]
    df = spark.createDataFrame(rows, "t string, block_number long, tx_index int, log_index int")
    out = number_in_chain_order(df, ["t"], ["block_number", "tx_index", "log_index"], blocks_per_bucket=100)
    for t in ("a", "b"):
        got = sorted((r.rindexer_id, r.block_number, r.tx_index, r.log_index)
                     for r in out.where(F.col("t") == t).collect())
        expected = sorted((b, x, lg) for tt, b, x, lg in rows if tt == t)
        assert [g[0] for g in got] == list(range(1, len(expected) + 1))
        assert [g[1:] for g in got] == expected


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, 120)]          # one long chain
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [("n0399", n) for n in nodes[300:330]]                          # a hot hub
    edges = [(min(a, b), max(a, b)) for a, b in edges if a != b]
    links = spark.createDataFrame(sorted(set(edges)), "a string, b string")
    labels = {r.node: r.label for r in component_labels(links).collect()}
    expected = _union_find(edges)
    assert labels == {n: min(m for m in expected if expected[m] == expected[n]) for n in expected}


def test_a_long_chain_takes_few_rounds(spark):
    order = [*range(2, 301), 1]
    rounds = []
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    labels = component_labels(links, rounds=rounds).collect()
    assert len(labels) == 300 and {r.label for r in labels} == {1}
    assert len(rounds) <= 20
