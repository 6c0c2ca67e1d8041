"""Hard negatives against scoring all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, embedding array<double>, rank int"


def all_pairs(rows, every, positives=5, negatives=10):
    """Plain Python: (anchor, positive, rank, negative, scores)."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, u)), b, other) for b, (other, u) in whole.items() if b != a and len(u) == len(v))
        for p, b, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [(-n, c) for n, c, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out |= {(a, b, i + 1, c, -p, n) for i, (n, c) in enumerate(fit)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, label, v, 1) for i, label, v in rows], VECTORS)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "BUCKET_ROWS", 200)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(700, 8)) * rng.choice([0.3, 1, 4], size=(700, 1))
    x[300:400] = x[5] * rng.choice([1.0, 0.97], size=(100, 1))      # a crowd of copies, with ties
    rows = [(i, i % 3, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(7000, None, [1.0] * 8), (7010, 1, None), (7020, 1, [None] + [1.0] * 7), (7030, 1, [float("inf")] + [1.0] * 7),
           (7040, 1, [0.0] * 8), (7050, 1, []), (7060, 1, [1.0, 2.0]), (7061, 1, [2.0, 2.0]), (7062, 2, [1.0, 1.0]), (7070, 9, [9.0] * 8)]
    got = hn.hard_negatives(table(spark, [*rows, *odd, rows[0], rows[0]]), F.col("vec_id") % 10 == 0).collect()
    want = all_pairs([*rows, *odd], 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want and (7060, 7061, 1, 7062) in {r[:4] for r in want}


def test_ranges_drop_rows_but_no_answers():
    rng = np.random.default_rng(1)
    parts = rng.normal(size=(4000, 16))
    parts = np.floor(parts / np.linalg.norm(parts, axis=1, keepdims=True) * 256).astype(np.int64)
    bucket = hn.Bucket(np.arange(4000), np.zeros(4000, object), parts)
    anchor = parts[9]
    scores = parts @ anchor
    for share in (0.5, 0.8, 0.95):
        least = share * scores.max()
        found = np.arange(4000)[bucket.feasible(anchor, least)]
        assert set(np.flatnonzero(scores >= least)) <= set(found)
    assert len(found) < 400


def test_an_empty_table_has_no_negatives(spark):
    assert hn.hard_negatives(table(spark, [(1, 1, [1.0])]).limit(0), F.col("vec_id") % 10 == 0).count() == 0
