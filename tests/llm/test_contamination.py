"""Benchmark copies against a plain Smith-Waterman over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from vaultline.llm.contamination import RARE, _matches, find_contamination, item_seeds


def best_alignment(item: list[str], text: list[str]) -> int:
    """The score of the best local alignment: 1 for an equal word, -1 for another, a missing or an added one."""
    row, best = [0] * (len(text) + 1), 0
    for a in item:
        new = [0]
        for j, b in enumerate(text):
            new.append(max(0, row[j] + (1 if a == b else -1), row[j + 1] - 1, new[j] - 1))
        row, best = new, max(best, *new)
    return best


def edited(words: list[str], rng: random.Random) -> list[str]:
    """A copy with some words changed, left out or added, and sometimes a passage put into the middle."""
    out = []
    share = rng.choice([0, 0.05, 0.1, 0.2])
    for word in words:
        roll = rng.random()
        out += [] if roll < share / 3 else ["changed"] if roll < share * 2 / 3 else [word, "added"] if roll < share else [word]
    if rng.random() < 0.4:
        at = len(out) // 2
        out[at:at] = [f"between{i}" for i in range(rng.randint(1, len(words) // 2))]
    return out


def test_copies_equal_an_alignment_of_all_pairs(spark, prose):
    rng = random.Random(4)
    items = {i: prose(500 + i, rng.randint(12, 80)).split() for i in range(25)}
    docs = [(i, prose(600 + i, 30).split() + edited(items[i % 25], rng) + prose(700 + i, 30).split()) for i in range(75)]
    want = {(d, i): round(s / len(item), 9) for d, text in docs for i, item in items.items()
            if (s := best_alignment(item, text)) >= 0.5 * len(item)}
    found = find_contamination(spark.createDataFrame([(d, " ".join(t)) for d, t in docs], "doc_id long, text string"),
                               spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): round(r["score"], 9) for r in found.collect()}
    assert got == want and 40 < len(want) < 75


def test_a_long_insertion_does_not_hide_a_copy(spark, prose):
    items, docs = [], []
    for i in range(20):
        words = prose(800 + i, 100).split()
        items.append((i, " ".join(words)))
        for k in range(14, 100, 15):
            words[k] = f"changed{k}"
        words[50:50] = prose(900 + i, 35).split()
        docs.append((i, " ".join(words)))
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(20)}


def test_a_stock_phrase_is_no_seed(prose):
    phrase = "choose the best answer from these options below"
    items = [f"{prose(i, 30)} {phrase}" for i in range(300)]
    seeds = item_seeds(list(range(300)), items, 3)
    assert len(seeds.codes) == 300 * (38 - 2) - 300 * 6
    block = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [f"{prose(999, 50)} {phrase} {prose(998, 50)}", f"{phrase} {items[7]}"]})
    assert [(r["doc_id"], r["item_id"]) for r in _matches(block, seeds, 3, 0.5).to_pylist()] == [(2, 7)]
    # items that are little else keep all their n-grams, and equal texts are aligned once
    stock = item_seeds(list(range(3 * RARE)), [f"{phrase} {i % (2 * RARE)}" for i in range(3 * RARE)], 3)
    assert len(stock.words) == 2 * RARE and len(stock.codes) == 7 * 2 * RARE
    assert len(_matches(block, stock, 3, 0.5)) == 2 * 3 * RARE
