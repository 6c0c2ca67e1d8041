"""Find benchmark items that leaked into training documents, edited copies included.

The seeds of an item are its rare word n-grams, those that few items share, so that
a stock phrase doesn't bring a document together with every item that holds it. An
item made of common n-grams for the most part keeps them all: which of its n-grams
an edited copy keeps depends on the edits alone. Where a document holds seeds of an
item no further apart than a copy may be stretched, that passage is aligned with the
item by Smith-Waterman, word by word, so substituted, missing and added words lower
the score instead of hiding the copy.

The benchmark is a stated set of queries. It is held in memory by every task, in
blocks of a bounded size, so the documents are scanned in place, not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm import words as w

#: ASCII punctuation separates words here, so that changed punctuation does not matter.
_BARE = np.where(w.TOKEN_CLASSES == 1, 1, 0).astype(np.uint8)
#: Bytes of benchmark text in a block.
BLOCK_BYTES = 32 << 20
#: An n-gram that at most so many items hold is rare.
RARE = 8
_CELLS = 1 << 20
PAIRS = "doc_id long, item_id long, score double, last_word long"


class Seeds(NamedTuple):
    """Sorted n-gram codes with their item and place, and the items' words; items of one text share an entry."""

    codes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    ids: list[list[int]]
    words: list[np.ndarray]


def _hashed(texts: pa.Array) -> w.Words:
    return w.hash_words(pc.utf8_lower(texts.cast(pa.large_string())), classes=_BARE)


def item_seeds(ids: list[int], texts: list[str], size: int) -> Seeds:
    """The rare n-grams of the items, or all of an item's where most are common; fewer than ``size`` words have none."""
    same: dict[str, list[int]] = {}
    for item_id, text in zip(ids, texts):
        same.setdefault(text, []).append(item_id)
    found = _hashed(pa.array(list(same), pa.large_string()))
    words = [found.hashes[a:b] for a, b in zip(found.offsets, found.offsets[1:])]
    grams = [w.shingles(x, size) if len(x) >= size else np.zeros(0, np.uint64) for x in words]
    codes = np.concatenate([np.zeros(0, np.uint64), *grams])
    item = np.repeat(np.arange(len(words)), [len(g) for g in grams])
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.lexsort((item, codes))
    codes, item, place = codes[order], item[order], place[order]
    if len(codes):
        kind = np.cumsum(np.r_[False, codes[1:] != codes[:-1]])
        once = np.r_[True, (codes[1:] != codes[:-1]) | (item[1:] != item[:-1])]
        rare = np.bincount(kind[once])[kind] <= RARE
        common = 2 * np.bincount(item[rare], minlength=len(words)) < np.bincount(item, minlength=len(words))
        kept = rare | common[item]
        codes, item, place = codes[kept], item[kept], place[kept]
    return Seeds(codes, item, place, list(same.values()), words)


def _hits(found: w.Words, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word place and code of each n-gram in several texts that is among ``codes``."""
    doc = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    if len(doc) < size or not len(codes):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    grams = w.shingles(found.hashes, size)
    at = np.searchsorted(codes, grams)
    hit = np.flatnonzero((codes[np.minimum(at, len(codes) - 1)] == grams) & (doc[:len(grams)] == doc[size - 1:]))
    return doc[hit], hit - found.offsets[doc[hit]], grams[hit]


def seeds_kept(lengths: np.ndarray, size: int, least: float) -> np.ndarray:
    """How many seeds each item keeps at least in a copy that scores ``least``, wherever words were changed or left out."""
    edits = np.floor(lengths * (1 - least) / 2).astype(np.int64)
    return lengths - edits - (size - 1) * (edits + 1)


def slack(lengths: np.ndarray, least: float) -> np.ndarray:
    """How many words a copy that scores ``least`` may have gained: each costs one of the item's words."""
    return np.maximum(1, np.ceil(lengths * (1 - least))).astype(np.int64)


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of rows of words and where in the passage the best alignment ends.

    An equal word counts 1, another or a missing one -1. Rows are padded with 0 in items and 1 in passages.
    """
    step = np.arange(passages.shape[1] + 1, dtype=np.int32)
    h = np.zeros((len(items), len(step)), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        new = np.maximum(h - 1, 0)
        np.maximum(new[:, 1:], h[:, :-1] + np.where(passages == items[:, i, None], 1, -1), out=new[:, 1:])
        h = np.maximum.accumulate(new + step, axis=1) - step
        top = h.argmax(axis=1)
        value = h[np.arange(len(h)), top]
        end = np.where(value > best, top - 1, end)
        best = np.maximum(best, value)
    return best, end


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _passages(found: w.Words, seeds: Seeds, size: int, least: float) -> tuple[np.ndarray, ...]:
    """Document, item and first and last diagonal of each run of seed hits that may belong to one copy."""
    doc, at, grams = _hits(found, seeds.codes, size)
    low, high = np.searchsorted(seeds.codes, grams), np.searchsorted(seeds.codes, grams, side="right")
    n = high - low
    seed = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    doc, diagonal, item = np.repeat(doc, n), np.repeat(at, n) - seeds.place[seed], seeds.item[seed]
    order = np.lexsort((diagonal, item, doc))
    doc, diagonal, item = doc[order], diagonal[order], item[order]
    if not len(doc):
        return doc, item, diagonal, diagonal
    lengths = np.array([len(x) for x in seeds.words], np.int64)
    new = np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(diagonal) > slack(lengths, least)[item[1:]])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)] - 1
    # one hit alone is chance, unless the item is so short that a copy may keep no more
    kept = seeds_kept(lengths, size, least)
    enough = last - first + 1 >= np.minimum(2, kept[item[first]])
    return doc[first][enough], item[first][enough], diagonal[first][enough], diagonal[last][enough]


def _matches(block: pa.RecordBatch, seeds: Seeds, size: int, least: float) -> pa.RecordBatch:
    found = _hashed(block.column("text"))
    doc, item, low, high = _passages(found, seeds, size, least)
    lengths = np.array([len(x) for x in seeds.words], np.int64)
    room = slack(lengths, least)[item]
    start = np.maximum(low - room, 0)
    stop = np.minimum(high + lengths[item] + room, np.diff(found.offsets)[doc])
    rows: dict[tuple[int, int], tuple[float, int]] = {}
    at = 0
    order = np.argsort(stop - start, kind="stable")
    while at < len(order):
        to = min(len(order), at + max(1, _CELLS // int((stop - start)[order[min(len(order), at + 4096) - 1]] + 1)))
        part = order[at:to]
        score, end = align(_padded([seeds.words[i] for i in item[part]], 0),
                           _padded([found.hashes[found.offsets[d]:][a:b] for d, a, b in zip(doc[part], start[part], stop[part])], 1))
        for d, i, s, e in zip(doc[part], item[part], score / lengths[item[part]], end + start[part]):
            if s >= least:
                rows[d, i] = max(rows.get((d, i), (0.0, 0)), (float(s), int(e)))
        at = to
    out = [(d, item_id, *rows[d, i]) for d, i in sorted(rows) for item_id in seeds.ids[i]]
    places, ids, scores, ends = zip(*out) if out else ((),) * 4
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id").take(pa.array(places, pa.int64())), pa.array(ids, pa.int64()),
         pa.array(scores, pa.float64()), pa.array(ends, pa.int64())],
        ["doc_id", "item_id", "score", "last_word"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 3, least: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that it holds a copy of: doc_id, item_id, score, last_word.

    ``score`` is 1 for an exact copy and at least ``least``; ``last_word`` is the place of the copy's last word.
    A copy must keep a run of ``size`` words. Null texts and items of fewer than ``size`` words match nothing.
    Repeated documents each get their own rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    parts = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        seeds = item_seeds([r["item_id"] for r in block], [r["text"] for r in block], size)
        if len(seeds.codes):
            parts.append(_scan(docs, seeds, size, least))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], PAIRS)


def _scan(docs: DataFrame, seeds: Seeds, size: int, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                yield _matches(block, seeds, size, least)
    return docs.mapInArrow(run, PAIRS)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns."""
    leaked = find_contamination(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
