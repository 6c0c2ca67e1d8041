"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``. Ordinary banding with L tables of k
hashes computes L*k minhashes a document. Here two small collections of m
sketches each (``rows`` minhashes a sketch) are combined pairwise into m*m table
keys, so that only 2*m*rows minhashes are computed: about the square root.

A table key can only be shared when both of its sketches are, so sketches that
one document alone has are dropped before the pairs are formed; nearly all
documents end there. Exact copies form one class before anything is compared.

Candidates are compared on their full shingle sets. Keys with few classes compare
each pair. In a larger key all classes are compared with a hub, the class that
shares most keys with others and so is likely the text that they were copied from,
and with the one that shares fewest.
That connects most copies of one text. All other links between the classes of
larger keys come from an exact join: two sets can only be similar enough if they
share one of their rarest shingles (prefix filtering, as in PPJoin, Xiao et al.
2008), so texts that have no more than a template in common do not meet. Classes
that links connect already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.components import component_labels
from vaultline.llm import words as w
from vaultline.session import ensure_checkpoint_dir, free_shuffle_files

#: Keys with at most so many classes compare all their pairs.
SMALL_KEY = 8
#: Words of 64 bits in the parity print of a shingle set.
PARITY_WORDS = 8


def _sketch(batch: pa.RecordBatch, size: int, sketches: int, rows: int) -> pa.RecordBatch:
    found = w.hash_words(batch.column("text"), fold=w.LOWER)
    sets = [np.unique(w.shingles(found.hashes[a:b], size)) for a, b in zip(found.offsets, found.offsets[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    full = np.flatnonzero(sizes)
    parts = np.zeros((2 * sketches, len(sets)), np.uint64)
    prints = np.zeros((2, len(sets)), np.uint64)
    if len(full):
        each = np.concatenate([sets[i] for i in full])
        at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        prints[0, full] = np.add.reduceat(w.mix(each), at)
        prints[1, full] = np.bitwise_xor.reduceat(each * np.uint64(0xA24BAED4963EE407), at)
        seeds = np.random.default_rng(20_240_229).integers(0, 1 << 63, (2 * sketches * rows, 2), np.uint64)
        for k, (flip, factor) in enumerate(seeds):
            least = np.minimum.reduceat((each ^ flip) * (factor | np.uint64(1)), at)
            parts[k // rows, full] = w.mix(parts[k // rows, full] + least + np.uint64(k))
    lists = lambda x: pa.ListArray.from_arrays(
        pa.array(np.arange(0, x.size + 1, sketches, np.int32)), pa.array(x.T.reshape(-1).view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints),
         lists(parts[:sketches]), lists(parts[sketches:])], ["id", "n_shingles", "p", "q", "left", "right"])


def sketch_documents(docs: DataFrame, shingle: int, sketches: int, rows: int) -> DataFrame:
    """Shingle count, a 128-bit print of the shingle set and both collections of sketches, for (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                yield _sketch(block, shingle, sketches, rows)
    return docs.mapInArrow(run, "id long, n_shingles long, p long, q long, left array<long>, right array<long>")


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of the print's bits, whether an odd number of shingles falls on it."""
    bits = (shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """The whole shingle set of each (node, text) and its parity print."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch, "text"):
                found = w.hash_words(block.column("text"), fold=w.LOWER)
                sets = [np.unique(w.shingles(found.hashes[a:b], shingle)) for a, b in zip(found.offsets, found.offsets[1:])]
                lists = ([s.view(np.int64) for s in sets], [_parities(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [block.column("node"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["node", "shingles", "parity"])
    return docs.mapInArrow(run, "node long, shingles array<long>, parity array<long>")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key another row has too, with the key's row count ``n_key``."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n_key")).where("n_key > 1")
    return rows.join(counts, key)


def table_keys(classes: DataFrame) -> DataFrame:
    """Table keys that at least two classes share: (key, n_key, node, n_shingles)."""
    def tagged(column: str, side: int) -> Column:
        return F.transform(column, lambda x, i: F.struct(
            F.lit(side).alias("side"), F.xxhash64(F.lit(side), i, x).alias("sketch")))
    sides = classes.select("node", "n_shingles", F.explode(F.concat(tagged("left", 0), tagged("right", 1))).alias("x"))
    sides = sides.select("node", "n_shingles", "x.*")
    kept = _shared(sides, "sketch").groupBy("node", "n_shingles").agg(
        F.collect_list(F.when(F.col("side") == 0, F.col("sketch"))).alias("left"),
        F.collect_list(F.when(F.col("side") == 1, F.col("sketch"))).alias("right"))
    pairs = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    return _shared(kept.select("node", "n_shingles", F.explode(pairs).alias("key")), "key")


def _few(keys: DataFrame) -> DataFrame:
    """All pairs of the keys with at most ``SMALL_KEY`` classes."""
    group = keys.where(F.col("n_key") <= SMALL_KEY).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("node", "n_shingles", "label"))).alias("g"))
    left = group.select("g", F.posexplode("g").alias("i", "x"))
    return left.select("x", F.explode(F.slice("g", F.col("i") + 2, SMALL_KEY)).alias("y"))


def _with_ends(keys: DataFrame) -> DataFrame:
    """Each class of a larger key beside the classes with the highest and lowest ``hub`` there."""
    keys = keys.where(F.col("n_key") > SMALL_KEY)
    ranked = F.struct("hub", "node", "n_shingles", "label")
    ends = keys.groupBy("key").agg(F.array(F.max(ranked), F.min(ranked)).alias("ends"))
    return keys.join(ends, "key").select(
        F.struct("node", "n_shingles", "label").alias("x"), F.explode("ends").alias("y")).select(
        "x", F.struct("y.node", "y.n_shingles", "y.label").alias("y"))


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each (node, label, shingles, parity), of which a similar set must share one.

    ``place`` counts the set's shingles that are rarer. ``indexed`` is true for those that suffice where the
    other set is at least as large. ``minor`` is false for the label that most sets with the shingle have.
    Shingles that sets of one label alone have are left out.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    ranked = shared.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    size = F.size("shingles")
    known = sets.select("node", "label", "parity", size.alias("size"),
                        (size - F.ceil(size * percent / 100) + 1).cast("int").alias("most"),
                        (size - F.ceil(size * (2 * percent) / (100 + percent)) + 1).cast("int").alias("fewer"))
    own = F.col("size") - F.size("ranked")
    rows = known.join(ranked, "node").select(
        "node", "label", "parity", "size", "fewer", own.alias("own"),
        F.posexplode(F.slice("ranked", F.lit(1), F.greatest(F.col("most") - own, F.lit(0)))).alias("i", "x"))
    place = F.col("own") + F.col("i")
    rows = rows.select("node", "label", "parity", "size", place.alias("place"), (place < F.col("fewer")).alias("indexed"),
                       F.col("x.shingle").alias("shingle"))
    labels = rows.groupBy("shingle", "label").agg(F.count("*").alias("n"))
    main = labels.groupBy("shingle").agg(F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    return rows.join(main.where("labels > 1"), "shingle").withColumn("minor", F.col("label") != F.col("main.label")).drop(
        "main", "labels")


def _apart(rare: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b of different labels that may be similar enough; no pair that is gets lost.

    Sets of a shingle's main label meet only the others, so a large connected group is not compared with itself.
    """
    fields = "node", "label", "parity", "size", "place"
    larger = rare.select("shingle", F.col("minor").alias("side"), F.struct(*fields).alias("x"))
    sides = F.when(F.col("minor"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    smaller = rare.where("indexed").select("shingle", F.explode(sides).alias("side"), F.struct(*fields).alias("y"))
    total = F.col("x.size") + F.col("y.size")
    common = F.ceil(total * percent / (100 + percent))
    # sets differ in at least as many shingles as their parity prints in bits
    differ = reduce(Column.__add__, [F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k]))
                                     for k in range(PARITY_WORDS)])
    fits = ((F.col("x.label") != F.col("y.label")) & (F.col("y.size") <= F.col("x.size"))
            & (F.col("x.size") - F.col("x.place") >= common) & (F.col("y.size") - F.col("y.place") >= common)
            & (differ <= total - 2 * common))
    return larger.join(smaller, ["shingle", "side"]).where(fits).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b that aren't connected yet and whose set sizes allow the similarity."""
    sizes = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
    return rows.where(sizes & (F.col("x.label") != F.col("y.label"))).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("s")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("t")), "b"))
    common = F.size(F.array_intersect("s", "t"))
    return (both.select("a", "b", common.alias("c"), (F.size("s") + F.size("t")).alias("n"))
            .where(F.col("c") * 100 >= (F.col("n") - F.col("c")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 75, sketches: int = 8, rows: int = 2) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document with that id. A text of fewer than ``shingle`` words is one shingle;
    null and blank texts have none and link with nothing. Rows that repeat an id
    count as one document; a row without an id has no component and is kept.
    With the default sketches, a pair just at the limit shares a key with a
    chance of 0.997, one of similarity 0.85 with 0.99999.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = sketch_documents(texts, shingle, sketches, rows).checkpoint()

    full = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    nodes = full.groupBy("p", "q").agg(F.min("id").alias("node"))
    classes = full.join(nodes, ["p", "q"])
    reps = classes.where(F.col("id") == F.col("node")).dropDuplicates(["node", "p", "q"])
    keys = table_keys(reps).withColumn("label", F.col("node")).checkpoint()

    free_shuffle_files(spark)
    members = keys.select("node").distinct()
    sets = shingle_sets(texts.join(members, texts.id == members.node, "left_semi").dropDuplicates(["id"])
                        .select(F.col("id").alias("node"), "text"), shingle).checkpoint()
    hubs = keys.groupBy("node").agg(F.sum("n_key").alias("hub"))
    near = _few(keys).unionByName(_with_ends(keys.join(hubs, "node")))
    links = _confirmed(_pairs(near, percent), sets, percent).checkpoint()
    free_shuffle_files(spark)
    labels = component_labels(links).checkpoint()
    free_shuffle_files(spark)

    crowded = keys.where(F.col("n_key") > SMALL_KEY).select("node").distinct().join(labels, "node", "left")
    rare = _rare_shingles(sets.join(crowded.withColumn("label", F.coalesce("label", "node")), "node"), percent).checkpoint()
    found = _confirmed(_apart(rare, percent), sets, percent).checkpoint()
    free_shuffle_files(spark)
    labels = component_labels(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(found))

    named = nodes.join(labels, "node", "left").select("p", "q", F.coalesce("label", "node").alias("component"))
    out = sketched.join(named, ["p", "q"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
