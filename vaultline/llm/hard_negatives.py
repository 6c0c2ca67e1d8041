"""Hard negatives for contrastive training, by exact inner-product search with coordinate pruning.

For an anchor, the nearest rows of its own label are positives. Its hard negatives for a
positive are the rows of other labels that score highest within a band below the
positive's score; rows above the band are likely mislabelled.

The search follows LEMP (Teflioudi, Gemulla, Mykytiuk 2015). Rows lie in buckets of
like length. To reach a score with an anchor, a row of a bucket must lie within some
angle of it, so each of its coordinates lies in a range around the anchor's own. The
anchor's largest coordinates are its focus: their ranges are cut from the bucket's
sorted coordinate lists, and only rows in all of them are scored.

Anchors are a stated set of queries. Each bucket of a bounded number of rows is held
by one task, and the anchors stream past it, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir

#: Rows in a bucket at most, about; larger ones are split by a hash of the row id.
BUCKET_ROWS = 1 << 15
#: Buckets hold lengths within a factor of 2 ** (1 / _STEPS).
_STEPS = 8
#: Coordinates of an anchor that must all be feasible.
FOCUS = 4
ROW = "vec_id long, label string, parts array<long>"
POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


class Bucket:
    """Vectors of like length with sorted lists of their coordinates, made when an anchor first asks for one."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, parts: np.ndarray):
        order = np.unique(ids, return_index=True)[1]
        self.ids, self.labels, exact = ids[order], labels[order], parts[order]
        self.parts = exact.astype(np.float64)
        self.lengths = np.sqrt((self.parts**2).sum(axis=1))
        # scores below 2**53 are exact in floating point, which is faster
        self.exact = exact if len(exact) and self.lengths.max() ** 2 >= 2**52 else None
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        if at not in self._lists:
            shares = self.parts[:, at] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(shares, kind="stable")
            self._lists[at] = shares[order], order
        return self._lists[at]

    def scores(self, anchor: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Exact inner products of some rows with an anchor."""
        length = np.sqrt((anchor.astype(np.float64)**2).sum())
        if self.exact is None and length * self.lengths.max(initial=0) < 2**52:
            return (self.parts[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return (self.parts if self.exact is None else self.exact)[rows].astype(np.int64) @ anchor

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """The rows that may score ``least`` or more by the ranges of the anchor's focus coordinates."""
        length, longest = np.sqrt((anchor.astype(np.float64)**2).sum()), self.lengths.max(initial=0)
        if least <= 0 or not length or not longest:
            return slice(None)
        cosine = least / (length * longest)
        if cosine > 1 + 1e-9:
            return np.zeros(0, np.int64)
        apart = np.arccos(min(cosine, 1.0))
        shares = anchor / length
        hits = np.zeros(len(self.ids), np.int8)
        focus = np.argsort(-np.abs(shares), kind="stable")[:FOCUS]
        for at in focus:
            angle = np.arccos(np.clip(shares[at], -1, 1))
            low, high = np.cos(min(np.pi, angle + apart)), np.cos(max(0.0, angle - apart))
            values, order = self._list(at)
            hits[order[np.searchsorted(values, low - 1e-9):np.searchsorted(values, high + 1e-9, side="right")]] += 1
        rows = np.flatnonzero(hits == len(focus))
        # copying most of a bucket would cost more than scoring all of it
        return rows if len(rows) < len(hits) // 2 else slice(None)


class Anchor(NamedTuple):
    """A query vector; ``positives`` are ids and scores once they are known."""

    id: int
    label: str
    parts: np.ndarray
    positives: list[dict]


def first_positives(bucket: Bucket, anchor: Anchor, most: int) -> list[tuple]:
    """The ``most`` best rows of a bucket that share the anchor's label."""
    mine = np.flatnonzero((bucket.labels == anchor.label) & (bucket.ids != anchor.id))
    if len(mine) > 4 * most:
        # any rows will do for a score that the best ones must reach
        some = bucket.scores(anchor.parts, mine[:: len(mine) // (4 * most)])
        found = bucket.feasible(anchor.parts, np.partition(some, len(some) - most)[len(some) - most])
        mine = mine if isinstance(found, slice) else np.intersect1d(mine, found, assume_unique=True)
    scores = bucket.scores(anchor.parts, mine)
    best = np.lexsort((bucket.ids[mine], -scores))[:most]
    return [(anchor.id, int(bucket.ids[mine[i]]), int(scores[i])) for i in best]


def first_negatives(bucket: Bucket, anchor: Anchor, most: int, band: tuple[int, int]) -> list[tuple]:
    """For each positive, the ``most`` best rows of a bucket with other labels and scores in its band."""
    wanted = [p for p in anchor.positives if p["score"] >= 0]
    if not wanted:
        return []
    found = bucket.feasible(anchor.parts, min(p["score"] for p in wanted) * band[0] / 100)
    rows = np.arange(len(bucket.ids))[found]
    scores = bucket.scores(anchor.parts, found)
    other = bucket.labels[rows] != anchor.label
    rows, scores = rows[other], scores[other]
    out = []
    for positive in wanted:
        low, high = -(-positive["score"] * band[0] // 100), positive["score"] * band[1] // 100
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > most:
            cut = np.partition(scores[inside], len(inside) - most)[len(inside) - most]
            inside = inside[scores[inside] >= cut]
        best = inside[np.lexsort((bucket.ids[rows[inside]], -scores[inside]))[:most]]
        out += [(anchor.id, positive["id"], int(bucket.ids[rows[i]]), positive["score"], int(scores[i])) for i in best]
    return out


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows that can take part, with each component times ``scale`` rounded down, and a bucket for their length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .withColumn("parts", F.transform("embedding", lambda x: F.floor(x * scale))))
    length = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.select("vec_id", "label", "parts", F.size("parts").alias("size"),
                       F.floor(F.log2(F.greatest(length, F.lit(1.0))) * (_STEPS / 2)).cast("int").alias("step"))


def in_buckets(rows: DataFrame) -> DataFrame:
    """Deal each step of lengths to as many buckets as its rows need; the counts are one small row a step."""
    parts = rows.groupBy("size", "step").agg(F.ceil(F.count(F.lit(1)) / BUCKET_ROWS).alias("_n"))
    return (rows.join(parts, ["size", "step"])
            .withColumn("bucket", F.xxhash64("size", "step", F.pmod(F.xxhash64("vec_id"), "_n"))).drop("_n", "step"))


def _search(buckets: DataFrame, anchors: DataFrame, find: Callable[[Bucket, Anchor], list[tuple]], result: str) -> DataFrame:
    """Stream all anchors past every bucket of vectors of their size and gather what ``find`` returns."""
    names = [c.split()[0] for c in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        bucket, at, last = None, None, None
        for batch in batches:
            keys = batch.column("bucket").to_numpy() * 2 + batch.column("asks").cast(pa.int64()).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                key = part.column("bucket")[0].as_py()
                if key != at:
                    held, bucket, at, last = [], None, key, None
                if not part.column("asks")[0].as_py():
                    held.append(part)
                    continue
                if bucket is None:
                    bucket, held = _as_bucket(held), []
                found = []
                for anchor in _anchors(part):
                    if anchor.id != last:   # repeated rows of an anchor follow each other
                        found += find(bucket, anchor)
                    last = anchor.id
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)
    known = buckets.select("bucket", "size").distinct()
    asking = anchors.join(known, "size").select("bucket", F.lit(True).alias("asks"), "vec_id", "label", "parts", "positives")
    rows = buckets.select("bucket", F.lit(False).alias("asks"), "vec_id", "label", "parts",
                          F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives"))
    return (rows.unionByName(asking).repartition("bucket").sortWithinPartitions("bucket", "asks", "vec_id")
            .mapInArrow(run, result))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, -1)


def _as_bucket(held: list[pa.RecordBatch]) -> Bucket:
    rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    return Bucket(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(zero_copy_only=False), _matrix(rows))


def _anchors(part: pa.RecordBatch) -> Iterator[Anchor]:
    for row in zip(part.column("vec_id").to_pylist(), part.column("label").to_pylist(), _matrix(part), part.column("positives").to_pylist()):
        yield Anchor(*row)


def _first(rows: DataFrame, group: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The best rows of each group, ranked; each bucket sends a few rows a group."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The first ``negatives`` hard negatives of each anchor and each of its first ``positives`` positives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. Scores are
    integer inner products of the components times ``scale``, rounded down; ties go to the smaller id.
    A negative scores from ``band[0]`` to ``band[1]`` percent of the positive.

    Rows with a null id, label or vector, or any null or non-finite component, take no part. Vectors
    are compared with those of their own size; rows that repeat an id count once; other columns are
    left out. Anchors without positives, and positives without negatives, have no rows. Scores
    must fit a long.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = in_buckets(whole_vectors(vectors, scale)).checkpoint()
    anchors = rows.where(is_anchor).drop("bucket")
    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    found = _search(rows, anchors.withColumn("positives", none), lambda b, a: first_positives(b, a, positives), POSITIVES)
    first = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    known = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = _search(rows, anchors.join(known, "vec_id"), lambda b, a: first_negatives(b, a, negatives, band), NEGATIVES)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
