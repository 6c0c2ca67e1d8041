"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in random order, repeated up to
``repeats`` times. A document's virtual finish time is the number of its source's
words up to and including it, divided by the source's weight. Taking documents
in the order of these times serves all sources in proportion to their weights,
and a source that has run out leaves its share to the others. The order is cut
where the total budget is used up.

Running sums are taken within small buckets and shifted by the sums of earlier
buckets, so no source and no stretch of the order is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir

#: Weights of the sources by code point, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_ROWS = 2000


def _running(rows: DataFrame, group: list[str], bucket: Column, order: list[str], size: str, out: str,
             groups: DataFrame | None = None) -> DataFrame:
    """Add the sum of ``size`` over all rows of the group up to each row, by (bucket, order).

    ``groups`` has further columns of each group. They come along with the sums
    of the buckets, so that a group with a third of all rows is no join key.
    """
    rows = rows.withColumn("_b", bucket)
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, "_b").agg(F.sum(size).alias("_s")).withColumn(
        "_before", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    if groups is not None:
        sums = sums.join(groups, group)
    own = Window.partitionBy(*group, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_own", F.sum(size).over(own)).join(sums, [*group, "_b"])
            .withColumn(out, F.col("_before") + F.col("_own")).drop("_b", "_own", "_before"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Target words of each source, from one row a source: (source_key, source_size).

    The targets share ``share`` times all words by weight, none above ``repeats``
    times its source's size. Sources fill up in the order of size to weight, so
    one pass over this order finds how far the open ones get.
    """
    rank = F.row_number().over(Window.orderBy("source_key")) - 1
    most = F.col("source_size") * repeats
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                     (rank % len(weights) + 1).cast("int")).cast("double"))
    by = Window.orderBy(most / F.col("weight"), "source_key")
    all_rows = by.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, later = by.rowsBetween(Window.unboundedPreceding, -1), by.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)
    rows = rows.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < most)
    cut = F.min(F.when(F.col("_open"), F.struct(most / F.col("weight"), "source_key", "_level"))).over(all_rows)
    return rows.withColumn("_cut", cut["_level"]).select(
        "source_key", "source_size", "weight",
        F.coalesce(F.least(F.col("_cut") * F.col("weight"), most.cast("double")), most.cast("double")).alias("target"))


def schedule(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2, seed: int = 7) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``times`` and ``taken_copies``.

    ``times`` are the virtual finish times of the document's copies, and
    ``taken_copies`` says how many of them are in the mix. The order is drawn by
    a hash of ``seed``, id and size, so reruns agree. Documents without words
    take none of the budget and get no copies. Null sources form one source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.struct(F.col(source_col).isNull().alias("none"), F.coalesce(source_col, F.lit("")).alias("name"))
    rows = docs.select(F.col(id_col).alias("id"), key.alias("source_key"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")
                       ).withColumn("lot", F.xxhash64(F.lit(seed), "id", "size")).checkpoint()
    sources = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, repeats).checkpoint()
    n_rows = rows.count()
    buckets = n_rows // _BUCKET_ROWS + 1
    queued = _running(rows, ["source_key"], F.shiftrightunsigned("lot", 1) % buckets, ["lot", "id"], "size", "upto",
                      targets)
    queued = queued.withColumn("times", F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda k: (F.col("upto") + k * F.col("source_size")) / F.col("weight"))).checkpoint()

    copies = queued.where("size > 0").select("id", "lot", "size", F.explode("times").alias("time"))
    total = targets.agg(F.sum("source_size").alias("all"), F.max(F.col("source_size") / F.col("weight")).alias("last"))
    budget, last = total.select((F.col("all") * share).cast("double"), F.col("last") * repeats).first()
    # the times fill [0, last] nearly evenly, so equal ranges of time make a global sort
    stretch = F.floor(F.col("time") * (repeats * buckets / (last or 1.0)))
    placed = _running(copies, [], stretch, ["time", "lot", "id"], "size", "place")
    end = placed.where(F.col("place") <= F.lit(budget or 0.0)).agg(F.max(F.struct("time", "lot", "id")).alias("end"))
    taken = F.size(F.filter("times", lambda t: F.struct(t.alias("time"), "lot", "id") <= F.col("end")))
    return queued.crossJoin(F.broadcast(end)).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "times",
        F.when((F.col("size") > 0) & F.col("end").isNotNull(), taken).otherwise(0).alias("taken_copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    return schedule(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("size") * F.col("taken_copies")).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents in the mix with ``mix_repeats`` and ``mix_time``, range-sorted by the time of their first copy.

    Ids must be unique. A document that the mix takes twice stays one row with 2 repeats.
    """
    plan = schedule(docs, id_col, **options).where("taken_copies > 0").select(
        F.col(id_col), F.col("taken_copies").alias("mix_repeats"), F.col("times")[0].alias("mix_time"))
    return docs.join(plan, id_col).repartitionByRange("mix_time").sortWithinPartitions("mix_time")
