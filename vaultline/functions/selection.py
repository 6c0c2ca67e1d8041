"""Exact order statistics without sorting a whole group in one task.

``select_kth`` finds the k-th smallest value of each group. Values are first
counted per coarse, order-preserving bucket (a sixteenth of an octave), the
bucket that holds each requested rank is located from cumulative bucket counts
(a small table), and only the distinct values of that one bucket are sorted.
A group that holds a third of all rows therefore never lands whole in a single
task: the big pass is a map-side-combined count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEPS_PER_OCTAVE = 16
_MAX_MAGNITUDE = 4000
_POSITIVE_BASE = 5000


def order_bucket(v: Column) -> Column:
    """Integer bucket that never decreases as the value grows."""
    d = v.cast("double")
    mag = F.least(F.greatest(F.floor(F.log2(F.abs(d)) * _STEPS_PER_OCTAVE),
                             F.lit(-_MAX_MAGNITUDE)), F.lit(_MAX_MAGNITUDE)).cast("int")
    return (F.when(d > 0, F.lit(_POSITIVE_BASE) + mag)
            .when(d < 0, -(F.lit(_POSITIVE_BASE) + mag))
            .otherwise(F.lit(0)))


def select_kth(values: DataFrame, group_cols: Sequence[str], value_col: str,
               ranks: DataFrame) -> DataFrame:
    """The value of 1-based ascending rank ``_k`` for each row of ``ranks``.

    ``ranks`` holds ``group_cols``, a label ``_tag`` and ``_k``. The result has
    ``group_cols``, ``_tag`` and ``value``. Null values are ignored.
    """
    keys = list(group_cols)
    vals = (values.select(*keys, F.col(value_col).alias("_v"))
            .where(F.col("_v").isNotNull())
            .withColumn("_b", order_bucket(F.col("_v"))))
    counts = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_hi", F.sum("_c").over(running))
           .withColumn("_lo", F.col("_hi") - F.col("_c")))
    targets = (ranks.join(cum, keys)
               .where((F.col("_k") > F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
               .select(*keys, "_tag", "_b", (F.col("_k") - F.col("_lo")).alias("_r")))
    wanted = targets.select(*keys, "_b").distinct()
    per_value = (vals.join(wanted, keys + ["_b"], "left_semi")
                 .groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    in_bucket = Window.partitionBy(*keys, "_tag").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (per_value.join(targets, keys + ["_b"])
              .withColumn("_cum", F.sum("_vc").over(in_bucket)))
    return (ranked.where(F.col("_cum") >= F.col("_r"))
            .groupBy(*keys, "_tag").agg(F.min("_v").alias("value")))
