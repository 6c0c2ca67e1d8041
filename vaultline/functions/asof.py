"""The last setting before each event, without one task per key.

A key that holds most rows would make a window over the whole key one long task.
Rows are therefore split into buckets of blocks: inside a bucket a window finds the
last setting, and a small table of each bucket's closing setting, one row a key and
bucket, carries it on to the buckets after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_PER_BUCKET = 50_000


def with_last_setting(rows: DataFrame, keys: Sequence[str], order: Sequence[str], setting: Column, name: str,
                      blocks_per_bucket: int = BLOCKS_PER_BUCKET) -> DataFrame:
    """Add to each row the last non-null ``setting`` of its keys among the rows before it, as ``name``.

    ``order`` starts with the block number and must tell settings and events apart.
    Wrap a setting that may be null itself into a struct.
    """
    bucketed = rows.withColumn("_set", setting).withColumn("_bucket", F.floor(F.col(order[0]) / blocks_per_bucket))
    closing = bucketed.groupBy(*keys, "_bucket").agg(
        F.max_by("_set", F.when(F.col("_set").isNotNull(), F.struct(*order))).alias("_closing"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select(*keys, "_bucket", F.last("_closing", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.withColumn("_last", F.last("_set", ignorenulls=True).over(inside))
            .join(carried, [*keys, "_bucket"])
            .withColumn(name, F.coalesce("_last", "_carried")).drop("_set", "_bucket", "_last", "_carried"))
