"""Dense row ids in chain order without a single-partition sort.

Rows are counted per (table, block bucket); the counts form a small table
(tables x buckets) whose running sums give each bucket's first id. Rows are
then numbered inside their bucket, which holds a bounded number of blocks and
therefore a bounded number of logs, and shifted by the bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_PER_BUCKET = 1000


def number_in_chain_order(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                          id_col: str = "rindexer_id", block_col: str = "block_number",
                          blocks_per_bucket: int = BLOCKS_PER_BUCKET) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... within each ``partition_cols`` group in ``order_cols`` order.

    ``order_cols`` must start with ``block_col``.
    """
    keys = list(partition_cols)
    bucketed = df.withColumn("_bucket", F.floor(F.col(block_col) / blocks_per_bucket))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    # ranges of buckets: the window needs no other exchange, and rows come out in chain order
    numbered = bucketed.repartitionByRange(*keys, "_bucket").withColumn("_rn", F.row_number().over(in_bucket))
    return (numbered.join(offsets, keys + ["_bucket"])
            .withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_bucket", "_offset", "_rn"))
