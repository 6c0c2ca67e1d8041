"""Bulk copy of a relational event table, split by block ranges, with replication columns.

The copy reads through ``spark.read.jdbc`` with a partition column (block
number) so that each task fetches one block range over its own connection.
The bounds are asked from the database first, in one small query, so the
ranges cover the table whatever its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources.tables import schema_of


def block_bounds(spark: SparkSession, url: str, table: str, properties: dict,
                 column: str = "block_number") -> tuple[int, int]:
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                          properties=properties).collect()[0].asDict()
    values = {k.lower(): v for k, v in row.items()}
    return int(values["lo"] or 0), int(values["hi"] or 0)


def snapshot_load(spark: SparkSession, url: str, table: str, properties: dict, num_partitions: int = 64,
                  column: str = "block_number", declared: str | None = None) -> DataFrame:
    """Copy ``table`` in ``num_partitions`` block ranges and add the replication columns.

    ``declared`` names an input schema of ``vaultline.sources.tables`` whose
    types the copied columns are cast to (amounts may be stored as text in
    databases without 38-digit decimals). Every copied row gets the copy time
    as ``_peerdb_synced_at``, ``_peerdb_is_deleted = false`` and that time in
    nanoseconds as ``_peerdb_version``.
    """
    lo, hi = block_bounds(spark, url, table, properties, column)
    df = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=properties)
    df = df.toDF(*[c.lower() for c in df.columns])
    if declared:
        fields = {f.name: f.dataType for f in schema_of(declared).fields}
        df = df.select(*[F.col(c).cast(fields[c]).alias(c) if c in fields else F.col(c) for c in df.columns])
    now = F.current_timestamp()
    return df.withColumns({
        "_peerdb_synced_at": now,
        "_peerdb_is_deleted": F.lit(False),
        "_peerdb_version": F.unix_micros(now) * F.lit(1000),
    })
