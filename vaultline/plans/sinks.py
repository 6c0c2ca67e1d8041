"""Writers for the built tables: monthly partitioned, sorted and upserted.

Sorted writes range-partition on the sort key instead of hashing on the month,
so one busy month is spread over many tasks and files, and each file covers a
narrow, sorted key range that Parquet min/max statistics can skip.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.amounts import month_key

MONTH = "month"


def sorted_table_sink(df: DataFrame, path: str, order: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` range-partitioned and sorted by ``order``."""
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode(mode).parquet(path))


def monthly_table_sink(df: DataFrame, path: str, date_col: str, order: Sequence[str],
                       mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by the yyyymm month of ``date_col``, sorted by ``order``.

    ``overwrite`` replaces the whole table, ``months`` only the months present
    in ``df``, ``append`` nothing.
    """
    keyed = df.withColumn(MONTH, month_key(F.col(date_col)))
    sort_key = [MONTH, *order]
    (keyed.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
     .write.mode("overwrite" if mode == "months" else mode)
     .option("partitionOverwriteMode", "dynamic" if mode == "months" else "static")
     .partitionBy(MONTH).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``, be it one without rows."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_stored(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a table that a job stored, by its declared columns; one that isn't there yet has no rows."""
    schema = ", ".join(f"{c} {t}" for c, t in types.items())
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def read_months(spark: SparkSession, path: str, types: dict[str, str], since=None) -> DataFrame:
    """Read a month-partitioned table with its month, from the month of the date ``since`` on.

    Spark does not derive a partition predicate from a filter on the date, so
    readers of recent days say here where they start and whole months stay unread.
    """
    df = read_stored(spark, path, {**types, MONTH: "int"})
    return df if since is None else df.where(F.col(MONTH) >= month_key(F.to_date(F.lit(str(since)))))


def run_together(jobs: Iterable[Callable[[], None]], at_once: int = 8) -> None:
    """Run independent Spark jobs from a few threads, so that small tables don't wait for each other."""
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()
