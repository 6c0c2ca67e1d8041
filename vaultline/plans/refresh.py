"""Refreshing the daily mart and the nightly build of all models.

Two refresh strategies are offered:

* ``append_after_high_water`` reproduces a strict high-water append: it only
  adds dates after the stored maximum date, so late rows for earlier dates and
  the rest of the last loaded day are never picked up;
* ``upsert_touched_days`` recomputes every (day, asset, vault) group touched by
  rows synced since the last load, replaces those groups, removes groups whose
  rows are gone, and rewrites only the months that changed. Its result equals a
  full rebuild for any split of the input into loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_date, month_key
from vaultline.operators import marts as mart_ops
from vaultline.operators.flows import EVENT_KEY, conform_flows, vault_events
from vaultline.operators.live import live_rows
from vaultline.plans import sinks

DEFAULT_CUTOFF = "2025-03-01 00:00:00"


def synced_before(tables: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """What a load that ran at ``cutoff`` saw of each replicated table."""
    ts = F.to_timestamp(F.lit(cutoff))
    return {n: df.where(F.col("_peerdb_synced_at") < ts) for n, df in tables.items()}


def stored_daily(tables: dict[str, DataFrame]) -> DataFrame:
    """The daily mart as it is stored: the public columns and the exact raw sums."""
    return mart_ops.daily_summary_with_raw(conform_flows(live_rows(vault_events(tables), EVENT_KEY)))


def daily_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The daily mart from the replicated vault tables."""
    return stored_daily(tables).select(*mart_ops.DAILY_COLUMNS)


def write_daily(daily: DataFrame, target: str, mode: str = "overwrite") -> None:
    sinks.monthly_table_sink(daily, target, "transaction_date", ["transaction_date", "vault_asset"], mode)


def read_daily(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_months(spark, target, mart_ops.DAILY_LAYOUT).select(*mart_ops.DAILY_COLUMNS)


def append_after_high_water(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> None:
    """Append daily rows for dates strictly after the target's latest date.

    An empty target has no latest date and takes every date.
    """
    daily = stored_daily(tables)
    latest = read_daily(spark, target).agg(F.max("transaction_date")).first()[0]
    write_daily(daily if latest is None else daily.where(F.col("transaction_date") > F.lit(latest)), target, mode="append")


def _groups(events: DataFrame) -> DataFrame:
    return events.select(block_date(F.col("block_number")).alias("transaction_date"), "vault_asset",
                         F.col("contract_address").alias("vault_address"))


def upsert_changed(spark: SparkSession, events: DataFrame, changed: DataFrame, target: str,
                   staging: str) -> None:
    """Replace the daily groups touched by ``changed`` rows, recomputed from ``events``.

    ``events`` holds every stored version of the vault rows (``vault_events``
    layout) and ``changed`` the new ones. Touched groups are those of every
    version of a changed id, so a correction that moves a row also recomputes
    the group it left. Only ids with a row in a touched month, or a changed id,
    take part in the recompute; when ``events`` carries a ``month`` partition
    column the read is pruned to the touched months.

    The new content of every touched month (untouched groups carried over plus
    recomputed groups) is staged first, because the target is also an input;
    then each touched month is overwritten from the stage, and a month left
    with no rows is overwritten with an empty file set.
    """
    key = list(mart_ops.DAILY_KEY)
    changed_ids = changed.select(*EVENT_KEY).distinct()
    touched = _groups(events.join(changed_ids, list(EVENT_KEY), "left_semi")).distinct().persist()
    try:
        touched_months = sorted(r[0] for r in touched.select(
            month_key(F.col("transaction_date"))).distinct().collect())
        month_of = (F.col(sinks.MONTH) if sinks.MONTH in events.columns
                    else month_key(block_date(F.col("block_number"))))
        in_months = events.where(month_of.isin(touched_months)).select(*EVENT_KEY)
        relevant = events.join(in_months.unionByName(changed_ids).distinct(), list(EVENT_KEY), "left_semi")
        fresh = mart_ops.daily_summary_with_raw(
            conform_flows(live_rows(relevant.drop(sinks.MONTH), EVENT_KEY))).join(touched, key, "left_semi")
        stored = sinks.read_months(spark, target, mart_ops.DAILY_LAYOUT)
        kept = (stored.where(F.col(sinks.MONTH).isin(touched_months))
                .join(touched, key, "left_anti").drop(sinks.MONTH))
        write_daily(kept.unionByName(fresh), staging)
    finally:
        touched.unpersist()
    staged = sinks.read_months(spark, staging, mart_ops.DAILY_LAYOUT)
    write_daily(staged.drop(sinks.MONTH), target, mode="months")
    present = {r[0] for r in staged.select(sinks.MONTH).distinct().collect()}
    empty = spark.createDataFrame([], staged.drop(sinks.MONTH).schema)
    for month in touched_months:
        if month not in present:
            empty.write.mode("overwrite").parquet(f"{target}/{sinks.MONTH}={month}")


def upsert_touched_days(spark: SparkSession, tables: dict[str, DataFrame], target: str, since: str,
                        staging: str) -> None:
    """Recompute the daily groups touched by rows synced at or after ``since``."""
    events = vault_events(tables)
    changed = events.where(F.col("_peerdb_synced_at") >= F.to_timestamp(F.lit(since)))
    upsert_changed(spark, events, changed, target, staging)


def two_load_refresh(spark: SparkSession, tables: dict[str, DataFrame], target: str, cutoff: str,
                     upsert: bool, staging: str) -> DataFrame:
    """Load 1 sees rows synced before ``cutoff``; load 2 sees everything."""
    write_daily(stored_daily(synced_before(tables, cutoff)), target)
    if upsert:
        upsert_touched_days(spark, tables, target, cutoff, staging)
    else:
        append_after_high_water(spark, tables, target)
    return read_daily(spark, target)
