"""Declared column rules and data-quality checks on the models and sources.

Each rule family is evaluated in as few passes as possible: all not-null and
accepted-values rules of one model share one aggregate, and each uniqueness
rule is one grouped count. Results are one row per rule with its failures.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_date
from vaultline.specs import ACTIVITY_LEVELS, USER_TYPES

REPORT_COLUMNS = ("model_name", "column_name", "rule", "failures")


@dataclass(frozen=True)
class Rule:
    model: str
    column: str          # a column, or several joined by commas for a combined key
    rule: str            # unique, not_null or accepted_values
    values: tuple = ()


def _staged_rules(model: str, asset: str, deposit: bool) -> list[Rule]:
    idc = "deposit_id" if deposit else "withdrawal_id"
    prefix = "deposited" if deposit else "withdrawn"
    parties = (["depositor_address", "beneficiary_address"] if deposit
               else ["withdrawer_address", "recipient_address", "owner_address"])
    not_null = [idc, "vault_address", *parties, f"{prefix}_assets_raw", f"{prefix}_shares_raw",
                f"{prefix}_assets_normalized", f"{prefix}_shares_normalized", "tx_hash",
                "block_number", "approximate_timestamp"]
    return ([Rule(model, idc, "unique")]
            + [Rule(model, c, "not_null") for c in not_null]
            + [Rule(model, "vault_asset", "accepted_values", (asset,)),
               Rule(model, "transaction_type", "accepted_values", ("deposit" if deposit else "withdrawal",))])


# The column rules of the seven models: 71 rules.
MODEL_RULES: tuple[Rule, ...] = tuple(
    _staged_rules("stg_usdc_deposits", "USDC", True)
    + _staged_rules("stg_usdc_withdrawals", "USDC", False)
    + _staged_rules("stg_weth_deposits", "WETH", True)
    + _staged_rules("stg_weth_withdrawals", "WETH", False)
    + [Rule("vault_flows", "tx_hash,log_index", "unique"),
       Rule("vault_flows", "event_id", "not_null"),
       Rule("vault_flows", "assets_normalized", "not_null"),
       Rule("vault_flows", "vault_asset", "accepted_values", ("USDC", "WETH")),
       Rule("vault_flows", "transaction_type", "accepted_values", ("deposit", "withdrawal")),
       Rule("vault_flows", "flow_direction", "accepted_values", ("inflow", "outflow")),
       Rule("daily_vault_summary", "transaction_date", "not_null"),
       Rule("daily_vault_summary", "total_transactions", "not_null"),
       Rule("daily_vault_summary", "vault_asset", "accepted_values", ("USDC", "WETH")),
       Rule("user_activity", "user_address", "not_null"),
       Rule("user_activity", "vault_asset", "accepted_values", ("USDC", "WETH")),
       Rule("user_activity", "user_type", "accepted_values", USER_TYPES),
       Rule("user_activity", "activity_level", "accepted_values", ACTIVITY_LEVELS)]
)


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the number of non-null values (or tuples) that occur more than once."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    repeated = df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-null values of ``column`` outside ``values``, with how often each occurs."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def _row_checks(df: DataFrame, model: str, rules: list[Rule]) -> DataFrame:
    """All not-null and accepted-values rules of one model in one aggregate."""
    exprs = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        cond = c.isNull() if r.rule == "not_null" else (c.isNotNull() & ~c.isin(list(r.values)))
        exprs.append(F.count_if(cond).cast("long").alias(f"r{i}"))
    one_row = df.agg(*exprs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                 F.col(f"r{i}").alias("failures")) for i, r in enumerate(rules)]))
    return one_row.select(stacked.alias("s")).select(
        F.lit(model).alias("model_name"), "s.column_name", "s.rule", "s.failures")


def quality_report(models: dict[str, DataFrame], rules=MODEL_RULES) -> DataFrame:
    """Failures per rule; 0 when the rule passes."""
    parts = []
    for model, df in models.items():
        mine = [r for r in rules if r.model == model]
        row_rules = [r for r in mine if r.rule != "unique"]
        if row_rules:
            parts.append(_row_checks(df, model, row_rules))
        for r in (r for r in mine if r.rule == "unique"):
            parts.append(check_unique(df, r.column.split(",")).select(
                F.lit(model).alias("model_name"), F.lit(r.column).alias("column_name"),
                F.lit("unique").alias("rule"), "failures"))
    return reduce(DataFrame.unionByName, parts)


COVERAGE_LABELS = (("USDC Deposits", "stg_usdc_deposits"), ("USDC Withdrawals", "stg_usdc_withdrawals"),
                   ("WETH Deposits", "stg_weth_deposits"), ("WETH Withdrawals", "stg_weth_withdrawals"))


def staging_coverage(models: dict[str, DataFrame]) -> DataFrame:
    """Row count and time span of each staged model; an empty model still gets its row."""
    parts = [models[name].agg(F.count(F.lit(1)).alias("record_count"),
                              F.min("approximate_timestamp").alias("earliest_timestamp"),
                              F.max("approximate_timestamp").alias("latest_timestamp"))
             .select(F.lit(label).alias("model_name"), "record_count", "earliest_timestamp", "latest_timestamp")
             for label, name in COVERAGE_LABELS]
    return reduce(DataFrame.unionByName, parts).orderBy("model_name")


def reconcile_counts(our_deposits: DataFrame, trusted: DataFrame) -> DataFrame:
    """Daily deposit counts per contract on both sides, with the difference."""
    def counts(df, name):
        return (df.groupBy(F.lower("contract_address").alias("contract_address"),
                           block_date(F.col("block_number")).alias("window_date"))
                .agg(F.count(F.lit(1)).alias(name)))
    joined = counts(our_deposits, "our_count").join(
        counts(trusted, "trusted_count"), ["contract_address", "window_date"], "full_outer")
    return joined.select("contract_address", "window_date",
                         F.coalesce("our_count", F.lit(0)).cast("long").alias("our_count"),
                         F.coalesce("trusted_count", F.lit(0)).cast("long").alias("trusted_count")
                         ).withColumn("difference", F.col("our_count") - F.col("trusted_count"))


SAMPLE_FIELDS = ("contract_address", "sender", "owner", "assets", "shares", "block_number", "block_hash",
                 "network", "tx_index")


def reconcile_sample(our_deposits: DataFrame, trusted: DataFrame, k: int = 100) -> DataFrame:
    """Field-by-field differences between the k largest deposits and the trusted export."""
    sample = (our_deposits.orderBy(F.desc("assets"), F.asc("tx_hash"), F.asc("log_index")).limit(k)
              .select("tx_hash", "log_index", *[F.col(c).alias(f"o_{c}") for c in SAMPLE_FIELDS]))
    theirs = trusted.select("tx_hash", "log_index", F.lit(True).alias("_found"),
                            *[F.col(c).alias(f"t_{c}") for c in SAMPLE_FIELDS])
    joined = sample.join(theirs, ["tx_hash", "log_index"], "left")
    diffs = F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"t_{c}")),
               F.struct(F.lit(c).alias("field_name"), F.col(f"o_{c}").cast("string").alias("our_value"),
                        F.col(f"t_{c}").cast("string").alias("trusted_value")))
        for c in SAMPLE_FIELDS])
    missing = F.array(F.struct(F.lit("missing").alias("field_name"), F.lit(None).cast("string").alias("our_value"),
                               F.lit(None).cast("string").alias("trusted_value")))
    rows = joined.select("tx_hash", "log_index",
                         F.explode(F.when(F.col("_found").isNull(), missing)
                                   .otherwise(F.array_compact(diffs))).alias("d"))
    return rows.select("tx_hash", "log_index", "d.field_name", "d.our_value", "d.trusted_value")


GAP_BUCKET_BLOCKS = 100_000


def block_gaps(blocks: DataFrame, min_gap: int = 3600) -> DataFrame:
    """Stretches longer than ``min_gap`` blocks between consecutive observed blocks.

    ``blocks`` has ``table_name`` and ``block_number``. Consecutive blocks are
    paired inside fixed block buckets, and the bucket edges are paired through
    a small table of per-bucket minima and maxima, so no table is ever sorted
    in a single task.
    """
    distinct = blocks.select("table_name", "block_number").where(F.col("block_number").isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.floor(F.col("block_number") / GAP_BUCKET_BLOCKS))
    inside = Window.partitionBy("table_name", "_bucket").orderBy("block_number")
    within = (bucketed.withColumn("_prev", F.lag("block_number").over(inside))
              .where(F.col("_prev").isNotNull())
              .select("table_name", F.col("_prev").alias("b1"), F.col("block_number").alias("b2")))
    edges = bucketed.groupBy("table_name", "_bucket").agg(F.min("block_number").alias("lo"),
                                                         F.max("block_number").alias("hi"))
    across_w = Window.partitionBy("table_name").orderBy("_bucket")
    across = (edges.withColumn("_prev_hi", F.lag("hi").over(across_w))
              .where(F.col("_prev_hi").isNotNull())
              .select("table_name", F.col("_prev_hi").alias("b1"), F.col("lo").alias("b2")))
    pairs = within.unionByName(across)
    return (pairs.where(F.col("b2") - F.col("b1") > min_gap)
            .select("table_name", F.col("b1").alias("gap_start_block"), F.col("b2").alias("gap_end_block"),
                    (F.col("b2") - F.col("b1") - 1).alias("missing_blocks")))


def source_freshness(tables: dict[str, DataFrame], as_of: str = "2025-05-10 00:00:00",
                     limit_seconds: int = 86400) -> DataFrame:
    """Age of the newest synced row per table, flagged stale past the limit or when empty."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    parts = []
    for name, df in tables.items():
        latest = df.agg(F.max("_peerdb_synced_at").alias("latest_synced_at"))
        micros = F.unix_micros(as_of_ts) - F.unix_micros(F.col("latest_synced_at"))
        age = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
        parts.append(latest.select(
            F.lit(name).alias("table_name"), "latest_synced_at", age.alias("age_seconds")))
    out = reduce(DataFrame.unionByName, parts)
    stale = F.col("latest_synced_at").isNull() | (F.col("age_seconds") > limit_seconds)
    return out.withColumn("status", F.when(stale, F.lit("stale")).otherwise(F.lit("fresh")))
