"""Analytics over decoded vault, allocator and fee events."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.abi import MAX_DECIMAL38_WORD, hex_body
from vaultline.functions.amounts import block_date, exact_sum_or_zero, sum_of_sums
from vaultline.functions.asof import with_last_setting

CHAIN_ORDER = ("block_number", "tx_index", "log_index")


@F.pandas_udf(T.StringType())
def uint_word_text(words: pd.Series) -> pd.Series:
    """Decimal digits of a 64-hex-digit unsigned word, any size (Arrow batches)."""
    return words.map(lambda w: None if w is None else str(int(w, 16)))


def fee_history(core_fees: DataFrame, allocator_fees: DataFrame, vault_fees: DataFrame) -> DataFrame:
    """Every fee change with the fee it replaced, per source, contract and subject."""
    rows = reduce(DataFrame.unionByName, [
        core_fees.select(F.lit("core_set_fee").alias("source"), "contract_address",
                         F.col("id").alias("subject"), F.col("new_fee").alias("fee"), *CHAIN_ORDER),
        allocator_fees.select(F.lit("allocator_set_fee").alias("source"), "contract_address",
                              F.col("vault").alias("subject"), F.col("fee"), *CHAIN_ORDER),
        vault_fees.select(F.col("table_name").alias("source"), "contract_address",
                          F.lit(None).cast("string").alias("subject"), F.col("new_fee").alias("fee"),
                          *CHAIN_ORDER),
    ])
    # fee changes of one subject are few, so this window partition stays small
    w = Window.partitionBy("source", "contract_address", "subject").orderBy(*CHAIN_ORDER)
    return rows.select("source", "contract_address", "subject", "fee",
                       F.lag("fee").over(w).alias("previous_fee"), "block_number", "log_index")


def vault_caps_current(checked_caps: DataFrame) -> DataFrame:
    """Latest cap per (vault, market) as exact digits, however large.

    ``checked_caps`` are the decodable set-cap logs with their raw ``data``; the
    cap word is re-read so that caps beyond 38 digits keep their value. Only
    the one latest word per pair is turned into digits in Python.
    """
    rows = checked_caps.select("contract_address", F.col("id").alias("market_id"), *CHAIN_ORDER,
                               hex_body(F.col("data")).substr(1, 64).alias("cap_word"))
    latest = rows.groupBy("contract_address", "market_id").agg(
        F.max_by(F.struct("cap_word", "block_number"), F.struct(*CHAIN_ORDER)).alias("l"),
        F.count(F.lit(1)).alias("settings"))
    return latest.select(
        "contract_address", "market_id",
        uint_word_text(F.col("l.cap_word")).alias("cap"),
        F.col("l.block_number").alias("set_block"),
        "settings",
        (F.col("l.cap_word") > F.lit(MAX_DECIMAL38_WORD)).alias("unbounded"))


def flow_caps_current(flow_caps: DataFrame) -> DataFrame:
    """Latest flow caps per (vault, market) from the settings that named the market."""
    named = flow_caps.where(F.col("market_id").isNotNull())
    latest = named.groupBy("vault", "market_id").agg(
        F.max_by(F.struct("max_in", "max_out", "block_number"),
                 F.struct(*CHAIN_ORDER, "item_index")).alias("l"),
        F.count(F.lit(1)).alias("settings"))
    return latest.select("vault", "market_id", F.col("l.max_in").alias("max_in"),
                         F.col("l.max_out").alias("max_out"), F.col("l.block_number").alias("set_block"),
                         "settings")


def vault_allocation_by_market(supplied: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Net amount each vault moved into each market through reallocations."""
    rows = supplied.select("contract_address", F.col("id").alias("market_id"), F.lit(True).alias("is_supply"),
                           F.col("supplied_assets").alias("amount"), "block_number").unionByName(
        withdrawn.select("contract_address", F.col("id").alias("market_id"), F.lit(False).alias("is_supply"),
                         F.col("withdrawn_assets").alias("amount"), "block_number"))
    agg = rows.groupBy("contract_address", "market_id").agg(
        F.count_if(F.col("is_supply")).alias("supply_events"),
        F.count_if(~F.col("is_supply")).alias("withdraw_events"),
        exact_sum_or_zero(F.when(F.col("is_supply"), F.col("amount"))).alias("supplied_assets"),
        exact_sum_or_zero(F.when(~F.col("is_supply"), F.col("amount"))).alias("withdrawn_assets"),
        F.max("block_number").alias("last_block"))
    return agg.select("contract_address", "market_id", "supply_events", "withdraw_events",
                      "supplied_assets", "withdrawn_assets",
                      F.try_subtract("supplied_assets", "withdrawn_assets").alias("net_assets"),
                      "last_block")


def vault_total_assets_daily(accruals: DataFrame) -> DataFrame:
    """Closing and highest reported total assets and fee shares per vault and day."""
    return accruals.groupBy("contract_address", block_date(F.col("block_number")).alias("accrual_date")).agg(
        F.count(F.lit(1)).alias("accruals"),
        F.max_by("new_total_assets", F.struct(*CHAIN_ORDER)).alias("closing_total_assets"),
        F.max("new_total_assets").alias("max_total_assets"),
        exact_sum_or_zero(F.col("fee_shares")).alias("fee_shares_sum"))


def allocator_flow_cap_usage(flow_caps: DataFrame, moves_in: DataFrame, moves_out: DataFrame) -> DataFrame:
    """How much of each vault's flow caps public reallocations used, per market and day.

    Every move is measured against the cap that was in force just before it; moves
    without a cap, or with a cap of 0, are counted apart.
    """
    none = F.lit(None)

    def move(df: DataFrame, market: str, amount: str, inward: bool) -> DataFrame:
        return df.select("vault", F.col(market).alias("market_id"), *CHAIN_ORDER, F.lit(-1).alias("item_index"),
                         F.lit(inward).alias("inward"), F.col(amount).alias("amount"),
                         none.cast("decimal(38,0)").alias("max_in"), none.cast("decimal(38,0)").alias("max_out"))
    caps = flow_caps.where(F.col("market_id").isNotNull()).select(
        "vault", "market_id", *CHAIN_ORDER, "item_index", none.cast("boolean").alias("inward"),
        none.cast("decimal(38,0)").alias("amount"), "max_in", "max_out")
    rows = reduce(DataFrame.unionByName, [caps, move(moves_in, "supply_market_id", "supplied_assets", True),
                                          move(moves_out, "id", "withdrawn_assets", False)])
    setting = F.when(F.col("inward").isNull(), F.struct("max_in", "max_out"))
    capped = with_last_setting(rows, ["vault", "market_id"], [*CHAIN_ORDER, "item_index"], setting, "cap")
    cap = F.when(F.col("inward"), F.col("cap.max_in")).otherwise(F.col("cap.max_out"))
    share = F.when(F.col("limit") > 0, F.col("amount").cast("double") / F.col("limit").cast("double"))
    inward = F.col("inward")
    return (capped.where(inward.isNotNull()).withColumn("limit", cap)
            .groupBy("vault", "market_id", block_date(F.col("block_number")).alias("usage_date")).agg(
                F.count_if(inward).alias("moves_in"), F.count_if(~inward).alias("moves_out"),
                exact_sum_or_zero(F.when(inward, F.col("amount"))).alias("assets_in"),
                exact_sum_or_zero(F.when(~inward, F.col("amount"))).alias("assets_out"),
                F.sum(F.when(inward, share)).alias("used_in"), F.sum(F.when(~inward, share)).alias("used_out"),
                F.count_if(F.coalesce(F.col("limit"), F.lit(0)) == 0).alias("uncapped_moves")))


def vault_realized_yield(accruals: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """What each vault earned per day: growth of its reported assets net of deposits and withdrawals.

    A day closes with its last accrual. Flows are first summed per day, apart for
    before and after that accrual, so only two rows a vault and day are put in order
    to add up what lies between two closings.
    """
    place = F.struct(*CHAIN_ORDER)
    day = block_date(F.col("block_number"))
    closings = (accruals.where(F.col("new_total_assets").isNotNull())
                .groupBy("contract_address", day.alias("day"))
                .agg(F.max_by("new_total_assets", place).alias("closing"), F.max(place).alias("closed_at")))
    flows = deposits.select("contract_address", *CHAIN_ORDER, F.lit(True).alias("inward"), "assets").unionByName(
        withdrawals.select("contract_address", *CHAIN_ORDER, F.lit(False).alias("inward"), "assets"))
    late = F.coalesce(place > F.col("closed_at"), F.lit(False))
    sums = (flows.withColumn("day", day).join(closings.drop("closing"), ["contract_address", "day"], "left")
            .groupBy("contract_address", "day", late.alias("late"))
            .agg(exact_sum_or_zero(F.when(F.col("inward"), F.col("assets"))).alias("deposited"),
                 exact_sum_or_zero(F.when(~F.col("inward"), F.col("assets"))).alias("withdrawn")))
    none = F.lit(0).cast("decimal(38,0)")
    marks = closings.select("contract_address", "day", F.lit(False).alias("late"), none.alias("deposited"), none.alias("withdrawn"),
                            F.struct("day", "closing").alias("mark"))
    onward = Window.partitionBy("contract_address").orderBy("day", "late").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    closed = (sums.withColumn("mark", F.lit(None).cast(marks.schema["mark"].dataType)).unionByName(marks)
              .withColumn("mark", F.first("mark", ignorenulls=True).over(onward)).where("mark IS NOT NULL")
              .groupBy("contract_address", "mark").agg(sum_of_sums(F.col("deposited")).alias("deposited"),
                                                       sum_of_sums(F.col("withdrawn")).alias("withdrawn")))
    order = Window.partitionBy("contract_address").orderBy("mark.day")
    previous = F.lag(F.struct("mark.closing")).over(order)
    known = F.col("before").isNotNull()
    earned = F.try_add(F.try_subtract("closing_total_assets", "previous_total_assets"),
                       F.try_subtract("withdrawn_assets", "deposited_assets"))
    return (closed.withColumn("before", previous)
            .select("contract_address", F.col("mark.day").alias("yield_date"), F.col("mark.closing").alias("closing_total_assets"),
                    F.col("before.closing").alias("previous_total_assets"),
                    F.when(known, F.col("deposited")).alias("deposited_assets"),
                    F.when(known, F.col("withdrawn")).alias("withdrawn_assets"))
            .withColumn("yield_assets", earned.cast("decimal(38,0)"))
            .withColumn("yield_rate", F.when(F.col("previous_total_assets") != 0, F.col("yield_assets").cast("double")
                                             / F.col("previous_total_assets").cast("double"))))


def vault_fee_income(accruals: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Daily fee income per vault: shares minted as fees, valued at the share price of the last flow before them."""
    flows = deposits.select("contract_address", *CHAIN_ORDER, "assets", "shares").unionByName(
        withdrawals.select("contract_address", *CHAIN_ORDER, "assets", "shares")).withColumns(
        {"accrual": F.lit(False), "fee_shares": F.lit(None).cast("decimal(38,0)")})
    fees = accruals.select("contract_address", *CHAIN_ORDER, "fee_shares", F.lit(True).alias("accrual"),
                           *[F.lit(None).cast("decimal(38,0)").alias(c) for c in ("assets", "shares")])
    price = F.when(F.col("assets").isNotNull() & (F.col("shares") > 0), F.col("assets").cast("double") / F.col("shares").cast("double"))
    priced = with_last_setting(flows.unionByName(fees), ["contract_address"], CHAIN_ORDER, price, "price").where("accrual")
    return priced.groupBy("contract_address", block_date(F.col("block_number")).alias("income_date")).agg(
        exact_sum_or_zero(F.col("fee_shares")).alias("fee_shares"),
        F.coalesce(F.sum(F.col("fee_shares").cast("double") * F.col("price")), F.lit(0.0)).alias("fee_assets"),
        F.count_if((F.col("fee_shares") > 0) & F.col("price").isNull()).alias("unpriced_accruals"))
