"""Lending-market analytics over decoded lending-core events.

Amount sums are exact: ``try_sum`` over DECIMAL(38,0) yields null when the
exact sum passes 10^38 - 1 instead of wrapping or failing, null amounts (those
too large to decode) are skipped, and a kind with no rows sums to 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.amounts import block_date, block_epoch_seconds, block_time, exact_sum_or_zero, sum_less, sum_of_sums
from vaultline.functions.asof import with_last_setting

CHAIN_ORDER = ("block_number", "tx_index", "log_index")


def _tagged(df: DataFrame, kind: str, **cols) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), *[c.alias(name) for name, c in cols.items()])


def market_daily_activity(supply: DataFrame, withdraw: DataFrame, borrow: DataFrame,
                          repay: DataFrame) -> DataFrame:
    """Daily counts and exact volumes of supply, withdraw, borrow and repay per market."""
    kinds = {"supply": supply, "withdraw": withdraw, "borrow": borrow, "repay": repay}
    rows = reduce(DataFrame.unionByName, [
        _tagged(df, k, market_id=F.col("id"), activity_date=block_date(F.col("block_number")),
                assets=F.col("assets"))
        for k, df in kinds.items()])
    out_names = {"supply": "supplied", "withdraw": "withdrawn", "borrow": "borrowed", "repay": "repaid"}
    agg = rows.groupBy("market_id", "activity_date").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in kinds],
        *[exact_sum_or_zero(F.when(F.col("kind") == k, F.col("assets"))).alias(f"{out_names[k]}_assets")
          for k in kinds])
    return agg.select(
        "market_id", "activity_date", *[f"{k}_count" for k in kinds],
        *[f"{out_names[k]}_assets" for k in kinds],
        F.try_subtract("supplied_assets", "withdrawn_assets").alias("net_supply_assets"),
        F.try_subtract("borrowed_assets", "repaid_assets").alias("net_borrow_assets"))


def market_liquidations(liquidations: DataFrame) -> DataFrame:
    """Liquidation totals per market."""
    amounts = ("repaid_assets", "repaid_shares", "seized_assets", "bad_debt_assets", "bad_debt_shares")
    return liquidations.groupBy(F.col("id").alias("market_id")).agg(
        F.count(F.lit(1)).alias("liquidation_count"),
        F.count_distinct("caller").alias("liquidators"),
        F.count_distinct("borrower").alias("borrowers"),
        *[exact_sum_or_zero(F.col(c)).alias(c) for c in amounts],
        F.count_if(F.col("bad_debt_assets") > 0).alias("bad_debt_events"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"))


def created_markets(created: DataFrame) -> DataFrame:
    """Parameters of every market from its first creation event."""
    first = created.groupBy("id").agg(F.min_by(
        F.struct("market_params_loan_token", "market_params_collateral_token", "market_params_oracle",
                 "market_params_irm", "market_params_lltv", "block_number"),
        F.struct(*CHAIN_ORDER)).alias("c"))
    return first.select(
        F.col("id").alias("market_id"),
        F.col("c.market_params_loan_token").alias("loan_token"),
        F.col("c.market_params_collateral_token").alias("collateral_token"),
        F.col("c.market_params_oracle").alias("oracle"),
        F.col("c.market_params_irm").alias("irm"),
        F.col("c.market_params_lltv").alias("lltv"),
        F.col("c.block_number").alias("created_block"))


def market_registry(created: DataFrame, supply: DataFrame) -> DataFrame:
    """Markets created in range with parameters and the supply activity that followed.

    Supply rows are first summed per (market, block), so the join with the
    registry carries at most one row per block with supply, not one per event.
    """
    registry = created_markets(created)
    per_block = supply.groupBy(F.col("id").alias("market_id"), "block_number").agg(
        F.count(F.lit(1)).alias("n"), F.count("assets").alias("n_amounts"),
        F.try_sum("assets").alias("s"))
    followed = (per_block.join(registry.select("market_id", "created_block"), "market_id")
                .where(F.col("block_number") >= F.col("created_block"))
                .groupBy("market_id").agg(
                    F.sum("n").alias("supply_events"),
                    F.when(F.sum("n_amounts") == 0, F.lit(0).cast("decimal(38,0)"))
                    .otherwise(F.try_sum("s")).alias("supplied_assets"),
                    F.count_if(F.col("s").isNull() & (F.col("n_amounts") > 0)).alias("_overflowed")))
    out = registry.join(followed, "market_id", "left")
    return out.select(
        "market_id", "loan_token", "collateral_token", "oracle", "irm", "lltv", "created_block",
        block_time(F.col("created_block")).alias("created_at"),
        F.coalesce(F.col("supply_events"), F.lit(0)).cast("long").alias("supply_events"),
        F.when(F.col("_overflowed") > 0, F.lit(None).cast("decimal(38,0)"))
        .otherwise(F.coalesce(F.col("supplied_assets"), F.lit(0).cast("decimal(38,0)"))).alias("supplied_assets"))


def interest_accrual_daily(accruals: DataFrame) -> DataFrame:
    """Interest, fee shares and the highest borrow rate per market and day."""
    return accruals.groupBy(F.col("id").alias("market_id"),
                            block_date(F.col("block_number")).alias("accrual_date")).agg(
        F.count(F.lit(1)).alias("accruals"),
        exact_sum_or_zero(F.col("interest")).alias("interest_sum"),
        exact_sum_or_zero(F.col("fee_shares")).alias("fee_shares_sum"),
        F.max("prev_borrow_rate").alias("max_prev_borrow_rate"))


def borrower_positions(borrow: DataFrame, repay: DataFrame, liquidate: DataFrame) -> DataFrame:
    """Net borrow shares per (market, borrower) since the first indexed block."""
    rows = reduce(DataFrame.unionByName, [
        _tagged(borrow, "borrow", market_id=F.col("id"), borrower=F.col("on_behalf"),
                a=F.col("shares"), b=F.lit(None).cast("decimal(38,0)")),
        _tagged(repay, "repay", market_id=F.col("id"), borrower=F.col("on_behalf"),
                a=F.col("shares"), b=F.lit(None).cast("decimal(38,0)")),
        _tagged(liquidate, "liquidate", market_id=F.col("id"), borrower=F.col("borrower"),
                a=F.col("repaid_shares"), b=F.col("bad_debt_shares")),
    ])
    is_ = {k: F.col("kind") == k for k in ("borrow", "repay", "liquidate")}
    agg = rows.groupBy("market_id", "borrower").agg(
        F.count_if(is_["borrow"]).alias("borrows"),
        F.count_if(is_["repay"]).alias("repays"),
        F.count_if(is_["liquidate"]).alias("liquidations"),
        exact_sum_or_zero(F.when(is_["borrow"], F.col("a"))).alias("borrowed_shares"),
        exact_sum_or_zero(F.when(is_["repay"], F.col("a"))).alias("repaid_shares"),
        F.try_add(exact_sum_or_zero(F.when(is_["liquidate"], F.col("a"))),
                  exact_sum_or_zero(F.when(is_["liquidate"], F.col("b")))).alias("liquidated_shares"))
    return agg.withColumn("net_borrow_shares", F.try_subtract(
        F.try_subtract("borrowed_shares", "repaid_shares"), F.col("liquidated_shares")))


def market_utilization_daily(daily_activity: DataFrame) -> DataFrame:
    """Running supplied and borrowed balances per market and the borrowed share of supply.

    Balances start at zero at the first indexed block and add each active
    day's net supply (supplied minus withdrawn) and net borrow (borrowed minus
    repaid). A balance is null from the first day whose net amount is unknown
    or whose running sum passes 10^38 - 1, and stays null after it. The window partition of a market holds one row per
    active day, so it stays small however busy the market is.
    """
    upto = Window.partitionBy("market_id").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)

    running = daily_activity.select(
        "market_id", "activity_date", "net_supply_assets", "net_borrow_assets",
        F.try_sum("net_supply_assets").over(upto).alias("_s"),
        F.max(F.col("net_supply_assets").isNull().cast("int")).over(upto).alias("_s_unknown"),
        F.try_sum("net_borrow_assets").over(upto).alias("_b"),
        F.max(F.col("net_borrow_assets").isNull().cast("int")).over(upto).alias("_b_unknown"))
    # once a running sum has been null (unknown day or overflow) it stays null
    flagged = running.select(
        "market_id", "activity_date", "net_supply_assets", "net_borrow_assets", "_s", "_b",
        F.max((F.col("_s").isNull() | (F.col("_s_unknown") > 0)).cast("int")).over(upto).alias("_s_bad"),
        F.max((F.col("_b").isNull() | (F.col("_b_unknown") > 0)).cast("int")).over(upto).alias("_b_bad"))
    out = flagged.select("market_id", "activity_date", "net_supply_assets", "net_borrow_assets",
                         F.when(F.col("_s_bad") == 0, F.col("_s")).alias("supplied_balance"),
                         F.when(F.col("_b_bad") == 0, F.col("_b")).alias("borrowed_balance"))
    return out.withColumn("utilization", F.when(
        F.col("supplied_balance") > 0,
        F.col("borrowed_balance").cast("double") / F.col("supplied_balance").cast("double")))


def liquidation_bad_debt_by_collateral(liquidations: DataFrame, created: DataFrame) -> DataFrame:
    """Seized collateral and bad debt of liquidations per collateral and loan token.

    Liquidations are summed per market before they meet the registry, so a market
    that is liquidated all the time is one row there. Markets that the registry lacks
    have unknown units and form one row without sums.
    """
    amounts = ("seized_assets", "repaid_assets", "bad_debt_assets")
    per_market = liquidations.groupBy(F.col("id").alias("market_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("bad_debt_assets") > 0).alias("bad"),
        *[exact_sum_or_zero(F.col(c)).alias(c) for c in amounts])
    tokens = created_markets(created).select("market_id", "collateral_token", "loan_token", F.lit(True).alias("known"))
    total = F.try_add("repaid_assets", "bad_debt_assets")
    return (per_market.join(tokens, "market_id", "left").groupBy("collateral_token", "loan_token", "known")
            .agg(F.count(F.lit(1)).alias("markets"), F.sum("n").alias("liquidations"), F.sum("bad").alias("bad_debt_liquidations"),
                 *[F.when(F.col("known"), sum_of_sums(F.col(c))).alias(c) for c in amounts])
            .drop("known").withColumn("bad_debt_ratio", F.when(total != 0, F.col("bad_debt_assets").cast("double") / total.cast("double"))))


def market_balance_sheet(supply: DataFrame, withdraw: DataFrame, borrow: DataFrame, repay: DataFrame, accruals: DataFrame,
                         collateral_in: DataFrame, collateral_out: DataFrame, liquidations: DataFrame,
                         created: DataFrame) -> DataFrame:
    """Closing supplied, borrowed, available and collateral assets of every market.

    Interest adds to both sides of a market, bad debt is taken off both. Balances
    start at zero at the first indexed block, so they may be negative; one with an
    unknown part, or beyond 10^38 - 1, is null. Every event becomes one row of a few
    amounts, so one aggregate per market, combined before the shuffle, sums them all.
    """
    amount = F.col("assets")
    parts = {
        "supplied": (supply, {"supplied": amount}), "withdrawn": (withdraw, {"withdrawn": amount}),
        "borrowed": (borrow, {"borrowed": amount}), "repaid": (repay, {"repaid": amount}),
        "accrued": (accruals, {"interest": F.col("interest")}),
        "posted": (collateral_in, {"posted": amount}), "released": (collateral_out, {"released": amount}),
        "liquidated": (liquidations, {"recovered": F.col("repaid_assets"), "seized": F.col("seized_assets"),
                                      "lost": F.col("bad_debt_assets")}),
    }
    names = [name for _, amounts in parts.values() for name in amounts]
    none = F.lit(None).cast("decimal(38,0)")
    rows = reduce(DataFrame.unionByName, [
        df.select(F.col("id").alias("market_id"), "block_number", *[amounts.get(n, none).alias(n) for n in names])
        for df, amounts in parts.values()])
    sums = rows.groupBy("market_id").agg(*[exact_sum_or_zero(F.col(n)).alias(n) for n in names],
                                         F.max("block_number").alias("last_block"))
    accrued = F.try_subtract("interest", F.col("lost"))
    balances = sums.select(
        "market_id", "last_block",
        F.try_add(F.try_subtract("supplied", F.col("withdrawn")), accrued).alias("supplied_assets"),
        sum_less(F.try_subtract("borrowed", F.col("repaid")), accrued, F.col("recovered")).alias("borrowed_assets"),
        F.try_subtract(F.try_subtract("posted", F.col("released")), F.col("seized")).alias("collateral_assets"))
    tokens = created_markets(created).select("market_id", "loan_token", "collateral_token")
    return balances.join(tokens, "market_id", "left").select(
        "market_id", "loan_token", "collateral_token", "supplied_assets", "borrowed_assets",
        F.try_subtract("supplied_assets", F.col("borrowed_assets")).alias("available_assets"), "collateral_assets", "last_block")


def market_borrow_rates(accruals: DataFrame) -> DataFrame:
    """Yearly borrow rate of every market and day, weighted by how long each rate held.

    An accrual reports the rate per second that held since the accrual before it. Of
    the accruals in one block only the first ends a stretch of any length, so a market
    has at most one row a block before its rows are put in order. A stretch is cut at
    midnight; one with an unknown rate counts for no date.
    """
    day = 86_400
    first = accruals.groupBy(F.col("id").alias("market_id"), "block_number").agg(
        F.min_by(F.struct("prev_borrow_rate"), F.struct("tx_index", "log_index")).alias("first"))
    ended = with_last_setting(first, ["market_id"], ["block_number"], F.col("block_number"), "previous_block")
    stretches = ended.where("previous_block IS NOT NULL AND first.prev_borrow_rate IS NOT NULL").select(
        "market_id", F.col("first.prev_borrow_rate").cast("double").alias("rate"),
        block_epoch_seconds(F.col("previous_block")).alias("start"), block_epoch_seconds(F.col("block_number")).alias("end"))
    daily = stretches.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))))
    seconds = F.least("end", (F.col("day") + 1) * day) - F.greatest("start", F.col("day") * day)
    return (daily.withColumn("seconds", seconds)
            .groupBy("market_id", F.date_from_unix_date(F.col("day").cast("int")).alias("rate_date"))
            .agg(F.sum("seconds").alias("covered_seconds"), F.sum(F.col("rate") * F.col("seconds")).alias("weighted"))
            .select("market_id", "rate_date", "covered_seconds",
                    (F.col("weighted") / F.col("covered_seconds") / 1e18 * (365 * day)).alias("yearly_borrow_rate")))
