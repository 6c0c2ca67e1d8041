"""Exact amount scaling, rounding and the block clock as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.specs import ANCHOR_BLOCK, ANCHOR_EPOCH_SECONDS, SECONDS_PER_BLOCK, VAULTS

#: Amounts are split here, by a factor that leaves either part room for long sums.
_LOW_PART = Decimal(10**20)


def scale_exact(raw: Column, decimals: int | Column) -> Column:
    """``raw / 10^decimals`` as the double nearest the exact quotient.

    The exact integer is printed and read back with a negative exponent, so the
    only rounding is the final string-to-double conversion. Dividing a decimal
    or multiplying by a float would round twice or lose digits.
    """
    exp = F.lit(str(decimals)) if isinstance(decimals, int) else decimals.cast("string")
    return F.concat(raw.cast("string"), F.lit("E-"), exp).cast("double")


def asset_decimals(asset: Column) -> Column:
    """Token decimals of a vault asset label."""
    expr = None
    for v in VAULTS:
        expr = (F.when(asset == v.asset, F.lit(v.decimals)) if expr is None
                else expr.when(asset == v.asset, F.lit(v.decimals)))
    return expr


def asset_usd_price(asset: Column) -> Column:
    expr = None
    for v in VAULTS:
        expr = (F.when(asset == v.asset, F.lit(v.usd_price)) if expr is None
                else expr.when(asset == v.asset, F.lit(v.usd_price)))
    return expr


def share_unit(asset: Column) -> Column:
    """10^(share decimals - asset decimals): turns raw assets per raw share into tokens per whole share."""
    return F.coalesce(*[F.when(asset == v.asset, F.lit(10.0 ** (v.share_unit_decimals - v.decimals))) for v in VAULTS])


def scale_by_asset(raw: Column, asset: Column) -> Column:
    return scale_exact(raw, asset_decimals(asset))


def round_half_even(x: Column) -> Column:
    """Round to a whole number, halves to even; -0.0 becomes 0.0."""
    return F.bround(x, 0) + F.lit(0.0)


def block_epoch_seconds(block_number: Column) -> Column:
    return F.lit(ANCHOR_EPOCH_SECONDS) + (block_number - F.lit(ANCHOR_BLOCK)) * F.lit(SECONDS_PER_BLOCK)


def block_time(block_number: Column) -> Column:
    """Estimated UTC block time from the block number."""
    return F.timestamp_seconds(block_epoch_seconds(block_number))


def block_date(block_number: Column) -> Column:
    return F.to_date(block_time(block_number))


def month_key(date: Column) -> Column:
    """yyyymm partition key of a date."""
    return F.year(date) * 100 + F.month(date)


def exact_sum_or_zero(x: Column) -> Column:
    """Exact sum skipping nulls: 0 when nothing is summed, null past 10^38 - 1."""
    return F.when(F.count(x) == 0, F.lit(0).cast("decimal(38,0)")).otherwise(F.try_sum(x))


def exact_sum(x: Column) -> Column:
    """Exact sum skipping nulls, null past 10^38 - 1 (and over no values)."""
    return F.try_sum(x)


def sum_of_sums(x: Column) -> Column:
    """Exact total of partial sums; null when one of them is, or past 10^38 - 1."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.try_sum(x))


def amount_parts(raw: Column) -> tuple[Column, Column]:
    """A whole amount as (high, low), with ``raw = high * 10^20 + low``.

    Sums of either part stay within 38 digits, so running sums of any length can be
    subtracted from each other before ``amount_of_parts`` puts them together.
    """
    low = (raw % _LOW_PART).cast("decimal(20,0)")
    return ((raw - low) / _LOW_PART).cast("decimal(18,0)"), low


def amount_of_parts(high: Column, low: Column) -> Column:
    """The amount that (sums of) its parts stand for, null past 10^38 - 1."""
    return F.try_add(F.try_multiply(high, F.lit(_LOW_PART)), low)


def sum_less(a: Column, b: Column, less: Column) -> Column:
    """Exact ``a + b - less`` of signed amounts; null when one is, or past 10^38 - 1.

    A part of it may pass the limit although the whole doesn't, so all three orders are
    tried; in one of them the first step brings the amount nearer to zero. (Negating an amount
    would not be exact: Spark rounds that to 34 digits.)
    """
    return F.coalesce(F.try_subtract(F.try_add(a, b), less), F.try_add(F.try_subtract(a, less), b),
                      F.try_add(F.try_subtract(b, less), a))
