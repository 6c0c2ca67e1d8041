"""The worst net outflow of each vault within sliding windows of several lengths.

Two vaults hold all rows, so no window may run over a whole vault. Flows are first
summed per block time. Time is cut into buckets at least as long as the longest
window, and every sum also goes to the bucket after its own: there it is the history
that windows reach back into. A bucket holds no more rows than the chain has blocks in
twice its length, whatever the number of flows. Within a bucket a window's sum is the
difference of two running sums, so no sum is added up again for each window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.amounts import amount_of_parts, amount_parts, asset_decimals, exact_sum, scale_exact

#: Lengths of the windows in hours: an hour, a day and a week.
WINDOW_HOURS = (1, 24, 168)
#: Buckets are at least this many hours long, so that short windows don't make very many.
_SHORTEST_BUCKET = 24


def _nets(flows: DataFrame, window_hours: tuple[int, ...]) -> DataFrame:
    """Net outflow of the windows that end at each time with flows, one column ``net_<hours>`` for each length."""
    length = max(*window_hours, _SHORTEST_BUCKET) * 3600
    own = F.floor(F.col("at") / length)
    high, low = amount_parts(F.col("out"))
    moments = (flows.groupBy("vault_asset", "at").agg(exact_sum(-F.col("assets_raw") * F.col("flow_multiplier")).alias("out"))
               .select("vault_asset", "at", high.alias("high"), low.alias("low"), F.explode(F.array(own, own + 1)).alias("bucket")))
    in_order = Window.partitionBy("vault_asset", "bucket").orderBy("at")

    def total(part: str, back: int):
        """Sum of all amounts of the bucket up to ``back`` seconds ago."""
        return F.coalesce(F.sum(part).over(in_order.rangeBetween(Window.unboundedPreceding, -back)), F.lit(0))

    # a window whose every sum passes the limit has no net outflow
    last_known = F.max(F.when(F.col("high").isNotNull(), F.col("at"))).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    nets = [F.when(last_known > F.col("at") - hours * 3600, amount_of_parts(
        *[total(part, 0) - total(part, hours * 3600) for part in ("high", "low")])).alias(f"net_{hours}") for hours in window_hours]
    return moments.select("vault_asset", "at", "bucket", *nets).where(F.col("bucket") == own)


def vault_outflow_stress(flows: DataFrame, window_hours: tuple[int, ...] = WINDOW_HOURS) -> DataFrame:
    """Per vault and window length, the window with the greatest net outflow, the earliest of equals.

    A window ends with a flow and reaches back for its length, the start excluded.
    """
    seconds = F.unix_seconds("approximate_timestamp").alias("at")
    rows = flows.where(F.col("assets_raw").isNotNull()).select("vault_asset", "actor_address", "assets_raw", "flow_multiplier", seconds)
    worst = _nets(rows, window_hours).groupBy("vault_asset").agg(*[
        F.max_by(F.struct(F.lit(hours).alias("window_hours"), F.col("at").alias("until"), F.col(f"net_{hours}").alias("net")),
                 F.struct(f"net_{hours}", -F.col("at"))).alias(f"worst_{hours}") for hours in window_hours])
    worst = worst.select("vault_asset", F.inline(F.array(*[f"worst_{hours}" for hours in window_hours])))
    # one row per vault and window length
    inside = (rows.join(F.broadcast(worst), "vault_asset")
              .where((F.col("at") <= F.col("until")) & (F.col("at") > F.col("until") - F.col("window_hours") * 3600)))
    per_user = inside.groupBy("vault_asset", "window_hours", "until", "net", "actor_address").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("vault_asset", "window_hours", "until", "net")
            .agg(F.sum("n").alias("flows"), F.count("actor_address").alias("users"))
            .select("vault_asset", "window_hours", scale_exact(F.col("net"), asset_decimals(F.col("vault_asset"))).alias("worst_outflow"),
                    F.timestamp_seconds("until").alias("window_end"), "flows", "users"))
