"""Connected components of a distributed list of links.

Alternates two steps that each attach whole neighbourhoods to their smallest
member (large-star and small-star, Kiveris et al. 2014), so that a chain of n
nodes needs about log n rounds instead of n. Each round costs a few joins and
emits at most two rows a link; no neighbourhood is ever gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import ensure_checkpoint_dir


def _attach(neighbours: DataFrame) -> DataFrame:
    """Give each row (u, v) the smallest node ``m`` among u and all v of that u."""
    least = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return neighbours.join(least, "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _attach(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _attach(links)
    moved = near.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(near.select("u", F.col("m").alias("v"))).distinct()


def _print_of(links: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes: equal for equal lists of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_labels(links: DataFrame, a: str = "a", b: str = "b", rounds: list | None = None) -> DataFrame:
    """Rows (node, label) for each linked node; label is the smallest node it reaches.

    Links with a null end are left out; a node linked only with itself labels
    itself. ``rounds``, if given, gets the number of links after each round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    at = ends.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    loops = at.where(F.col("u") == F.col("v"))
    now = at.where(F.col("u") != F.col("v"))
    seen = _print_of(now)
    while seen[0]:
        now = _small_star(_large_star(now)).checkpoint()
        before, seen = seen, _print_of(now)
        if rounds is not None:
            rounds.append(seen[0])
        if seen == before:
            break
    nodes = now.select("u", "v").unionByName(now.select(F.col("v").alias("u"), "v")).unionByName(loops)
    return nodes.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("label"))
