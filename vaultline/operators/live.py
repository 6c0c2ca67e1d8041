"""Latest-version and live-row rules for replicated, versioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "_peerdb_version"
DELETED = "_peerdb_is_deleted"


def latest_versions(df: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """Keep the row with the greatest version of each key, tombstones included.

    A single aggregate with ``max_by`` shuffles once on the key and combines
    map-side, so repeated copies and old versions of a hot key collapse before
    the exchange. Rows equal in key and version are exact copies, so which one
    ``max_by`` keeps does not matter.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.col(VERSION) if order is None else order
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def live_rows(df: DataFrame, keys: Sequence[str] = ("rindexer_id",)) -> DataFrame:
    """Rows whose latest version is not deleted; a null delete flag is not live."""
    return latest_versions(df, keys).filter(F.col(DELETED) == F.lit(False))
