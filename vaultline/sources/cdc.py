"""The change feed of the replicated vault tables: parsing and applying it.

Each change record carries a whole row as JSON, a record type (0 insert,
1 update, 2 delete) and a timestamp that versions the change. Applying the
feed keeps, per (table, id), the record with the greatest timestamp, a delete
winning a tie; repeats and arrival order do not matter, and deleted ids stay as
tombstones so that an older update arriving later cannot bring a row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.asof import with_last_setting

# Layout of the JSON payload: the vault table's columns without the replication
# columns, amounts as digit strings.
PAYLOAD_SCHEMA = (
    "rindexer_id BIGINT, contract_address STRING, sender STRING, owner STRING, receiver STRING, "
    "assets STRING, shares STRING, tx_hash STRING, block_number BIGINT, block_hash STRING, "
    "network STRING, tx_index INT, log_index INT"
)
MATCH_SCHEMA = "rindexer_id BIGINT"

# Columns of a stored replica with their types; ``is_deleted`` marks tombstones.
REPLICA_LAYOUT = {
    "table_name": "string", "rindexer_id": "bigint", "contract_address": "string", "sender": "string", "owner": "string",
    "receiver": "string", "assets": "decimal(38,0)", "shares": "decimal(38,0)", "tx_hash": "string", "block_number": "bigint",
    "block_hash": "string", "network": "string", "tx_index": "int", "log_index": "int", "version": "bigint",
    "is_deleted": "boolean",
}
REPLICA_COLUMNS = tuple(c for c in REPLICA_LAYOUT if c != "is_deleted")
REPLICA_KEY = ("table_name", "rindexer_id")
DELETE = 2

# Columns of the stored history: a row's state and the timestamps between which it held.
HISTORY_LAYOUT = {"table_name": "string", "rindexer_id": "bigint", "valid_from": "bigint", "valid_to": "bigint",
                  **{c: t for c, t in REPLICA_LAYOUT.items() if c not in (*REPLICA_KEY, "version", "is_deleted")}}
NANOSECONDS_PER_DAY = 86_400 * 10**9


def _amount(text):
    return F.when(text.rlike("^[0-9]{1,38}\\z"), text.try_cast("decimal(38,0)"))


def is_json_object(column: str) -> Column:
    """Whether the whole text is one JSON object in strict syntax with unique keys; null is not.

    The parser ignores what follows the first value, so the text is parsed inside
    an array and inside an object: nothing but a single value fits into both.
    """
    text = F.col(column)
    parts = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in ("[]", ('{"x":', "}"))]
    return F.coalesce(text.rlike("^[ \\t\\r\\n]*\\{"), F.lit(False)) & parts[0] & parts[1]


def parse_changes(changes: DataFrame) -> DataFrame:
    """Typed change rows with ``_valid`` telling whether the payload is a JSON object."""
    valid = is_json_object("_peerdb_data")
    data = F.from_json("_peerdb_data", PAYLOAD_SCHEMA)
    match = F.from_json(F.when(F.col("_peerdb_match_data") != "", F.col("_peerdb_match_data")), MATCH_SCHEMA)
    parsed = changes.select(
        F.col("_peerdb_destination_table_name").alias("table_name"),
        F.coalesce(data["rindexer_id"], match["rindexer_id"]).alias("rindexer_id"),
        *[data[c].alias(c) for c in ("contract_address", "sender", "owner")],
        F.when(F.col("_peerdb_destination_table_name").endswith("_deposit"), F.lit(None).cast("string"))
        .otherwise(data["receiver"]).alias("receiver"),
        _amount(data["assets"]).alias("assets"), _amount(data["shares"]).alias("shares"),
        *[data[c].alias(c) for c in ("tx_hash", "block_number", "block_hash", "network", "tx_index", "log_index")],
        F.col("_peerdb_timestamp").alias("version"),
        (F.col("_peerdb_record_type") == DELETE).alias("is_deleted"),
        valid.alias("_valid"), "_peerdb_uid", "_peerdb_batch_id", "_peerdb_record_type")
    return parsed


def unparsable(parsed: DataFrame) -> DataFrame:
    """Records set aside because their payload is not a JSON object."""
    return parsed.where(~F.col("_valid") | F.col("rindexer_id").isNull())


def latest_changes(parsed: DataFrame) -> DataFrame:
    """Winning record per (table, id), tombstones included (``is_deleted``)."""
    good = parsed.where(F.col("_valid") & F.col("rindexer_id").isNotNull())
    payload = [c for c in REPLICA_COLUMNS if c not in REPLICA_KEY] + ["is_deleted"]
    win = good.groupBy(*REPLICA_KEY).agg(
        F.max_by(F.struct(*payload), F.struct("version", "is_deleted")).alias("w"))
    return win.select(*REPLICA_KEY, *[F.col(f"w.{c}").alias(c) for c in payload])


def live_replicas(latest: DataFrame) -> DataFrame:
    return latest.where(~F.col("is_deleted")).select(*REPLICA_COLUMNS)


def cdc_replicate(changes: DataFrame) -> DataFrame:
    """Current rows of the replicated tables from the whole change feed."""
    return live_replicas(latest_changes(parse_changes(changes)))


def change_history(parsed: DataFrame) -> DataFrame:
    """Every state that each row had, with the timestamp that set it and the one that ended it.

    Of several records with one timestamp the greatest record type counts, so a delete
    wins, then the greatest uid. A delete ends a state and sets none. The next change is
    looked up within days, so the history of a row that changes all the time is no single task.
    """
    good = parsed.where(F.col("_valid") & F.col("rindexer_id").isNotNull())
    payload = [c for c in REPLICA_COLUMNS if c not in (*REPLICA_KEY, "version")] + ["is_deleted"]
    counting = good.groupBy(*REPLICA_KEY, "version").agg(
        F.max_by(F.struct(*payload), F.struct("_peerdb_record_type", "_peerdb_uid")).alias("w"))
    # in descending order, the last change before a record is the one that follows it in time
    ended = with_last_setting(counting.withColumn("_back", -F.col("version")), REPLICA_KEY, ["_back"], F.col("version"),
                              "valid_to", NANOSECONDS_PER_DAY)
    return ended.where(~F.col("w.is_deleted")).select(
        *REPLICA_KEY, F.col("version").alias("valid_from"), "valid_to", *[F.col(f"w.{c}").alias(c) for c in payload[:-1]])
