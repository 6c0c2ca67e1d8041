"""Fixed schemas of the input tables and readers that never infer a schema.

Every input is read with its declared schema so that a missing or renamed
column fails at read time, and Parquet column pruning and filter pushdown work
on the declared names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENVELOPE_TAIL = (
    "tx_hash STRING, block_number BIGINT, block_hash STRING, network STRING, "
    "tx_index INT, log_index INT, _peerdb_synced_at TIMESTAMP, "
    "_peerdb_is_deleted BOOLEAN, _peerdb_version BIGINT"
)

SCHEMAS: dict[str, str] = {
    "chain_logs": (
        "network STRING, address STRING, topics ARRAY<STRING>, data STRING, tx_hash STRING, "
        "block_number BIGINT, block_hash STRING, tx_index INT, log_index INT, removed BOOLEAN, "
        "landed_at TIMESTAMP"
    ),
    "usdc_vault_deposit": (
        "rindexer_id BIGINT, contract_address STRING, sender STRING, owner STRING, "
        "assets DECIMAL(38,0), shares DECIMAL(38,0), " + _ENVELOPE_TAIL
    ),
    "usdc_vault_withdraw": (
        "rindexer_id BIGINT, contract_address STRING, sender STRING, receiver STRING, owner STRING, "
        "assets DECIMAL(38,0), shares DECIMAL(38,0), " + _ENVELOPE_TAIL
    ),
    "trusted_deposits": (
        "contract_address STRING, sender STRING, owner STRING, assets DECIMAL(38,0), "
        "shares DECIMAL(38,0), tx_hash STRING, block_number BIGINT, block_hash STRING, "
        "network STRING, tx_index INT, log_index INT"
    ),
    "change_records": (
        "_peerdb_uid STRING, _peerdb_timestamp BIGINT, _peerdb_destination_table_name STRING, "
        "_peerdb_data STRING, _peerdb_record_type INT, _peerdb_match_data STRING, "
        "_peerdb_batch_id BIGINT, _peerdb_unchanged_toast_columns STRING"
    ),
    "loose_market_supply": (
        "rindexer_id BIGINT, contract_address STRING, id BINARY, caller STRING, on_behalf STRING, "
        "assets STRING, shares STRING, tx_hash STRING, block_number DECIMAL(38,0), block_hash STRING, "
        "network STRING, tx_index DECIMAL(38,0), log_index DECIMAL(38,0), "
        "_peerdb_synced_at TIMESTAMP, _peerdb_is_deleted BOOLEAN, _peerdb_version BIGINT"
    ),
    "subscriptions": (
        "table_name STRING, contract_name STRING, network STRING, contract_address STRING, "
        "event_name STRING, event_signature STRING, topic0 STRING, start_block BIGINT, end_block BIGINT"
    ),
}
SCHEMAS["weth_vault_deposit"] = SCHEMAS["usdc_vault_deposit"]
SCHEMAS["weth_vault_withdraw"] = SCHEMAS["usdc_vault_withdraw"]


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_vault_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four replicated vault tables, keyed by table name."""
    names = ("usdc_vault_deposit", "usdc_vault_withdraw", "weth_vault_deposit", "weth_vault_withdraw")
    return {n: read_table(spark, root, n) for n in names}
