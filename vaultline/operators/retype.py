"""Narrowing loosely typed event rows, and profiling what types their columns allow.

Retyping keeps every malformed row out of the typed table and records, per
row, every rule it failed. Casts alone are not enough: a plain cast rounds
``1.5`` to 2 and reads ``1e3`` as 1000, so amounts are matched as digits first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.specs import ADDRESS, BYTES32, INT64, SHAPES_BY_KEY, UINT256, EventShape

ENVELOPE_HEAD = ("rindexer_id", "contract_address")
ENVELOPE_TAIL = ("tx_hash", "block_number", "block_hash", "network", "tx_index", "log_index",
                 "_peerdb_synced_at", "_peerdb_is_deleted", "_peerdb_version")
HASH_COLUMNS = ("tx_hash", "block_hash")


def typed_columns(shape: EventShape) -> list[str]:
    """Columns of a retyped event table: the envelope around the shape's payload."""
    return list(ENVELOPE_HEAD) + [f.name for f in shape.fields] + list(ENVELOPE_TAIL)


TYPED_SUPPLY_COLUMNS = tuple(typed_columns(SHAPES_BY_KEY["core_supply"]))


def _clean(c: str) -> Column:
    # surrounding white space of any kind (spaces, tabs, line breaks) is removed
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def _typing(schema: T.StructType, shape: EventShape) -> tuple[dict[str, Column], Column]:
    """Typed value of each column and the list of failed rules of a row."""
    kinds = {f.name: f.kind for f in shape.fields}
    types = {f.name: f.dataType for f in schema.fields}
    typed: dict[str, Column] = {}
    checks: dict[str, Column] = {}
    for c in ["contract_address"] + [n for n, k in kinds.items() if k == ADDRESS]:
        typed[c] = _clean(c)
        checks[c] = typed[c].rlike("^0x[0-9a-f]{40}\\z")
    for c in HASH_COLUMNS:
        typed[c] = _clean(c)
        checks[c] = typed[c].rlike("^0x[0-9a-f]{64}\\z")
    for c in (n for n, k in kinds.items() if k == BYTES32):
        if isinstance(types.get(c), T.BinaryType):
            typed[c] = F.when(F.length(c) == 32, F.concat(F.lit("0x"), F.lower(F.hex(c))))
        else:
            typed[c] = F.when(_clean(c).rlike("^0x[0-9a-f]{64}\\z"), _clean(c))
        checks[c] = typed[c].isNotNull()
    for c in (n for n, k in kinds.items() if k == UINT256):
        text = F.col(c).cast("string")
        typed[c] = F.when(text.rlike("^[0-9]{1,38}\\z"), text.try_cast("decimal(38,0)"))
        checks[c] = typed[c].isNotNull()
    for c in ["block_number"] + [n for n, k in kinds.items() if k == INT64]:
        typed[c] = F.col(c).try_cast("bigint")
        checks[c] = typed[c].isNotNull()
    for c in ("tx_index", "log_index"):
        typed[c] = F.col(c).try_cast("int")
        checks[c] = typed[c].isNotNull()
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                       for name, ok in checks.items()]))
    return typed, failed


def retype_table(loose: DataFrame, shape: EventShape) -> tuple[DataFrame, DataFrame]:
    """(typed rows that pass every rule, rejected rows as loaded with ``failed_rules``).

    Addresses and hashes are trimmed and lower-cased and must have 40 or 64 hex
    digits; bytes32 values must be 32 bytes (binary) or ``0x`` + 64 hex digits
    (text); amounts must be 1 to 38 ASCII digits; block numbers must fit
    BIGINT and indexes INT. One projection computes both the typed values and
    the failures, so the two outputs come from a single scan of the input.
    """
    typed, failed = _typing(loose.schema, shape)
    columns = typed_columns(shape)
    full = loose.select(*[F.col(c).alias(f"_raw_{c}") for c in loose.columns],
                        *[typed.get(c, F.col(c)).alias(c) for c in columns],
                        failed.alias("_failed"))
    good = full.where(F.size("_failed") == 0).select(*columns)
    bad = full.where(F.size("_failed") > 0).select(
        *[F.col(f"_raw_{c}").alias(c) for c in loose.columns], F.col("_failed").alias("failed_rules"))
    return good, bad


def retype_supply(loose: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Retype the loosely typed lending-core supply table."""
    return retype_table(loose, SHAPES_BY_KEY["core_supply"])


_INTEGER_TEXT = "^-?[0-9]+\\z"
PROFILE_COLUMNS = ("column_name", "non_null_count", "null_count", "max_length", "narrowest_type")


def _declared(dtype: T.DataType) -> str:
    return dtype.simpleString().upper()


def column_type_profile(df: DataFrame) -> DataFrame:
    """Nulls, longest value and narrowest fitting type of every column, in one pass."""
    aggs: list[Column] = []
    rows = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        declared = _declared(field.dataType)
        aggs += [F.count(c).alias(f"nn{i}"), F.count_if(c.isNull()).alias(f"nu{i}")]
        if isinstance(field.dataType, T.StringType):
            length = F.max(F.length(c))
            fits = {t: F.count_if(c.isNotNull() & ~(c.rlike(_INTEGER_TEXT) & c.try_cast(t).isNotNull())) == 0
                    for t in ("int", "bigint", "decimal(38,0)")}
            fallback = "STRING"
        elif isinstance(field.dataType, T.BinaryType):
            length, fits, fallback = F.max(F.length(c)), {}, declared
        elif isinstance(field.dataType, T.DecimalType):
            length = F.max(F.length(F.abs(c).cast("string")))
            fits = {t: F.count_if(c.isNotNull() & c.try_cast(t).isNull()) == 0
                    for t in ("int", "bigint", "decimal(38,0)")}
            fallback = declared
        else:
            length, fits, fallback = F.lit(None).cast("long"), {}, declared
        aggs.append(length.cast("long").alias(f"ml{i}"))
        narrow = None
        for t, ok in fits.items():
            narrow = F.when(ok, F.lit(t.upper())) if narrow is None else narrow.when(ok, F.lit(t.upper()))
        narrow = F.lit(fallback) if narrow is None else narrow.otherwise(F.lit(fallback))
        aggs.append(F.when(F.count(c) == 0, F.lit(declared)).otherwise(narrow).alias(f"nt{i}"))
        rows.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"nn{i}").alias("non_null_count"),
                             F.col(f"nu{i}").cast("long").alias("null_count"), F.col(f"ml{i}").alias("max_length"),
                             F.col(f"nt{i}").alias("narrowest_type")))
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("p")).select("p.*")
