"""Decoding selected logs into typed event rows.

``check_shapes`` returns every log of the given shapes with its decoded
payload, the first reason it cannot be decoded (``_reject``) and the amounts
too large for DECIMAL(38,0) that were written as null (``_nulled``). Callers
split that into event tables and the quarantine.

Each shape is one small projection of SQL expressions over the logs of its
tables; several shapes are a union of such projections with one fixed column
list, so each keeps its own compact generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.abi import (BYTE_LENGTH_SQL, DATA_IS_HEX_SQL, HEX_BODY_SQL, address_sql, bytes32_sql,
                                     small_uint_sql, topic_is_word_sql, topic_sql, uint_fits_sql, uint_sql,
                                     utf8_sql, word_at_sql, word_sql)
from vaultline.specs import (ADDRESS, BYTES32, CAP_ARRAY, INT64, STRING, UINT256, EventShape,
                             tables_of_shape)

ENVELOPE_HEAD = ("rindexer_id", "contract_address")
ENVELOPE_TAIL = ("tx_hash", "block_number", "block_hash", "network", "tx_index", "log_index")
CAP_ITEM_COLUMNS = ("item_index", "market_id", "max_in", "max_out")

REJECT_TOO_FEW_TOPICS = "too_few_topics"
REJECT_BAD_TOPIC = "malformed_topic"
REJECT_BAD_DATA = "malformed_data"
REJECT_SHORT_DATA = "short_data"
REJECT_BAD_OFFSET = "bad_dynamic_offset"

_SQL_TYPES = {ADDRESS: "STRING", BYTES32: "STRING", STRING: "STRING", UINT256: "DECIMAL(38,0)", INT64: "BIGINT"}
_ITEM_TYPES = {"item_index": "INT", "market_id": "STRING", "max_in": "DECIMAL(38,0)", "max_out": "DECIMAL(38,0)"}
_NULLED_TYPE = "array<struct<column:string,word:string>>"
_NO_NULLED = f"CAST(array() AS {_NULLED_TYPE})"


def payload_columns(shape: EventShape) -> list[str]:
    """Output payload columns of a shape, in ABI order."""
    cols: list[str] = []
    for f in shape.fields:
        cols.extend(CAP_ITEM_COLUMNS if f.kind == CAP_ARRAY else [f.name])
    return cols


def payload_types(shape: EventShape) -> dict[str, str]:
    out: dict[str, str] = {}
    for f in shape.fields:
        out.update(_ITEM_TYPES if f.kind == CAP_ARRAY else {f.name: _SQL_TYPES[f.kind]})
    return out


def event_columns(shape: EventShape) -> list[str]:
    """Columns of a decoded event table."""
    head = list(ENVELOPE_HEAD) + (["table_name"] if shape.per_vault else [])
    return head + payload_columns(shape) + list(ENVELOPE_TAIL)


def _nulled_entry(name: str, w: str) -> str:
    return f"CASE WHEN NOT {uint_fits_sql(w)} THEN named_struct('column', '{name}', 'word', {w}) END"


def _shape_sql(shape: EventShape):
    """(helper columns, payload values, reject reason, nulled amounts, items) as SQL text."""
    helpers: dict[str, str] = {}
    values: dict[str, str] = {}
    nulled: list[str] = []
    dynamic_ok: list[str] = []
    items = None
    for f in shape.fields:
        w = topic_sql(shape.topic_of(f.name)) if f.indexed else word_sql(shape.word_of(f.name))
        if f.kind == STRING:
            off, length = f"_off_{f.name}", f"_len_{f.name}"
            helpers[off] = f"CASE WHEN {small_uint_sql(w)} <= _nb - 32 THEN {small_uint_sql(w)} END"
            n = small_uint_sql(word_at_sql(off))
            helpers[length] = f"CASE WHEN {n} <= _nb - 32 - {off} THEN {n} END"
            ok = f"({off} IS NOT NULL AND {length} IS NOT NULL)"
            dynamic_ok.append(ok)
            text = utf8_sql(f"substr(_h, CAST({off} * 2 + 65 AS INT), CAST({length} * 2 AS INT))")
            values[f.name] = f"CASE WHEN {ok} THEN {text} END"
        elif f.kind == CAP_ARRAY:
            helpers["_off_items"] = f"CASE WHEN {small_uint_sql(w)} <= _nb - 32 THEN {small_uint_sql(w)} END"
            n = small_uint_sql(word_at_sql("_off_items"))
            helpers["_n_items"] = f"CASE WHEN {n} <= floor((_nb - 32 - _off_items) / 96) THEN {n} END"
            ok = "(_off_items IS NOT NULL AND _n_items IS NOT NULL)"
            dynamic_ok.append(ok)
            w_id, w_in, w_out = (word_at_sql(f"_off_items + 32 + i * 96 + {k}") for k in (0, 32, 64))
            item = (f"named_struct('item_index', CAST(i AS INT), 'market_id', {bytes32_sql(w_id)}, "
                    f"'max_in', {uint_sql(w_in)}, 'max_out', {uint_sql(w_out)}, "
                    f"'_nulled', array_compact(array({_nulled_entry('max_in', w_in)}, {_nulled_entry('max_out', w_out)})))")
            items = (f"CASE WHEN {ok} AND _n_items > 0 THEN "
                     f"transform(sequence(CAST(0 AS BIGINT), _n_items - 1), i -> {item}) END")
        elif f.kind == ADDRESS:
            values[f.name] = address_sql(w)
        elif f.kind == BYTES32:
            values[f.name] = bytes32_sql(w)
        elif f.kind == INT64:
            values[f.name] = small_uint_sql(w)
        else:
            values[f.name] = uint_sql(w)
            nulled.append(_nulled_entry(f.name, w))
    n_idx, n_words = len(shape.indexed), len(shape.words)
    topics_ok = " AND ".join([topic_is_word_sql(i) for i in range(1, n_idx + 1)]) or "true"
    reject = (f"CASE WHEN size(topics) < {1 + n_idx} THEN '{REJECT_TOO_FEW_TOPICS}' "
              f"WHEN NOT ({topics_ok}) THEN '{REJECT_BAD_TOPIC}' "
              f"WHEN NOT ({DATA_IS_HEX_SQL}) THEN '{REJECT_BAD_DATA}' "
              f"WHEN _nb < {32 * n_words} THEN '{REJECT_SHORT_DATA}' "
              + (f"WHEN NOT ({' AND '.join(dynamic_ok)}) THEN '{REJECT_BAD_OFFSET}' " if dynamic_ok else "")
              + "END")
    nulled_sql = f"array_compact(array({', '.join(nulled)}))" if nulled else _NO_NULLED
    return helpers, values, reject, nulled_sql, items


def _shape_select(shape: EventShape, columns: dict[str, str]) -> str:
    """One SELECT that checks and decodes the logs of one shape from ``{logs}``."""
    helpers, values, reject, nulled, items = _shape_sql(shape)
    tables = ", ".join(f"'{t}'" for t in tables_of_shape(shape.key))
    source = (f"(SELECT *, {BYTE_LENGTH_SQL} AS _nb FROM "
              f"(SELECT *, {HEX_BODY_SQL} AS _h FROM {{logs}} WHERE table_name IN ({tables})))")
    first = {k: v for k, v in helpers.items() if k.startswith("_off_")}
    second = {k: v for k, v in helpers.items() if not k.startswith("_off_")}
    for level in (first, second):
        if level:
            source = f"(SELECT *, {', '.join(f'{v} AS {k}' for k, v in level.items())} FROM {source})"
    own = dict(values)
    if items is not None:
        source = f"(SELECT *, explode_outer({items}) AS _item FROM {source})"
        own.update({c: f"_item.{c}" for c in CAP_ITEM_COLUMNS})
        nulled = f"concat({nulled}, coalesce(_item._nulled, {_NO_NULLED}))"
    payload = [f"{own[c] if c in own else f'CAST(NULL AS {t})'} AS {c}" for c, t in columns.items()]
    return (f"SELECT table_name, address AS contract_address, {', '.join(payload)}, "
            f"{', '.join(ENVELOPE_TAIL)}, {reject} AS _reject, {nulled} AS _nulled, data, topics FROM {source}")


def check_shapes(selected: DataFrame, shapes) -> DataFrame:
    """Check and decode the logs of several shapes; columns a shape lacks are null on its rows.

    The decoder of every shape is SQL text, and all of them form one
    ``UNION ALL`` statement over the selected logs, so building it costs one
    parse and one analysis however many shapes there are.
    """
    shapes = list(shapes)
    columns: dict[str, str] = {}
    for s in shapes:
        for c, t in payload_types(s).items():
            columns.setdefault(c, t)
    statement = " UNION ALL ".join(_shape_select(s, columns) for s in shapes)
    escaped = statement.replace("{", "{{").replace("}", "}}").replace("{{logs}}", "{logs}")
    return selected.sparkSession.sql(escaped, logs=selected)


def check_and_decode(selected: DataFrame, shape: EventShape) -> DataFrame:
    """Check and decode the logs of one shape."""
    return check_shapes(selected, [shape])


def decoded_rows(checked: DataFrame, shape: EventShape) -> DataFrame:
    """Logs that decode, in the event-table layout without the row id.

    ``table_name`` is always kept, also for shapes whose table has no such column.
    """
    cols = [c for c in event_columns(shape) if c != "rindexer_id"]
    if "table_name" not in cols:
        cols = ["table_name", *cols]
    return checked.where(F.col("_reject").isNull()).select(*cols)


def rejected_logs(checked: DataFrame) -> DataFrame:
    """Logs that cannot be decoded, with the reason."""
    return (checked.where(F.col("_reject").isNotNull())
            .select("table_name", "network", "block_hash", "log_index", "tx_hash", "block_number",
                    F.col("_reject").alias("reason"), F.lit(None).cast("string").alias("column_name"),
                    F.lit(None).cast("string").alias("word"), "data", "topics")
            .dropDuplicates(["table_name", "network", "block_hash", "log_index"]))


def nulled_values(checked: DataFrame) -> DataFrame:
    """Amounts above 10^38 - 1 that were written as null, with their hex words."""
    return (checked.where(F.col("_reject").isNull() & (F.size("_nulled") > 0))
            .select("table_name", "network", "block_hash", "log_index", "tx_hash", "block_number",
                    F.explode("_nulled").alias("_v"), "data", "topics")
            .select("table_name", "network", "block_hash", "log_index", "tx_hash", "block_number",
                    F.lit("value_above_decimal38").alias("reason"), F.col("_v.column").alias("column_name"),
                    F.col("_v.word").alias("word"), "data", "topics"))
