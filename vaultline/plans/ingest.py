"""Log ingestion: select subscribed logs once, decode every shape in one pass, write tables.

Layout under the output folder:

* ``selected/table_name=<t>/`` the selected, deduplicated logs, landed once;
* ``events/<t>/`` one event table per subscription, with the columns and types of
  its own event, also when it received no logs;
* ``quarantine/`` logs that cannot be decoded and amounts too large for
  DECIMAL(38,0), with the reason and the raw hex;
* ``counts/`` logs written, logs rejected and values nulled per table.

All shapes are decoded in a single plan, so the selection is scanned once. The
tables are then numbered, sorted and written side by side, each from its own part
of the checked logs. Every write overwrites its own folder, so running again on the
same input rewrites the same tables. A stream writes one part per batch
(``batch_id=<n>``) into each of these folders.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.numbering import number_in_chain_order
from vaultline.operators.decode import (check_and_decode, check_shapes, decoded_rows, event_columns,
                                        nulled_values, payload_types, rejected_logs)
from vaultline.plans.sinks import read_stored, run_together
from vaultline.sources.logs import log_select
from vaultline.specs import SHAPES, EventShape, shape_of_table, tables_of_shape

COUNTS = {"table_name": "string", "rows_written": "bigint", "rows_rejected": "bigint", "values_nulled": "bigint"}
_ENVELOPE_TYPES = {"rindexer_id": "bigint", "contract_address": "string", "table_name": "string", "tx_hash": "string",
                   "block_number": "bigint", "block_hash": "string", "network": "string", "tx_index": "int", "log_index": "int"}


def decode_in_plan(selected: DataFrame, shape: EventShape) -> DataFrame:
    """Decoded rows of one shape, without row ids, as a lazy plan."""
    return decoded_rows(check_and_decode(selected, shape), shape)


def check_all(selected: DataFrame, shapes=SHAPES) -> DataFrame:
    """Every shape checked and decoded in one plan, columns unioned by name."""
    return check_shapes(selected, shapes)


def chain_sorted(df: DataFrame) -> DataFrame:
    """Range-partition on (table, block) and sort, so each table's files cover narrow block ranges.

    With AQE the range partitions are sized to the data: a small table lands in
    one file, a large one in many, each with tight block-number statistics.
    """
    order = ["table_name", "block_number", "tx_index", "log_index"]
    return df.repartitionByRange("table_name", "block_number").sortWithinPartitions(*order)


def event_layout(shape: EventShape) -> dict[str, str]:
    """Columns and types of a shape's event tables."""
    types = {**_ENVELOPE_TYPES, **payload_types(shape)}
    return {c: types[c] for c in event_columns(shape)}


def _table_counts(checked: DataFrame) -> DataFrame:
    """Logs written and rejected and values nulled per table; an array event has a row per item but counts once."""
    decoded = F.col("_reject").isNull()
    first = F.coalesce(F.col("item_index"), F.lit(0)) == 0 if "item_index" in checked.columns else F.lit(True)
    return checked.groupBy("table_name").agg(
        F.count_if(decoded & first).alias("rows_written"), F.count_if(~decoded).alias("rows_rejected"),
        F.sum(F.when(decoded, F.size("_nulled")).otherwise(0)).alias("values_nulled"))


def _numbered(checked: DataFrame, id_offset: int) -> DataFrame:
    """Decoded rows with ids 1, 2, ... per table in chain order (plus ``id_offset``)."""
    order = ["block_number", "tx_index", "log_index", *[c for c in ("item_index",) if c in checked.columns], "block_hash"]
    rows = checked.where(F.col("_reject").isNull()).drop("_reject", "_nulled", "data", "topics")
    return (number_in_chain_order(rows, ["table_name"], order)
            .withColumn("rindexer_id", F.col("rindexer_id") + F.lit(id_offset)))


def write_decoded(checked: DataFrame, shapes, out_root: str, batch_id: int | None = None, id_offset: int = 0) -> None:
    """Write the event tables of some shapes, the quarantine and the counts of checked logs.

    The checked rows are written once and read back, because the decoder's plan is
    large. All tables are numbered by one plan; each is then written from its own
    part, with its own columns.
    """
    spark, part = checked.sparkSession, "" if batch_id is None else f"/batch_id={batch_id}"
    staging, numbered = f"{out_root}/_checked{part}", f"{out_root}/_numbered{part}"
    checked.write.mode("overwrite").parquet(staging)
    rows = spark.read.schema(checked.schema).parquet(staging)
    run_together([
        partial(by_table(_numbered(rows, id_offset)).parquet, numbered),
        partial(_table_counts(rows).coalesce(1).write.mode("overwrite").parquet, f"{out_root}/counts{part}"),
        partial(rejected_logs(rows).unionByName(nulled_values(rows)).write.mode("overwrite").parquet, quarantine_path(out_root) + part),
    ])
    writes = []
    for shape in shapes:
        layout = event_layout(shape)
        for table in tables_of_shape(shape.key):
            own = read_stored(spark, f"{numbered}/table_name={table}", {c: t for c, t in layout.items() if c != "table_name"})
            named = own.withColumn("table_name", F.lit(table)).select(*layout)
            writes.append(partial(named.write.mode("overwrite").parquet, event_path(out_root, table) + part))
    run_together(writes)


def by_table(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces a folder with one part per table."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("table_name")


def event_path(out_root: str, table: str) -> str:
    return f"{out_root}/events/{table}"


def quarantine_path(out_root: str) -> str:
    return f"{out_root}/quarantine"


def read_events(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One stored event table with its own columns; a subscribed event without logs has no rows."""
    layout = event_layout(shape_of_table(table))
    return read_stored(spark, event_path(out_root, table), layout).select(*layout)


def write_shape(selected: DataFrame, shape: EventShape, out_root: str) -> DataFrame:
    """Decode one shape, write its event tables and quarantine and read the tables back; without logs they are empty."""
    write_decoded(check_and_decode(selected, shape), [shape], out_root)
    return reduce(DataFrame.unionByName, [read_events(selected.sparkSession, out_root, t) for t in tables_of_shape(shape.key)])


def land_selected(logs: DataFrame, subs: DataFrame, out_root: str) -> DataFrame:
    """Select and deduplicate subscribed logs once, write them by table and read them back."""
    path = f"{out_root}/selected"
    selected = log_select(logs, subs)
    by_table(chain_sorted(selected)).parquet(path)
    return selected.sparkSession.read.schema(selected.schema).parquet(path)


def ingest_counts(spark: SparkSession, subs: DataFrame, out_root: str) -> DataFrame:
    """Logs written, rejected and values nulled per subscribed table, zeros included."""
    totals = read_stored(spark, f"{out_root}/counts", COUNTS).groupBy("table_name").agg(
        *[F.sum(c).alias(c) for c in list(COUNTS)[1:]])
    return (subs.select("table_name").distinct().join(totals, "table_name", "left")
            .select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in list(COUNTS)[1:]]))


def log_ingest(spark: SparkSession, logs: DataFrame, subs: DataFrame, out_root: str) -> DataFrame:
    """Decode every subscribed log into its event table and report counts per table."""
    write_decoded(check_all(land_selected(logs, subs, out_root)), SHAPES, out_root)
    return ingest_counts(spark, subs, out_root)
