"""Exactly-once sinks for writing micro-batches to warehouse tables.

No watermark is used, because rows may arrive days late and must still be counted. Each batch reads
only the date or hour partitions it changes. After a failure, Spark replays the last batch with the
same ID and rows, and every sink here is idempotent under such replays.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmart.operators.joins import lookup
from fleetmart.session import materialize
from fleetmart.storage.files import Folder
from fleetmart.storage.warehouse import (
    PartitionValue,
    Table,
    Warehouse,
    collect_periods,
)

BATCH_ID = "batch_id"


def start(
    warehouse: Warehouse, table: Table, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    """Start the query that maintains ``table``, with its checkpoint in the same warehouse.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise, it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = warehouse.bookkeeping_path(f"streams/{table.name}")
    if warehouse.exists(table) and Folder(warehouse.spark, checkpoint_path).is_empty():
        # Without the checkpoint, batch IDs would reset and no longer identify committed data.
        raise FileNotFoundError(
            f"{table.name} exists, but its progress in {checkpoint_path} is gone"
        )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def by_batch(table: Table) -> Table:
    """Return the table definition with the batch ID added as the innermost partition column."""
    return Table(table.name, (*table.partition_by, BATCH_ID), table.derived)


def append_batch(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int
) -> None:
    """Append idempotently to a ``by_batch`` table. A replay overwrites only its own partitions."""
    warehouse.replace_partitions(
        table, df.withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
    )


def affected_partitions(table: Table, df: DataFrame) -> set[PartitionValue]:
    """Return the date or hour partitions of ``table`` that the rows in ``df`` belong to."""
    return collect_periods(table.with_derived(df), table.partition_by[0])


def is_batch_committed(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether the table's latest atomic commit recorded this batch ID."""
    return warehouse.notes(table).get(BATCH_ID) == batch_id


def upsert(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    updates: DataFrame,
    replacements: DataFrame | None = None,
    periods: Collection[PartitionValue] | None = None,
) -> None:
    """Delete rows matching the keys in ``updates`` and insert ``replacements``.

    ``replacements`` defaults to ``updates``; omit a key from it to delete that key. If keys can
    move between partitions, ``periods`` must include both the old and the new partitions.
    """
    replacements = updates if replacements is None else replacements
    if warehouse.create_if_absent(table, lambda: replacements):
        return
    periods = affected_partitions(table, updates) if periods is None else periods
    unchanged = lookup(
        warehouse.read(table, periods), updates.select(*keys), keys, "left_anti"
    )
    warehouse.rewrite(table, periods, unchanged.unionByName(replacements))


def on_changed_groups(
    aggregates: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated aggregates to ``process_batch``.

    The updates are materialized to avoid recomputation. Spark keeps each group's aggregation
    state, so a batch never rereads earlier input.
    """
    writer = aggregates.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda updates, batch_id: process_batch(materialize(updates), batch_id)
    )
