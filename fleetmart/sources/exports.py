"""Idempotent, incremental loading of exports into raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from fleetmart.operators.joins import broadcast_if_small, lookup
from fleetmart.session import materialize
from fleetmart.storage.layouts import LOCAL_DAY
from fleetmart.storage.warehouse import Table, Warehouse, collect_periods

EXPORT_ID = "export_id"


def with_export_ids(table: Table) -> Table:
    """Return the table definition with a hidden column for each row's source file fingerprint."""
    return replace(
        table, derived={EXPORT_ID: lambda: lit(None).cast("bigint"), **table.derived}
    )


def with_export_fingerprint(df: DataFrame) -> DataFrame:
    """Add each file's content hash as ``export_id``. ``df`` must come directly from a file scan."""
    with_file_path = df.select("*", col("_metadata.file_path").alias("_file"))
    content_hash = xxhash64(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))
    )
    export_ids = materialize(
        with_file_path.groupBy("_file").agg(content_hash.alias(EXPORT_ID))
    )
    return with_file_path.join(broadcast_if_small(export_ids), "_file").drop("_file")


def insert_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Atomically insert rows whose ``keys`` are not yet in the table, and return the full table.

    Rows within ``df`` are not deduplicated. Duplicates share a timestamp, so in a date-partitioned
    table only the partitions of the incoming rows are read and rewritten.
    """
    if warehouse.create_if_absent(table, lambda: df):
        return warehouse.read(table)
    df = materialize(table.with_derived(df))
    days = collect_periods(df, LOCAL_DAY) if table.partition_by else None
    existing_df = warehouse.read(table, days, show_derived=True)
    new_df = materialize(
        lookup(df, existing_df.select(*keys).distinct(), keys, "left_anti")
    )
    if table.partition_by:
        days = collect_periods(new_df, LOCAL_DAY)
        existing_df = warehouse.read(table, days, show_derived=True)
        warehouse.rewrite(table, days, existing_df.unionByName(new_df))
    elif not new_df.isEmpty():
        warehouse.replace(table, existing_df.unionByName(new_df))
    return warehouse.read(table)
