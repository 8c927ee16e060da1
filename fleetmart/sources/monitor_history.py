"""Ingestion of a monitoring database's history table into the metric feed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from fleetmart.functions.times import from_epoch_micros
from fleetmart.jobs import job
from fleetmart.operators.joins import broadcast_if_small
from fleetmart.sources.database import Database
from fleetmart.sources.exports import (
    EXPORT_ID,
    insert_new_rows,
    with_export_fingerprint,
    with_export_ids,
)
from fleetmart.sources.inputs import read_inputs
from fleetmart.storage.layouts import by_local_day
from fleetmart.storage.warehouse import Warehouse

MONITOR_METRICS = with_export_ids(by_local_day("ods_monitor_metric", "clock_utc"))


def monitor_samples(
    history: DataFrame, items: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Enrich history rows with host and metric names, which are null for deleted items."""
    micros = col("clock").cast("bigint") * 1_000_000 + floor(col("ns") / 1000)
    return history.join(broadcast_if_small(items), "itemid", "left").select(
        col("itemid").cast("bigint").alias("source_itemid"),
        col("host_code").alias("hostid"),
        col("item_key").alias("itemid"),
        from_epoch_micros(micros).alias("clock_utc"),
        col("value").cast("double"),
        *extra_columns,
    )


@job
def ingest_monitor_history(
    spark: SparkSession,
    source: str | Database,
    warehouse_dir: str | None = None,
    history_table: str = "monitor_history",
    items_table: str = "monitor_items",
) -> DataFrame:
    """Load a monitoring database's history into its raw table, from JDBC or exported tables.

    The table names only apply to JDBC. That read is partitioned by time to avoid skew from
    high-volume items, and samples that are already stored are skipped. Exported rows have no key
    and may repeat across exports, so previously loaded files are skipped by fingerprint instead.
    """
    if isinstance(source, Database):
        history = source.read(spark, history_table, split_column="clock")
        items = source.read(spark, items_table, split_column="itemid")
        samples = monitor_samples(history, items)
        keys = ["source_itemid", "clock_utc", "value"]
    else:
        history, items = read_inputs(spark, source, "monitor_history", "monitor_items")
        samples = monitor_samples(with_export_fingerprint(history), items, [EXPORT_ID])
        keys = [EXPORT_ID]
    return insert_new_rows(
        Warehouse(spark, warehouse_dir), MONITOR_METRICS, samples, keys
    )
