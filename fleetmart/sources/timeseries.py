"""Ingestion of labelled time-series blocks into the metric feed schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, when

from fleetmart.functions.numbers import is_finite
from fleetmart.functions.times import from_epoch_micros
from fleetmart.jobs import job
from fleetmart.sources.exports import insert_new_rows
from fleetmart.sources.inputs import read_input
from fleetmart.storage.layouts import by_local_day
from fleetmart.storage.warehouse import Warehouse

TIMESERIES_METRICS = by_local_day("ods_timeseries_metric", "clock_utc")

# The source label for each metric feed column.
COLUMN_LABELS = {"hostid": "host_id", "itemid": "__name__"}


def label(name: str) -> Column:
    """Return the value of a block's first label with the given name, or null if there is none."""
    return get(F.filter("label_pairs", lambda pair: pair["name"] == name), 0)["value"]


def timeseries_samples(
    blocks: DataFrame, column_labels: Mapping[str, str] = COLUMN_LABELS
) -> DataFrame:
    """Deduplicate blocks and explode their samples. Stale markers and infinities become null."""
    labels = [label(name).alias(column) for column, name in column_labels.items()]
    value = col("sample.value")
    return (
        blocks.select("block_id", *labels, "samples")
        .dropDuplicates(["block_id"])
        .select(
            "block_id", *column_labels, posexplode("samples").alias("place", "sample")
        )
        .select(
            "block_id",
            (col("place") + 1).alias("sample_no"),
            *column_labels,
            from_epoch_micros(col("sample.ts_ms") * 1000).alias("clock_utc"),
            when(is_finite(value), value).alias("value"),
        )
    )


@job
def ingest_timeseries_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load time-series blocks into their raw table as metric samples, skipping duplicate blocks."""
    samples = timeseries_samples(read_input(spark, data_dir, "timeseries_export"))
    warehouse = Warehouse(spark, warehouse_dir)
    return insert_new_rows(warehouse, TIMESERIES_METRICS, samples, samples.columns)
