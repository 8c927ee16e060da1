"""Streaming tables built from metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    lit,
    max_by,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from fleetmart.facts import filter_finite_samples
from fleetmart.functions.times import HOUR, local_date
from fleetmart.jobs import job
from fleetmart.layers.detail import metric_detail
from fleetmart.layers.summary import metric_daily
from fleetmart.operators.joins import lookup
from fleetmart.sources.inputs import stream_input
from fleetmart.storage.layouts import by_hour, by_local_day
from fleetmart.storage.warehouse import Table, Warehouse, collect_periods
from fleetmart.streaming.sinks import (
    BATCH_ID,
    append_batch,
    by_batch,
    on_changed_groups,
    start,
    affected_partitions,
    upsert,
)

LIVE_METRIC_DAILY = Table("live_host_metric_daily", ("stat_date",))
UNIQUE_SAMPLES = by_batch(by_hour("live_unique_samples", "clock_utc"))
INCOMPLETE_SAMPLES = by_batch(Table("quarantine_incomplete_samples"))
# Partitioned by reading date, so long-inactive series are never rewritten.
LATEST_READINGS = by_local_day("live_latest_readings", "latest_utc")

SILENCE_THRESHOLD = 2 * HOUR

_SERIES_KEY = ["host_id", "metric_name"]


def start_metric_daily(
    warehouse: Warehouse, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily metric summary, using the same transforms as the batch layers."""

    def process_batch(updates: DataFrame, _: int) -> None:
        upsert(warehouse, LIVE_METRIC_DAILY, ["stat_date", *_SERIES_KEY], updates)

    writer = on_changed_groups(metric_daily(metric_detail(samples)), process_batch)
    return start(warehouse, LIVE_METRIC_DAILY, writer, every)


def start_deduplication(
    warehouse: Warehouse, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated samples and quarantine those with an incomplete key.

    Duplicates share a timestamp, so only that hour's partition is checked, even for late data.
    """
    has_complete_key = (
        col("hostid").isNotNull()
        & col("itemid").isNotNull()
        & col("clock_utc").isNotNull()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            warehouse, INCOMPLETE_SAMPLES, batch_df.filter(~has_complete_key), batch_id
        )
        new_samples = batch_df.filter(has_complete_key).distinct()
        if warehouse.exists(UNIQUE_SAMPLES):
            existing = warehouse.read(
                UNIQUE_SAMPLES, affected_partitions(UNIQUE_SAMPLES, new_samples)
            )
            prior_samples = existing.filter(col(BATCH_ID) < batch_id)
            # Semi-join first so a small batch can be broadcast without shuffling the stored rows.
            duplicates = lookup(
                prior_samples, new_samples, batch_df.columns, "left_semi"
            )
            new_samples = lookup(new_samples, duplicates, batch_df.columns, "left_anti")
        append_batch(warehouse, UNIQUE_SAMPLES, new_samples, batch_id)

    return start(
        warehouse,
        UNIQUE_SAMPLES,
        samples.writeStream.foreachBatch(process_batch),
        every,
    )


def start_latest_readings(
    warehouse: Warehouse, samples: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading for each series.

    For partition pruning, each series' state also tracks its sample dates and the earliest date in
    its most recent batch. Its stored row can only be in the partition for that date, a later one
    or the preceding sample date, so no other partitions are scanned.
    """
    sample_date = local_date(col("clock_utc"))
    reading = struct(
        col("clock_utc").alias("latest_utc"), col("value").alias("latest_value")
    )
    series_state = (
        filter_finite_samples(samples)
        .withColumn("arrival", struct(current_timestamp(), -unix_date(sample_date)))
        .groupBy(_SERIES_KEY)
        .agg(
            F.max(reading).alias("reading"),
            collect_set(sample_date).alias("days"),
            max_by(sample_date, "arrival").alias("since"),
        )
    )
    prior_days = F.filter("days", lambda day: day < col("since"))
    candidate_days = F.filter("days", lambda day: day >= col("oldest"))

    def process_batch(updates: DataFrame, _: int) -> None:
        with_lower_bound = updates.withColumn(
            "oldest", coalesce(array_max(prior_days), "since")
        )
        days = collect_periods(with_lower_bound, explode(candidate_days))
        readings = updates.select(*_SERIES_KEY, "reading.*")
        upsert(warehouse, LATEST_READINGS, _SERIES_KEY, readings, periods=days)

    return start(
        warehouse,
        LATEST_READINGS,
        on_changed_groups(series_state, process_batch),
        every,
    )


def latest_readings(warehouse: Warehouse) -> DataFrame:
    """Return the latest reading for each series, flagging stale series as ``silent``.

    A series is stale if it lags the newest reading overall by more than ``SILENCE_THRESHOLD``.
    """
    readings = warehouse.read(LATEST_READINGS)
    max_timestamp = readings.agg(F.max("latest_utc")).scalar()
    return readings.withColumn(
        "silent", col("latest_utc") + lit(SILENCE_THRESHOLD) < max_timestamp
    )


@job
def stream_host_metric_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge new samples into the daily metric summary, updating past days for late data."""
    warehouse = Warehouse(spark, warehouse_dir)
    samples = stream_input(spark, data_dir, "zabbix_export")
    start_metric_daily(warehouse, samples, every).awaitTermination()
    return warehouse.read(LIVE_METRIC_DAILY)


@job
def stream_metric_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate an at-least-once metric stream so that each sample is stored once."""
    warehouse = Warehouse(spark, warehouse_dir)
    samples = stream_input(spark, data_dir, "zabbix_export")
    start_deduplication(warehouse, samples, every).awaitTermination()
    return warehouse.read(UNIQUE_SAMPLES).drop(BATCH_ID)


@job
def stream_host_latest_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each host's latest readings and flag series that have stopped reporting."""
    warehouse = Warehouse(spark, warehouse_dir)
    samples = stream_input(spark, data_dir, "zabbix_export")
    start_latest_readings(warehouse, samples, every).awaitTermination()
    return latest_readings(warehouse)
