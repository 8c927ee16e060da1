"""Time series analysis of metrics: overloads, collection gaps, resampling and correlation.

All windows run over hourly or coarser aggregates, so their size is bounded by the time range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    stddev_pop,
    timestamp_add,
    try_divide,
    when,
)

from fleetmart.facts import (
    filter_finite_samples,
    compute_hourly_means,
    filter_percent_samples,
)
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.times import (
    HOUR,
    MINUTE,
    calendar_date,
    hours_between,
    interval_seconds,
    floor_timestamp,
)
from fleetmart.jobs import job
from fleetmart.sources.inputs import read_input
from fleetmart.vocabulary import CPU, OVERLOAD_PCT

_SERIES = ["host_id", "metric_name"]


def find_overload_episodes(
    samples: DataFrame, threshold: float = OVERLOAD_PCT, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours in which a host's mean CPU usage is at least ``threshold``."""
    overloaded = compute_hourly_means(filter_percent_samples(samples, CPU)).filter(
        round_for_comparison(col("avg_value")) >= threshold
    )
    # Gaps and islands: hour minus row number is constant within a run, so it identifies the run.
    row_num = row_number().over(Window.partitionBy("host_id").orderBy("ts_hour"))
    return (
        overloaded.withColumn("run", col("ts_hour") - lit(HOUR) * row_num)
        .groupBy("host_id", "run")
        .agg(
            F.min("ts_hour").alias("start_hour"),
            (F.max("ts_hour") + lit(HOUR)).alias("end_hour"),
            count("*").alias("hour_cnt"),
            avg("avg_value").alias("avg_cpu_pct"),
            F.max("max_value").alias("peak_cpu_pct"),
        )
        .filter(col("hour_cnt") >= min_hours)
        .drop("run")
    )


def find_collection_gaps(
    samples: DataFrame, longest_pause: dt.timedelta = 90 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``longest_pause`` between consecutive readings of a series.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled.
    """
    timestamp = col("clock_utc")
    readings = samples.filter(col("value").isNotNull()).dropna(
        subset=["hostid", "itemid", "clock_utc"]
    )
    buckets = readings.groupBy(
        col("hostid").alias("host_id"),
        col("itemid").alias("metric_name"),
        floor_timestamp(timestamp, longest_pause).alias("slot"),
    ).agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
    gap_duration = col("gap_end_utc") - col("gap_start_utc")
    return (
        buckets.select(
            *_SERIES,
            lag("last")
            .over(Window.partitionBy(*_SERIES).orderBy("slot"))
            .alias("gap_start_utc"),
            col("first").alias("gap_end_utc"),
        )
        .filter(gap_duration > lit(longest_pause))
        .withColumn("gap_seconds", interval_seconds(gap_duration))
    )


def resample_hourly(samples: DataFrame, carry_hours: int = 6) -> DataFrame:
    """Resample each series to hourly means, forward-filling up to ``carry_hours`` of each gap."""
    next_hour = lead("ts_hour").over(Window.partitionBy(*_SERIES).orderBy("ts_hour"))
    missing_hours = coalesce(hours_between(col("ts_hour"), next_hour) - 1, lit(0))
    hour_offset = col("step")
    return (
        compute_hourly_means(filter_finite_samples(samples))
        .withColumn("carried", least(missing_hours, lit(carry_hours)).cast("int"))
        .withColumn("step", explode(sequence(lit(0), "carried")))
        .select(
            *_SERIES,
            timestamp_add("HOUR", hour_offset, "ts_hour").alias("ts_hour"),
            "avg_value",
            when(hour_offset == 0, col("sample_cnt")).otherwise(0).alias("sample_cnt"),
        )
    )


def compute_metric_correlations(
    samples: DataFrame, metric: str = CPU, min_hours: int = 24
) -> DataFrame:
    """Compute per-host Pearson correlations of hourly means of ``metric`` and each other metric."""
    is_base = col("metric_name") == metric
    # Partition by host and day so pairs can be partially aggregated before the final shuffle.
    same_hour_window = (
        Window.partitionBy("host_id", calendar_date(col("ts_hour")))
        .orderBy("ts_hour")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )

    def has_variance(column: str) -> Column:
        return round_for_comparison(F.min(column)) < round_for_comparison(F.max(column))

    coefficient = try_divide(
        covar_pop("avg_value", "base"), stddev_pop("avg_value") * stddev_pop("base")
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), coefficient))
    return (
        compute_hourly_means(filter_finite_samples(samples))
        .withColumn(
            "base", F.max(when(is_base, col("avg_value"))).over(same_hour_window)
        )
        .filter(~is_base & col("base").isNotNull())
        .groupBy(*_SERIES)
        .agg(
            count("*").alias("hour_cnt"),
            when(has_variance("avg_value") & has_variance("base"), clamped).alias(
                "correlation"
            ),
        )
        .filter(col("hour_cnt") >= min_hours)
    )


@job
def cpu_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more hours in which a host's hourly mean CPU was at least 80%."""
    return find_overload_episodes(read_input(spark, data_dir, "zabbix_export"))


@job
def metric_collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the collection of each host's hourly metrics."""
    return find_collection_gaps(read_input(spark, data_dir, "zabbix_export"))


@job
def metric_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every metric series to hourly intervals, forward-filling short gaps."""
    return resample_hourly(read_input(spark, data_dir, "zabbix_export"))


@job
def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each host's CPU usage with its other metrics."""
    return compute_metric_correlations(read_input(spark, data_dir, "zabbix_export"))
