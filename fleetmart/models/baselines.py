"""Detect hourly metric anomalies against hour-of-day baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    hour,
    inline,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from fleetmart.facts import filter_finite_samples, compute_hourly_means
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.jobs import job
from fleetmart.sources.inputs import read_input

# Converts median absolute deviation units to standard deviations (Iglewicz and Hoaglin, 1993).
_MAD_TO_SIGMA = 0.6745
_MIN_SPREAD = 1e-6


def detect_baseline_anomalies(
    samples: DataFrame, threshold: float = 3.5, min_days: int = 7
) -> DataFrame:
    """Return hourly means whose absolute robust z-score exceeds ``threshold``.

    Scores are computed per series and hour of day. Each group has one mean per day regardless of
    the host's sampling rate, so the collected list stays small.
    """
    means = col("hours.avg_value")
    z_score = _MAD_TO_SIGMA * try_divide(col("avg_value") - col("baseline"), "spread")
    return (
        compute_hourly_means(filter_finite_samples(samples))
        .groupBy("host_id", "metric_name", hour("ts_hour"))
        .agg(collect_list(struct("ts_hour", "avg_value")).alias("hours"))
        .filter(size("hours") >= min_days)
        .withColumn("baseline", _median(means))
        .withColumn(
            "spread", _median(transform(means, lambda x: F.abs(x - col("baseline"))))
        )
        .select("host_id", "metric_name", inline("hours"), "baseline", "spread")
        .withColumn("score", when(col("spread") >= _MIN_SPREAD, z_score))
        .filter(
            (F.abs("score") > threshold)
            & (round_for_comparison(F.abs("score")) > threshold)
        )
    )


@job
def metric_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hour-of-day baseline for each series and flag anomalous hours."""
    return detect_baseline_anomalies(read_input(spark, data_dir, "zabbix_export"))


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    midpoint = (size(values) - 1) / 2
    return (sorted_values[floor(midpoint)] + sorted_values[ceil(midpoint)]) / 2
