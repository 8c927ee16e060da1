"""Forecast the number of days until each host's disk is full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from fleetmart.facts import compute_daily_means, filter_percent_samples
from fleetmart.jobs import job
from fleetmart.sources.inputs import read_input
from fleetmart.vocabulary import DISK

# Slopes below this magnitude (percentage points per day) are floating-point noise and set to zero.
_MIN_SLOPE = 1e-6


def fit_disk_trends(
    samples: DataFrame, recent_days: int = 14, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares line to each host's recent daily means and extrapolate to 100% usage."""
    last_date = F.max("stat_date").over(Window.partitionBy("host_id"))
    raw_slope = regr_slope("avg_value", "day")
    slope = col("slope_per_day")
    days_to_full = greatest(try_divide(100 - col("level_pct"), slope), lit(0.0))
    return (
        compute_daily_means(filter_percent_samples(samples, DISK))
        .withColumn("last_date", last_date)
        .withColumn("day", datediff("stat_date", "last_date"))
        .filter(col("day") > -recent_days)
        .groupBy("host_id", "last_date")
        .agg(
            count("*").alias("day_cnt"),
            when(F.abs(raw_slope) < _MIN_SLOPE, 0.0)
            .otherwise(raw_slope)
            .alias("slope_per_day"),
            regr_intercept("avg_value", "day").alias("level_pct"),
        )
        .filter(col("day_cnt") >= min_days)
        .withColumn("days_to_full", when(slope > 0, days_to_full))
    )


@job
def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's recent disk usage growth and the days until its disk is full."""
    return fit_disk_trends(read_input(spark, data_dir, "zabbix_export"))
