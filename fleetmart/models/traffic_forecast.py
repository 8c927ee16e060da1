"""Forecast next week's hourly API traffic as recent level * weekday factor * hourly share.

Each component is a median or a mean of shares, so the forecast is robust to outliers such as a
single retry storm or scanner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    median,
    pmod,
    sequence,
    timestamp_add,
    try_divide,
)

from fleetmart.facts import filter_api_requests, aggregate_by_local_hour
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.times import hours_between, timestamp_literal
from fleetmart.jobs import job
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_input

FORECAST_START = dt.date(2026, 3, 25)

_WEEK_HOURS = 7 * 24


def forecast_week(
    requests: DataFrame, start: dt.date = FORECAST_START, level_days: int = 21
) -> DataFrame:
    """Return forecast and actual counts for 168 local hours from ``start``, fit on earlier data."""
    # Hours are offsets from the start, so history is negative. Later steps use only these counts.
    counts = aggregate_by_local_hour(
        filter_api_requests(requests), "timestamp_utc", [], count("*").alias("n")
    )
    hour_offset = hours_between(timestamp_literal(start), col("ts_hour"))
    hourly = materialize(counts.select(hour_offset.alias("hour_no"), "n"))
    history = _with_calendar(hourly.filter(col("hour_no") < 0))

    daily = _daily_totals(history)
    weekday_factors = _weekday_factors(daily)
    level = (
        daily.filter(col("day") >= -level_days)
        .join(weekday_factors, "weekday", "left")
        .agg(median(try_divide("total", coalesce("factor", lit(1.0)))))
        .scalar()
    )
    forecast = level * coalesce("factor", lit(1.0)) * col("share")
    horizon = requests.sparkSession.range(_WEEK_HOURS, numPartitions=1).toDF("hour_no")
    return (
        _with_calendar(horizon)
        .join(weekday_factors, "weekday", "left")
        .join(_hour_shares(history), "hour", "left")
        .join(hourly, "hour_no", "left")
        .select(
            timestamp_add("HOUR", "hour_no", timestamp_literal(start)).alias("ts_hour"),
            coalesce("n", lit(0)).alias("actual_cnt"),
            round_for_comparison(coalesce(forecast, lit(0.0))).alias("forecast_cnt"),
        )
    )


@job
def api_traffic_forecast(
    spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly API traffic from its daily and weekly seasonality."""
    return forecast_week(read_input(spark, data_dir, "nginx_access"), start)


def _with_calendar(df: DataFrame) -> DataFrame:
    day = floor(col("hour_no") / 24)
    return df.withColumns(
        {"day": day, "weekday": pmod(day, 7), "hour": pmod("hour_no", 24)}
    )


def _daily_totals(history: DataFrame) -> DataFrame:
    """Return daily request counts since the first observed day, zero-filling missing days."""
    date_spine = history.agg(F.min("day").alias("first")).select(
        explode(sequence("first", lit(-1))).alias("day"), lit(0).alias("n")
    )
    return (
        date_spine.unionByName(history.select("day", "n"))
        .groupBy("day", pmod("day", 7).alias("weekday"))
        .agg(F.sum("n").alias("total"))
    )


def _weekday_factors(daily: DataFrame) -> DataFrame:
    week_mean = avg("total").over(Window.partitionBy(floor(col("day") / 7)))
    ratios = daily.withColumn("relative", try_divide("total", week_mean))
    return ratios.groupBy("weekday").agg(median("relative").alias("factor"))


def _hour_shares(history: DataFrame) -> DataFrame:
    active_days = history.agg(count_distinct("day")).scalar()
    share = col("n") / F.sum("n").over(Window.partitionBy("day"))
    sums = (
        history.withColumn("of_day", share)
        .groupBy("hour")
        .agg(F.sum("of_day").alias("sum"))
    )
    return sums.select("hour", (col("sum") / active_days).alias("share"))
