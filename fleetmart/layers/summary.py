"""Summary layer (DWS): detail tables aggregated by local date."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    percentile,
    pmod,
    size,
    when,
    xxhash64,
)

from fleetmart.functions.text import is_not_found, is_server_error
from fleetmart.functions.times import calendar_date
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable
from fleetmart.layers.detail import ALERT_DETAIL, METRIC_DETAIL, REQUEST_DETAIL
from fleetmart.operators.summaries import summarize_integers
from fleetmart.session import exceeds_one_task
from fleetmart.storage.warehouse import Table


def metric_daily(
    detail: DataFrame, fraction: float = 0.95, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the mean, max, min, exact percentile and count per day, host and metric.

    ``extra`` adds further aggregate expressions.

    The percentile is partially aggregated into counts per distinct value before the shuffle.
    Values have two decimal places, so regardless of sample volume a group holds at most 10,001
    counts for a percentage and under two million for any ``decimal(6,2)``.
    """
    value = col("metric_value")
    stat_date = calendar_date(col("ts_beijing")).alias("stat_date")
    return detail.groupBy(stat_date, "host_id", "metric_name").agg(
        # Divide the exact sum, since Spark's avg of this decimal keeps only six decimal places.
        (F.sum(value).cast("double") / count(value)).alias("avg_value"),
        F.max(value).alias("max_value"),
        F.min(value).alias("min_value"),
        percentile(value.cast("double"), fraction).alias("p95_value"),
        count("*").alias("sample_cnt"),
        *extra,
    )


def whole_metric_daily(
    detail: DataFrame, fraction: float = 0.95, part_rows: int = 500_000
) -> DataFrame:
    """Return the same rows as ``metric_daily``, optimized for materializing the full result.

    Spark's percentile sorts every sample and shuffles one record per series and task, so its cost
    grows with the number of tasks a day spans. Large inputs are instead bucketed by day and host,
    about ``part_rows`` samples per bucket, and their value counts are shuffled as Parquet blocks.
    """
    if not exceeds_one_task(detail):
        return metric_daily(detail, fraction)
    samples_df = detail.select(
        calendar_date(col("ts_beijing")).alias("stat_date"),
        "host_id",
        "metric_name",
        (col("metric_value") * 100).cast("int").alias("hundredths"),
    )
    (max_daily_rows,) = (
        samples_df.groupBy("stat_date").count().agg(F.max("count")).first()
    )
    bucket = pmod(
        xxhash64("host_id"), lit(math.ceil((max_daily_rows or 1) / part_rows))
    )
    stats_df = summarize_integers(
        samples_df.withColumn("_part", bucket.cast("int")),
        ["stat_date", "_part"],
        ["host_id", "metric_name"],
        "hundredths",
        fraction,
    )

    position = (col("value_cnt") - 1) * fraction
    lower = col("below") / 100
    upper = col("above") / 100
    interpolated = (ceil(position) - position) * lower + (
        position - floor(position)
    ) * upper
    value_type = detail.schema["metric_value"].dataType
    return stats_df.select(
        "stat_date",
        "host_id",
        "metric_name",
        (col("total") / 100 / col("value_cnt")).alias("avg_value"),
        (col("greatest") * Decimal("0.01")).cast(value_type).alias("max_value"),
        (col("least") * Decimal("0.01")).cast(value_type).alias("min_value"),
        when(lower == upper, lower).otherwise(interpolated).alias("p95_value"),
        col("row_cnt").alias("sample_cnt"),
    )


def alert_daily(detail: DataFrame) -> DataFrame:
    """Summarize tickets and affected hosts by day, datacenter, business line and severity."""
    # Streaming does not support count_distinct, so use collect_set, bounded by the fleet size.
    host_count = (
        size(collect_set("host_id"))
        if detail.isStreaming
        else count_distinct("host_id")
    )
    return detail.groupBy("alert_date", "datacenter", "biz_line", "severity").agg(
        count("*").alias("alert_cnt"),
        F.sum("duration_min").alias("total_duration_min"),
        avg("duration_min").alias("avg_duration_min"),
        host_count.cast("bigint").alias("affected_host_cnt"),
    )


def request_daily(detail: DataFrame) -> DataFrame:
    """Aggregate request, byte, 5xx and 404 counts by day and URL."""
    return detail.groupBy("log_date", "url").agg(
        count("*").alias("req_cnt"),
        F.sum("bytes_clean").alias("total_bytes"),
        count_if(is_server_error(col("status"))).alias("err5xx_cnt"),
        count_if(is_not_found(col("status"))).alias("err404_cnt"),
    )


METRIC_DAILY = DerivedTable(
    Table("dws_host_metric_daily", ("stat_date",)),
    metric_daily,
    (METRIC_DETAIL,),
    to_store=whole_metric_daily,
)
ALERT_DAILY = DerivedTable(Table("dws_alert_daily"), alert_daily, (ALERT_DETAIL,))
REQUEST_DAILY = DerivedTable(
    Table("dws_nginx_daily", ("log_date",)), request_daily, (REQUEST_DETAIL,)
)
SUMMARY_TABLES = (METRIC_DAILY, ALERT_DAILY, REQUEST_DAILY)


@job
def dws_host_metric_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily host metrics summary."""
    return METRIC_DAILY.publish(spark, data_dir, warehouse_dir)


@job
def dws_alert_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily alert summary."""
    return ALERT_DAILY.publish(spark, data_dir, warehouse_dir)


@job
def dws_nginx_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily summary of requests per URL."""
    return REQUEST_DAILY.publish(spark, data_dir, warehouse_dir)
