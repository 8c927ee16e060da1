"""Data mart layer (ADS): report-ready tables and additional availability views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lit,
    trunc,
    when,
)

from fleetmart.functions.numbers import (
    round_for_comparison,
    percentage,
    round_half_away,
)
from fleetmart.functions.text import API_PREFIX
from fleetmart.functions.times import calendar_date
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable
from fleetmart.layers.detail import METRIC_DETAIL
from fleetmart.layers.summary import ALERT_DAILY, METRIC_DAILY, REQUEST_DAILY
from fleetmart.operators.ranking import top_per_key
from fleetmart.storage.warehouse import Table
from fleetmart.vocabulary import CPU, OVERLOAD_PCT


def request_availability() -> Column:
    """Build the ``availability_pct`` column from ``req_cnt`` and ``err5xx_cnt``."""
    req_count = col("req_cnt")
    return percentage(req_count - col("err5xx_cnt"), req_count).alias(
        "availability_pct"
    )


def host_availability(
    daily: DataFrame, metric: str = CPU, threshold: float = OVERLOAD_PCT
) -> DataFrame:
    """Return daily host availability: 100 if the daily mean is below the threshold, else 0.

    No shuffle is needed because the summary already has one row per day, host and metric.
    """
    availability_pct = when(col("avg_value") < threshold, 100.0).otherwise(0.0)
    return daily.filter(col("metric_name") == metric).select(
        "stat_date", "host_id", availability_pct.alias("availability_pct")
    )


def top_hosts_monthly(daily: DataFrame, metric: str = CPU, n: int = 10) -> DataFrame:
    """Return the top ``n`` hosts per month by mean of daily means, breaking ties by lowest ID."""
    monthly_df = (
        daily.filter(col("metric_name") == metric)
        .groupBy(trunc("stat_date", "month").alias("stat_month"), "host_id")
        .agg(
            avg("avg_value").alias("avg_cpu_pct"),
            F.max("max_value").alias("peak_cpu_pct"),
        )
    )
    avg_cpu = col("avg_cpu_pct")
    order_by = [round_for_comparison(avg_cpu).desc(), asc_nulls_last("host_id")]
    top_hosts_df = top_per_key(monthly_df, ["stat_month"], order_by, n)
    return top_hosts_df.withColumn("avg_cpu_pct", round_half_away(avg_cpu, 2))


def alert_monthly(daily: DataFrame) -> DataFrame:
    """Aggregate alert counts and recovery time by month and datacenter.

    Recovery time is the unweighted mean of the daily mean durations. To weight each ticket
    equally, use ``analytics.alerts.compute_recovery_times``.
    """

    def count_alerts(severity: str) -> Column:
        return F.sum(when(col("severity") == severity, col("alert_cnt")).otherwise(0))

    return daily.groupBy(
        trunc("alert_date", "month").alias("stat_month"), "datacenter"
    ).agg(
        F.sum("alert_cnt").alias("total_alerts"),
        count_alerts("P0").alias("p0_alerts"),
        count_alerts("P1").alias("p1_alerts"),
        round_half_away(avg("avg_duration_min"), 1).alias("avg_recovery_min"),
    )


def api_availability(daily: DataFrame, prefix: str = API_PREFIX) -> DataFrame:
    """Return the percentage of requests without a server error per day and API URL."""
    return daily.filter(col("url").startswith(prefix)).select(
        "log_date", "url", "req_cnt", "err5xx_cnt", request_availability()
    )


def combined_availability(hosts: DataFrame, apis: DataFrame) -> DataFrame:
    """Union host and API availability, labeling each row with its ``entity_type``."""
    return (
        hosts.select("stat_date", lit("host"), "host_id", "availability_pct")
        .union(apis.select("log_date", lit("api"), "url", "availability_pct"))
        .toDF("stat_date", "entity_type", "entity_id", "availability_pct")
    )


def compute_sample_availability(
    detail_df: DataFrame, metric: str = CPU, threshold: float = OVERLOAD_PCT
) -> DataFrame:
    """Return the percentage of samples below the threshold per day and host."""
    return (
        detail_df.filter(col("metric_name") == metric)
        .groupBy(calendar_date(col("ts_beijing")).alias("stat_date"), "host_id")
        .agg(
            count("*").alias("sample_cnt"),
            count_if(col("metric_value") < threshold).alias("ok_cnt"),
        )
        .withColumn("availability_pct", percentage(col("ok_cnt"), col("sample_cnt")))
    )


def compute_url_availability(apis: DataFrame) -> DataFrame:
    """Return request-weighted availability per API URL across all days."""
    return (
        apis.groupBy("url")
        .agg(F.sum("req_cnt").alias("req_cnt"), F.sum("err5xx_cnt").alias("err5xx_cnt"))
        .select("*", request_availability())
    )


HOST_AVAILABILITY = DerivedTable(
    Table("ads_host_availability", ("stat_date",)),
    host_availability,
    (METRIC_DAILY,),
    row_by_row=True,
)
TOP_CPU_HOSTS = DerivedTable(
    Table("ads_top_cpu_host_monthly", ("stat_month",)),
    top_hosts_monthly,
    (METRIC_DAILY,),
)
ALERT_MONTHLY = DerivedTable(
    Table("ads_alert_monthly_summary"), alert_monthly, (ALERT_DAILY,)
)
API_AVAILABILITY = DerivedTable(
    Table("ads_api_availability", ("log_date",)),
    api_availability,
    (REQUEST_DAILY,),
    row_by_row=True,
)
MART_TABLES = (HOST_AVAILABILITY, TOP_CPU_HOSTS, ALERT_MONTHLY, API_AVAILABILITY)

AVAILABILITY = DerivedTable(
    Table("ads_availability", ("stat_date",)),
    combined_availability,
    (HOST_AVAILABILITY, API_AVAILABILITY),
)


@job
def ads_host_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily host availability table, which is based on mean CPU usage."""
    return HOST_AVAILABILITY.publish(spark, data_dir, warehouse_dir)


@job
def ads_top_cpu_host_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of the top ten hosts by CPU usage per month."""
    return TOP_CPU_HOSTS.publish(spark, data_dir, warehouse_dir)


@job
def ads_alert_monthly_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of monthly alert totals and recovery times per datacenter."""
    return ALERT_MONTHLY.publish(spark, data_dir, warehouse_dir)


@job
def ads_api_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of daily availability per API URL."""
    return API_AVAILABILITY.publish(spark, data_dir, warehouse_dir)


@job
def ads_availability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the combined host and API availability table."""
    return AVAILABILITY.publish(spark, data_dir, warehouse_dir)


@job
def host_sample_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily host availability as the percentage of CPU samples below 80% usage."""
    return compute_sample_availability(METRIC_DETAIL.derive(spark, data_dir))


@job
def api_availability_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability per API URL across all days."""
    return compute_url_availability(API_AVAILABILITY.derive(spark, data_dir))
