"""Combined metric and alert summaries for dashboards and the weekly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    trunc,
    try_divide,
    unix_date,
    when,
)

from fleetmart.facts import (
    filter_finite_samples,
    filter_percent_samples,
    filter_valid_tickets,
    with_datacenter,
    with_owner,
)
from fleetmart.functions.times import local_date
from fleetmart.jobs import job
from fleetmart.operators.joins import union_by_name
from fleetmart.sources.inputs import read_inputs
from fleetmart.vocabulary import (
    CPU,
    DISK,
    MEMORY,
    NETWORK,
    OVERLOAD_PCT,
    HIGH_SEVERITIES,
    SEVERITIES,
)

_INPUTS = ("zabbix_export", "alert_tickets", "host_meta")


def compute_daily_health(
    samples: DataFrame, tickets: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return one wide row for each host and local day with a core metric sample or a ticket."""

    def metric_value(metric: str) -> Column:
        return when(col("metric_name") == metric, col("value"))

    core_samples = filter_finite_samples(samples).filter(
        col("metric_name").isin(CPU, MEMORY, DISK, NETWORK)
    )
    severities = lit(list(SEVERITIES))
    # Aggregate severity as a numeric rank so Spark can still use hash aggregation.
    worst_rank = F.min(nullif(array_position(severities, col("severity")), lit(0)))
    daily = (
        _union_host_events(core_samples, tickets)
        .groupBy("stat_date", "host_id")
        .agg(
            avg(metric_value(CPU)).alias("cpu_avg"),
            avg(metric_value(MEMORY)).alias("mem_avg"),
            F.max(metric_value(DISK)).alias("disk_max"),
            avg(metric_value(NETWORK)).alias("net_avg"),
            count("ticket_id").alias("alert_cnt"),
            get(severities, worst_rank.cast("int") - 1).alias("worst_severity"),
        )
    )
    keys = daily.columns[:2]
    measures = daily.columns[2:]
    return with_owner(daily, hosts).select(*keys, "datacenter", "biz_line", *measures)


def build_weekly_report(
    samples: DataFrame, tickets: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Summarize hosts, CPU usage, alerts and the change in alerts by local week and datacenter."""
    per_host = (
        _union_host_events(filter_percent_samples(samples, CPU), tickets)
        .groupBy(trunc("stat_date", "week").alias("week_start"), "host_id")
        .agg(
            count("value").alias("samples"),
            F.sum("value").alias("cpu_sum"),
            count_if(col("value") < OVERLOAD_PCT).alias("calm_samples"),
            count("ticket_id").alias("alerts"),
            count_if(col("severity").isin(*HIGH_SEVERITIES)).alias("severe"),
        )
    )
    weekly = (
        with_datacenter(per_host, hosts)
        .groupBy("week_start", "datacenter")
        .agg(
            count_if(col("samples") > 0).alias("host_cnt"),
            try_divide(F.sum("cpu_sum"), F.sum("samples")).alias("avg_cpu_pct"),
            try_divide(F.sum("calm_samples") * 100, F.sum("samples")).alias(
                "availability_pct"
            ),
            F.sum("alerts").alias("alert_cnt"),
            F.sum("severe").alias("severe_cnt"),
        )
    )
    prev_week_window = (
        Window.partitionBy("datacenter")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    alert_change = col("alert_cnt") - F.max("alert_cnt").over(prev_week_window)
    return weekly.withColumn("alert_change", alert_change)


@job
def host_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host and day with its four core metrics, alerts and owner."""
    return compute_daily_health(*read_inputs(spark, data_dir, *_INPUTS))


@job
def weekly_datacenter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly host counts, CPU usage, availability and alerts per datacenter."""
    return build_weekly_report(*read_inputs(spark, data_dir, *_INPUTS))


def _union_host_events(samples: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union samples and tickets so that a single aggregation replaces a full outer join."""
    return union_by_name(
        [
            samples.withColumn("stat_date", local_date(col("clock_utc"))),
            filter_valid_tickets(tickets).withColumn(
                "stat_date", local_date(col("created_at_utc"))
            ),
        ]
    )
