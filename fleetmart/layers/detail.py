"""The detail layer (dwd): one clean row per raw row, with standard names and local times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetmart.functions.numbers import byte_count, round_to_two_decimals
from fleetmart.functions.times import (
    HOUR,
    LOCAL_ZONE,
    REQUEST_ZONE,
    as_instant,
    calendar_date,
    local_date,
    local_time,
    floor_timestamp,
)
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable
from fleetmart.layers.upstream import HOSTS, REQUESTS, SAMPLES, TICKETS
from fleetmart.storage.warehouse import Table


def metric_detail(
    samples: DataFrame,
    zone: str = LOCAL_ZONE,
    precision: int = 6,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Standardize samples with a non-null value; ``keep`` lists extra columns to pass through.

    A value that doesn't fit ``decimal(precision, 2)`` fails the job instead of being coerced. Every
    metric is labelled ``pct``; ``governance.convert_units`` relabels non-percentage metrics.
    """
    local_ts = local_time(col("clock_utc"), zone)
    return samples.filter(col("value").isNotNull()).select(
        col("hostid").alias("host_id"),
        col("itemid").alias("metric_name"),
        local_ts.alias("ts_beijing"),
        floor_timestamp(local_ts, HOUR).alias("ts_hour"),
        round_to_two_decimals(col("value"), precision).alias("metric_value"),
        lit("pct").alias("metric_unit"),
        *keep,
    )


def alert_detail(
    tickets: DataFrame, hosts: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Enrich tickets that have an ID with local time and the host's datacenter and business line.

    The left join keeps tickets with no matching host, and duplicate host rows fan out their
    tickets. Spark broadcasts the host table if it is small, and otherwise splits skewed partitions
    at runtime.
    """
    created_at_utc = col("created_at_utc")
    return (
        tickets.filter(col("ticket_id").isNotNull())
        .join(hosts.select("host_id", "datacenter", "biz_line"), "host_id", "left")
        .select(
            "ticket_id",
            local_time(created_at_utc, zone).alias("created_at"),
            local_date(created_at_utc, zone).alias("alert_date"),
            "host_id",
            "datacenter",
            "biz_line",
            "alert_type",
            "severity",
            "status",
            "duration_min",
        )
    )


def request_detail(requests: DataFrame, zone: str = REQUEST_ZONE) -> DataFrame:
    """Derive the UTC instant, local time, local date and byte count of timestamped requests."""
    utc = col("timestamp_utc")
    return requests.filter(utc.isNotNull()).select(
        "remote_addr",
        as_instant(utc).alias("ts_utc"),
        local_time(utc, zone).alias("ts_beijing"),
        "method",
        "url",
        "status",
        byte_count(col("bytes")).alias("bytes_clean"),
        local_date(utc, zone).alias("log_date"),
    )


METRIC_DETAIL = DerivedTable(
    Table(
        "dwd_host_metric_dtl",
        partition_by=("stat_date",),
        derived={"stat_date": lambda: calendar_date(col("ts_beijing"))},
    ),
    metric_detail,
    (SAMPLES,),
    row_by_row=True,
)
ALERT_DETAIL = DerivedTable(Table("dwd_alert_dtl"), alert_detail, (TICKETS, HOSTS))
REQUEST_DETAIL = DerivedTable(
    Table("dwd_nginx_log_dtl", ("log_date",)),
    request_detail,
    (REQUESTS,),
    row_by_row=True,
)
DETAIL_TABLES = (METRIC_DETAIL, ALERT_DETAIL, REQUEST_DETAIL)


@job
def dwd_host_metric_dtl(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail table of cleaned metric samples."""
    return METRIC_DETAIL.publish(spark, data_dir, warehouse_dir)


@job
def dwd_alert_dtl(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail table of cleaned tickets enriched with host ownership."""
    return ALERT_DETAIL.publish(spark, data_dir, warehouse_dir)


@job
def dwd_nginx_log_dtl(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail table of cleaned web requests."""
    return REQUEST_DETAIL.publish(spark, data_dir, warehouse_dir)
