"""The four standard reports. Each reads one mart and is sorted by ``row_no``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, row_number

from fleetmart.functions.times import in_local_month
from fleetmart.jobs import job
from fleetmart.layers.derived import get_or_build_warehouse
from fleetmart.layers.detail import metric_detail
from fleetmart.layers.marts import (
    ALERT_MONTHLY,
    API_AVAILABILITY,
    HOST_AVAILABILITY,
    MART_TABLES,
    TOP_CPU_HOSTS,
    top_hosts_monthly,
)
from fleetmart.layers.raw import RAW_METRICS
from fleetmart.layers.summary import metric_daily
from fleetmart.operators.joins import union_by_name
from fleetmart.operators.ranking import top_n_with_row_number
from fleetmart.storage.warehouse import Warehouse

REPORT_MONTH = dt.date(2026, 1, 1)
REPORT_HOST = "H00001"
PREVIEW_ROWS = 15


def alert_overview(monthly_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` monthly alert summary rows by latest month, then most alerts."""
    order_by = [desc("stat_month"), desc("total_alerts"), asc_nulls_last("datacenter")]
    return top_n_with_row_number(monthly_df, order_by, n)


def top_cpu_hosts(
    top_hosts_df: DataFrame, month: dt.date = REPORT_MONTH, n: int = 10
) -> DataFrame:
    """Return the top ``n`` hosts by CPU usage for the given month."""
    month_df = top_hosts_df.filter(col("stat_month") == month.replace(day=1)).drop(
        "stat_month"
    )
    return top_n_with_row_number(
        month_df, [desc("avg_cpu_pct"), asc_nulls_last("host_id")], n
    )


def host_trend(availability_df: DataFrame, host: str = REPORT_HOST) -> DataFrame:
    """Return the full daily availability history for the given host."""
    window = Window.partitionBy("host_id").orderBy(asc_nulls_last("stat_date"))
    return (
        availability_df.filter(col("host_id") == host).select(
            row_number().over(window).alias("row_no"), "stat_date", "availability_pct"
        )
        # The window puts the host's rows (one per day) in one partition, so a local sort suffices.
        .sortWithinPartitions("row_no")
    )


def get_busiest_apis(availability_df: DataFrame, n: int = 10) -> DataFrame:
    """Return availability for the top ``n`` (date, URL) pairs by requests, omitting the date."""
    order_by = [desc("req_cnt"), asc_nulls_last("log_date"), asc_nulls_last("url")]
    return top_n_with_row_number(availability_df, order_by, n).drop("log_date")


def build_standard_reports(
    warehouse: Warehouse, month: dt.date = REPORT_MONTH, host: str = REPORT_HOST
) -> dict[str, DataFrame]:
    """Return all four full reports keyed by name, reading only the stored marts."""
    return {
        "report_alert_overview": alert_overview(warehouse.read(ALERT_MONTHLY.table)),
        "report_top_cpu_hosts": top_cpu_hosts(
            warehouse.read(TOP_CPU_HOSTS.table), month
        ),
        "report_host_trend": host_trend(warehouse.read(HOST_AVAILABILITY.table), host),
        "report_api_availability": get_busiest_apis(
            warehouse.read(API_AVAILABILITY.table)
        ),
    }


def build_report_previews(
    warehouse: Warehouse,
    month: dt.date = REPORT_MONTH,
    host: str = REPORT_HOST,
    n: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the key metric for each report's first ``n`` rows, along with its total row count."""
    preview_columns = {
        "report_alert_overview": (col("stat_month"), col("datacenter"), "total_alerts"),
        "report_top_cpu_hosts": (lit(month), col("host_id"), "avg_cpu_pct"),
        "report_host_trend": (col("stat_date"), lit(host), "availability_pct"),
        "report_api_availability": (lit(None), col("url"), "availability_pct"),
    }
    previews = []
    for name, report_df in build_standard_reports(warehouse, month, host).items():
        period, subject, metric_col = preview_columns[name]
        preview_df = report_df.select(
            lit(name).alias("report"),
            "row_no",
            period.cast("date").alias("period"),
            subject.alias("subject"),
            col(metric_col).cast("double").alias("figure"),
        )
        previews.append(preview_df)
    row_count = count("*").over(Window.partitionBy("report"))
    return (
        union_by_name(previews)
        .select(
            "report",
            "row_no",
            row_count.alias("total_rows"),
            "period",
            "subject",
            "figure",
        )
        .filter(col("row_no") <= n)
        .orderBy("report", "row_no")
    )


@job
def report_alert_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of the monthly alert summary."""
    return alert_overview(ALERT_MONTHLY.derive(spark, data_dir))


@job
def report_top_cpu_hosts(
    spark: SparkSession, data_dir: str, month: dt.date = REPORT_MONTH
) -> DataFrame:
    """Return the top ten hosts by CPU usage for the given month."""
    raw_df = RAW_METRICS.derive(spark, data_dir).filter(
        in_local_month(col("clock_utc"), month)
    )
    return top_cpu_hosts(top_hosts_monthly(metric_daily(metric_detail(raw_df))), month)


@job
def report_host_trend(
    spark: SparkSession, data_dir: str, host: str = REPORT_HOST
) -> DataFrame:
    """Return the full daily availability history for the given host."""
    return host_trend(HOST_AVAILABILITY.derive(spark, data_dir), host)


@job
def report_api_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability for the top ten (date, API URL) pairs by request count."""
    return get_busiest_apis(API_AVAILABILITY.derive(spark, data_dir))


@job
def report_pack(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview all four reports from the marts, building them first if no warehouse is given."""
    return build_report_previews(
        get_or_build_warehouse(spark, data_dir, warehouse_dir, MART_TABLES)
    )
