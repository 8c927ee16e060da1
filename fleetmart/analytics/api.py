"""API reliability: traffic by route, error budgets, and errors compared with alerts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, unix_date

from fleetmart.facts import (
    filter_api_requests,
    aggregate_by_local_hour,
    filter_valid_tickets,
    request_count_aggs,
    with_datacenter,
)
from fleetmart.functions.text import url_route
from fleetmart.functions.times import local_date
from fleetmart.jobs import job
from fleetmart.layers.marts import request_availability
from fleetmart.operators.ranking import first_per_key
from fleetmart.sources.inputs import read_input, read_inputs
from fleetmart.vocabulary import HIGH_SEVERITIES

BUDGET_DAYS = 30
TARGET_PCT = 99.9


def aggregate_daily_route_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate API traffic by local day and route, ignoring ids and query strings in URLs."""
    day = local_date(col("timestamp_utc")).alias("log_date")
    return (
        filter_api_requests(requests)
        .groupBy(day, url_route(col("url")).alias("route"))
        .agg(
            *request_count_aggs(),
            count_distinct("url").alias("url_cnt"),
            count_distinct("remote_addr").alias("client_cnt"),
        )
        .select("*", request_availability())
    )


def compute_error_budget(
    requests: DataFrame, target_pct: float = TARGET_PCT
) -> DataFrame:
    """Compute each API URL's rolling availability and the fraction of its error budget used."""
    if not 0 <= target_pct < 100:
        raise ValueError(
            "the availability target must be at least 0 and under 100 percent"
        )
    # Use a Fraction so floating-point error can't flag a URL exactly on target as breached.
    allowed_error_rate = 1 - Fraction(str(target_pct)) / 100
    day = local_date(col("timestamp_utc")).alias("log_date")
    rolling_window = (
        Window.partitionBy("url")
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - BUDGET_DAYS, 0)
    )
    total, errors = col("req_30d"), col("err_30d")
    spent = errors * allowed_error_rate.denominator
    budget = total * allowed_error_rate.numerator
    return (
        filter_api_requests(requests)
        .groupBy(day, "url")
        .agg(*request_count_aggs())
        .withColumns(
            {
                "req_30d": F.sum("req_cnt").over(rolling_window),
                "err_30d": F.sum("err5xx_cnt").over(rolling_window),
            }
        )
        .withColumns(
            {
                "availability_30d_pct": 100 * (total - errors) / total,
                "budget_used": spent / budget,
                "breached": spent > budget,
            }
        )
    )


def join_hourly_errors_with_alerts(
    requests: DataFrame, tickets: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Join API requests and errors per local hour to severe alerts and their top datacenter."""
    traffic = aggregate_by_local_hour(
        filter_api_requests(requests), "timestamp_utc", [], *request_count_aggs()
    )
    severe_tickets = filter_valid_tickets(tickets).filter(
        col("severity").isin(*HIGH_SEVERITIES)
    )
    severe_cnt = count_distinct("ticket_id").alias("severe_cnt")
    host_cnt = count_distinct("host_id").alias("host_cnt")
    alerts = aggregate_by_local_hour(
        severe_tickets, "created_at_utc", [], severe_cnt, host_cnt
    )

    enriched = with_datacenter(severe_tickets, hosts).filter(
        col("datacenter").isNotNull()
    )
    top_datacenters = first_per_key(
        aggregate_by_local_hour(enriched, "created_at_utc", ["datacenter"], severe_cnt),
        ["ts_hour"],
        [desc("severe_cnt"), "datacenter"],
    ).select("ts_hour", col("datacenter").alias("top_datacenter"))
    return traffic.join(
        alerts.join(top_datacenters, "ts_hour", "left"), "ts_hour", "full"
    ).fillna(0)


@job
def api_route_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API traffic by route instead of raw URL."""
    return aggregate_daily_route_traffic(read_input(spark, data_dir, "nginx_access"))


@job
def api_error_budget(
    spark: SparkSession, data_dir: str, target_pct: float = TARGET_PCT
) -> DataFrame:
    """Report each API URL's rolling 30-day availability and error budget consumption."""
    return compute_error_budget(read_input(spark, data_dir, "nginx_access"), target_pct)


@job
def api_errors_vs_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly API errors with severe alerts to show which datacenters affected users."""
    inputs = read_inputs(spark, data_dir, "nginx_access", "alert_tickets", "host_meta")
    return join_hourly_errors_with_alerts(*inputs)
