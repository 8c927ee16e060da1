"""Web traffic volume and peak request rates by caller."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from fleetmart.facts import filter_requests_with_caller, request_count_aggs
from fleetmart.functions.numbers import byte_count
from fleetmart.functions.text import is_not_found
from fleetmart.functions.times import MINUTE, local_date, local_month
from fleetmart.jobs import job
from fleetmart.operators.joins import lookup
from fleetmart.operators.sequences import rolling_total
from fleetmart.sources.inputs import read_input, read_inputs


def compute_peak_rates(
    requests: DataFrame, window_duration: dt.timedelta = MINUTE
) -> DataFrame:
    """Compute each caller's peak request count over sliding windows ending on each local day."""
    timestamp = col("timestamp_utc")
    per_timestamp = (
        filter_requests_with_caller(requests)
        .groupBy("remote_addr", timestamp)
        .agg(
            count("*").alias("n"),
            count_if(is_not_found(col("status"))).alias("not_found"),
        )
    )
    return (
        rolling_total(
            per_timestamp,
            ["remote_addr"],
            "timestamp_utc",
            window_duration,
            "n",
            "rate",
        )
        .groupBy(local_date(timestamp).alias("log_date"), "remote_addr")
        .agg(
            F.sum("n").alias("req_cnt"),
            F.sum("not_found").alias("err404_cnt"),
            F.max("rate").alias("peak_rate"),
            F.min(struct(-col("rate"), timestamp))["timestamp_utc"].alias(
                "peak_at_utc"
            ),
        )
    )


def aggregate_traffic_by_caller(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute monthly traffic and request share for external callers and each business line."""
    month = local_month(col("timestamp_utc")).alias("stat_month")
    per_address = (
        requests.filter(col("timestamp_utc").isNotNull())
        .groupBy(month, "remote_addr")
        .agg(
            *request_count_aggs(), F.sum(byte_count(col("bytes"))).alias("total_bytes")
        )
    )
    fleet_addresses = (
        hosts.filter(col("ip").isNotNull())
        .groupBy(col("ip").alias("remote_addr"))
        .agg(lit("fleet").alias("caller_kind"), F.min("biz_line").alias("biz_line"))
    )
    month_total = F.sum("req_cnt").over(Window.partitionBy("stat_month"))
    return (
        lookup(per_address, fleet_addresses, ["remote_addr"])
        .fillna({"caller_kind": "outside"})
        .groupBy("stat_month", "caller_kind", "biz_line")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("req_cnt", "err5xx_cnt", "total_bytes")
            )
        )
        .withColumn("share_pct", 100 * col("req_cnt") / month_total)
    )


@job
def client_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each caller's daily peak 60-second rate, to detect scanners and set rate limits."""
    return compute_peak_rates(read_input(spark, data_dir, "nginx_access"))


@job
def internal_caller_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly web traffic, split between external callers and internal business lines."""
    return aggregate_traffic_by_caller(
        *read_inputs(spark, data_dir, "nginx_access", "host_meta")
    )
