"""Approximate non-additive metrics (percentiles, distinct counts, top URLs) using sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from fleetmart.facts import (
    filter_requests_with_caller,
    filter_valid_tickets,
    join_samples_with_owner,
    with_datacenter,
)
from fleetmart.functions.numbers import is_finite
from fleetmart.functions.text import is_server_error
from fleetmart.functions.times import local_date, local_month
from fleetmart.jobs import job
from fleetmart.sources.inputs import read_input, read_inputs
from fleetmart.storage.warehouse import Table, Warehouse

METRIC_SKETCHES = Table("sketch_metric_daily")
ALERT_SKETCHES = Table("sketch_alert_hosts_daily")

# A KLL sketch of this size takes about 25 kB and has a rank error below 0.3 percent.
_KLL_SIZE = 1000
# A theta sketch of 2^14 entries takes at most 128 kB. It is exact up to that cardinality, has a
# standard error of 0.8 percent above it, and is unaffected by row order or duplicates.
_THETA_BITS = 14
_PERCENTILES = {"p50_value": 0.5, "p95_value": 0.95, "p99_value": 0.99}


def build_metric_sketches(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch and an exact count per local date, datacenter and metric."""
    valid_samples = samples.filter(
        col("itemid").isNotNull()
        & col("clock_utc").isNotNull()
        & is_finite(col("value"))
    ).withColumnsRenamed({"hostid": "host_id", "itemid": "metric_name"})
    return (
        join_samples_with_owner(valid_samples, hosts)
        .groupBy(
            local_date(col("clock_utc")).alias("stat_date"), "datacenter", "metric_name"
        )
        .agg(
            count("*").alias("sample_cnt"),
            kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge daily metric sketches to estimate monthly percentiles."""
    keys = ["stat_month", "datacenter", "metric_name"]
    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(_PERCENTILES.values()))
    )
    percentile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(_PERCENTILES)
    ]
    return (
        sketches.withColumn("stat_month", trunc("stat_date", "month"))
        .groupBy(*keys)
        .agg(F.sum("sample_cnt").alias("sample_cnt"), quantiles.alias("quantiles"))
        .select(*keys, "sample_cnt", *percentile_cols)
    )


def build_alert_sketches(tickets: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build a sketch of alerting hosts and an exact ticket count per local date and datacenter."""
    alert_date = local_date(col("created_at_utc")).alias("alert_date")
    return (
        with_datacenter(
            filter_valid_tickets(tickets).groupBy(alert_date, "host_id").count(), hosts
        )
        .groupBy("alert_date", "datacenter")
        .agg(
            F.sum("count").alias("alert_cnt"),
            _distinct_sketch(col("host_id")).alias("sketch"),
        )
    )


def estimate_affected_hosts(sketches: DataFrame) -> DataFrame:
    """Merge daily alert sketches to estimate distinct hosts per week, per month and overall."""
    starts = array(trunc("alert_date", "week"), trunc("alert_date", "month"), lit(None))
    periods = map_from_arrays(lit(["week", "month", "all"]), starts)
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "datacenter")
        .agg(
            F.sum("alert_cnt").alias("alert_cnt"),
            _distinct_estimate(col("sketch")).alias("affected_host_est"),
        )
    )


def estimate_rolling_clients(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients over trailing 1, 7 and 30 day windows for each local date."""
    address = col("remote_addr")
    daily_sketches = (
        filter_requests_with_caller(requests)
        .groupBy(local_date(col("timestamp_utc")).alias("day"))
        .agg(
            count("*").alias("requests"),
            _distinct_sketch(address).alias("callers"),
            _distinct_sketch(when(is_server_error(col("status")), address)).alias(
                "failed"
            ),
        )
    )
    age = col("age")
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(30)))))
        .groupBy(date_add("day", age).alias("log_date"))
        .agg(
            F.sum(when(age == 0, col("requests"))).alias("req_cnt"),
            *(
                _distinct_estimate(when(age < days, col("callers"))).alias(
                    f"clients_{days}d"
                )
                for days in (1, 7, 30)
            ),
            _distinct_estimate(col("failed")).alias("failed_clients_30d"),
        )
        .filter(col("req_cnt").isNotNull())
    )


def find_frequent_urls(
    requests: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find URLs with at least ``min_share`` of a month's requests, without shuffling all URLs.

    URLs below ``min_share - tolerance`` are never returned. A frequent-items sketch tracking ``m``
    URLs has an error bound of ``3.5 / m`` of the total; ``m`` is chosen so that this bound is half
    the tolerance.
    """
    max_tracked = math.ceil(3.5 / (tolerance / 2))
    max_candidates = math.ceil(1 / (min_share - tolerance))
    top_k = call_function(
        "approx_top_k", col("url"), lit(max_candidates), lit(max_tracked)
    )
    return (
        requests.filter(col("url").isNotNull() & col("timestamp_utc").isNotNull())
        .groupBy(local_month(col("timestamp_utc")).alias("stat_month"))
        .agg(top_k.alias("top"), count("*").alias("month_req_cnt"))
        .select("stat_month", inline("top").alias("url", "req_est"), "month_req_cnt")
        .filter(col("req_est") >= col("month_req_cnt") * (min_share - tolerance / 2))
    )


@job
def approx_metric_percentiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily metric sketches and estimate monthly percentiles per datacenter from them."""
    sketches = build_metric_sketches(
        *read_inputs(spark, data_dir, "zabbix_export", "host_meta")
    )
    return estimate_monthly_percentiles(
        Warehouse(spark, warehouse_dir).publish(METRIC_SKETCHES, sketches)
    )


@job
def approx_affected_hosts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily alert sketches and estimate the hosts with alerts per week, month and overall."""
    sketches = build_alert_sketches(
        *read_inputs(spark, data_dir, "alert_tickets", "host_meta")
    )
    return estimate_affected_hosts(
        Warehouse(spark, warehouse_dir).publish(ALERT_SKETCHES, sketches)
    )


@job
def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients over 1, 7 and 30 days, and how many received a server error."""
    return estimate_rolling_clients(read_input(spark, data_dir, "nginx_access"))


@job
def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate request counts for URLs with at least one percent of a month's requests."""
    return find_frequent_urls(read_input(spark, data_dir, "nginx_access"))


def _distinct_sketch(column: Column) -> Column:
    # Hash the values first because theta sketches ignore empty strings.
    return theta_sketch_agg(when(column.isNotNull(), xxhash64(column)), _THETA_BITS)


def _distinct_estimate(sketch: Column) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch, _THETA_BITS))
