"""Shared definitions of valid samples, tickets, requests and host ownership.

The warehouse layers retain as many rows as possible, while analytics jobs need stricter filters,
such as a non-null host and timestamp or an in-range value. Defining these filters once keeps
metrics consistent across jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, count_if

from fleetmart.functions.numbers import is_finite
from fleetmart.functions.text import API_PREFIX, is_server_error
from fleetmart.functions.times import HOUR, local_date, local_time, floor_timestamp
from fleetmart.operators.joins import broadcast_if_small, lookup
from fleetmart.operators.ranking import first_per_key


def filter_finite_samples(raw_df: DataFrame) -> DataFrame:
    """Return samples with ``host_id``, ``metric_name``, ``clock_utc`` and a finite ``value``."""
    valid_df = _filled(raw_df, "hostid", "itemid", "clock_utc").filter(
        is_finite(col("value"))
    )
    return valid_df.select(
        col("hostid").alias("host_id"),
        col("itemid").alias("metric_name"),
        "clock_utc",
        "value",
    )


def filter_percent_samples(raw_df: DataFrame, *metrics: str) -> DataFrame:
    """Return valid samples of the given metrics with a value between 0 and 100."""
    condition = col("itemid").isin(*metrics) & col("value").between(0, 100)
    return filter_finite_samples(raw_df.filter(condition))


def filter_valid_tickets(raw_df: DataFrame) -> DataFrame:
    """Return tickets with a non-null ID, host and creation time."""
    return _filled(raw_df, "ticket_id", "host_id", "created_at_utc")


def filter_api_requests(raw_df: DataFrame) -> DataFrame:
    """Return API requests with a non-null timestamp."""
    return _filled(raw_df, "timestamp_utc").filter(col("url").startswith(API_PREFIX))


def filter_requests_with_caller(raw_df: DataFrame) -> DataFrame:
    """Return requests with a non-null client address and timestamp."""
    return _filled(raw_df, "remote_addr", "timestamp_utc")


def request_count_aggs() -> list[Column]:
    """Return the ``req_cnt`` and ``err5xx_cnt`` aggregate expressions for raw requests."""
    error_count = count_if(is_server_error(col("status")))
    return [count("*").alias("req_cnt"), error_count.alias("err5xx_cnt")]


def aggregate_by_local_hour(
    rows: DataFrame, utc_col: str, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by keys and local ``ts_hour``.

    Local and UTC hour boundaries align, so the time zone is converted per group instead of per row.
    """
    grouped = rows.groupBy(
        *keys, floor_timestamp(col(utc_col), HOUR).alias("ts_hour")
    ).agg(*aggs)
    return grouped.withColumn("ts_hour", local_time(col("ts_hour")))


def compute_hourly_means(samples: DataFrame) -> DataFrame:
    """Compute ``avg_value``, ``max_value`` and ``sample_cnt`` per host, metric and local hour.

    Downsampling bounds each series to one row per hour, regardless of the host's sampling rate.
    """
    return aggregate_by_local_hour(
        samples,
        "clock_utc",
        ["host_id", "metric_name"],
        avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        count("*").alias("sample_cnt"),
    )


def compute_daily_means(samples: DataFrame) -> DataFrame:
    """Compute ``avg_value`` per host and local ``stat_date`` for samples of a single metric."""
    stat_date = local_date(col("clock_utc")).alias("stat_date")
    return samples.groupBy("host_id", stat_date).agg(avg("value").alias("avg_value"))


def get_host_owners(hosts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate hosts, keeping the first row by datacenter and business line (nulls last)."""
    valid_hosts = _filled(hosts, "host_id").select(
        "host_id", *per, "datacenter", "biz_line"
    )
    order_by = [asc_nulls_last("datacenter"), asc_nulls_last("biz_line")]
    return first_per_key(valid_hosts, ["host_id", *per], order_by)


def with_owner(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add each host's ``datacenter`` and ``biz_line`` without duplicating or dropping rows."""
    return lookup(rows, get_host_owners(hosts), ["host_id"])


def with_datacenter(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add each host's ``datacenter`` without duplicating or dropping rows."""
    return with_owner(rows, hosts).drop("biz_line")


def join_samples_with_owner(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Like ``with_owner``, but broadcast the lookup if small to avoid shuffling raw samples."""
    return lookup(samples, broadcast_if_small(get_host_owners(hosts)), ["host_id"])


def _filled(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows
