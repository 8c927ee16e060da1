"""Reconcile row counts across the raw, detail and daily summary layers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from fleetmart.functions.times import REQUEST_ZONE, calendar_date, local_date
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable, get_or_build_warehouse
from fleetmart.layers.detail import (
    ALERT_DETAIL,
    DETAIL_TABLES,
    METRIC_DETAIL,
    REQUEST_DETAIL,
)
from fleetmart.layers.raw import RAW_TABLES
from fleetmart.layers.summary import (
    ALERT_DAILY,
    METRIC_DAILY,
    REQUEST_DAILY,
    SUMMARY_TABLES,
)
from fleetmart.layers.upstream import (
    CLEANED,
    HOSTS,
    REQUESTS,
    TICKETS,
    UNCLEANED_SAMPLES,
    chosen,
)
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.storage.warehouse import Warehouse

_COUNT_COLUMNS = ["ods_rows", "dropped_rows", "added_rows", "dwd_rows", "dws_rows"]


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Compare daily row counts across each subject's stored layers, without writing anything.

    A day is ``balanced`` if its detail and summary counts both equal the raw count, minus rows
    dropped for a missing field, plus join fan-out from duplicate host records. Raw rows come from
    the configured upstream; if cleaning is enabled, out-of-range values count as dropped. A missing
    detail or summary table is treated as empty. Days present only in downstream layers are also
    reported, as unbalanced.
    """
    subjects = {
        "metric": _metric_row_counts,
        "alert": _alert_row_counts,
        "request": _request_row_counts,
    }
    row_counts = union_by_name(
        layer_counts.withColumn("subject", lit(subject))
        for subject, count_rows in subjects.items()
        for layer_counts in count_rows(warehouse)
    )
    expected = col("ods_rows") - col("dropped_rows") + col("added_rows")
    return (
        row_counts.groupBy("subject", "stat_date")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "balanced", (col("dwd_rows") == expected) & (col("dws_rows") == expected)
        )
    )


@job
def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the layers for each day with raw rows, building a warehouse if none is given."""
    layers = RAW_TABLES, DETAIL_TABLES, SUMMARY_TABLES
    audit = reconcile(get_or_build_warehouse(spark, data_dir, warehouse_dir, *layers))
    return audit.filter(col("ods_rows") > 0)


def _metric_row_counts(warehouse: Warehouse) -> Iterator[DataFrame]:
    value = col("value")
    is_valid = (
        value.between(0, 100) if CLEANED in chosen(warehouse) else value.isNotNull()
    )
    yield _raw_row_counts(
        UNCLEANED_SAMPLES.stored(warehouse), local_date(col("clock_utc")), is_valid
    )
    day = calendar_date(col("ts_beijing"))
    yield from _stored_row_counts(warehouse, METRIC_DETAIL, day, dwd_rows=count("*"))
    yield from _stored_row_counts(
        warehouse, METRIC_DAILY, "stat_date", dws_rows=F.sum("sample_cnt")
    )


def _alert_row_counts(warehouse: Warehouse) -> Iterator[DataFrame]:
    duplicate_hosts = (
        HOSTS.stored(warehouse)
        .groupBy("host_id")
        .agg((count("host_id") - 1).alias("further_listings"))
        .filter(col("further_listings") > 0)
    )
    tickets = lookup(TICKETS.stored(warehouse), duplicate_hosts, ["host_id"])
    is_valid = col("ticket_id").isNotNull()
    fanout = F.sum(when(is_valid, col("further_listings")))
    yield _raw_row_counts(
        tickets, local_date(col("created_at_utc")), is_valid, added_rows=fanout
    )
    yield from _stored_row_counts(
        warehouse, ALERT_DETAIL, "alert_date", dwd_rows=count("*")
    )
    yield from _stored_row_counts(
        warehouse, ALERT_DAILY, "alert_date", dws_rows=F.sum("alert_cnt")
    )


def _request_row_counts(warehouse: Warehouse) -> Iterator[DataFrame]:
    time = col("timestamp_utc")
    yield _raw_row_counts(
        REQUESTS.stored(warehouse), local_date(time, REQUEST_ZONE), time.isNotNull()
    )
    yield from _stored_row_counts(
        warehouse, REQUEST_DETAIL, "log_date", dwd_rows=count("*")
    )
    yield from _stored_row_counts(
        warehouse, REQUEST_DAILY, "log_date", dws_rows=F.sum("req_cnt")
    )


def _raw_row_counts(
    raw: DataFrame, day: Column, is_valid: Column, **aggs: Column
) -> DataFrame:
    dropped = count("*") - count_if(is_valid)
    return _count_by_day(raw, day, ods_rows=count("*"), dropped_rows=dropped, **aggs)


def _stored_row_counts(
    warehouse: Warehouse, derived: DerivedTable, day: Column | str, **aggs: Column
) -> Iterator[DataFrame]:
    if warehouse.exists(derived.table):
        yield _count_by_day(derived.stored(warehouse), day, **aggs)


def _count_by_day(rows: DataFrame, day: Column | str, **aggs: Column) -> DataFrame:
    """Aggregate all count columns by day, defaulting to 0 for those not provided."""
    counts = (
        zeroifnull(aggs.get(name, lit(0))).cast("bigint") for name in _COUNT_COLUMNS
    )
    return rows.groupBy(day).agg(*counts).toDF("stat_date", *_COUNT_COLUMNS)
