"""Incrementally update a built warehouse with late-arriving data, without a full rebuild.

Each day of a downstream layer depends only on the same day in the previous layer. A backfill
recomputes the days affected by new loads, so it is idempotent and matches a full rebuild.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetmart.functions.times import days_of_month
from fleetmart.jobs import job
from fleetmart.layers.derived import DerivedTable
from fleetmart.layers.detail import (
    ALERT_DETAIL,
    METRIC_DETAIL,
    REQUEST_DETAIL,
    metric_detail,
)
from fleetmart.layers.governance import CLEANED_METRICS, filter_by_range
from fleetmart.layers.marts import (
    ALERT_MONTHLY,
    API_AVAILABILITY,
    HOST_AVAILABILITY,
    TOP_CPU_HOSTS,
)
from fleetmart.layers.raw import RAW_METRICS, RAW_REQUESTS, RAW_TICKETS, RawTable
from fleetmart.layers.summary import (
    ALERT_DAILY,
    METRIC_DAILY,
    REQUEST_DAILY,
    metric_daily,
)
from fleetmart.layers.upstream import CLEANED, MERGED_TICKETS, chosen
from fleetmart.operators.joins import lookup
from fleetmart.plans.build import LAYERS, run_steps
from fleetmart.plans.deliveries import last_load_number, load_delivery
from fleetmart.plans.ticket_merge import merge_export
from fleetmart.sources.inputs import read_input
from fleetmart.storage.layouts import FIRST_LOAD, LOAD_NO, LOCAL_DAY
from fleetmart.storage.warehouse import (
    Days,
    MissingTableError,
    Table,
    Warehouse,
    collect_periods,
)


@dataclass(frozen=True)
class SubjectArea:
    """A raw table partitioned by day, and its downstream tables in dependency order."""

    name: str
    raw: RawTable
    by_day: tuple[DerivedTable, ...]
    by_month: tuple[DerivedTable, ...] = ()

    @property
    def last_backfill(self) -> Table:
        """Table of the latest backfill's loads and days. Its metadata holds the load watermark."""
        return Table(f"last_{self.name}_backfill")


METRICS = SubjectArea(
    "metric",
    RAW_METRICS,
    (METRIC_DETAIL, METRIC_DAILY, HOST_AVAILABILITY),
    (TOP_CPU_HOSTS,),
)
REQUESTS = SubjectArea(
    "request", RAW_REQUESTS, (REQUEST_DETAIL, REQUEST_DAILY, API_AVAILABILITY)
)


def backfill(warehouse: Warehouse, subject: SubjectArea) -> None:
    """Recompute the local days, and their full months, affected by loads since the last backfill.

    Other days are neither read nor written.
    """
    watermark = warehouse.notes(subject.last_backfill).get(LOAD_NO, FIRST_LOAD)
    latest_load_no = last_load_number(warehouse)
    if watermark == latest_load_no or warehouse.is_attached(subject.raw.table):
        return
    late_rows = _read_loads_after(warehouse, subject.raw, watermark)
    if days := collect_periods(late_rows, LOCAL_DAY):
        if subject is METRICS and CLEANED in chosen(warehouse):
            CLEANED_METRICS.refresh_days(warehouse, days)
        for derived in subject.by_day:
            derived.refresh_days(warehouse, days)
        for derived in subject.by_month:
            derived.refresh_days(warehouse, _expand_to_full_months(days))
    load_counts = late_rows.groupBy(LOAD_NO, LOCAL_DAY).agg(count("*").alias("row_cnt"))
    warehouse.replace(
        subject.last_backfill, load_counts, notes={LOAD_NO: latest_load_no}
    )


def apply_delivery(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load delivered lines from any feed into a built warehouse and refresh everything downstream.

    The alert tables are fully rebuilt, since a new host record can affect tickets from any day.
    """
    if not all(
        warehouse.exists(entry.table) for layer in LAYERS.values() for entry in layer
    ):
        raise MissingTableError(
            f"finish the build of {warehouse.root} before loading late files"
        )
    load_delivery(warehouse, lines)
    for subject in (METRICS, REQUESTS):
        backfill(warehouse, subject)
    if MERGED_TICKETS in chosen(warehouse):
        merge_export(warehouse, RAW_TICKETS.stored(warehouse))
    for derived in (ALERT_DETAIL, ALERT_DAILY, ALERT_MONTHLY):
        derived.refresh(warehouse)
    run_steps(warehouse, ["reports"])


def merge_late_files(warehouse: Warehouse, data_dir: str, subject: SubjectArea) -> None:
    """Load a subject's delivered lines and backfill its tables, building missing ones first."""
    subject.raw.ensure(warehouse, data_dir)
    warehouse.copy_in(subject.raw.table)
    for derived in (*subject.by_day, *subject.by_month):
        derived.ensure(warehouse, data_dir)
    lines = read_input(warehouse.spark, data_dir, "feed_lines")
    load_delivery(warehouse, lines.filter(col("feed") == subject.raw.feed.name))
    backfill(warehouse, subject)


def daily_with_late_counts(warehouse: Warehouse) -> DataFrame:
    """Return the stored daily metric summary with each row's count of late-arriving samples."""
    join_keys = ["stat_date", "host_id", "metric_name"]
    samples = _read_loads_after(warehouse, RAW_METRICS, FIRST_LOAD)
    if CLEANED in chosen(warehouse):
        samples = filter_by_range(samples)
    late_daily = metric_daily(metric_detail(samples))
    counts = late_daily.select(*join_keys, col("sample_cnt").alias("late_cnt"))
    return lookup(warehouse.read(METRIC_DAILY.table), counts, join_keys).fillna(
        {"late_cnt": 0}
    )


@job
def late_metric_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge late metric files into the warehouse, building any missing metric tables first."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_late_files(warehouse, data_dir, METRICS)
    return daily_with_late_counts(warehouse)


@job
def late_request_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge late access logs into the warehouse, and return the corrected API availability."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_late_files(warehouse, data_dir, REQUESTS)
    return warehouse.read(API_AVAILABILITY.table)


def _read_loads_after(warehouse: Warehouse, raw: RawTable, load_no: int) -> DataFrame:
    load_numbers = range(load_no + 1, last_load_number(warehouse) + 1)
    return warehouse.read_partitions(raw.table, LOAD_NO, load_numbers)


def _expand_to_full_months(days: Days) -> set[dt.date | None]:
    return set(days).union(*map(days_of_month, filter(None, days)))
