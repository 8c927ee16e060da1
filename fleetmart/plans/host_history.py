"""Track host ownership history (SCD Type 2) from successive snapshots of the host list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    col,
    count_if,
    explode,
    lag,
    least,
    lit,
    max_by,
    struct,
)

from fleetmart.facts import get_host_owners
from fleetmart.functions.times import local_date
from fleetmart.jobs import job
from fleetmart.operators.joins import lookup_as_of
from fleetmart.sources.inputs import read_input, read_inputs
from fleetmart.storage.warehouse import Table, Warehouse, collect_periods

HOST_HISTORY = Table("host_history")

_MERGED_DATES = "export_dates"
_OWNER_COLUMNS = ["datacenter", "biz_line"]


def merge_exports(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Merge full snapshots into the stored history in any order, skipping already merged dates.

    A version stays valid while consecutive snapshots list the host with the same datacenter and
    business line. A new snapshot closes versions of changed or missing hosts, and opens new ones.
    """
    merged_iso_dates = warehouse.notes(HOST_HISTORY).get(_MERGED_DATES, [])
    merged_dates = set(map(dt.date.fromisoformat, merged_iso_dates))
    new_dates = collect_periods(snapshots, "snapshot_date") - merged_dates
    if not new_dates and warehouse.exists(HOST_HISTORY):
        return

    dates = sorted(merged_dates | new_dates)
    new_snapshots = snapshots.filter(col("snapshot_date").isin(sorted(new_dates)))
    spans = get_host_owners(new_snapshots, per=["snapshot_date"]).select(
        "host_id",
        *_OWNER_COLUMNS,
        col("snapshot_date").alias("valid_from"),
        _first_date_after(dates, col("snapshot_date")).alias("valid_to"),
    )
    if merged_dates:
        spans = spans.unionByName(
            _split_versions(warehouse.read(HOST_HISTORY), dates, new_dates)
        )
    metadata = {_MERGED_DATES: [date.isoformat() for date in dates]}
    warehouse.replace(HOST_HISTORY, _merge_adjacent_spans(spans), notes=metadata)


def tickets_as_of(tickets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each ticket to the owner in its host's latest snapshot on or before the ticket date."""
    day = local_date(col("created_at_utc")).alias("alert_date")
    alerts = tickets.filter(col("ticket_id").isNotNull()).select(
        "ticket_id", day, "host_id", "severity"
    )
    host_owners = get_host_owners(snapshots, per=["snapshot_date"]).select(
        "host_id",
        col("snapshot_date").alias("alert_date"),
        "snapshot_date",
        *_OWNER_COLUMNS,
    )
    return lookup_as_of(alerts, host_owners, ["host_id"], "alert_date")


@job
def host_history_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge host snapshots into the stored history of each host's datacenter and business line."""
    warehouse = Warehouse(spark, warehouse_dir)
    merge_exports(warehouse, read_input(spark, data_dir, "host_snapshots"))
    return warehouse.read(HOST_HISTORY)


@job
def alert_detail_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ticket to the datacenter and business line that its host had at the time."""
    return tickets_as_of(
        *read_inputs(spark, data_dir, "alert_tickets", "host_snapshots")
    )


def _split_versions(
    history: DataFrame, dates: list[dt.date], new_dates: Collection[dt.date]
) -> DataFrame:
    """Split stored versions to exclude the intervals covered by the new snapshots.

    Each remaining span starts at the version's start or at a merged snapshot following a new one,
    and ends by the next new snapshot. If snapshots arrive in order, this just closes open versions.
    """
    start = col("valid_from")
    end = col("valid_to")
    resume_dates = [
        date
        for prev, date in zip(dates, dates[1:])
        if prev in new_dates and date not in new_dates
    ]
    split_dates = F.filter(
        _date_array_literal(resume_dates),
        lambda day: (day > start) & (end.isNull() | (day < end)),
    )
    return history.select(
        "host_id",
        *_OWNER_COLUMNS,
        end,
        explode(array_prepend(split_dates, start)).alias("valid_from"),
    ).withColumn("valid_to", least(end, _first_date_after(new_dates, start)))


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge a host's adjacent spans with the same owner. A host has at most one per snapshot."""
    host_window = Window.partitionBy("host_id").orderBy("valid_from")
    prev = lag(struct(col("valid_to").alias("date"), *_OWNER_COLUMNS)).over(host_window)
    is_same_version = prev.eqNullSafe(
        struct(col("valid_from").alias("date"), *_OWNER_COLUMNS)
    )
    return (
        spans.withColumn("opens", ~is_same_version)
        .withColumn("version_no", count_if("opens").over(host_window).cast("int"))
        .groupBy("host_id", "version_no", *_OWNER_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def _first_date_after(dates: Collection[dt.date], day: Column) -> Column:
    return array_min(F.filter(_date_array_literal(dates), lambda date: date > day))


def _date_array_literal(dates: Collection[dt.date]) -> Column:
    return lit([date.isoformat() for date in sorted(dates)]).cast("array<date>")
