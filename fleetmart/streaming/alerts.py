"""Streaming tables built from alert tickets and their change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from fleetmart.facts import filter_percent_samples, filter_valid_tickets
from fleetmart.functions.numbers import round_for_comparison
from fleetmart.functions.times import HOUR, epoch_hour, floor_timestamp
from fleetmart.jobs import job
from fleetmart.layers.detail import alert_detail
from fleetmart.layers.summary import alert_daily
from fleetmart.operators.joins import union_by_name
from fleetmart.sources.inputs import read_input, stream_input
from fleetmart.storage.layouts import by_hour
from fleetmart.storage.warehouse import Table, Warehouse, collect_periods
from fleetmart.streaming.sinks import (
    BATCH_ID,
    is_batch_committed,
    on_changed_groups,
    start,
    upsert,
)
from fleetmart.vocabulary import CPU, OVERLOAD_PCT

LIVE_ALERT_DAILY = Table("live_alert_daily", ("alert_date",))
UNTICKETED_OVERLOADS = by_hour("live_unticketed_overloads", "hour_utc")
# Partitioned by creation hour, since most changes affect recent tickets.
LIVE_TICKETS = by_hour("live_tickets", "created_at_utc")
TICKETS_PER_HOST = Table("live_tickets_per_host")
OLDEST_PER_HOUR = Table("live_oldest_ticket_per_hour")
TICKET_BACKLOG = Table("live_ticket_backlog")

_HOST_HOUR_KEY = ["host_id", "hour_utc"]
_QUEUE_KEY = ["severity", "status"]


def start_alert_daily(
    warehouse: Warehouse, tickets: DataFrame, hosts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily alert summary, using the same transforms as the batch layers."""
    keys = ["alert_date", "datacenter", "biz_line", "severity"]

    def process_batch(updates: DataFrame, _: int) -> None:
        upsert(warehouse, LIVE_ALERT_DAILY, keys, updates)

    writer = on_changed_groups(alert_daily(alert_detail(tickets, hosts)), process_batch)
    return start(warehouse, LIVE_ALERT_DAILY, writer, every)


def start_unticketed_overloads(
    warehouse: Warehouse,
    samples: DataFrame,
    tickets: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Track overloaded host-hours that have no ticket in the same or an adjacent hour.

    The streams are unioned and aggregated by host and hour, which avoids a stream-stream join.
    A late ticket or sample can retract a previously reported overload.
    """
    cpu_samples = filter_percent_samples(samples, CPU).select(
        "host_id", col("clock_utc").alias("at"), "value"
    )
    covered_times = array(
        *(col("created_at_utc") + lit(HOUR * offset) for offset in (-1, 0, 1))
    )
    ticket_coverage = filter_valid_tickets(tickets).select(
        "host_id", explode(covered_times).alias("at")
    )
    hourly_stats = (
        union_by_name([cpu_samples, ticket_coverage])
        .groupBy("host_id", floor_timestamp(col("at"), HOUR).alias("hour_utc"))
        .agg(
            count("value").alias("sample_cnt"),
            avg("value").alias("avg_cpu_pct"),
            bool_or(col("value").isNull()).alias("ticketed"),
        )
    )
    is_unticketed_overload = ~col("ticketed") & (
        round_for_comparison(col("avg_cpu_pct")) >= OVERLOAD_PCT
    )

    def process_batch(updates: DataFrame, _: int) -> None:
        overloads = updates.filter(is_unticketed_overload).drop("ticketed")
        upsert(warehouse, UNTICKETED_OVERLOADS, _HOST_HOUR_KEY, updates, overloads)

    return start(
        warehouse,
        UNTICKETED_OVERLOADS,
        on_changed_groups(hourly_stats, process_batch),
        every,
    )


def start_ticket_backlog(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain current tickets and their count, host count and oldest time by severity and status.

    Each ticket's state holds its latest change and every creation hour it has had, which identify
    the only partitions that can contain it. The backlog is rolled up from per-host and per-hour
    aggregates, which each batch updates from the before and after contents of those partitions.
    """
    version = struct("change_type", "created_at_utc", "host_id", *_QUEUE_KEY)
    ticket_state = changes.groupBy("ticket_id").agg(
        max_by(version, "change_id").alias("version"),
        collect_set(array(epoch_hour(col("created_at_utc")))).alias("hours"),
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        latest_versions = updates.select("ticket_id", "version.*")
        upserts = latest_versions.filter(~col("change_type").eqNullSafe("D")).drop(
            "change_type"
        )
        hours = collect_periods(updates, explode(flatten("hours")))
        table_exists = warehouse.exists(LIVE_TICKETS)
        before = (
            warehouse.read(LIVE_TICKETS, hours) if table_exists else upserts.limit(0)
        )
        after = before.join(updates, "ticket_id", "left_anti").unionByName(upserts)

        _update_tickets_per_host(warehouse, before, after, batch_id)
        _update_oldest_per_hour(warehouse, after, hours)
        upsert(warehouse, LIVE_TICKETS, ["ticket_id"], updates, upserts, hours)
        warehouse.replace(TICKET_BACKLOG, _aggregate_backlog(warehouse))

    return start(
        warehouse, TICKET_BACKLOG, on_changed_groups(ticket_state, process_batch), every
    )


@job
def stream_alert_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich new tickets with host metadata and merge them into the daily summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    tickets = stream_input(spark, data_dir, "alert_tickets")
    hosts = read_input(spark, data_dir, "host_meta")
    start_alert_daily(warehouse, tickets, hosts, every).awaitTermination()
    return warehouse.read(LIVE_ALERT_DAILY)


@job
def stream_unticketed_overload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Correlate the metric and ticket streams to find CPU overloads that raised no alert."""
    warehouse = Warehouse(spark, warehouse_dir)
    samples = stream_input(spark, data_dir, "zabbix_export")
    tickets = stream_input(spark, data_dir, "alert_tickets")
    start_unticketed_overloads(warehouse, samples, tickets, every).awaitTermination()
    return warehouse.read(UNTICKETED_OVERLOADS)


@job
def stream_ticket_backlog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ticket counts by severity and status from the ticket database's CDC stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = stream_input(spark, data_dir, "ticket_changes")
    start_ticket_backlog(warehouse, changes, every).awaitTermination()
    return warehouse.read(TICKET_BACKLOG)


def _update_tickets_per_host(
    warehouse: Warehouse, before: DataFrame, after: DataFrame, batch_id: int
) -> None:
    if is_batch_committed(warehouse, TICKETS_PER_HOST, batch_id):
        return
    dfs = [before.withColumn("tickets", lit(-1)), after.withColumn("tickets", lit(1))]
    if warehouse.exists(TICKETS_PER_HOST):
        dfs.append(warehouse.read(TICKETS_PER_HOST))
    counts = (
        union_by_name(dfs)
        .groupBy(*_QUEUE_KEY, "host_id")
        .agg(F.sum("tickets").alias("tickets"))
    )
    warehouse.replace(
        TICKETS_PER_HOST, counts.filter("tickets > 0"), notes={BATCH_ID: batch_id}
    )


def _update_oldest_per_hour(
    warehouse: Warehouse, tickets: DataFrame, hours: set[int | None]
) -> None:
    """Recompute the oldest creation times in ``hours``. ``tickets`` must cover them in full."""
    created_at = col("created_at_utc")
    grouped = tickets.filter(created_at.isNotNull()).groupBy(
        *_QUEUE_KEY, epoch_hour(created_at).alias("hour")
    )
    dfs = [grouped.agg(F.min(created_at).alias("oldest"))]
    if warehouse.exists(OLDEST_PER_HOUR):
        dfs.append(
            warehouse.read(OLDEST_PER_HOUR).filter(~col("hour").isin(hours - {None}))
        )
    warehouse.replace(OLDEST_PER_HOUR, union_by_name(dfs).hint("rebalance"))


def _aggregate_backlog(warehouse: Warehouse) -> DataFrame:
    partial_aggregates = union_by_name(
        map(warehouse.read, (TICKETS_PER_HOST, OLDEST_PER_HOUR))
    )
    return partial_aggregates.groupBy(_QUEUE_KEY).agg(
        F.sum("tickets").alias("ticket_cnt"),
        count("host_id").alias("host_cnt"),
        F.min("oldest").alias("oldest_created_utc"),
    )
