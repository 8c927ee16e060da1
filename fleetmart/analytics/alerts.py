"""Alert recovery times, flapping detection and incident grouping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    struct,
    when,
)

from fleetmart.facts import filter_valid_tickets, with_datacenter
from fleetmart.functions.times import MINUTE, local_month
from fleetmart.jobs import job
from fleetmart.operators.components import with_component_label
from fleetmart.operators.joins import lookup
from fleetmart.operators.percentiles import exact_percentiles
from fleetmart.operators.ranking import first_per_key
from fleetmart.operators.runs import label_runs
from fleetmart.session import materialize
from fleetmart.sources.inputs import read_input, read_inputs
from fleetmart.vocabulary import RESOLVED


def compute_recovery_times(tickets: DataFrame, hosts: DataFrame) -> DataFrame:
    """Summarize the durations of distinct resolved tickets by month, datacenter and severity."""
    keys = ["stat_month", "datacenter", "severity"]
    resolved = tickets.filter(
        col("ticket_id").isNotNull()
        & col("created_at_utc").isNotNull()
        & (col("status") == RESOLVED)
        & (col("duration_min") >= 0)
    ).distinct()
    enriched = with_datacenter(resolved, hosts).withColumn(
        "stat_month", local_month(col("created_at_utc"))
    )
    totals = enriched.groupBy(*keys).agg(
        count("*").alias("resolved_cnt"),
        avg("duration_min").alias("avg_min"),
        F.max("duration_min").alias("max_min"),
    )
    percentiles = exact_percentiles(
        enriched, keys, "duration_min", {"p50_min": 0.5, "p95_min": 0.95}
    )
    return lookup(totals, percentiles, keys).select(
        *keys, "resolved_cnt", "avg_min", "p50_min", "p95_min", "max_min"
    )


def find_flapping_alerts(
    tickets: DataFrame, gap: dt.timedelta = 30 * MINUTE, min_tickets: int = 3
) -> DataFrame:
    """Find runs of repeated alerts with the same host and type, at most ``gap`` apart."""
    keys = ["host_id", "alert_type"]
    created_at = col("created_at_utc")
    per_ticket = (
        label_runs(
            filter_valid_tickets(tickets), keys, "created_at_utc", gap, "first_utc"
        )
        .groupBy(*keys, "first_utc", "ticket_id")
        .agg(
            F.max(created_at).alias("last"),
            bool_or(created_at == col("first_utc")).alias("opens"),
        )
    )
    return (
        per_ticket.groupBy(*keys, "first_utc")
        .agg(
            F.max("last").alias("last_utc"),
            count("*").alias("ticket_cnt"),
            F.min(when(col("opens"), col("ticket_id"))).alias("first_ticket_id"),
        )
        .filter(col("ticket_cnt") >= min_tickets)
    )


def group_into_incidents(
    tickets: DataFrame, hosts: DataFrame, gap: dt.timedelta = 10 * MINUTE
) -> DataFrame:
    """Group tickets at most ``gap`` apart that share a host, or a datacenter and an alert type.

    To avoid a self-join, tickets are sessionized into runs by host, and separately by datacenter
    and alert type. Connected components then only have to merge host runs that share a
    datacenter run.
    """
    time_col = "created_at_utc"
    order_by = [time_col, "host_id", asc_nulls_last("alert_type")]
    deduplicated = first_per_key(
        filter_valid_tickets(tickets).select(
            "ticket_id", time_col, "host_id", "alert_type"
        ),
        ["ticket_id"],
        order_by,
    )
    enriched = materialize(with_datacenter(deduplicated, hosts))
    storm_keys = ["datacenter", "alert_type"]
    with_host_runs = label_runs(enriched, ["host_id"], time_col, gap, "since")
    with_storms = label_runs(with_host_runs, storm_keys, time_col, gap, "storm")
    labelled = materialize(
        with_storms.withColumn("host_run", struct("host_id", "since"))
    )

    storm_edges = labelled.dropna(subset=storm_keys).select(
        "host_run", *storm_keys, "storm"
    )
    host_runs = labelled.groupBy("host_run").agg(
        F.min("ticket_id").alias("first_id"), count("*").alias("tickets")
    )
    components = materialize(
        with_component_label(host_runs, "host_run", storm_edges, "incident")
    )
    summaries = components.groupBy("incident").agg(
        F.min("first_id").alias("incident_id"),
        F.sum("tickets").alias("ticket_cnt"),
        count_distinct("host_run.host_id").alias("host_cnt"),
        F.min("host_run.since").alias("started_utc"),
    )
    per_run = lookup(components.select("host_run", "incident"), summaries, ["incident"])
    return lookup(labelled.select("ticket_id", "host_run"), per_run, ["host_run"]).drop(
        "host_run", "incident"
    )


@job
def alert_recovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actual recovery times, with percentiles, by month, datacenter and severity."""
    return compute_recovery_times(
        *read_inputs(spark, data_dir, "alert_tickets", "host_meta")
    )


@job
def alert_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flapping alerts, where a host repeatedly raises the same alert type."""
    return find_flapping_alerts(read_input(spark, data_dir, "alert_tickets"))


@job
def alert_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alert storms into incidents and assign each ticket an incident id."""
    return group_into_incidents(
        *read_inputs(spark, data_dir, "alert_tickets", "host_meta")
    )
