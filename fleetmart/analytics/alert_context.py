"""Enrich alert tickets with the host's CPU usage leading up to the alert.

A range join of tickets to samples would cause a row explosion on hosts with many of both. Instead,
time is split into blocks of the lookback length. Any lookback window is then a suffix of one block
plus a prefix of the next, and running aggregates within a block compute both in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from fleetmart.facts import filter_percent_samples, filter_valid_tickets
from fleetmart.functions.times import HOUR, floor_timestamp
from fleetmart.jobs import job
from fleetmart.operators.joins import lookup, lookup_as_of, union_by_name
from fleetmart.operators.sequences import RangePartitionedSequence
from fleetmart.sources.inputs import read_inputs
from fleetmart.vocabulary import CPU

_TICKET_TIME_KEYS = ["host_id", "created_at_utc"]
_BLOCK_KEYS = ["host_id", "block"]
# Boundary markers sort after a reading with the same timestamp, so the window end (_HEAD)
# is inclusive and the window start (_TAIL) is exclusive.
_READING, _HEAD, _TAIL = range(3)


def add_cpu_lookback_stats(
    tickets: DataFrame, samples: DataFrame, lookback: dt.timedelta = 3 * HOUR
) -> DataFrame:
    """Add the host's lookback CPU statistics and latest reading as of each ticket's creation."""
    alerts = filter_valid_tickets(tickets).select("ticket_id", *_TICKET_TIME_KEYS)
    alert_times = alerts.select(_TICKET_TIME_KEYS).distinct()
    alert_times = alert_times.withColumn(
        "block", floor_timestamp(col("created_at_utc"), lookback)
    )
    cpu_samples = filter_percent_samples(samples, CPU).select(
        "host_id",
        floor_timestamp(col("clock_utc"), lookback).alias("block"),
        col("clock_utc").alias("at"),
        "value",
    )
    # Shift each block's last reading forward so the as-of join only matches it to later blocks.
    prior_readings = (
        cpu_samples.groupBy(_BLOCK_KEYS)
        .agg(F.max(struct("at", "value")).alias("older"))
        .withColumn("block", col("block") + lit(lookback))
    )
    context = lookup_as_of(
        _compute_window_stats(alert_times, cpu_samples, lookback),
        prior_readings,
        ["host_id"],
        "block",
    )
    last_reading = coalesce("latest", "older")
    return lookup(alerts.distinct(), context, _TICKET_TIME_KEYS).select(
        *alerts.columns,
        "sample_cnt",
        "avg_cpu_pct",
        "max_cpu_pct",
        last_reading["at"].alias("last_sample_utc"),
        last_reading["value"].alias("last_cpu_pct"),
    )


@job
def alert_metric_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket with its host's CPU usage in the prior three hours and latest reading."""
    return add_cpu_lookback_stats(
        *read_inputs(spark, data_dir, "alert_tickets", "zabbix_export")
    )


def _compute_window_stats(
    alert_times: DataFrame, cpu_samples: DataFrame, lookback: dt.timedelta
) -> DataFrame:
    """Insert marker rows at both window boundaries and combine their running aggregates."""
    created_at = col("created_at_utc")
    role = col("role")
    end_markers = alert_times.withColumns({"at": created_at, "role": lit(_HEAD)})
    start_markers = alert_times.withColumns(
        {
            "block": col("block") - lit(lookback),
            "at": created_at - lit(lookback),
            "role": lit(_TAIL),
        }
    )
    markers = end_markers.unionByName(start_markers)
    readings = (
        lookup(
            cpu_samples,
            markers.select(_BLOCK_KEYS).distinct(),
            _BLOCK_KEYS,
            "left_semi",
        )
        .groupBy(*_BLOCK_KEYS, "at")
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("value"),
        )
        .withColumns({"role": lit(_READING), "latest": struct("at", "value")})
    )
    timeline = RangePartitionedSequence(
        union_by_name([readings, markers]), _BLOCK_KEYS, ["at", "role"]
    )
    aggs = {"n": F.sum, "total": F.sum, "value": F.max}
    partial_stats = [
        timeline.accumulate({**aggs, "latest": F.max}).filter(role == _HEAD),
        timeline.accumulate(aggs, backwards=True).filter(role == _TAIL),
    ]
    return (
        union_by_name(partial_stats)
        .groupBy(_TICKET_TIME_KEYS)
        .agg(
            F.max("block").alias("block"),
            coalesce(F.sum("n"), lit(0)).alias("sample_cnt"),
            (F.sum("total") / F.sum("n")).alias("avg_cpu_pct"),
            F.max("value").alias("max_cpu_pct"),
            F.max("latest").alias("latest"),
        )
    )
