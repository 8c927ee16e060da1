"""Streaming tables built from request logs."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, window
from pyspark.sql.streaming import StreamingQuery

from fleetmart.facts import filter_api_requests, filter_requests_with_caller
from fleetmart.functions.text import is_server_error
from fleetmart.functions.times import MINUTE, epoch_hour
from fleetmart.jobs import job
from fleetmart.layers.detail import request_detail
from fleetmart.layers.marts import request_availability
from fleetmart.operators.joins import lookup, union_by_name
from fleetmart.operators.runs import merge_spans
from fleetmart.session import materialize
from fleetmart.sources.inputs import stream_input
from fleetmart.storage.layouts import by_hour
from fleetmart.storage.warehouse import (
    UTC_HOUR,
    TableProperties,
    Table,
    Warehouse,
    collect_periods,
)
from fleetmart.streaming.sinks import (
    BATCH_ID,
    is_batch_committed,
    start,
    affected_partitions,
)

LIVE_REQUEST_DETAIL = Table("live_nginx_log_dtl", ("log_date",))
ERROR_WINDOWS = by_hour("live_api_error_windows", "window_start_utc")
# Partitioned by end hour, since new requests only extend recently ended sessions.
SESSIONS = by_hour("live_client_sessions", "end_utc")

SESSION_GAP = 30 * MINUTE

_COUNT_COLUMNS = ("req_cnt", "err5xx_cnt")


def start_request_detail(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write cleaned requests, partitioned by local date, using Spark's exactly-once file sink."""
    detail = request_detail(requests)
    # The file sink has its own commit log, so attach its output directory as an external table.
    path = f"{warehouse.path(LIVE_REQUEST_DETAIL)}_days"
    writer = detail.writeStream.format("parquet").partitionBy(
        *LIVE_REQUEST_DETAIL.partition_by
    )
    query = start(warehouse, LIVE_REQUEST_DETAIL, writer.option("path", path), every)
    warehouse.attach(LIVE_REQUEST_DETAIL, path, detail.schema)
    return query


def start_error_windows(
    warehouse: Warehouse,
    requests: DataFrame,
    every: str | None = None,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Maintain request counts, error counts and availability per API URL and sliding window."""
    window_start = window("timestamp_utc", length, slide)["start"].alias(
        "window_start_utc"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.select(window_start, "url", *_COUNT_COLUMNS)
        if not warehouse.exists(ERROR_WINDOWS):
            warehouse.replace(
                ERROR_WINDOWS, _window_totals(counts), notes={BATCH_ID: batch_id}
            )
        elif not is_batch_committed(warehouse, ERROR_WINDOWS, batch_id):
            hours = affected_partitions(ERROR_WINDOWS, counts)
            totals = _window_totals(
                union_by_name([warehouse.read(ERROR_WINDOWS, hours), counts])
            )
            warehouse.rewrite(ERROR_WINDOWS, hours, totals, {BATCH_ID: batch_id})

    request_counts = _to_request_counts(filter_api_requests(requests), "url")
    return start(
        warehouse,
        ERROR_WINDOWS,
        request_counts.writeStream.foreachBatch(process_batch),
        every,
    )


def start_sessions(
    warehouse: Warehouse,
    requests: DataFrame,
    every: str | None = None,
    gap: dt.timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize requests by client. A late request may extend a session or merge two sessions.

    The table properties record the earliest session start in each partition. A request therefore
    only scans partitions whose sessions overlap its time, rather than every later partition.
    """
    interval_cols = [
        col("timestamp_utc").alias(name) for name in ("start_utc", "end_utc")
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.select("remote_addr", *interval_cols, *_COUNT_COLUMNS)
        if not warehouse.exists(SESSIONS):
            sessions = materialize(_sessionize(events, gap))
            warehouse.replace(
                SESSIONS,
                sessions,
                notes=_session_table_properties(warehouse, sessions, (), batch_id),
            )
        elif not is_batch_committed(warehouse, SESSIONS, batch_id):
            sessions, hours = _merge_with_stored_sessions(warehouse, events, gap)
            warehouse.rewrite(
                SESSIONS,
                hours,
                sessions,
                _session_table_properties(warehouse, sessions, hours, batch_id),
            )

    request_counts = _to_request_counts(
        filter_requests_with_caller(requests), "remote_addr"
    )
    return start(
        warehouse,
        SESSIONS,
        request_counts.writeStream.foreachBatch(process_batch),
        every,
    )


@job
def stream_nginx_detail(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean new access logs and append them to the request detail table."""
    warehouse = Warehouse(spark, warehouse_dir)
    requests = stream_input(spark, data_dir, "nginx_access")
    start_request_detail(warehouse, requests, every).awaitTermination()
    return warehouse.read(LIVE_REQUEST_DETAIL)


@job
def stream_api_error_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each API URL's availability over ten-minute sliding windows."""
    warehouse = Warehouse(spark, warehouse_dir)
    requests = stream_input(spark, data_dir, "nginx_access")
    start_error_windows(warehouse, requests, every).awaitTermination()
    return warehouse.read(ERROR_WINDOWS)


@job
def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming requests by client to identify sessions with server errors."""
    warehouse = Warehouse(spark, warehouse_dir)
    requests = stream_input(spark, data_dir, "nginx_access")
    start_sessions(warehouse, requests, every).awaitTermination()
    return warehouse.read(SESSIONS)


def _to_request_counts(requests: DataFrame, key: str) -> DataFrame:
    """Map each request to request and error counts that can be summed with stored aggregates."""
    return requests.select(
        key,
        "timestamp_utc",
        lit(1).alias("req_cnt"),
        when(is_server_error(col("status")), 1).otherwise(0).alias("err5xx_cnt"),
    )


def _window_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("window_start_utc", "url").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.select("*", request_availability())


def _sessionize(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    return merge_spans(
        events, ["remote_addr"], "start_utc", "end_utc", gap, summed=_COUNT_COLUMNS
    )


def _session_table_properties(
    warehouse: Warehouse, sessions: DataFrame, hours: Collection[int], batch_id: int
) -> TableProperties:
    """Build the table properties to commit when ``sessions`` overwrite the ``hours`` partitions."""
    by_partition = SESSIONS.with_derived(sessions).groupBy(UTC_HOUR)
    new_spans = by_partition.agg(F.min(epoch_hour(col("start_utc")))).collect()
    unchanged_spans = [
        span
        for span in warehouse.notes(SESSIONS).get("spans", ())
        if span[0] not in hours
    ]
    return {BATCH_ID: batch_id, "spans": [*unchanged_spans, *map(list, new_spans)]}


def _merge_with_stored_sessions(
    warehouse: Warehouse, events: DataFrame, gap: dt.timedelta
) -> tuple[DataFrame, set[int]]:
    """Merge events with stored sessions. Return the affected partitions' new rows and hours."""
    new_sessions = materialize(_sessionize(events, gap))
    lower_bound = col("start_utc") - lit(gap)
    upper_bound = col("end_utc") + lit(gap)
    hour_range = sequence(epoch_hour(lower_bound), epoch_hour(upper_bound))
    search_hours = sorted(collect_periods(new_sessions, explode(hour_range)))
    candidate_partitions = [
        end_hour
        for end_hour, start_hour in warehouse.notes(SESSIONS)["spans"]
        if bisect_left(search_hours, start_hour) < bisect_right(search_hours, end_hour)
    ]

    client_bounds = new_sessions.groupBy("remote_addr").agg(
        F.min(lower_bound).alias("reach_from"), F.max(upper_bound).alias("reach_to")
    )
    overlaps_bounds = (col("end_utc") >= col("reach_from")) & (
        col("start_utc") <= col("reach_to")
    )
    overlapping = lookup(
        warehouse.read(SESSIONS, candidate_partitions), client_bounds, ["remote_addr"]
    ).filter(overlaps_bounds)
    hours = affected_partitions(SESSIONS, union_by_name([overlapping, new_sessions]))

    existing = lookup(warehouse.read(SESSIONS, hours), client_bounds, ["remote_addr"])
    to_merge = existing.filter(overlaps_bounds).select(new_sessions.columns)
    unchanged = existing.filter(~overlaps_bounds.eqNullSafe(True)).select(
        new_sessions.columns
    )
    return (
        unchanged.unionByName(_sessionize(to_merge.unionByName(new_sessions), gap)),
        hours,
    )
