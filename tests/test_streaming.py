"""Test that streaming results are correct regardless of arrival order, batching and failures."""

from __future__ import annotations

import contextlib
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import concat_ws, input_file_name

from fleetmart.jobs import get_all_jobs, sql_definition
from fleetmart.sources.inputs import stream_input
from fleetmart.streaming import alerts, metrics, requests
from tests import awkward_tables
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    at,
    inject_write_failure,
    get_file_mtimes,
    frame,
    run_sql,
    to_sorted_tuples,
)

# Each job's streaming sources, and the sink table where a failure is injected after the write.
STREAMS = {
    "stream_host_metric_daily": (["zabbix_export"], metrics.LIVE_METRIC_DAILY),
    "stream_metric_dedup": (["zabbix_export"], metrics.UNIQUE_SAMPLES),
    "stream_host_latest_state": (["zabbix_export"], metrics.LATEST_READINGS),
    "stream_api_error_windows": (["nginx_access"], requests.ERROR_WINDOWS),
    "stream_client_sessions": (["nginx_access"], requests.SESSIONS),
    "stream_alert_daily": (["alert_tickets"], alerts.LIVE_ALERT_DAILY),
    "stream_unticketed_overload": (
        ["zabbix_export", "alert_tickets"],
        alerts.UNTICKETED_OVERLOADS,
    ),
    "stream_ticket_backlog": (["ticket_changes"], alerts.LIVE_TICKETS),
}


def request(time):
    return ("10.0.0.1", at(time), "GET", "/api/a", "1", 500)


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_failures_with_out_of_order_batches(
    spark, warehouse, tmp_path, name
):
    sources, sink = STREAMS[name]
    rows_by_table = awkward_tables.generate_tables()
    add_parquet_file(tmp_path, "host_meta", rows_by_table["host_meta"])

    def add_batch_and_run(batch_index):
        for source in sources:
            add_parquet_file(tmp_path, source, rows_by_table[source][batch_index::3])
        return get_all_jobs()[name](spark, str(tmp_path), warehouse.root)

    # Fail and replay the first batch, then do the same for a later batch at two write points.
    with inject_write_failure(sink.name), pytest.raises(StreamingQueryException):
        add_batch_and_run(0)
    assert_tables_equal(add_batch_and_run(1), run_sql(tmp_path, sql_definition(name)))
    with inject_write_failure(sink.name), pytest.raises(StreamingQueryException):
        add_batch_and_run(2)
    with inject_write_failure(sink.name, after=1), contextlib.suppress(
        StreamingQueryException
    ):
        get_all_jobs()[name](spark, str(tmp_path), warehouse.root)
    result_df = get_all_jobs()[name](spark, str(tmp_path), warehouse.root)
    assert_tables_equal(result_df, run_sql(tmp_path, sql_definition(name)))


@pytest.mark.parametrize("name", ["stream_nginx_detail", "stream_api_error_windows"])
def test_replaying_uncommitted_first_batch_is_idempotent(
    spark, warehouse, tmp_path, name
):
    rows = awkward_tables.generate_tables()["nginx_access"]
    add_parquet_file(tmp_path, "nginx_access", rows[::2])
    get_all_jobs()[name](spark, str(tmp_path), warehouse.root)
    for commit_file in Path(warehouse.root).rglob("commits/*"):
        commit_file.unlink()
    add_parquet_file(tmp_path, "nginx_access", rows[1::2])
    result_df = get_all_jobs()[name](spark, str(tmp_path), warehouse.root)
    assert_tables_equal(result_df, run_sql(tmp_path, sql_definition(name)))


def test_stream_raises_when_sink_exists_without_checkpoint(spark, warehouse, tmp_path):
    add_parquet_file(tmp_path, "nginx_access", [request("2026-01-05")])
    warehouse.replace(requests.SESSIONS, frame(spark, "end_utc timestamp_ntz", []))
    with pytest.raises(FileNotFoundError, match="progress"):
        requests.stream_client_sessions(spark, str(tmp_path), warehouse.root)


def test_late_request_merges_sessions_across_midnight(spark, warehouse, tmp_path):
    old_time = "2026-01-01 00:00"
    before_midnight = "2026-01-05 15:30"
    after_midnight = "2026-01-05 16:30"
    add_parquet_file(
        tmp_path,
        "nginx_access",
        map(request, [old_time, before_midnight, after_midnight]),
    )
    assert (
        requests.stream_client_sessions(spark, str(tmp_path), warehouse.root).count()
        == 3
    )
    oldest_partition = min(
        Path(warehouse.data_path(requests.SESSIONS)).glob("utc_hour=*")
    )
    mtimes_before = get_file_mtimes(oldest_partition)

    add_parquet_file(tmp_path, "nginx_access", [request("2026-01-05 16:00")])
    assert to_sorted_tuples(
        requests.stream_client_sessions(spark, str(tmp_path), warehouse.root)
    ) == [
        ("10.0.0.1", at(old_time), at(old_time), 1, 1),
        ("10.0.0.1", at(before_midnight), at(after_midnight), 3, 3),
    ]
    assert mtimes_before and mtimes_before == get_file_mtimes(oldest_partition)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_does_not_read_unaffected_partitions(spark, warehouse, tmp_path, name):
    def add_batch_and_run(*days):
        times = [at(f"2026-01-{day:02} 05:00") for day in days]
        tickets = [
            (f"T{time.day}", time, "H2", "load", "P1", "open", 5) for time in times
        ]
        add_parquet_file(
            tmp_path,
            "zabbix_export",
            [(f"H{time.day}0", "cpu_pct", time, 90.0) for time in times],
        )
        add_parquet_file(
            tmp_path, "nginx_access", [request(str(time)) for time in times]
        )
        add_parquet_file(tmp_path, "alert_tickets", tickets)
        add_parquet_file(
            tmp_path,
            "ticket_changes",
            [(max(days), "U", None, *row) for row in tickets],
        )
        get_all_jobs()[name](spark, str(tmp_path), warehouse.root)

    add_parquet_file(tmp_path, "host_meta", [])
    add_batch_and_run(1, 10, 20)
    sink_df = warehouse.read(STREAMS[name][1])
    is_unaffected_day = concat_ws(" ", *sink_df.columns).contains("2026-01-10")
    files = to_sorted_tuples(
        sink_df.filter(is_unaffected_day).select(input_file_name())
    )
    # Corrupt these files so that the stream fails if it reads them.
    corrupted_files = [Path(unquote(urlsplit(file).path)) for (file,) in files]
    for file in corrupted_files:
        file.write_text("corrupted")
    add_batch_and_run(1, 20, 21)
    assert corrupted_files and all(
        file.read_text() == "corrupted" for file in corrupted_files
    )


def test_late_request_merges_into_long_running_session(spark, warehouse, tmp_path):
    times = [
        f"2026-01-05 {hour:02}:{minute:02}" for hour in range(9) for minute in (0, 30)
    ]
    for batch in (times, ["2026-01-05 01:10"], ["2026-01-04 23:30"]):
        add_parquet_file(tmp_path, "nginx_access", map(request, batch))
        sessions_df = requests.stream_client_sessions(
            spark, str(tmp_path), warehouse.root
        )
    assert to_sorted_tuples(sessions_df) == [
        ("10.0.0.1", at("2026-01-04 23:30"), at(times[-1]), 20, 20)
    ]


def test_late_ticket_or_sample_retracts_unticketed_overload(spark, warehouse, tmp_path):
    hour = at("2026-01-05 15:00")

    def run_and_get_flagged_hosts():
        overloads_df = alerts.stream_unticketed_overload(
            spark, str(tmp_path), warehouse.root
        )
        return [row[0] for row in to_sorted_tuples(overloads_df)]

    add_parquet_file(
        tmp_path,
        "zabbix_export",
        [(host, "cpu_pct", hour, 80.0) for host in ("H1", "H2")],
    )
    add_parquet_file(
        tmp_path, "alert_tickets", [("T1", at("2026-01-05 17:00"), "H1", *[None] * 4)]
    )
    assert run_and_get_flagged_hosts() == ["H1", "H2"]
    add_parquet_file(
        tmp_path, "alert_tickets", [("T2", at("2026-01-05 16:59"), "H1", *[None] * 4)]
    )
    assert run_and_get_flagged_hosts() == ["H2"]
    add_parquet_file(tmp_path, "zabbix_export", [("H2", "cpu_pct", hour, 79.0)])
    assert run_and_get_flagged_hosts() == []


def test_series_is_marked_silent_when_other_series_advance_event_time(
    spark, warehouse, tmp_path
):
    def run_and_get_silent_flags(**time_by_host):
        samples = [(host, "cpu", at(time), 1.0) for host, time in time_by_host.items()]
        add_parquet_file(tmp_path, "zabbix_export", samples)
        state_df = metrics.stream_host_latest_state(
            spark, str(tmp_path), warehouse.root
        )
        return to_sorted_tuples(state_df.select("host_id", "silent"))

    times_around_midnight = dict(
        a="2026-01-01 00:00", b="2026-01-05 15:00", c="2026-01-05 17:00"
    )
    assert run_and_get_silent_flags(**times_around_midnight) == [
        ("a", True),
        ("b", False),
        ("c", False),
    ]
    assert run_and_get_silent_flags(a="2026-01-09 00:00") == [
        ("a", False),
        ("b", True),
        ("c", True),
    ]
    assert run_and_get_silent_flags(a="2025-01-01 00:00") == [
        ("a", False),
        ("b", True),
        ("c", True),
    ]


def test_incomplete_samples_are_quarantined(spark, warehouse, tmp_path):
    valid_row = ("H1", "cpu", at("2026-01-05"), None)
    incomplete_row = ("H1", None, at("2026-01-05"), 1.0)
    for _ in range(2):
        add_parquet_file(tmp_path, "zabbix_export", [valid_row, incomplete_row])
        assert to_sorted_tuples(
            metrics.stream_metric_dedup(spark, str(tmp_path), warehouse.root)
        ) == [valid_row]
    assert to_sorted_tuples(warehouse.read(metrics.INCOMPLETE_SAMPLES)) == [
        (*incomplete_row, 0),
        (*incomplete_row, 1),
    ]


def test_running_stream_processes_files_incrementally_including_empty(
    spark, warehouse, tmp_path
):
    add_parquet_file(tmp_path, "nginx_access", [])
    stream_df = stream_input(spark, str(tmp_path), "nginx_access", batch_bytes=1)
    query = requests.start_sessions(warehouse, stream_df, every="100 milliseconds")
    try:
        for times in (["2026-01-05 01:00"], [], ["2026-01-05 00:45"]):
            add_parquet_file(tmp_path, "nginx_access", map(request, times))
            query.processAllAvailable()
    finally:
        query.stop()
    expected_session = (
        "10.0.0.1",
        at("2026-01-05 00:45"),
        at("2026-01-05 01:00"),
        2,
        2,
    )
    assert to_sorted_tuples(warehouse.read(requests.SESSIONS)) == [expected_session]
