"""Test that a warehouse retains its selected upstream and loads source exports incrementally."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from fleetmart.jobs import get_all_jobs
from fleetmart.plans import build
from fleetmart.plans.backfill import apply_delivery
from fleetmart.plans.reconciliation import reconcile
from fleetmart.sources.schemas import SCHEMAS
from tests.support import (
    WriteFailure,
    add_parquet_file,
    at,
    day,
    inject_write_failure,
    get_file_mtimes,
    frame,
    to_sorted_tuples,
)

NOON = at("2026-01-05 04:00")
MONDAY = day("2026-01-05")
JANUARY = day("2026-01-01")
NOON_EPOCH_SECONDS = 1_767_585_600


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Return a job runner for the shared warehouse, using fresh inputs that default to empty."""

    def run_job(job_name, **inputs):
        input_dir = tmp_path_factory.mktemp("tables")
        for table in SCHEMAS:
            add_parquet_file(input_dir, table, inputs.get(table, []))
        return to_sorted_tuples(
            get_all_jobs()[job_name](spark, str(input_dir), warehouse.root)
        )

    return run_job


def make_late_metric_rows(file_name, *values):
    lines = [f"H1,cpu_pct,{NOON},{value}" for value in values]
    return [
        (line_no, "zabbix_export", file_name, line_no, line)
        for line_no, line in enumerate(lines, 2)
    ]


def make_collector_log_row(line_id, status):
    fields = {
        "url": {"original": "/api/a"},
        "http": {"response": {"status_code": status}},
    }
    return line_id, json.dumps({"@timestamp": NOON.isoformat(), **fields})


def block(block_id, metric, value):
    return (
        block_id,
        [("__name__", metric), ("host_id", "H1")],
        [(NOON_EPOCH_SECONDS * 1000, value)],
    )


def ticket(ticket_id, host, severity):
    return ticket_id, NOON, host, "load", severity, "open", 10


def test_governed_warehouse_applies_quality_rules_on_backfill_and_refresh(
    warehouse, run
):
    samples = [("H1", "cpu_pct", NOON, value) for value in (50.0, 900.0, float("nan"))]
    late_rows = make_late_metric_rows("first", 70, 10000, "high")
    for _ in range(2):
        assert run(
            "governed_warehouse_build", zabbix_export=samples, feed_lines=late_rows
        ) == [
            ("ads_host_availability", MONDAY, "H1", 100.0, 2),
            ("ads_top_cpu_host_monthly", JANUARY, "H1", 60.0, 2),
        ]
    (daily_row,) = run(
        "late_metric_backfill", feed_lines=make_late_metric_rows("second", 90, 900)
    )
    assert (daily_row[3], daily_row[4], daily_row[-1]) == (70.0, Decimal(90), 2)
    assert ("dwd_host_metric_dtl", 3) in run("dwd_layer_refresh")
    assert len(run("dwd_host_metric_dtl")) == 3

    table_names = [
        "clean_ods_zabbix_metric",
        "ods_zabbix_metric",
        "quarantine_feed_lines",
    ]
    assert [
        count for _, count in to_sorted_tuples(warehouse.row_counts(table_names))
    ] == [7, 7, 1]
    assert to_sorted_tuples(reconcile(warehouse)) == [
        ("metric", MONDAY, 7, 4, 0, 3, 3, True)
    ]


def test_multi_source_build_loads_exports_into_marts_incrementally(warehouse, run):
    first_export = {
        "zabbix_export": [("H1", "cpu_pct", NOON, 60.0)],
        "nginx_access": [("10.0.0.1", NOON, "GET", "/api/a", "1", 200)],
        "log_export": [make_collector_log_row(1, 503), (2, "no object")],
        "monitor_items": [(1, "H1", "cpu_pct"), (2, "H1", "uptime_s")],
        "monitor_history": [(1, NOON_EPOCH_SECONDS, value, 0) for value in (90.0, 1e4)]
        + [(2, NOON_EPOCH_SECONDS, 5.0, 0)],
        "timeseries_export": [
            block(1, "cpu_pct", 99.0),
            block(2, "net_in_bytes_total", 1e9),
        ],
    }
    for _ in range(2):
        assert run("multi_source_warehouse_build", **first_export) == [
            ("ads_api_availability", MONDAY, "/api/a", 50.0, 2),
            ("ads_host_availability", MONDAY, "H1", 0.0, 3),
            ("ads_top_cpu_host_monthly", JANUARY, "H1", 83.0, 3),
        ]

    second_export = {
        "log_export": [
            make_collector_log_row(3, 200),
            make_collector_log_row(4, 200),
            (5, "[]"),
        ],
        "monitor_items": first_export["monitor_items"],
        "monitor_history": first_export["monitor_history"][:1],
        "timeseries_export": [block(1, "cpu_pct", 99.0), block(3, "cpu_pct", 11.0)],
    }
    measures = [row[3:] for row in run("multi_source_warehouse_build", **second_export)]
    assert measures == [(75.0, 4), (100.0, 5), (70.0, 5)]
    assert [count for _, count in run("dwd_layer_refresh")] == [0, 5, 4]
    table_names = [
        "ods_monitor_metric",
        "ods_timeseries_metric",
        "quarantine_log_lines",
    ]
    assert [
        count for _, count in to_sorted_tuples(warehouse.row_counts(table_names))
    ] == [4, 3, 2]
    assert all(row[-1] for row in to_sorted_tuples(reconcile(warehouse)))


def test_ticket_changes_propagate_to_report(spark, warehouse, run):
    inputs = {
        "host_meta": [
            ("H1", None, "east", None, None),
            ("H2", None, "west", None, None),
        ],
        "alert_tickets": [
            ticket("T1", "H1", "P0"),
            ticket("T2", "H2", "P1"),
            ticket("T3", "H2", "P1"),
        ],
    }
    initial_rows = run("ticket_changes_to_marts", **inputs)
    assert [row[1:3] for row in initial_rows] == [("east", 1), ("west", 2)]
    summary_before = to_sorted_tuples(warehouse.read("ads_alert_monthly_summary"))
    inputs["ticket_changes"] = [
        (1, "D", NOON, "T2", *[None] * 6),
        (2, "U", NOON, *ticket("T3", "H1", "P0")),
    ]
    with inject_write_failure("ticket_state"), pytest.raises(WriteFailure):
        run("ticket_changes_to_marts", **inputs)
    assert (
        to_sorted_tuples(warehouse.read("ads_alert_monthly_summary")) == summary_before
    )

    expected_east = (JANUARY, "east", 2, 2, 0, 10.0)
    assert run("ticket_changes_to_marts", **inputs) == [(*expected_east, 1)]
    assert to_sorted_tuples(
        build.stored_reports(warehouse)["report_alert_overview"]
    ) == [(1, *expected_east)]
    mtimes_before = [
        get_file_mtimes(warehouse.path(name)) for name in warehouse.tables()
    ]
    run("ticket_changes_to_marts", **inputs)
    assert [
        get_file_mtimes(warehouse.path(name)) for name in warehouse.tables()
    ] == mtimes_before

    assert ("dwd_alert_dtl", 2) in run("dwd_layer_refresh", **inputs)
    build.resume_build(warehouse)
    late_rows = [
        (number, "alert_tickets", "late", number, f"T{number},,H1,,,,")
        for number in (2, 4)
    ]
    apply_delivery(warehouse, frame(spark, "feed_lines", late_rows))
    assert to_sorted_tuples(warehouse.read("dwd_alert_dtl").select("ticket_id")) == [
        ("T1",),
        ("T3",),
        ("T4",),
    ]
