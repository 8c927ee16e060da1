"""Test jobs against hand-calculated results for a small synthetic fleet."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from fleetmart.functions.times import HOUR, MINUTE
from fleetmart.jobs import get_all_jobs
from fleetmart.vocabulary import CPU, NETWORK, RESOLVED
from tests.support import add_parquet_file, at, day, to_sorted_tuples

# UTC timestamps for Monday, January 26 at 10:00 and Monday, February 2 at 00:00 local time.
EARLY = at("2026-01-26 02:00")
LATE = at("2026-02-01 16:00")
EARLY_LOCAL = at("2026-01-26 10:00")
LATE_LOCAL = at("2026-02-02 00:00")
EARLY_EPOCH_SECONDS = 1_769_392_800
JAN_26, FEB_2, JAN, FEB = map(
    day, ["2026-01-26", "2026-02-02", "2026-01-01", "2026-02-01"]
)
H1 = "H00001"
H2 = "H00002"
H3 = "H00003"
UNLISTED = "H00009"
ITEM_7 = "/api/item/7?x=1"
ITEM_31 = "/api/item/31"

PROMETHEUS_BLOCK = (
    1,
    [("__name__", CPU), ("host_id", H2)],
    [(EARLY_EPOCH_SECONDS * 1000, 60.0)],
)
COLLECTOR_LOG_EVENT = {
    "@timestamp": "2026-01-26T10:00:00+08:00",
    "url": {"original": "/home"},
    "http": {"response": {"status_code": 500, "bytes": 7}},
}
INPUT_TABLES = {
    "host_meta": [
        (H1, "a", "west", "web", "10.0.0.1"),
        (H1, "a", "east", "web", "10.0.0.1"),
        (H2, "b ", "east", "db", "10.0.0.2"),
        (H3, None, "west", "db", None),
    ],
    "zabbix_export": [
        (H1, CPU, EARLY, 90.0),
        (H1, CPU, EARLY, 70.0),
        (H2, CPU, EARLY, 20.0),
        (H1, CPU, LATE, 10.0),
        (H2, CPU, LATE, 50.0),
        (UNLISTED, NETWORK, EARLY, 1500.0),
    ],
    "alert_tickets": [
        *[("T1", EARLY, H1, "load", "P0", RESOLVED, 10)] * 2,
        ("T2", EARLY + 30 * MINUTE, H1, "load", "P0", RESOLVED, 30),
        ("T3", EARLY + HOUR, H1, "load", "P2", "open", 500),
        ("T4", LATE, H3, "disk", "P1", RESOLVED, 5),
    ],
    "nginx_access": [
        ("10.0.0.1", EARLY, "GET", ITEM_7, "100", 200),
        ("203.0.113.5", EARLY, "GET", ITEM_31, "12.5", 503),
        ("203.0.113.5", EARLY, "GET", ITEM_31, "-", 200),
        (None, EARLY, "GET", "/home", "1e3", 404),
    ],
    "host_snapshots": [
        (day("2026-01-19"), H1, None, "west", "web", None),
        (JAN_26, H1, None, "east", "web", None),
        (day("2026-02-03"), H3, None, "west", "db", None),
    ],
    "metric_units": [(NETWORK, 0.001, "mbps")],
    "monitor_items": [(1, H2, CPU)],
    "monitor_history": [
        (1, EARLY_EPOCH_SECONDS, 40.0, 0),
        (1, EARLY_EPOCH_SECONDS, -1.0, 0),
    ],
    "timeseries_export": [PROMETHEUS_BLOCK, PROMETHEUS_BLOCK],
    "log_export": [(1, json.dumps(COLLECTOR_LOG_EVENT)), (2, "cut o")],
    "feed_lines": [
        (1, "nginx_access", "late", 2, f",2026-01-26T03:00:00Z,GET,{ITEM_31},1,500"),
        (2, "nginx_access", "late", 3, f",2026-01-26 03:00:00,GET,{ITEM_7},1,500"),
    ],
}

EXPECTED = {
    "weekly_datacenter_report": [
        (JAN_26, "east", 2, 60.0, 200 / 3, 4, 3, None),
        (FEB_2, "east", 2, 30.0, 100.0, 0, 0, -4),
        (FEB_2, "west", 0, None, None, 1, 1, None),
    ],
    "host_daily_health": [
        (JAN_26, H1, "east", "web", 80.0, None, None, None, 4, "P0"),
        (JAN_26, H2, "east", "db", 20.0, None, None, None, 0, None),
        (JAN_26, UNLISTED, None, None, None, None, None, 1500.0, 0, None),
        (FEB_2, H1, "east", "web", 10.0, None, None, None, 0, None),
        (FEB_2, H2, "east", "db", 50.0, None, None, None, 0, None),
        (FEB_2, H3, "west", "db", None, None, None, None, 1, "P1"),
    ],
    "fleet_utilization_rollup": [
        (JAN, CPU, "biz_line", "east", "db", 1, 1, 20.0, 20.0),
        (JAN, CPU, "biz_line", "east", "web", 1, 2, 80.0, 89.0),
        (JAN, CPU, "datacenter", "east", None, 2, 3, 60.0, 88.0),
        (JAN, CPU, "fleet", None, None, 2, 3, 60.0, 88.0),
        (FEB, CPU, "biz_line", "east", "db", 1, 1, 50.0, 50.0),
        (FEB, CPU, "biz_line", "east", "web", 1, 1, 10.0, 10.0),
        (FEB, CPU, "datacenter", "east", None, 2, 2, 30.0, 48.0),
        (FEB, CPU, "fleet", None, None, 2, 2, 30.0, 48.0),
    ],
    "cpu_rank_movement": [
        (JAN, H1, "east", 80.0, 1, None, None),
        (JAN, H2, "east", 20.0, 2, None, None),
        (FEB, H1, "east", 10.0, 2, 80.0, -1),
        (FEB, H2, "east", 50.0, 1, 20.0, 1),
    ],
    "alert_recovery_monthly": [
        (JAN, "east", "P0", 2, 20.0, 20.0, 29.0, 30),
        (FEB, "west", "P1", 1, 5.0, 5.0, 5.0, 5),
    ],
    "alert_flapping": [(H1, "load", EARLY, EARLY + HOUR, 3, "T1")],
    "api_route_daily": [(JAN_26, "/api/item/{id}", 3, 1, 2, 2, 66.67)],
    "api_errors_vs_alerts": [
        (EARLY_LOCAL, 3, 1, 2, 1, "east"),
        (LATE_LOCAL, 0, 0, 1, 1, "west"),
    ],
    "internal_caller_traffic": [
        (JAN, "fleet", "web", 1, 0, 100, 25.0),
        (JAN, "outside", None, 3, 1, 1013, 75.0),
    ],
    "inventory_coverage": [
        (H1, 2, 3, 4, LATE, "repeated"),
        (H2, 1, 2, 0, LATE, "ok"),
        (H3, 1, 0, 1, None, "unmonitored"),
        (UNLISTED, 0, 1, 0, EARLY, "unlisted"),
    ],
    "alert_detail_as_of": [
        *[("T1", JAN_26, H1, "P0", JAN_26, "east", "web")] * 2,
        ("T2", JAN_26, H1, "P0", JAN_26, "east", "web"),
        ("T3", JAN_26, H1, "P2", JAN_26, "east", "web"),
        ("T4", FEB_2, H3, "P1", None, None, None),
    ],
    "multi_source_metric_daily": [
        (JAN_26, H1, CPU, 80.0, Decimal(90), Decimal(70), 2, 1),
        (JAN_26, H2, CPU, 40.0, Decimal(60), Decimal(20), 3, 3),
        (FEB_2, H1, CPU, 10.0, Decimal(10), Decimal(10), 1, 1),
        (FEB_2, H2, CPU, 50.0, Decimal(50), Decimal(50), 1, 1),
    ],
    "multi_source_request_daily": [
        (JAN_26, ITEM_31, 2, 13, 1, 0),
        (JAN_26, ITEM_7, 1, 100, 0, 0),
        (JAN_26, "/home", 2, 1007, 1, 1),
    ],
    "normalize_units": [
        (H1, CPU, EARLY_LOCAL, EARLY_LOCAL, 70.0, None),
        (H1, CPU, EARLY_LOCAL, EARLY_LOCAL, 90.0, None),
        (H1, CPU, LATE_LOCAL, LATE_LOCAL, 10.0, None),
        (H2, CPU, EARLY_LOCAL, EARLY_LOCAL, 20.0, None),
        (H2, CPU, LATE_LOCAL, LATE_LOCAL, 50.0, None),
        (UNLISTED, NETWORK, EARLY_LOCAL, EARLY_LOCAL, 1.5, "mbps"),
    ],
    "dedup_detail": [
        (H1, CPU, EARLY_LOCAL, Decimal(90), 2),
        (H1, CPU, LATE_LOCAL, Decimal(10), 1),
        (H2, CPU, EARLY_LOCAL, Decimal(20), 1),
        (H2, CPU, LATE_LOCAL, Decimal(50), 1),
        (UNLISTED, NETWORK, EARLY_LOCAL, Decimal(1500), 1),
    ],
    "late_request_backfill": [
        (JAN_26, ITEM_31, 3, 2, 33.33),
        (JAN_26, ITEM_7, 1, 0, 100.0),
    ],
    "report_pack": [
        ("report_alert_overview", 1, 3, FEB, "west", 1.0),
        ("report_alert_overview", 2, 3, JAN, "east", 4.0),
        ("report_alert_overview", 3, 3, JAN, "west", 4.0),
        ("report_api_availability", 1, 2, None, ITEM_31, 50.0),
        ("report_api_availability", 2, 2, None, ITEM_7, 100.0),
        ("report_host_trend", 1, 2, JAN_26, H1, 0.0),
        ("report_host_trend", 2, 2, FEB_2, H1, 100.0),
        ("report_top_cpu_hosts", 1, 2, JAN, H1, 80.0),
        ("report_top_cpu_hosts", 2, 2, JAN, H2, 20.0),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("fleet")
    for table, rows in INPUT_TABLES.items():
        add_parquet_file(input_dir, table, rows)
    return lambda name: to_sorted_tuples(get_all_jobs()[name](spark, str(input_dir)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(run, name):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert run(name) == [tuple(map(approx_if_float, row)) for row in EXPECTED[name]]


def test_feed_quality_profile_reports_column_statistics(run):
    profile = {row[:2]: row[2:] for row in run("feed_quality_profile")}
    assert len(profile) == 22
    assert profile["host_meta", "host_name"] == (4, 1, 2, 1, 0)
    assert profile["zabbix_export", "clock_utc"] == (6, 0, 2, 0, 0)
    assert profile["nginx_access", "remote_addr"] == (4, 1, 2, 0, 0)
    assert profile["alert_tickets", "duration_min"] == (5, 0, 4, 0, 1)
