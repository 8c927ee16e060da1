"""Tests for layer transforms and reports against hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fleetmart.layers import detail, governance, marts, reports, summary
from tests.support import add_parquet_file, at, day, frame, to_sorted_tuples

NOON = at("2026-01-05 04:00")
JANUARY = day("2026-01-01")
MONDAY = day("2026-01-05")


def cpu(*values, host="H1", time=NOON):
    return [(host, "cpu_pct", time, value) for value in values]


@pytest.fixture
def metric_detail(spark):
    def build(rows, **options):
        return detail.metric_detail(frame(spark, "zabbix_export", rows), **options)

    return build


@pytest.fixture
def alert_detail(spark):
    def build(tickets, datacenters=("north",)):
        rows = [
            (ticket_id, NOON, host, "load", severity, None, duration)
            for ticket_id, host, severity, duration in tickets
        ]
        hosts = [("H1", None, datacenter, "pay", None) for datacenter in datacenters]
        return detail.alert_detail(
            frame(spark, "alert_tickets", rows), frame(spark, "host_meta", hosts)
        )

    return build


@pytest.fixture
def request_daily(spark):
    def build(requests):
        rows = [
            (None, time, "GET", url, "12.7", status) for time, url, status in requests
        ]
        return summary.request_daily(
            detail.request_detail(frame(spark, "nginx_access", rows))
        )

    return build


def test_metric_detail_keeps_duplicates_and_null_timestamps(metric_detail):
    rows = cpu(1.005, 1.005, None, time=at("2026-01-31 16:30")) + cpu(2.0, time=None)
    valid_ts_row = (
        "H1",
        "cpu_pct",
        at("2026-02-01 00:30"),
        at("2026-02-01"),
        Decimal("1.01"),
        "pct",
    )
    null_ts_row = ("H1", "cpu_pct", None, None, Decimal("2.00"), "pct")
    assert to_sorted_tuples(metric_detail(rows)) == [
        null_ts_row,
        valid_ts_row,
        valid_ts_row,
    ]


def test_decimal_overflow_fails_job_unless_precision_is_increased(
    spark, tmp_path, metric_detail
):
    add_parquet_file(tmp_path, "zabbix_export", cpu(10000.0))
    with pytest.raises(Exception, match="does not fit"):
        detail.dwd_host_metric_dtl(spark, str(tmp_path))
    assert metric_detail(cpu(10000.0), precision=12).first().metric_value == 10000


def test_alert_detail_keeps_unmatched_hosts_and_fans_out_on_duplicate_hosts(
    alert_detail,
):
    tickets = [(None, "H1", "P0", 1), ("T1", "H1", "P0", 1), ("T2", "H2", "P0", 1)]
    detail_df = alert_detail(tickets, ["north", "south"]).select(
        "ticket_id", "datacenter"
    )
    assert to_sorted_tuples(detail_df) == [
        ("T1", "north"),
        ("T1", "south"),
        ("T2", None),
    ]


def test_metric_daily(metric_detail):
    daily_df = summary.metric_daily(metric_detail(cpu(10.0, 20.0, 30.0, 40.0)))
    assert to_sorted_tuples(daily_df) == [
        (MONDAY, "H1", "cpu_pct", 25.0, 40, 10, pytest.approx(38.5), 4)
    ]


def test_alert_daily_skips_null_durations(alert_detail):
    daily_df = summary.alert_daily(
        alert_detail([("T1", "H1", "P2", 10), ("T2", "H1", "P2", None)])
    )
    assert to_sorted_tuples(daily_df) == [
        (MONDAY, "north", "pay", "P2", 2, 10, 10.0, 1)
    ]


def test_api_availability_counts_only_status_500_and_above_as_errors(request_daily):
    requests = [(NOON, "/api/x", status) for status in (200, 404, 499, 500, 600, None)]
    assert to_sorted_tuples(request_daily(requests)) == [
        (MONDAY, "/api/x", 6, 78, 2, 1)
    ]
    requests += [(NOON, url, 500) for url in ("/api", "/API/x", None)]
    availability_df = marts.api_availability(request_daily(requests))
    assert to_sorted_tuples(availability_df) == [(MONDAY, "/api/x", 6, 2, 66.67)]


def test_host_availability_by_daily_mean_and_by_sample(metric_detail):
    detail_df = metric_detail(cpu(70.0, 70.0, 90.0) + cpu(79.9, 80.1, host="H2"))
    by_mean_df = marts.host_availability(summary.metric_daily(detail_df))
    assert to_sorted_tuples(by_mean_df) == [(MONDAY, "H1", 100.0), (MONDAY, "H2", 0.0)]
    assert [
        row[-1]
        for row in to_sorted_tuples(marts.compute_sample_availability(detail_df))
    ] == [66.67, 50.0]


def test_monthly_score_weights_days_equally(metric_detail):
    detail_df = metric_detail(cpu(10.0, 10.0, 10.0) + cpu(50.0, time=at("2026-01-09")))
    top_hosts_df = marts.top_hosts_monthly(summary.metric_daily(detail_df))
    assert to_sorted_tuples(top_hosts_df) == [(JANUARY, "H1", 30.0, 50)]


def test_tied_hosts_are_ranked_by_id(metric_detail):
    hosts = [f"H{i:02}" for i in range(12)]
    rows = [row for host in [None, *reversed(hosts)] for row in cpu(50.0, host=host)]
    top_hosts_df = marts.top_hosts_monthly(summary.metric_daily(metric_detail(rows)))
    assert [
        row.host_id for row in reports.top_cpu_hosts(top_hosts_df).collect()
    ] == hosts[:10]
    assert reports.top_cpu_hosts(top_hosts_df, day("2026-02-01")).count() == 0


def test_monthly_recovery_time_weights_daily_groups_equally(alert_detail):
    tickets = [("T1", "H1", "P2", 10), ("T2", "H1", "P2", 10), ("T3", "H1", "P3", 40)]
    monthly_df = marts.alert_monthly(summary.alert_daily(alert_detail(tickets)))
    assert to_sorted_tuples(monthly_df) == [(JANUARY, "north", 3, 0, 0, 25.0)]


def test_alert_overview_sort_order(spark):
    february = day("2026-02-01")
    sorted_rows = [
        (february, "z", 1),
        (JANUARY, "b", 9),
        (JANUARY, "a", 5),
        (JANUARY, None, 5),
    ]
    sorted_rows += [(None, "a", 99)]
    monthly_df = frame(
        spark,
        "stat_month date, datacenter string, total_alerts long",
        sorted_rows[::-1],
    )
    assert reports.alert_overview(monthly_df).collect() == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]


def test_host_trend_sorts_by_date_with_nulls_last(spark):
    rows = [
        (None, "H7", 0.0),
        (MONDAY, "H7", 100.0),
        (JANUARY, "H7", 0.0),
        (JANUARY, "H8", 0.0),
    ]
    availability_df = frame(
        spark, "stat_date date, host_id string, availability_pct double", rows
    )
    trend_df = reports.host_trend(availability_df.repartition(3), "H7")
    assert trend_df.collect() == [(1, JANUARY, 0.0), (2, MONDAY, 100.0), (3, None, 0.0)]


def test_api_report_is_per_day_and_url_availability_aggregates_across_days(
    request_daily,
):
    requests = [(NOON, "/api/x", 200)] * 3 + [(at("2026-01-09"), "/api/x", 500)]
    availability_df = marts.api_availability(request_daily(requests))
    busiest_apis = reports.get_busiest_apis(availability_df).collect()
    assert busiest_apis == [(1, "/api/x", 3, 0, 100.0), (2, "/api/x", 1, 1, 0.0)]
    assert to_sorted_tuples(marts.compute_url_availability(availability_df)) == [
        ("/api/x", 4, 1, 75.0)
    ]


def test_outliers_are_nulled_or_dropped(spark):
    samples_df = frame(spark, "zabbix_export", cpu(-1.0, 0.0, 100.0, 100.01, None))
    cleaned_df = governance.cleaned_metrics(samples_df).select("value_cleaned")
    assert to_sorted_tuples(cleaned_df) == [(None,), (None,), (0.0,), (100.0,)]
    assert to_sorted_tuples(governance.filter_by_range(samples_df)) == cpu(0.0, 100.0)
    assert to_sorted_tuples(
        governance.filter_by_range(samples_df, low=-1, high=0)
    ) == cpu(-1.0, 0.0)


def test_mask_host_ids_supports_custom_column(spark):
    samples_df = frame(spark, "zabbix_export", cpu(1.0, host="H01234"))
    masked_df = governance.mask_host_ids(samples_df, "hostid", withheld=["hostid"])
    assert to_sorted_tuples(masked_df) == cpu(1.0, host="H01***")
