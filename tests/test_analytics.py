"""Test analytics boundary conditions and non-default options against hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetmart.analytics import (
    alert_context,
    alerts,
    api,
    callers,
    capacity,
    counters,
    inventory,
    series,
)
from fleetmart.functions.times import DAY, HOUR, MINUTE
from fleetmart.models import baselines, disk_forecast
from tests.support import at, day, frame, to_sorted_tuples

# Local midnight at the start of MONDAY, in UTC.
T0 = at("2026-01-04 16:00")
MONDAY = day("2026-01-05")
TUESDAY = day("2026-01-06")
MICROSECOND = dt.timedelta(microseconds=1)


@pytest.fixture
def samples(spark):
    def make_samples(values, metric="cpu_pct", host="H1"):
        rows = [(host, metric, T0 + offset, value) for offset, value in values.items()]
        return frame(spark, "zabbix_export", rows)

    return make_samples


@pytest.fixture
def tickets(spark):
    def make_tickets(*rows):
        return frame(
            spark,
            "alert_tickets",
            [
                (f"T{i}", T0 + offset, host, alert_type, "P0", None, minutes)
                for i, (offset, host, alert_type, minutes) in enumerate(rows)
            ],
        )

    return make_tickets


@pytest.fixture
def hosts(spark):
    return frame(
        spark,
        "host_meta",
        [(host, None, "north", "pay", None) for host in ("H1", "H2")],
    )


def requests(spark, *rows):
    log_rows = [
        ("caller", T0 + offset, "GET", "/api/a", None, status)
        for offset, status in rows
    ]
    return frame(spark, "nginx_access", log_rows)


def test_overload_episode_spans_midnight_but_not_missing_hour(samples):
    hourly_values = {HOUR * hour: 60.0 for hour in (-1, 0, 2, 4, 5)} | {3 * HOUR: 59.9}
    episodes_df = series.find_overload_episodes(
        samples(hourly_values), threshold=60, min_hours=2
    )
    assert [row[1:4] for row in to_sorted_tuples(episodes_df)] == [
        (at("2026-01-04 23:00"), at("2026-01-05 01:00"), 2),
        (at("2026-01-05 04:00"), at("2026-01-05 06:00"), 2),
    ]


def test_collection_gap_threshold_is_exclusive(samples):
    samples_df = samples(
        dict.fromkeys([0 * MINUTE, 7 * MINUTE, 14 * MINUTE + MICROSECOND], 1.0)
    )
    gaps_df = series.find_collection_gaps(samples_df, longest_pause=7 * MINUTE)
    assert [(row[2], row[4]) for row in to_sorted_tuples(gaps_df)] == [
        (T0 + 7 * MINUTE, 420.000001)
    ]


def test_forward_fill_stops_at_limit_and_series_end(samples):
    resampled_df = series.resample_hourly(
        samples({0 * HOUR: 1.0, 5 * HOUR: 2.0}), carry_hours=2
    )
    actual = [
        (ts.hour, value, count)
        for _, _, ts, value, count in to_sorted_tuples(resampled_df)
    ]
    assert actual == [(0, 1.0, 1), (1, 1.0, 0), (2, 1.0, 0), (5, 2.0, 1)]


def test_correlation_is_null_for_constant_metric(samples):
    values_by_metric = {
        "mem_pct": [1.0, 2.0, 3.0],
        "flat": [0.1] * 3,
        "inverse": [9.0, 7.0, 5.0],
    }
    mem_df, constant_df, inverse_df = (
        samples({HOUR * hour: value for hour, value in enumerate(values)}, metric)
        for metric, values in values_by_metric.items()
    )
    actual_df = series.compute_metric_correlations(
        mem_df.union(constant_df).union(inverse_df), "mem_pct", min_hours=3
    )
    assert to_sorted_tuples(actual_df) == [
        ("H1", "flat", 3, None),
        ("H1", "inverse", 3, pytest.approx(-1)),
    ]


def test_host_can_be_idle_with_sample_above_threshold(samples, tickets, hosts):
    cpu_df = samples({HOUR: 0.0, DAY: 10.5}).union(
        samples({HOUR: 1.0, DAY: 10.5}, host="H2")
    )
    idle_df = capacity.find_idle_hosts(cpu_df, tickets(), hosts, min_samples=2)
    assert [(row[1], row[-1]) for row in to_sorted_tuples(idle_df)] == [
        ("H1", pytest.approx(9.975))
    ]


def test_counter_delta_is_attributed_to_date_of_later_sample(spark):
    readings = {
        -2 * HOUR: 100.0,
        -MINUTE: 130.0,
        0 * HOUR: 150.0,
        MINUTE: 5.0,
        9 * HOUR: 6.0,
    }
    points = [
        {
            "ts_ms": (T0 + offset - at("1970-01-01")) // (1000 * MICROSECOND),
            "value": value,
        }
        for offset, value in readings.items()
    ]
    labels = [{"name": "__name__", "value": "sent"}, {"name": "host_id", "value": "H1"}]
    block = (1, labels, points)
    increase_df = counters.compute_daily_increase(
        frame(spark, "timeseries_export", [block]), "sent"
    )
    assert to_sorted_tuples(increase_df) == [
        (day("2026-01-04"), "H1", None, 30.0, 1, 0),
        (MONDAY, "H1", None, 26.0, 3, 1),
    ]


def test_lookback_window_excludes_start_and_includes_end(samples, tickets):
    now = 90 * MINUTE
    cpu_df = samples(
        {
            now - HOUR: 99.0,
            now - HOUR + MICROSECOND: 30.0,
            now: 10.0,
            now + MICROSECOND: 70.0,
        }
    )
    tickets_df = tickets(
        (now, "H1", None, 1), (40 * DAY, "H1", None, 1), (-DAY, "H1", None, 1)
    )
    assert [
        row[3:]
        for row in to_sorted_tuples(
            alert_context.add_cpu_lookback_stats(tickets_df, cpu_df, HOUR)
        )
    ] == [
        (2, 20.0, 30.0, T0 + now, 10.0),
        (0, None, None, T0 + now + MICROSECOND, 70.0),
        (0, None, None, None, None),
    ]


def test_incidents_link_alerts_transitively_by_host_or_type(tickets, hosts):
    linked = [
        (0, "H1", "disk"),
        (5, "H1", "load"),
        (10, "H2", "load"),
        (15, "H2", None),
    ]
    isolated = [(15, "H1", None), (21, "H2", "load")]
    tickets_df = tickets(
        *(
            (MINUTE * minute, host, alert_type, 1)
            for minute, host, alert_type in linked + isolated
        )
    )
    actual = [
        row[1:4]
        for row in to_sorted_tuples(
            alerts.group_into_incidents(tickets_df, hosts, gap=5 * MINUTE)
        )
    ]
    assert actual == [("T0", 4, 2)] * 4 + [("T4", 1, 1), ("T5", 1, 1)]


def test_identity_resolution_does_not_match_hostname_to_ip(spark):
    host_records = zip("abcde", ["Box ", "box", "", "1", ""], ["1", "2", "2", "", ""])
    rows = [(host, hostname, None, None, ip) for host, hostname, ip in host_records]
    actual = [
        row[1:]
        for row in to_sorted_tuples(
            inventory.resolve_host_identities(frame(spark, "host_meta", rows))
        )
    ]
    assert actual == [("a", 3)] * 3 + [("d", 1), ("e", 1)]


def test_error_budget_is_not_breached_at_exact_limit(spark):
    calls = [(0 * DAY, 500)] + [(29 * DAY, 200)] * 9 + [(30 * DAY, 200)]
    budget_df = api.compute_error_budget(requests(spark, *calls), target_pct=90)
    assert [row[-2:] for row in to_sorted_tuples(budget_df)] == [
        (10.0, True),
        (1.0, False),
        (0.0, False),
    ]


def test_peak_rate_window_spans_midnight(spark):
    offsets = [-MINUTE, -MINUTE + MICROSECOND, 0 * MINUTE, 0 * MINUTE]
    peaks_df = callers.compute_peak_rates(
        requests(spark, *((offset, 404) for offset in offsets))
    )
    assert [row[-2:] for row in to_sorted_tuples(peaks_df)] == [
        (2, T0 - MINUTE + MICROSECOND),
        (3, T0),
    ]


def test_disk_trend_uses_only_recent_days(samples):
    disk_df = samples(
        {-3 * DAY: 99.0, -2 * DAY: 70.0, -DAY: 75.0, 0 * DAY: 80.0}, "disk_pct"
    )
    (trend,) = to_sorted_tuples(disk_forecast.fit_disk_trends(disk_df, recent_days=3))
    assert trend[1:] == (
        MONDAY,
        3,
        pytest.approx(5),
        pytest.approx(80),
        pytest.approx(4),
    )


def test_anomaly_baseline_is_computed_per_hour_of_day(samples):
    midnight_values = {
        DAY * n: value for n, value in enumerate([10.0, 11.0, 12.0, 90.0])
    }
    noon_values = {DAY * n + 12 * HOUR: 88.0 + n for n in range(4)}
    (anomaly,) = to_sorted_tuples(
        baselines.detect_baseline_anomalies(
            samples(midnight_values | noon_values), min_days=4
        )
    )
    assert anomaly[2:] == (
        at("2026-01-08"),
        90.0,
        11.5,
        1.0,
        pytest.approx(0.6745 * 78.5),
    )
