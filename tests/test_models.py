"""Tests for models: holdout accuracy, data leakage, synthetic patterns and reproducibility."""

from __future__ import annotations

import datetime as dt
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetmart.functions.times import HOUR, timestamp_literal
from fleetmart.jobs import sql_definition
from fleetmart.models import (
    alert_risk,
    load_profiles,
    recovery_time,
    root_cause,
    traffic_forecast,
    url_templates,
)
from fleetmart.models.clustering import k_means
from fleetmart.models.weights import SCORING_START, load_weights
from fleetmart.sources.inputs import read_input, read_inputs
from fleetmart.vocabulary import RESOLVED
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    at,
    day,
    frame,
    run_sql,
    get_sample_dir,
    to_sorted_tuples,
)

LOCAL_MIDNIGHT = at("2026-01-04 16:00")


def request(ts, url="/api/a", status=200):
    return (None, ts, None, url, None, status)


def get_forecast_arrays(requests_df, start):
    return map(
        np.array,
        zip(*to_sorted_tuples(traffic_forecast.forecast_week(requests_df, start))),
    )


def test_load_profile_clusters_are_compact_consistent_and_deterministic(
    spark, warehouse, configure
):
    data_dir = get_sample_dir("sf0.01")
    result_df = load_profiles.host_load_profiles(spark, data_dir, warehouse.root)
    hosts, means, clusters, distances = map(np.array, zip(*to_sorted_tuples(result_df)))
    profiles = to_sorted_tuples(
        load_profiles.daily_profiles(read_input(spark, data_dir, "zabbix_export"))
    )
    points = np.array([profile for _, profile in profiles])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert list(hosts) == [host for host, _ in profiles]
    assert means == pytest.approx(points.mean(axis=1))
    assert list(centroid_distances.argmin(axis=1)) == list(clusters)
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    baseline_groups = np.array_split(points[means.argsort()], 5)
    assert (distances**2).sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in baseline_groups
    )
    stored_centroids = [
        row[-1]
        for row in to_sorted_tuples(warehouse.read(load_profiles.TYPICAL_PROFILES))
    ]
    assert np.array(stored_centroids) == pytest.approx(centroids)
    configure({"spark.sql.shuffle.partitions": "37"})
    assert to_sorted_tuples(
        load_profiles.host_load_profiles(spark, data_dir)
    ) == to_sorted_tuples(result_df)


def test_k_means_is_independent_of_partition_count(spark):
    points = enumerate(np.random.default_rng(0).uniform(0, 100, (400, 3)).tolist())
    df = frame(spark, "id bigint, point array<double>", points)
    single_partition_result, multi_partition_result = (
        k_means(df.repartition(n), "id", "point", 4) for n in (1, 9)
    )
    assert (
        single_partition_result == multi_partition_result
        and len(single_partition_result) == 4
    )


def test_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    busy_hours_by_host = {
        "day 1": range(12),
        "day 2": range(12),
        "night": range(12, 24),
    }
    rows = [
        (
            host,
            "cpu_pct",
            LOCAL_MIDNIGHT + hour * HOUR,
            90.0 if hour in busy_hours else 10.0,
        )
        for host, busy_hours in busy_hours_by_host.items()
        for hour in range(24)
    ]
    add_parquet_file(tmp_path, "zabbix_export", rows + [("brief", *rows[0][1:])])
    day1_row, day2_row, night_row = to_sorted_tuples(
        load_profiles.host_load_profiles(spark, str(tmp_path))
    )
    assert day1_row[1:] == day2_row[1:] and day1_row[2] != night_row[2]
    assert (night_row[1], night_row[3]) == (50.0, 0.0)


def test_alert_risk_auc_and_calibration_on_holdout(spark, warehouse):
    scored_pdf = alert_risk.next_day_alert_risk(
        spark, get_sample_dir("sf0.1"), warehouse.root
    ).toPandas()
    alerted = scored_pdf.alerted_next_day
    mean_rank = scored_pdf.risk.rank()[alerted].mean()
    roc_auc = (mean_rank - (alerted.sum() + 1) / 2) / (~alerted).sum()
    assert roc_auc >= 0.7
    assert scored_pdf.risk.mean() == pytest.approx(alerted.mean(), rel=0.25)
    assert scored_pdf.stat_date.min() == SCORING_START
    assert load_weights(warehouse, alert_risk.RISK_MODEL).keys() > set(
        alert_risk.FEATURES
    )


def test_alert_risk_does_not_leak_future_data(spark):
    samples_df, tickets_df = read_inputs(
        spark, get_sample_dir("sf0.01"), "zabbix_export", "alert_tickets"
    )
    cutoff = timestamp_literal(at("2026-02-28 16:00"))
    full_df = alert_risk.host_day_features(samples_df, tickets_df)
    pre_cutoff_df = alert_risk.host_day_features(
        samples_df.where(col("clock_utc") < cutoff),
        tickets_df.where(col("created_at_utc") < cutoff),
    )
    train_df = full_df.where(col("stat_date") < SCORING_START)
    assert_tables_equal(
        train_df.drop("alerted_next_day"), pre_cutoff_df.drop("alerted_next_day")
    )
    weights = alert_risk.train_risk_model(full_df, SCORING_START)
    assert alert_risk.train_risk_model(pre_cutoff_df, SCORING_START) == pytest.approx(
        weights, abs=1e-6
    )


def test_alert_risk_labels_and_default_score_without_training_data(spark, tmp_path):
    timestamps = [at("2026-03-01 16:00"), at("2026-03-02 16:00")]
    add_parquet_file(
        tmp_path, "zabbix_export", [("H1", "cpu_pct", ts, 5.0) for ts in timestamps]
    )
    add_parquet_file(
        tmp_path, "alert_tickets", [("T1", at("2026-03-03 16:00"), "H1", *[None] * 4)]
    )
    assert to_sorted_tuples(alert_risk.next_day_alert_risk(spark, str(tmp_path))) == [
        (day("2026-03-02"), "H1", False, 0.5),
        (day("2026-03-03"), "H1", True, 0.5),
    ]


def test_recovery_model_beats_median_baseline_on_holdout(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = recovery_time.recovery_time_model(spark, data_dir)
    train_median_sql = f"""
        SELECT median(duration_min) FROM (SELECT DISTINCT * FROM alert_tickets)
        WHERE status = '{RESOLVED}' AND duration_min >= 0 AND created_at_utc < '2026-02-28 16:00'
    """
    median = run_sql(data_dir, train_median_sql)[0][0].as_py()
    labelled_pdf = result_df.toPandas().dropna()
    log_actual = np.log1p(labelled_pdf.actual_min)
    log_mae = (np.log1p(labelled_pdf.predicted_min) - log_actual).abs().mean()
    assert log_mae <= 0.7 * (math.log1p(median) - log_actual).abs().mean()
    assert to_sorted_tuples(
        recovery_time.recovery_time_model(spark, data_dir)
    ) == to_sorted_tuples(result_df)


def test_rare_feature_affects_prediction_at_high_cardinality(spark):
    rows = [([f"type={number % 3000}"], 10) for number in range(15_000)]
    rows += [(["type=rare"], 1000)] * 3
    tickets_df = frame(spark, "traits array<string>, actual_min bigint", rows)
    predictions_df = recovery_time.predict_recovery(
        tickets_df, recovery_time.train_recovery_model(tickets_df)
    )
    common_row, rare_row = to_sorted_tuples(
        predictions_df.groupBy("actual_min").agg(F.median("predicted_min"))
    )
    assert common_row[1] == pytest.approx(10, rel=0.01) and rare_row[1] > 100


@pytest.mark.parametrize(
    ("earlier", "predicted"), [([], None), ([9], 9), ([0, 0], 0), ([1, 7], 3)]
)
def test_recovery_model_with_sparse_history_has_no_target_leakage(
    spark, tmp_path, earlier, predicted
):
    train_rows = [
        (f"T{n}", LOCAL_MIDNIGHT, "H1", "a", "P1", RESOLVED, duration)
        for n, duration in enumerate(earlier)
    ]
    holdout_rows = [
        ("U", at("2026-03-02"), None, "unseen", None, RESOLVED, duration)
        for duration in (-1, 5000)
    ]
    add_parquet_file(
        tmp_path, "alert_tickets", train_rows + holdout_rows + holdout_rows
    )
    add_parquet_file(
        tmp_path,
        "host_meta",
        [("H1", None, datacenter, None, None) for datacenter in "ab"],
    )
    rows = to_sorted_tuples(recovery_time.recovery_time_model(spark, str(tmp_path)))
    expected = pytest.approx(predicted, abs=1e-4)
    assert [row[2:] for row in rows] == [(None, expected), (5000, expected)]


@pytest.mark.parametrize("start", [traffic_forecast.FORECAST_START, day("2026-03-04")])
def test_traffic_forecast_beats_seasonal_naive_baseline(spark, start):
    requests_df = read_input(spark, get_sample_dir("sf0.1"), "nginx_access")
    _, actual, forecast = get_forecast_arrays(requests_df, start)
    _, baseline, _ = get_forecast_arrays(requests_df, start - dt.timedelta(days=7))
    assert np.linalg.norm(forecast - actual) < 0.9 * np.linalg.norm(baseline - actual)


def test_traffic_forecast_ignores_spikes_and_future_data(spark):
    def get_seasonal_count(hour):
        return (hour % 24 // 8) * (2 if hour // 24 % 7 == 5 else 1)

    hours = [
        hour for hour in range(-28 * 24, 0) for _ in range(get_seasonal_count(hour))
    ]
    hours += [-30] * 2000 + [0] * 500
    rows = [request(LOCAL_MIDNIGHT + hour * HOUR) for hour in hours]
    requests_df = frame(spark, "nginx_access", rows)
    timestamps, actual, forecast = get_forecast_arrays(requests_df, day("2026-01-05"))
    assert (timestamps[0], actual[0], sum(actual)) == (at("2026-01-05"), 500, 500)
    assert (
        np.abs(
            np.array(forecast) - [get_seasonal_count(hour) for hour in range(168)]
        ).mean()
        < 0.1
    )


def test_injected_root_cause_outranks_constantly_busy_or_noisy_hosts(spark):
    rng = Random(5)
    hours = [LOCAL_MIDNIGHT + hour * HOUR for hour in range(100)]
    outage_hours = hours[50:52]
    unexplained_hour = hours[80]
    requests = [
        request(
            ts,
            status=500 if ts in [*outage_hours, unexplained_hour] and n < 10 else 200,
        )
        for ts in hours
        for n in range(20)
    ]
    samples = [("busy", "cpu_pct", ts, 99.0) for ts in hours]
    samples += [
        ("glitch", "disk_pct", ts, 127.0 if ts in outage_hours else 50.0)
        for ts in hours
    ]
    for ts in hours:
        samples.append(
            ("culprit", "mem_pct", ts, 95 if ts in outage_hours else 40 + rng.random())
        )
    tickets = [(f"N{ts}", ts, "noisy", "load", *[None] * 3) for ts in hours]
    tickets += [(f"C{n}", hours[49], "culprit", "leak", *[None] * 3) for n in range(3)]
    hosts = [
        ("culprit", None, "north", None, None),
        ("noisy", None, "south", None, None),
    ]
    table_names = ("nginx_access", "zabbix_export", "alert_tickets", "host_meta")
    input_dfs = [
        frame(spark, *pair)
        for pair in zip(table_names, (requests, samples, tickets, hosts))
    ]

    causes_df = root_cause.rank_root_causes(*input_dfs)
    outage_start = at("2026-01-07 02:00")
    unexplained_start = at("2026-01-08 08:00")
    assert to_sorted_tuples(
        causes_df.select("drop_start", "drop_end", "availability_pct").distinct()
    ) == [
        (outage_start, outage_start + 2 * HOUR, 50.0),
        (unexplained_start, unexplained_start + HOUR, 50.0),
    ]
    suspects_df = causes_df.select(
        "drop_start", "suspect_kind", "host_id", "datacenter", "signal"
    )
    assert to_sorted_tuples(suspects_df) == [
        (outage_start, "alert", None, "north", "leak"),
        (outage_start, "host", "culprit", "north", "mem_pct"),
        (outage_start, "metric", "culprit", "north", "mem_pct"),
        (unexplained_start, None, None, None, None),
    ]


def test_recovers_templates_from_synthetic_urls(spark):
    rng = Random(6)
    random_bits = rng.getrandbits

    def random_word():
        return "".join(rng.choices("ghijklmnopq", k=6))

    # The tokens are synthetic test data made of random hex digits.
    url_generators = {
        "/api/shelf/{id}/{id}": lambda: f"/api/shelf/{random_bits(20)}/{random_bits(9)}",
        "/s/{token}/view": lambda: f"/s/f{random_bits(90):x}/view?t={random_word()}",
        "/blog/{slug}": lambda: f"/blog/{random_word()}-{random_word()}",
        "/img/{file}.png": lambda: f"/img/{random_word()}.png",
        "/users/{name}/repos/{name}": lambda: f"/users/{random_word()}/repos/{random_word()}",
    }
    static_urls = ["/users/me"] * 60 + [
        "/",
        "",
        "/img/logo.svg",
        "/api/sign-in",
        "/v1/a",
        "/v2/a",
    ]
    expected = [
        (make_url(), template)
        for template, make_url in url_generators.items()
        for _ in range(80)
    ]
    expected += [(url, url) for url in static_urls] + [(None, None)]
    requests_df = frame(
        spark, "nginx_access", [request(None, url) for url, _ in expected]
    )

    paths_df = url_templates.learn_templates(requests_df)
    labelled_df = url_templates.with_template(requests_df, paths_df).select(
        "url", "template"
    )
    assert dict(to_sorted_tuples(labelled_df)) == dict(expected)
    totals = (
        url_templates.template_summary(paths_df)
        .agg(count("*"), F.sum("req_cnt"))
        .first()
    )
    assert totals == (len(url_generators) + len(set(static_urls)), len(expected) - 1)


def test_templates_are_robust_to_scanner_probes_and_url_variants(spark):
    rng = Random(7)
    words = ["".join(rng.choices("ghijklmnopq", k=6)) for _ in range(300)]
    names = [
        *words,
        *(f"{word}_x" for word in words[:40]),
        "first.last",
        *words[:3] * 20,
    ]
    expected = [(f"/v1/members/{name}", "/v1/members/{name}") for name in names] * 3
    expected += [(f"/{word}/setup.cgi", "/{name}/setup.cgi") for word in words[:60]]
    url_variants = ["/help/contact"] * 20 + ["//help/contact/", "/HELP/CONTACT "]
    expected += [(url, "/help/contact") for url in url_variants]
    requests_df = frame(
        spark, "nginx_access", [request(None, url) for url, _ in expected]
    )
    paths_df = url_templates.learn_templates(requests_df)
    assert dict(to_sorted_tuples(paths_df.select("path", "template"))) == dict(expected)


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (alert_risk.next_day_alert_risk, "next_day_outcomes"),
        (recovery_time.recovery_time_model, "actual_recovery_times"),
        (load_profiles.host_load_profiles, "profiled_hosts"),
        (traffic_forecast.api_traffic_forecast, "actual_hourly_traffic"),
    ],
)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_models_return_expected_rows_with_finite_outputs(
    spark, non_finite_dir, tables, job, definition
):
    data_dir = get_sample_dir("sf0.01") if tables == "sample" else non_finite_dir
    result_df = job(spark, data_dir)
    expected = run_sql(data_dir, sql_definition(definition))
    assert_tables_equal(result_df.select(expected.column_names), expected)
    outputs = [row[-1] for row in result_df.collect()]
    assert outputs and all(0 <= value < math.inf for value in outputs)


def test_templates_cover_all_edge_case_urls(spark, awkward_dir):
    summary_df = url_templates.url_template_mining(spark, awkward_dir)
    expected = run_sql(awkward_dir, "SELECT count(url) AS req_cnt FROM nginx_access")
    assert_tables_equal(summary_df.agg(F.sum("req_cnt").alias("req_cnt")), expected)


def test_root_cause_ranks_start_at_one_and_follow_descending_score(spark):
    causes_pdf = root_cause.incident_root_cause(
        spark, get_sample_dir("sf0.01"), n=3
    ).toPandas()
    groups = causes_pdf.sort_values("suspect_rank").groupby(
        ["drop_start", "suspect_kind"]
    )
    assert set(causes_pdf.suspect_kind.dropna()) == {"alert", "host", "metric"}
    for _, suspects_pdf in groups:
        assert list(suspects_pdf.suspect_rank) == [1, 2, 3][: len(suspects_pdf)]
        assert suspects_pdf.score.is_monotonic_decreasing
